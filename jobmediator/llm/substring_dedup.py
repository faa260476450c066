"""Substring deduplication by relative Lempel-Ziv parsing.

All texts together are the reference.  It is indexed by blocks: of each window
of ``width`` words the smallest hash of its 12-word runs is the window's seed,
and a block is a stretch of words whose windows share one seed.  Where two
texts agree for at least a window they have seeds in common, and where they
agree for long they have whole blocks in common, wherever these stand.

A text is then factored from left to right.  A block that stands elsewhere in
the reference as a whole extends the factor by all of its words at once.
Where a factor begins or ends, the blocks of the same seed differ, and every
window of the block is looked up by itself.  The words of all windows found
are the duplicate spans.  Both look-ups count equal hashes, so no text is ever
paired with another, and groups of copies cost no more than other texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import stage, table
from jobmediator.llm.word_hashes import Powers, RunHashes, WordHashes

WIDTH, SEED = 35, 12


class Blocks:
    """The blocks of one text: block i has the windows that start from
    ``first[i]`` to before ``last[i]``, and the seed ``seeds[i]``."""

    def __init__(self, words: np.ndarray, width: int, powers: Powers):
        n = len(words) - width + 1
        self.width, self.runs = width, RunHashes(words, powers)
        at = np.arange(len(words) - SEED + 1)
        grams = self.runs.of(at, at + SEED)
        place = np.arange(n) + np.lib.stride_tricks.sliding_window_view(grams, width - SEED + 1).argmin(axis=1)
        self.first = np.flatnonzero(np.diff(place, prepend=-1))
        self.last = np.append(self.first[1:], n)
        self.seeds = grams[place[self.first]].view(np.int64)

    def hashes(self) -> np.ndarray:
        return self.runs.of(self.first, self.last + self.width - 1).view(np.int64)

    def windows(self, blocks: np.ndarray) -> np.ndarray:
        """Starts of the windows of the given blocks."""
        size = self.last[blocks] - self.first[blocks]
        return np.repeat(self.first[blocks] - np.cumsum(size) + size, size) + np.arange(size.sum())

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        return self.runs.of(starts, starts + self.width).view(np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    for batch in batches:  # split() parts bytes at ASCII space, tab and line breaks only
        yield batch, [(t.as_py() or b"").split() for t in batch.column("text")]


def _rows(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in range(len(names))]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)


def _counted(key: int, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct combinations of the values in one text, and how often it has them."""
    order = np.lexsort(values)
    values = [v[order] for v in values]
    new = np.flatnonzero(np.any([np.diff(v, prepend=v[:1] + 1) != 0 for v in values], axis=0)) if len(order) else order
    return np.full(len(new), key), *[v[new] for v in values], np.diff(np.append(new, len(order)))


def _by_text(rows: DataFrame, value: str) -> DataFrame:
    """Lists of ``value`` by ``key``."""
    return stage(rows.groupBy("key").agg(F.collect_set(value).alias(value)), f"{value}_by_text")


def remove_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Each word covered by a window of ``width`` words that also starts anywhere
    else in the texts, the same text included, is removed; no occurrence is
    spared, and windows are judged on the texts as they came.  The words kept
    are joined by single spaces.  A text shorter than a window loses nothing,
    a NULL text has no words and an empty ``kept_text``.  Columns of those
    names are replaced.
    """
    key, as_bytes = F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text")
    texts = documents.where("text IS NOT NULL").select(key, as_bytes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, powers = WordHashes(), Powers()
        for batch, texts in _batches(batches):
            found = []
            for key, words in zip(batch.column("key").to_pylist(), texts):
                if len(words) >= width:
                    blocks = Blocks(hashes.of(words), width, powers)
                    found.append(_counted(key, blocks.seeds, blocks.hashes()))
            yield _rows(["key", "seed", "block", "n"], found)

    blocks = stage(texts.mapInArrow(index, "key bigint, seed bigint, block bigint, n bigint"), "reference_blocks")
    seeds = blocks.groupBy("seed").agg(F.sum("n").alias("n"), (F.min("block") != F.max("block")).alias("differ"))
    seeds = stage(seeds.where("n > 1").select("seed", "differ"), "repeated_seeds")
    found = blocks.select("key", "seed").join(seeds, "seed")
    ends = _by_text(found.where("differ"), "seed")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, powers = WordHashes(), Powers()
        for batch, texts in _batches(batches):
            found = []
            for key, seeds, words in zip(batch.column("key").to_pylist(), batch.column("seed"), texts):
                blocks = Blocks(hashes.of(words), width, powers)
                at = blocks.windows(np.flatnonzero(np.isin(blocks.seeds, seeds.values.to_numpy())))
                found.append(_counted(key, blocks.window_hashes(at), blocks.runs.of(at + 1, at + width).view(np.int64)))
            yield _rows(["key", "window", "rest", "n"], found)

    windows = stage(texts.join(ends, "key").mapInArrow(look_up, "key bigint, window bigint, rest bigint, n bigint"), "end_windows")
    repeated = windows.groupBy("window", "rest").agg(F.sum("n").alias("n")).where("n > 1").select("window", "rest")
    repeated = stage(repeated, "repeated_windows")
    windows = _by_text(windows.join(repeated, ["window", "rest"]), "window")

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        hashes, powers = WordHashes(), Powers()
        for columns in batches:
            yield pd.DataFrame([_cut(*row, width, hashes, powers) for row in zip(*columns)], columns=["n_words", "n_removed", "kept_text"])

    whole = _by_text(found.where("NOT differ"), "seed").withColumnsRenamed({"key": "_key", "seed": "_seeds"})
    windows = windows.withColumnsRenamed({"key": "_same", "window": "_windows"})
    # The caller's columns travel in a struct, so that none clashes with those needed here.
    rows = documents.drop("n_words", "n_removed", "kept_text")
    rows = rows.select(F.struct("*").alias("row")).withColumn("_text", F.xxhash64("row.text"))
    rows = rows.join(whole, F.col("_text") == F.col("_key"), "left").join(windows, F.col("_text") == F.col("_same"), "left")
    return rows.select("row", cut(F.col("row.text").cast("binary"), "_seeds", "_windows").alias("cut")).select("row.*", "cut.*")


def _cut(text: bytes | None, seeds, windows, width: int, hashes: WordHashes, powers: Powers) -> tuple[int, int, str]:
    """Factors one text: whole blocks by their seeds, then single windows."""
    words = (text or b"").split()
    if seeds is None and windows is None:
        return len(words), 0, b" ".join(words).decode()
    blocks = Blocks(hashes.of(words), width, powers)
    starts = np.isin(blocks.window_hashes(np.arange(len(words) - width + 1)), [] if windows is None else windows)
    starts[blocks.windows(np.flatnonzero(np.isin(blocks.seeds, [] if seeds is None else seeds)))] = True
    first = np.flatnonzero(starts)
    edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + width, minlength=len(words) + 1)
    gone = np.cumsum(edges)[:-1] > 0
    kept = [w for w, g in zip(words, gone.tolist()) if not g]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def document_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Words of every document, how many repeat elsewhere, and a digest of the rest."""
    found = remove_repeats(table(spark, corpus_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
