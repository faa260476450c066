"""Token counts by a transducer compiled from a tokenizer's merges.

Byte-pair encoding looks global, as the best merge of the whole text comes
first, but two facts make it a finite-state process.  A sequence of tokens is
the encoding of its text exactly if every two neighbours are the encoding of
theirs; and a text's prefixes therefore each have one last token.  So after
each character it is enough to know, for the few positions where a token that
is still growing may have begun, the token that ends there and the count up to
it.  That is the state.  A transition reads a character and carries the change
of the count, negative where tokens join.  States and transitions are compiled
when a text first needs them.

A token never continues across a line break, nor from a letter into a space.
A chunk of text between such places always starts in the same state, so its
map from start to end is one number, computed once per distinct chunk; the
maps compose by addition, and a running sum over all chunks of a batch gives
every text's count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import table

SPACE = "▁"
#: Entries that a worker keeps: transitions, and counts of whole chunks. Full tables are emptied.
MAX_TRANSITIONS, MAX_CHUNKS, MAX_CHUNK_CHARS = 600_000, 600_000, 40


def load_pieces(model_file: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a SentencePiece BPE model.

    The transducer covers models that leave text as it is (no normalisation),
    put a space before it and fall back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("pieces that hold a space after other characters are not supported")
    return pieces


class Transducer:
    """States are tuples of (characters since the position, token ending there,
    count there minus the current count), one for each position where a token
    may still be growing."""

    START = (("", None, 0),)

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.growing = {p[:i] for p in pieces for i in range(1, len(p))}
        #: Characters that stand next to each other in some piece; between others no token continues.
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self._empty()

    def _empty(self) -> None:
        self.states = [self.START]
        self.numbers = {self.START: 0}
        self.rows: list[dict[str, tuple[int, int]]] = [{}]
        self.size = 0

    def encode(self, text: str) -> list[str]:
        """Merges by definition: best score first, the leftmost of equals."""
        parts = list(text)
        while True:
            scores = [self.pieces.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [s for s in scores if s is not None]
            if not known:
                return parts
            i = scores.index(max(known))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, before: str | None, token: str) -> bool:
        if before is None:
            return self.encode(token) == [token]
        if (before, token) not in self.neighbours:
            if len(self.neighbours) > MAX_TRANSITIONS:
                self.neighbours.clear()
            self.neighbours[before, token] = self.encode(before + token) == [before, token]
        return self.neighbours[before, token]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        last = self.states[state][-1][1]
        if last and last[-1] + char not in self.joined:
            self.rows[state][char] = self.rows[0].get(char) or self._compile(0, char)
            return self.rows[state][char]
        for since, before, count in self.states[state]:
            token = since + char
            if (token in self.pieces or not since) and self._fit(before, token):
                change = count + (1 if token in self.pieces else len(char.encode()))
                break
        grown = [(s + char, b, c - change) for s, b, c in self.states[state] if s + char in self.growing]
        after = (*grown, ("", token, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.rows.append({})
        self.size += 1
        self.rows[state][char] = self.numbers[after], change
        return self.rows[state][char]

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that begins where no token continues."""
        if self.size > MAX_TRANSITIONS:
            self._empty()
        state = total = 0
        for char in chunk:
            state, change = self.rows[state].get(char) or self._compile(state, char)
            total += change
        return total


class ChunkCounts(dict):
    """Counts of the chunks seen so far, each after ``lead``."""

    def __init__(self, transducer: Transducer, lead: str):
        self.transducer, self.lead = transducer, lead

    def __missing__(self, chunk: str) -> int:
        joined = self.transducer.joined
        cut = next((i for i in range(len(chunk) - 1, 0, -1) if chunk[i - 1 : i + 1] not in joined), 0)
        if cut and len(chunk) <= MAX_CHUNK_CHARS:  # a word and its punctuation, say
            n = self[chunk[:cut]] + self.transducer.count(chunk[cut:])
        else:
            n = self.transducer.count(self.lead + chunk)
        if len(chunk) <= MAX_CHUNK_CHARS:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = n
        return n


class TokenCounter:
    def __init__(self, pieces: dict[str, float]):
        transducer = Transducer(pieces)
        self.breaks = not any("\n" in p for p in pieces)
        self.bare, self.spaced = ChunkCounts(transducer, ""), ChunkCounts(transducer, SPACE)

    def chunks(self, text: str) -> Iterator[int]:
        """Counts of the chunks of a text, in order."""
        if not text:
            return
        lines = (" " + text.replace(SPACE, " ")).split("\n") if self.breaks else [" " + text.replace(SPACE, " ")]
        for i, line in enumerate(lines):
            if i:
                yield 1  # the line break
            if "  " in line:  # several spaces may join each other, or the last of them the next word
                yield from (self.bare[c.replace(" ", SPACE)] for c in re.findall(" *[^ ]+| +", line))
            else:
                first, *words = line.split(" ")
                yield self.bare[first]
                yield from map(self.spaced.__getitem__, words)

    def counts(self, texts: list[str | None]) -> np.ndarray:
        ends, found = [0], []
        for text in texts:
            found.extend(self.chunks(text or ""))
            ends.append(len(found))
        total = np.concatenate([[0], np.cumsum(np.array(found, dtype=np.int64))])
        return np.diff(total[ends])


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` with ``n_tokens``, the length of each whole ``text`` under
    the SentencePiece BPE model in ``model_file`` (read where this is called),
    without begin and end tokens; names of special tokens inside a text are
    ordinary text.  A NULL or empty text has none.  A column named
    ``n_tokens`` is replaced."""
    pieces = documents.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(pieces.value)
        for texts in batches:
            yield pd.Series(counter.counts(texts.tolist()))

    return documents.withColumn("n_tokens", tokens("text"))


def document_tokens(spark: SparkSession, corpus_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit``
    tokens.  The model defaults to ``piece_bpe_32k.model`` in the folder that
    the environment variable TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(table(spark, corpus_dir, "documents").select("doc_id", "text"), model_file)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
