"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit in the hashes of a
text's word shingles, so similar texts get fingerprints that differ in few
bits.  Finding those is a search by segments: cut into three segments, two
fingerprints that differ in four bits at most differ in one bit at most within
one of the first two segments, or not at all within the third.

Each fingerprint is entered in a table under the value of each segment, and
looks up the small Hamming ball around that value: of two neighbouring values
the larger one looks up the smaller.  Whatever meets in the table is verified on
all 64 bits.  Fingerprints are looked up once, however many documents carry
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmediator.llm.corpus import stage, table
from jobmediator.operators.graph import connected_components
from jobmediator.operators.skew import lookup_join

#: Shingles whose bits are counted at once.
CHUNK = 1 << 16

#: Fingerprints under one table entry that a single task compares, about.
ENTRY = 20_000

#: In smaller groups than this all pairs are compared at once.
SMALL = 32


def fingerprint(text: bytes | None, n: int) -> int:
    """The fingerprint of the ``n``-word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]) if words else ends
    last = max(1, len(words) - n + 1)
    spans = list(zip(starts[:last].tolist(), ends[min(n, len(words)) - 1 :].tolist())) if words else []
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at : at + CHUNK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, n: int = 5) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) per document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, n) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(of, f"doc_id {doc_id}, fingerprint bigint")


def segments(count: int, most: int) -> list[tuple[list[int], int]]:
    """The bits of each segment, and the radius of the ball to look up in it.

    If ``most`` differing bits are spread over ``count`` segments, some segment
    holds no more than its radius: ``most // count`` in the first
    ``most % count + 1`` segments, one less in the others."""
    bits = np.array_split(np.arange(64), count)
    return [(list(map(int, b)), most // count - (i > most % count)) for i, b in enumerate(bits)]


def _signed(bits) -> int:
    number = sum(1 << b for b in bits)
    return number - (1 << 64) if number >> 63 else number


def _visits(prints: Column, number: int, bits: list[int], radius: int) -> Column:
    """Table entries of one segment to visit: its own value (``home``) and the
    smaller ones in the ball around it."""
    own = prints.bitwiseAND(F.lit(_signed(bits)).cast("bigint"))
    flips = [_signed(some) for r in range(1, radius + 1) for some in combinations(bits, r)]
    ball = F.transform(F.lit(flips or [0]).cast("array<bigint>"), lambda flip: own.bitwiseXOR(flip))
    entry = lambda value, home: F.struct(F.xxhash64(F.lit(number), value).alias("entry"), F.lit(home).alias("home"))
    smaller = F.transform(F.filter(ball, lambda value: value < own), lambda value: entry(value, False))
    return F.concat(F.array(entry(own, True)), smaller)


def _close(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= most  # of a signed number it would count the absolute value


def spanning_links(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what chains of close fingerprints connect: each one
    is found once and then compared with those not found yet."""
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _close(left, one, most)
            found, left = left[near], left[~near]
            yield np.full(len(found), one), found
            queue.extend(found)


def links_within(groups: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups, given in order: all of a small group, and of a
    larger one as many as connect it."""
    first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    size = np.diff(np.append(first, len(groups)))
    links = []
    small = np.repeat(size <= SMALL, size)
    some, their = prints[small], groups[small]
    for step in range(1, min(SMALL, size.max(initial=0))):
        close = (their[step:] == their[:-step]) & _close(some[step:], some[:-step], most)
        links.append((some[:-step][close], some[step:][close]))
    for at, n in zip(first[size > SMALL], size[size > SMALL]):
        links.extend(spanning_links(prints[at : at + n], most))
    if not links:
        return prints[:0], prints[:0]
    return tuple(np.concatenate(ends) for ends in zip(*links))


def near_links(prints: DataFrame, most: int = 4, count: int = 3, entry: int = ENTRY) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values which
    differ in ``most`` bits at most.

    ``count`` segments suit up to about a thousand million fingerprints; with
    two, fewer unrelated ones meet and more entries are visited.  An entry that
    more than ``entry`` fingerprints visit is dealt into blocks, and each two
    blocks are one group, so a task holds a bounded number of them.
    """
    balls = [_visits(F.col("fingerprint"), i, *s) for i, s in enumerate(segments(count, most)) if s[1] >= 0]
    visits = prints.select("fingerprint", F.inline(F.concat(*balls)))
    same = Window.partitionBy("entry")
    visits = visits.withColumns({"visitors": F.count("*").over(same), "homes": F.max("home").over(same)})
    blocks = F.ceil(F.col("visitors") / entry).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    met = visits.where("visitors > 1 AND homes").select("entry", "fingerprint", own.alias("own"), other)
    group = F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other"))
    met = met.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last group of a batch may go on in the next one.
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            done = np.searchsorted(held[0], held[0][-1]) if held.shape[1] else 0
            yield pa.RecordBatch.from_arrays([*map(pa.array, links_within(*held[:, :done], most))], names=["a", "b"])
            held = held[:, done:]
        yield pa.RecordBatch.from_arrays([*map(pa.array, links_within(*held, most))], names=["a", "b"])

    return met.mapInArrow(link, "a bigint, b bigint")


def similar_documents(documents: DataFrame, n: int = 5, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link if their fingerprints over ``n``-word shingles (A-Z in lower
    case, repeats counted) differ in ``most`` bits at most.  ``component_id`` is
    the smallest ``doc_id`` that links reach, the own one included.  A text of
    fewer words is one shingle; NULL and texts without words have fingerprint 0
    and link like any other.  Rows without ``doc_id`` link too but name no
    component.  Other columns are left out.
    """
    rows = stage(fingerprints(documents, n), "fingerprints")
    distinct = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    links = stage(near_links(distinct, most), "fingerprint_links")
    groups = connected_components(links)
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    placed = stage(placed.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")), "placed")
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    names = placed.join(names, "root").select(F.col("fingerprint").alias("carried"), "component_id")
    found = lookup_join(rows, stage(names, "fingerprint_components"), "fingerprint", "carried")
    return found.select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprints over 4-word shingles and their groups, for all documents."""
    found = similar_documents(table(spark, corpus_dir, "documents"), n=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", digits)
