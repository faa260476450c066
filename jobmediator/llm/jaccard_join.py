"""Near-duplicate documents: a Jaccard join of word n-grams.

Two documents link when their sets of n-grams overlap enough.  If both sets are
put in one common order, the first few grams of two linked sets, their
prefixes, must share some; and the longer the prefixes, the more they share.

* Extended prefixes are indexed by single grams.  A gram that stands in one
  set only is rare and links nothing.  A document goes on only if its prefix
  shares at least the number of grams that a linked set would force, which
  ends the search for most documents, also for those that have passages or
  lines in common with many others.
* What is left has frequent grams, and is indexed by combinations of them.  A
  set is dealt into more parts than linked sets can differ in, so two linked
  sets have a part, of several grams, in common.  The parts are put in one
  order too, the largest first, and a prefix of them is indexed.
* Documents of similar size that share a combination form families.  A small family is verified
  by exact overlaps.  In a large one, every set is first reduced to how it
  differs from one set of the family, which takes little room in near copies and
  gives exact overlaps too; these differences are compared in blocks of bounded
  size.

Equal sets are one node throughout, and links are returned as components, so
copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import small_or_shuffled, stage, table
from jobmediator.llm.word_hashes import Powers, RunHashes, WordHashes, mixed
from jobmediator.operators.graph import connected_components

#: Grams and sets that one verifying task compares at most, about.
BLOCK_GRAMS, BLOCK_SETS = 1_000_000, 1500
#: Prefixes are extended by this part of what linked sets may differ in.
EXTENSION = 2


def shingles(words: np.ndarray, n: int, powers: Powers) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one gram."""
    if not len(words):
        return np.zeros(0, np.uint64)
    start = np.arange(max(1, len(words) - n + 1))
    return np.unique(RunHashes(words, powers).of(start, np.minimum(start + n, len(words))))


class Overlap:
    """What a link at ``percent`` (of the union) implies for sets of a size."""

    def __init__(self, percent: int):
        self.percent = percent

    def differing(self, size: int) -> int:
        """Grams that a set must not share with a linked one, at most."""
        return size - -(-size * self.percent // 100)

    def forced(self, size: int) -> int:
        """Grams that the extended prefixes of linked sets share at least.

        The more, the longer the prefixes, and the fewer sets go on because of
        passages that they share with unrelated texts."""
        differing = self.differing(size)
        return min(1 + differing // EXTENSION, size - differing)

    def prefix(self, size: int) -> int:
        """Long enough for linked sets too, which may be larger and force more."""
        return min(size, self.differing(size) + self.forced(-(-size * 100 // self.percent)))

    def classes(self, size: int) -> list[tuple[int, int]]:
        """The size classes of a set, as (number, largest size): its own, and
        the next, which may hold larger linked sets."""
        number, largest = 0, 1
        while largest < size:
            number, largest = number + 1, max(largest + 1, largest * 100 // self.percent)
        return [(number, largest), (number + 1, max(largest + 1, largest * 100 // self.percent))]

    def combinations(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of parts of the set, for both size classes.

        Linked sets differ in ``apart`` grams at most.  With more parts than
        that some are equal, and if both sets put their parts in one order, the
        first equal one is among the first ``apart + 1``.  Parts of many grams
        come first, since unrelated texts that share a passage may share small
        ones.  The last bit is that of the class number."""
        keys, spread = [], mixed(grams)
        for number, largest in self.classes(len(grams)):
            apart = (100 - self.percent) * 2 * largest // (100 + self.percent)
            parts = apart + 2 + apart // 10
            part = ((spread >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            filled, first = np.unique(part[order], return_index=True)
            sums = np.zeros(parts, np.uint64)
            sums[filled] = np.add.reduceat(mixed(spread[order]), first)
            key = mixed(sums + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(number << 32)))
            strongest = np.lexsort((key, -np.bincount(part, minlength=parts)))[: apart + 1]
            keys.append(key[strongest] & ~np.uint64(1) | np.uint64(number & 1))
        return np.concatenate(keys)


def _sets(texts: Iterable[bytes | None], n: int, hashes: WordHashes, powers: Powers) -> list[np.ndarray]:
    # lower() changes A-Z only in bytes; split() parts at ASCII space, tab and line breaks.
    return [shingles(hashes.of((t or b"").lower().split()), n, powers) for t in texts]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat))


def link_within(sets: list[np.ndarray], percent: int, size: np.ndarray | None = None, base: int = 0) -> np.ndarray:
    """For each set the first one that links reach from it.

    With ``size`` (of the whole sets), ``sets`` holds their differences from
    another set of ``base`` grams: those that only one of the two has.  What two
    sets share is then the base without what either lacks, and their common
    differences."""
    length = np.array([len(s) for s in sets])
    size = length if size is None else size
    lacking = (base + length - size) // 2
    owner, grams = np.repeat(np.arange(len(sets)), length), np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=grams[:1] - 1))
    count = np.diff(np.append(first, len(grams)))
    # Grams that the same sets have in common count together; those of one set are left out.
    tags = mixed(np.arange(1, len(sets) + 1, dtype=np.uint64))
    pattern = np.add.reduceat(tags[owner], first)
    _, kept, weight = np.unique(pattern[count > 1], return_index=True, return_counts=True)
    kept = np.flatnonzero(count > 1)[kept]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, len(kept), 2048):
        chosen = kept[at : at + 2048]
        has = np.zeros((len(sets), len(chosen)), np.float32)
        rows = np.concatenate([owner[f : f + c] for f, c in zip(first[chosen], count[chosen])])
        has[rows, np.repeat(np.arange(len(chosen)), count[chosen])] = 1
        common += (has * weight[at : at + 2048].astype(np.float32)) @ has.T
    np.fill_diagonal(common, length)
    common += base - lacking[:, None] - lacking
    linked = 100 * common >= percent * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` (the
    64-bit hash of the text) of every document.

    Documents link if at least ``percent`` of the union of their n-word
    shingles is common to both; A-Z count as lower case.  ``component_id`` is
    the smallest ``doc_id`` that links reach, the own one included.  A text of
    fewer than n words is one shingle; a NULL text or one without words has
    none and links with nothing.  Rows without ``doc_id`` link like others but
    name no component.
    """
    rule = Overlap(percent)
    texts = documents.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, powers = WordHashes(), Powers()
        for batch in batches:
            sets = _sets(batch.column("text").to_pylist(), n, hashes, powers)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("key"),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([rule.forced(len(s)) for s in sets], pa.int64()),
                    _lists([s[: rule.prefix(len(s))] for s in sets]),
                ],
                names=["doc_id", "key", "set", "n_shingles", "forced", "prefix"],
            )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, key bigint, set binary, n_shingles bigint, forced bigint, prefix array<bigint>"
    rows = stage(texts.mapInArrow(index, schema), "gram_prefixes")

    # Single grams: those of one set only link nothing, and sets with too many of them are dropped.
    # Copies of a set have its number, so the least and the greatest tell whether a gram is shared.
    rows = rows.withColumn("number", F.xxhash64("set").bitwiseAND(F.lit(-2)))  # the last bit is kept for size classes
    grams = rows.select("number", F.explode("prefix").alias("gram")).groupBy("gram")
    rare = grams.agg(F.min("number").alias("number"), F.max("number").alias("other")).where("number = other")
    rare = rare.groupBy("number").agg(F.count("*").alias("rare"))
    sets = rows.where("set IS NOT NULL").groupBy("number", "set", "forced", F.size("prefix").alias("length"))
    sets = sets.agg(F.min(F.struct("key", "doc_id")).alias("one"))
    likely = sets.join(rare, "number", "left").where("length - coalesce(rare, 0) >= forced").select("number", "set", "one.*")
    likely = small_or_shuffled(stage(likely.withColumnRenamed("doc_id", "one_id"), "likely_sets"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, powers = WordHashes(), Powers()
        for batch in batches:
            sets = _sets(batch.column("text").to_pylist(), n, hashes, powers)
            size, combinations = pa.array([len(s) for s in sets], pa.int64()), _lists([rule.combinations(s) for s in sets])
            names = ["number", "set", "text", "size", "combinations"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names[:3]), size, combinations], names=names)

    found = texts.join(likely, "key").where("doc_id <=> one_id").select("number", "set", "text")
    found = found.mapInArrow(combine, "number bigint, set binary, text binary, size bigint, combinations array<bigint>")
    found = stage(found, "gram_combinations")
    # A set is one node in each of its size classes, so that families hold sets of similar size.
    combined = found.select("number", F.explode("combinations").alias("combination"))
    hubs = combined.groupBy("combination").agg(F.min("number").alias("hub"), F.max("number").alias("other")).where("hub != other")
    hubs = stage(hubs.select("combination", "hub"), "combination_hubs")
    edges = combined.join(hubs.hint("merge"), "combination").selectExpr("number | combination & 1 AS a", "hub | combination & 1 AS b")
    families = connected_components(edges.distinct())

    links = connected_components(_verified(found, families, n, percent))
    return _named(rows.select("doc_id", "set", "n_shingles", F.col("key").alias("text_hash")), links)


def _verified(sets: DataFrame, families: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is linked within each family."""
    families = stage(families.selectExpr("node & -2 AS number", "component AS family"), "families")
    total = sets.select("number", "size").join(families, "number").groupBy("family")
    total = total.agg(F.count("*").alias("n"), F.sum("size").alias("grams"), F.min("number").alias("first"))
    total = small_or_shuffled(stage(total.where("n > 1").select("family", "first", _blocks("grams")), "family_blocks"))
    members = sets.select("number", "set", "text").join(families.join(total, "family"), "number").dropDuplicates(["number", "set", "family"])
    members = stage(members, "family_members")  # read three times, and their texts are shuffled to meet once

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return _ends(group, link_within(_sets(group["text"], n, WordHashes(), Powers()), percent))

    def link_differences(group: pd.DataFrame) -> pd.DataFrame:
        differences = [np.frombuffer(d, np.uint64) for d in group["difference"]]
        return _ends(group, link_within(differences, percent, group["size"].to_numpy(), int(group["base"].iloc[0])))

    small = members.where("blocks = 1").select("family", "set", "text")
    links = small.groupBy("family").applyInPandas(link, "a binary, b binary")

    large = _differences(members.where("blocks > 1"), n)
    total = large.groupBy("family").agg(F.count("*").alias("n"), F.sum(F.length("difference") / 8).alias("grams"))
    blocks = F.broadcast(total.select("family", _blocks("grams")))  # few families are that large
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = large.join(blocks, "family").select("*", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("own"), other)
    dealt = dealt.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "size", "base", "difference")
    return links.unionByName(dealt.groupBy("family", "i", "j").applyInPandas(link_differences, "a binary, b binary"))


def _blocks(grams: str) -> Column:
    return F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col(grams) / BLOCK_GRAMS)).cast("int").alias("blocks")


def _ends(group: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
    ends = pd.DataFrame({"a": group["set"].to_numpy()[first], "b": group["set"]})
    return ends[first != np.arange(len(group))]


def _differences(members: DataFrame, n: int) -> DataFrame:
    """Each set's ``size`` and its ``difference`` from the first set of its
    family, which has ``base`` grams.  The first set's text is sent to each block
    of its family, so no task receives a whole one."""
    first = members.where("number = first").groupBy("family", "blocks").agg(F.min("text").alias("first_text"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    first = first.select("family", each, "first_text")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("block")
    both = members.select("family", own, "set", "text").join(first, ["family", "block"]).select("family", "set", "text", "first_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, powers, known = WordHashes(), Powers(), (None, None)
        for batch in batches:
            size, base, difference = [], [], []
            sets = _sets(batch.column("text").to_pylist(), n, hashes, powers)
            for one, text in zip(sets, batch.column("first_text")):
                text = text.as_py()
                if text != known[0]:
                    known = text, _sets([text], n, hashes, powers)[0]
                size.append(len(one))
                base.append(len(known[1]))
                difference.append(np.setxor1d(one, known[1], assume_unique=True).tobytes())
            columns = [pa.array(size, pa.int64()), pa.array(base, pa.int64()), pa.array(difference, pa.binary())]
            names = ["family", "set", "size", "base", "difference"]
            yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("set"), *columns], names=names)

    found = both.mapInArrow(compare, "family bigint, set binary, size bigint, base bigint, difference binary")
    return stage(found, "set_differences")


def _named(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Components by their smallest document, from those of the sets."""
    links = small_or_shuffled(stage(links, "set_components"))
    rows = rows.join(links, rows["set"] == links["node"], "left")
    rows = stage(rows.select("doc_id", "n_shingles", "text_hash", F.coalesce("component", "set").alias("root")), "document_sets")
    groups = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    groups = small_or_shuffled(stage(groups.where("n > 1").drop("n"), "document_components"))
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    return rows.join(groups, "root", "left").select("doc_id", "n_shingles", component, "text_hash")


def document_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    found = near_duplicates(table(spark, corpus_dir, "documents").select("doc_id", "text"), n=3, percent=90)
    return found.drop("text_hash")
