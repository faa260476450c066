"""A manifest of a data set: a Merkle tree whose root stands for every row.

Rows are hashed to leaves.  The leaves of each source, ordered by key, and then
the roots of all sources are hashed upwards in runs of 16, until one hash is
left.  A row's proof is what it takes to compute that root from the row alone:
per level the hashes that stand before and after its own in the run.

On each level, lag and lead columns at fixed offsets bring the siblings of a
run together: offsets that reach beyond the run's first slot or its length are
masked.  The first child of a run, whose siblings all follow it, hashes the
parent.  The proofs then travel down again, joined by (source, run), where each
parent meets 16 children at most; so no source, however large, is one task's
work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmediator.functions.text import fold
from jobmediator.llm.corpus import stage, table

#: Nodes hashed into one parent.
RUN = 16


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: Column | str) -> Column:
    """Hash of a row: every value with its length in bytes, ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, start, lambda node, level: digest(level["before"], node, level["after"]))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``tree``, ``key`` and ``hash``) with their position in
    the tree by key, NULL first, and the tree's size.

    Ranges of rows are sorted, and numbered from the sizes of the ranges
    before, so a large tree is spread over many tasks.  Equal keys are ordered
    by hash."""
    ranges = rows.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "hash")
    ranges = ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at"))
    ranges = stage(ranges, "manifest_ranges")
    parts = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows") - F.col("first")
    parts = parts.select("tree", "range", before.alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = ranges.join(parts, ["tree", "range"])
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("range", "at", "shift", "key")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with their run, and the hashes ``before`` and ``after`` them in it."""
    nodes = nodes.withColumn("run", F.floor(F.col("position") / RUN))
    slot, length = F.col("position") % RUN, F.least(F.lit(RUN), F.col("size") - F.col("run") * RUN)
    run = Window.partitionBy("tree", "run").orderBy("position")
    before = [F.when(slot >= k, F.lag("hash", k).over(run)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(run)) for k in range(1, RUN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level, up to the roots."""
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        children = _with_siblings(levels[-1].where("size > 1").select("tree", "position", "size", "hash"))
        parents = children.where(F.col("position") % RUN == 0).select(
            "tree",
            F.col("run").alias("position"),
            F.ceil(F.col("size") / RUN).alias("size"),
            digest(F.col("hash"), F.col("after")).alias("hash"),
        )
        levels.append(stage(parents, "manifest_level"))
        largest = -(-largest // RUN)
    return levels


def _with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with all columns of ``above``, whose rows hold for the root of
    a ``tree``; their ``proof`` is extended down to each leaf."""
    carried = [c for c in above.columns if c != "tree"]
    found = None
    for nodes in reversed(levels):
        # A root takes its proof from above the tree, another node from its parent.
        alone = nodes.where("size = 1").withColumns({"run": F.lit(0).cast("bigint"), "before": F.lit(""), "after": F.lit("")})
        found_above, alone = found, alone.join(above, "tree")
        if found_above is not None:
            parents = found_above.select(F.col("tree").alias("of"), F.col("position").alias("parent"), *carried)
            below = _with_siblings(nodes.where("size > 1"))
            below = below.join(parents, (below["tree"] == parents["of"]) & (below["run"] == parents["parent"]))
            below = below.withColumn("proof", F.concat(F.array(F.struct("before", "after")), "proof")).drop("of", "parent")
            alone = alone.unionByName(below)
        found = alone.drop("run", "before", "after")
    return found


def with_proofs(rows: DataFrame, source: str, key: str, hashed: str) -> DataFrame:
    """``rows`` with ``subroot`` (their source's root), ``root`` and ``proof``,
    an array of (before, after), from the leaf's level to the last.

    ``hashed`` names the column of leaf hashes.  NULL sources are one source
    and come first; rows with equal or NULL keys all have their leaf.  Columns
    of these three names are replaced; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("+"), F.col(source).cast("string")), F.lit(""))
    leaves = numbered(rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(key).alias("key"), F.col(hashed).alias("hash")))
    levels = _levels(leaves)
    subroots = levels[0].where("size = 1").select("tree", "hash")
    for nodes in levels[1:]:
        subroots = subroots.unionByName(nodes.where("size = 1").select("tree", "hash"))
    crown = _levels(numbered(subroots.select(F.col("tree").alias("key"), "hash", F.col("tree").alias("source"), F.lit("").alias("tree"))))
    root = crown[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    sources = _with_proofs(crown, root).select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    found = _with_proofs(levels, stage(sources, "manifest_sources"))
    return found.select("row.*", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that the capitals
    of every fifth document were lost."""
    documents = table(spark, corpus_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(*columns, fold("text", "ascii")))
    rows = documents.select("doc_id", "source", leaf(*columns, "text").alias("leaf"), changed.alias("changed"))
    found = with_proofs(stage(rows, "manifest_leaves"), "source", "doc_id", "leaf")
    siblings = F.transform("proof", lambda level: F.concat(level["before"], level["after"]))
    found = found.withColumn("folded_root", fold_proof(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
