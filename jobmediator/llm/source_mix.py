"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates that reach
it, and take no document more often than allowed, entropy balancing picks
those closest to taking every document once: ``rate = min(most,
exp(a * size))`` with one ``a`` per source, the solution of a convex dual.
Newton's method finds it for all sources at once; a step needs only sums over
the distinct sizes of a source.  The rates are then rounded to whole copies,
largest documents first, each size making up for what the larger ones missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmediator.llm.corpus import small_or_shuffled, stage, table

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Documents of one source and size whose order a single task looks at.
RANKED_ROWS = 10_000


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from one row per source.

    The targets share ``share`` times all words by weight.  None exceeds
    ``most`` times its source's size; what is above goes to the others by
    weight.  Sources are ordered by code point, NULL last.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumns({"weight": weight, "cap": most * F.col("source_size")})
    # Raising a common level, sources reach their caps in this order; the level at which the rest share what is left is the highest.
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = rows.withColumn("level", left / F.sum("weight").over(after)).withColumn("level", F.max("level").over(everyone))
    return level.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _solve(cells: DataFrame, targets: DataFrame, most: float, tolerance: float, max_steps: int) -> DataFrame:
    """``source`` and its tilt ``a``, by Newton steps kept inside a bracket."""
    mean = cells.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    state = targets.join(mean, same(targets, mean)).select(targets["source"], "target", "mean").where("mean > 0")
    state = stage(state.withColumns({"a": F.lit(0.0), "low": F.lit(-700.0), "high": F.lit(700.0), "off": F.lit(1.0)}), "tilts")
    for _ in range(max_steps):
        x = F.col("size") / F.col("mean")
        rate = F.least(F.lit(most), F.exp(F.least(F.col("a") * x, F.lit(50.0))))
        words = F.col("n") * F.col("size")
        sums = (
            cells.join(small_or_shuffled(state), same(cells, state))
            .groupBy(state["source"], "target", "mean", "a", "low", "high")
            .agg(F.sum(words * rate).alias("f"), F.sum(F.when(rate < most, words * rate * x).otherwise(0.0)).alias("slope"))
        )
        below = F.col("f") < F.col("target")
        low, high = F.when(below, F.col("a")).otherwise(F.col("low")), F.when(below, F.col("high")).otherwise(F.col("a"))
        newton = F.col("a") - F.try_divide(F.col("f") - F.col("target"), F.col("slope"))
        inside = F.coalesce((newton > low) & (newton < high), F.lit(False))
        off = F.abs(F.col("f") - F.col("target")) / F.greatest("target", F.lit(1.0))
        done = off <= tolerance
        state = stage(
            sums.select(
                "source", "target", "mean",
                F.when(done, F.col("a")).when(inside, newton).otherwise((low + high) / 2).alias("a"),
                low.alias("low"), high.alias("high"), off.alias("off"),
            ),
            "tilts",
        )
        if not state.where(F.col("off") > tolerance).limit(1).count():
            break
    return state.select("source", "a", "mean")


def _whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """``copies`` for all documents of a source and size (of ``n``, with a
    ``rate``) together."""
    cell = F.struct("size", "n", "rate")
    largest_first = F.sort_array(F.collect_list(cell), asc=False)
    start = F.struct(F.lit(0.0).alias("missed"), F.array().cast("array<struct<size:bigint,n:bigint,copies:bigint>>").alias("done"))

    def add(acc: Column, c: Column) -> Column:
        wanted = c["n"] * c["rate"] * c["size"] + acc["missed"]
        copies = F.least(F.greatest(F.round(wanted / c["size"]), F.lit(0.0)), (most * c["n"]).cast("double")).cast("bigint")
        one = F.struct(c["size"].alias("size"), c["n"].alias("n"), copies.alias("copies"))
        return F.struct((wanted - copies * c["size"]).alias("missed"), F.array_append(acc["done"], one).alias("done"))

    rounded = cells.groupBy("source").agg(F.explode(F.aggregate(largest_first, start, add, lambda acc: acc["done"])).alias("c"))
    return rounded.select("source", "c.*")


def _cuts(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``source``, ``size`` and ``cut``: the hash up to which documents get one
    copy more, so that ``extra`` of the ``n`` do.

    Only the slice of hashes that holds the cut is sorted, so a size that very
    many documents share is not ranked in one task."""
    slices = F.ceil(F.col("n") / F.lit(RANKED_ROWS))
    part = F.least(F.floor((F.col("hash") / F.lit(2.0**64) + 0.5) * slices), slices - 1)
    c = cells.where("extra > 0").withColumnsRenamed({"source": "s", "size": "z"})
    rows = rows.join(small_or_shuffled(c), rows["source"].eqNullSafe(c["s"]) & (rows["size"] == c["z"]))
    rows = rows.select("source", "size", "hash", "extra", part.alias("part"))
    counts = rows.groupBy("source", "size", "extra", "part").count()
    up_to = F.sum("count").over(Window.partitionBy("source", "size").orderBy("part"))
    at = counts.withColumn("up_to", up_to).where("up_to >= extra AND up_to - count < extra")
    at = at.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), (F.col("extra") - F.col("up_to") + F.col("count")).alias("rank"))
    near = rows.join(small_or_shuffled(stage(at, "cut_slices")), rows["source"].eqNullSafe(F.col("s")) & (rows["size"] == F.col("z")) & (rows["part"] == F.col("p")))
    number = F.row_number().over(Window.partitionBy("source", "size").orderBy("hash"))
    return near.withColumn("number", number).where("number = rank").select("source", "size", F.col("hash").alias("cut"))


def mix_sources(
    documents: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS,
    tolerance: float = 1e-4, max_steps: int = 60,
) -> DataFrame:
    """``documents`` with ``size`` (words), ``source_size``, ``target`` (words
    wanted of its source) and ``copies`` (0 to ``most``).

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  Documents without
    a source form one of their own.  A NULL or empty text has size 0 and one
    copy.  The choice depends on the rows' values alone, so equal rows are
    taken equally often and another run takes the same.  Columns of those
    names are replaced.
    """
    # The caller's columns travel in a struct, so that none clashes with those needed here.
    documents = documents.drop("size", "source_size", "target", "copies").select(
        F.struct("*").alias("row"), "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("hash")
    )
    rows = stage(documents.select("source", "size", "hash"), "document_sizes")
    cells = stage(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size_counts")
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stage(source_targets(sizes, share, most, weights), "source_targets")
    tilts = _solve(cells.where("size > 0"), targets, most, tolerance, max_steps)
    t = small_or_shuffled(tilts.withColumnRenamed("source", "s"))
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("a") * F.col("size") / F.col("mean"), F.lit(50.0))))
    rated = cells.join(t, cells["source"].eqNullSafe(t["s"])).where("size > 0").select("source", "size", "n", rate.alias("rate"))
    copies = _whole_copies(rated, most).select(
        "source", "size", "n", F.expr("copies div n").alias("base"), F.expr("copies % n").alias("extra")
    )
    copies = stage(copies, "size_copies")
    cuts = _cuts(rows, copies).withColumnsRenamed({"source": "s", "size": "z"})
    copies = copies.join(cuts, copies["source"].eqNullSafe(cuts["s"]) & (copies["size"] == cuts["z"]), "left")
    plan = small_or_shuffled(stage(copies.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "base", "cut"), "size_plan"))
    targets = small_or_shuffled(targets.withColumnRenamed("source", "_t"))
    extra = F.coalesce(F.col("hash") <= F.col("cut"), F.lit(False)).cast("int")
    return (
        documents.join(targets, documents["source"].eqNullSafe(F.col("_t")))
        .join(plan, documents["source"].eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")), "left")
        .select("row.*", "size", "source_size", "target", F.coalesce(F.col("base") + extra, F.lit(1)).cast("int").alias("copies"))
    )


def document_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_sources(table(spark, corpus_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
