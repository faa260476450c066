"""Benchmark decontamination by winnowing.

A document is contaminated by a benchmark item when a run of the item's words
occurs in it.  Comparing every window of every document with every window of
the benchmark is avoided by fingerprints: of each window of 13 words only the
smallest hash of its 5-word grams is kept.  Equal windows have equal smallest
hashes, so every shared window is found, and neighbouring windows mostly share
one fingerprint, so few remain per document.  Documents that share a
fingerprint with the benchmark are then extended: their windows are compared
word for word, which gives the exact hit words and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import covered, let, small_or_shuffled, split_words, stage, table, text_key, windows

WINDOW = 13
#: Words of a gram, and grams of a window as 3 groups of 3: 5 + 9 - 1 = 13 words.
GRAM, GROUP = 5, 3

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words hold digits, letters and everything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: str) -> Column:
    """Words with A-Z lower-cased and other letters as they are."""
    return split_words(F.translate(text, UPPER, UPPER.lower()), SEPARATORS)


def _fingerprints(words: Column, short: list[int]) -> Column:
    """Distinct winnowed fingerprints of a word array, and the hashes of all
    runs of each length in ``short``."""

    def of(hashes: Column) -> Column:
        grams = windows(hashes, GRAM, lambda x: F.xxhash64(*x))
        least = lambda a, step: windows(a, GROUP, lambda x: F.least(*x), step)
        picked = let(let(grams, lambda g: least(g, 1)), lambda g: least(g, GROUP))
        whole = [windows(hashes, n, lambda x: F.xxhash64(F.lit(n), *x)) for n in short]
        return F.array_distinct(F.concat(picked, *whole))

    return let(F.transform(words, lambda w: F.xxhash64(F.lower(w))), of)


def contamination(documents: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """The documents' columns with ``n_words``, ``n_hit`` (words inside a
    shared window), ``items`` (sorted ids, as strings, of the items with a
    shared window) and ``contaminated`` (at least ``min_percent`` of the words
    are hit, and at least one).

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    An item of fewer than 13 words is one window.  Texts that are NULL or hold
    no word share nothing, an item without id counts as a hit but is not
    listed, equal rows get equal results.  Columns of those names in
    ``documents`` are replaced.
    """
    made = ["n_words", "n_hit", "items", "contaminated"]
    documents = documents.drop(*made)
    items = stage(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words("text").alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))),
        "benchmark_items",
    )
    # At most 12 lengths below that of a window.
    short = sorted(r[0] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())

    # A row for each document (no fingerprint), and one for each fingerprint shared with the benchmark.
    prints = stage(items.select(F.explode(_fingerprints(F.col("words"), short)).alias("print")).distinct(), "prints")
    seen = documents.select(text_key("text").alias("_key"), split_words("text", SEPARATORS).alias("_words")).select(
        "_key",
        F.size("_words").cast("bigint").alias("n_words"),
        F.explode(F.concat(F.array(F.lit(None).cast("bigint")), _fingerprints(F.col("_words"), short))).alias("print"),
    )
    found = seen.join(small_or_shuffled(prints.withColumn("hit", F.lit(True))), "print", "left")
    found = stage(found.where("print IS NULL OR hit").select("_key", "n_words", "hit").distinct(), "winnowed")
    keys = small_or_shuffled(stage(found.where("hit").select("_key"), "matched_texts"))

    # Extension: every window of the matched texts against the items' windows, as text.
    starts = lambda length: F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start")
    run = lambda length: F.concat_ws(" ", F.slice("words", F.col("start") + 1, length)).alias("run")
    item_runs = items.select("item_id", "words", "length", starts(F.col("length"))).select(
        "item_id", run(F.col("length"))
    )
    matched = (
        documents.select("text", text_key("text").alias("_key"))
        .join(keys, "_key", "left_semi")
        .select("_key", plain_words("text").alias("words"))
    )
    lengths = F.explode(F.array(*[F.lit(n) for n in [*short, WINDOW]])).alias("length")
    text_runs = (
        matched.select("_key", "words", lengths)
        .where(F.size("words") >= F.col("length"))
        .select("_key", "words", "length", starts(F.col("length")))
        .select("_key", "start", "length", run(F.col("length")))
    )
    item_runs = item_runs.groupBy("run").agg(F.collect_set("item_id").alias("ids"))
    hits = (
        text_runs.join(small_or_shuffled(stage(item_runs, "item_runs")), "run")
        .groupBy("_key")
        .agg(
            covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"),
        )
    )
    per_text = found.where("hit IS NULL").select("_key", "n_words").join(hits, "_key", "left")
    none = F.array().cast("array<string>")
    return (
        documents.withColumn("_key", text_key("text"))
        .join(small_or_shuffled(stage(per_text, "contamination")), "_key", "left")
        .drop("_key")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("bigint")))
        .withColumn("items", F.coalesce("items", none))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Contamination of every document, with a digest of the items found."""
    found = contamination(
        table(spark, corpus_dir, "documents").select("doc_id", "text"), table(spark, corpus_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
