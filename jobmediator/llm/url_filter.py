"""URL filter: rules for hosts and paths, found through a blocked Bloom filter.

A rule such as ``example.net/en/`` covers its host, all subdomains and every
path that starts with its own.  Each URL therefore asks for several keys, one
per host suffix and path prefix, and nearly all of them are not listed.  A
Bloom filter of the listed keys answers most of these at once; it is blocked,
so a key's bits lie in one 64-bit word and a look-up reads one row of a small
table.  The few keys that pass are joined exactly with the rules, which
removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import let, small_or_shuffled, stage, table

#: (host, path, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits set per key, keys per 64-bit block, and the most blocks that a filter has.
BITS, KEYS_PER_BLOCK, MAX_BLOCKS = 4, 6, 1 << 18


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def _block_and_mask(key: Column, blocks: int) -> Column:
    bits = lambda h: [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(h, 8 * i), F.lit(64)).cast("int")) for i in range(BITS)]
    mask = lambda h: bits(h)[0].bitwiseOR(bits(h)[1]).bitwiseOR(bits(h)[2]).bitwiseOR(bits(h)[3])
    return let(F.xxhash64(key), lambda h: F.struct(F.pmod(F.shiftright(h, 33), F.lit(blocks)).alias("block"), mask(h).alias("mask")))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The non-empty blocks (``block``, ``bits``) of a filter of the column ``key``."""
    return keys.select(_block_and_mask(F.col("key"), blocks).alias("b")).groupBy("b.block").agg(F.bit_or("b.mask").alias("bits"))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs ``url``; ``rules`` needs ``host`` (lower case), ``path``
    and ``verdict``.  The longest rule that covers a URL decides, of equal
    rules the first verdict by name; without one ``rule`` is NULL and the
    verdict is ``default``.  A NULL url, or one without ``://``, has an empty
    host and path.  Columns of those names in ``pages`` are replaced.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict")
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(F.concat("host", "path").alias("key"), "host", "path", "verdict")
    rules = stage(rules.groupBy("key", "host", "path").agg(F.min("verdict").alias("verdict")), "url_rules")
    # Paths are a few thousand characters long at most, and so is this list.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    blocks = min(MAX_BLOCKS, max(1, rules.count() // KEYS_PER_BLOCK))

    # Each distinct URL once, however many pages have it.
    urls = pages.select("url").distinct().select("url", host.alias("h"), path.alias("p"))
    labels = F.split("h", r"\.")
    suffixes = let(labels, lambda x: F.transform(x, lambda _, i: F.array_join(F.slice(x, i + 1, F.size(x)), ".")))
    prefixes = F.transform(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: F.substring("p", F.lit(1), n))
    asked = urls.select("url", F.explode(suffixes).alias("host"), F.array_distinct(prefixes).alias("prefixes"))
    asked = asked.select("url", "host", F.explode("prefixes").alias("path")).withColumn("key", F.concat("host", "path"))
    asked = asked.withColumn("b", _block_and_mask(F.col("key"), blocks))
    bloom = F.broadcast(bloom_filter(rules, blocks))  # at most MAX_BLOCKS rows of 16 bytes
    possible = asked.join(bloom, asked["b.block"] == bloom["block"]).where(F.col("bits").bitwiseAND(F.col("b.mask")) == F.col("b.mask"))
    exact = possible.select("url", "key", "host", "path").join(small_or_shuffled(rules), ["key", "host", "path"])
    best = F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), F.struct(F.length("key"), "key", "host"))
    found = stage(exact.groupBy("url").agg(best.alias("found")), "url_verdicts")
    # The caller's columns travel in a struct, so that none clashes with those needed here.
    host, path = host_and_path(F.col("row.url"))
    judged = pages.select(F.struct("*").alias("row")).join(found, F.col("row.url") == found["url"], "left")
    verdict = F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    return judged.select("row.*", host.alias("host"), path.alias("path"), F.col("found.rule").alias("rule"), verdict)


def page_url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Verdict on the URL of every page under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = table(spark, corpus_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
