"""From raw documents to a training mix, stage by stage.

Each stage works on all documents that the one before it kept, and its result
is written before the next one starts, so a failed run loses one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import small_or_shuffled, stage, table
from jobmediator.llm.decontaminate import contamination
from jobmediator.llm.jaccard_join import near_duplicates
from jobmediator.llm.quality_rules import judge_quality
from jobmediator.llm.secret_scan import find_secrets, redact, samples_of, train
from jobmediator.llm.source_mix import mix_sources


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the fixed limits nor the learned rules reject."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    judged = judge_quality(texts, table(spark, sf_dir, "labels"))
    rejected = small_or_shuffled(stage(judged.where("NOT kept").select("text_hash").distinct(), "rejected_texts"))
    return docs.join(rejected, F.xxhash64(docs["text"]) == rejected["text_hash"], "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates the document with the smallest id; rows that share
    its id and text are that document too."""
    found = near_duplicates(docs)
    copies = found.where("component_id < doc_id OR doc_id IS NULL AND component_id IS NOT NULL")
    copies = small_or_shuffled(stage(copies.select(F.col("doc_id").alias("copy"), "text_hash").distinct(), "near_copies"))
    same = docs["doc_id"].eqNullSafe(copies["copy"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark item contaminates."""
    return contamination(docs, table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    found = find_secrets(docs, train(samples_of(docs)))
    cleaned = found.withColumn("text", redact(F.col("text"), F.col("secrets")))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks,
    numbered in ``copy``."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("mixing sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a corpus folder after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
