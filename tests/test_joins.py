"""Offers that need no comparison are not shuffled, and results stay exact."""

from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.operators.joins import mark_listed
from jobmediator.plans import changes, ingest


def test_every_listed_key_is_marked_and_few_others(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"))
    listed = spark.range(0, 100_000, 10).select(F.col("id").cast("string").alias("k")).union(spark.sql("SELECT string(NULL)"))
    marked = mark_listed(rows, "k", listed)
    is_listed = F.coalesce(F.col("k").cast("int") % 10 == 0, F.lit(False))
    counts = {(r["listed"], r["_listed"]): r["count"] for r in marked.groupBy(is_listed.alias("listed"), "_listed").count().collect()}
    assert counts[True, True] == 9_999 and (True, False) not in counts
    assert counts.get((False, True), 0) < 200


def _shuffled_bytes(df):
    """Bytes of all shuffles of the plan that ran."""
    df.write.format("noop").mode("overwrite").save()
    execution = df._jdf.queryExecution()
    plan = execution.executedPlan()
    execution.toRdd().count()
    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        own = node.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
        inner = node.children()
        return own + sum(walk(inner.apply(i)) for i in range(inner.size()))
    return walk(plan)


def test_texts_of_offers_without_repeats_or_changes_stay_where_they_are(spark):
    text = F.repeat(F.lit("text "), F.lit(2000))
    flat = spark.range(300).select(F.col("id").cast("string"), text.alias("description"))
    flat = flat.select(*[F.col(c) if c in flat.columns else F.lit(None).cast("string").alias(c) for c in schemas.OFFER_FEED_FLAT.names])
    clean, _ = ingest.integrate_offers(flat.union(flat.where("id < 3")), spark.createDataFrame([], schemas.OFFER_FEED_PAGES))
    assert clean.count() == 300
    assert _shuffled_bytes(clean) < 300_000  # all texts have 3 MB

    offres = ingest.offres_table(flat.select(F.col("id"), *[F.lit(None).cast("string").alias(c) for c in schemas.OFFER_COLUMNS[1:] if c != "description"], "description"))
    change = spark.createDataFrame([(1, "DELETE", "7")], "seq bigint, action string, id string")
    feed = change.select(*[F.col(c) if c in change.columns else F.lit(None).cast(schemas.OFFER_CHANGES[c].dataType).alias(c) for c in schemas.OFFER_CHANGES.names])
    after = changes.apply_changes(offres, feed)
    assert after.count() == 299
    assert _shuffled_bytes(after) < 300_000
