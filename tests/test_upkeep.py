"""Lasting tables: separate runs, repeated and late deliveries, and failures."""

import os

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from jobmediator import schemas
from jobmediator.plans import changes
from jobmediator.plans.upkeep import TABLES, OfferUpkeep
from jobmediator.sources.buckets import BucketStore

OFFERS = [("1", "Acme"), ("2", "Bolt"), ("3", None), (None, "Acme"), (None, "Cord")]


def bag(df):
    return as_bag([tuple(r) for r in df.collect()])


@pytest.fixture()
def tables(spark):
    offres = spark.createDataFrame([(i, f"title {i}", "text", None, n, None, None, None, "IT") for i, n in OFFERS], schemas.OFFRES)
    entreprise = spark.createDataFrame([("Acme", "https://acme.example"), ("Bolt", None), ("Cord", None)], schemas.ENTREPRISE)
    return offres, entreprise


def feed(spark, *rows):
    """Made-up changes: (seq, action, id, company)."""
    df = spark.createDataFrame([*rows], "seq bigint, action string, id string, entreprise_nom string")
    for c in schemas.OFFER_CHANGES.names:
        if c not in df.columns:
            df = df.withColumn(c, F.timestamp_seconds("seq") if c == "change_time" else F.concat(F.lit(f"{c} "), "seq"))
    return df.select(*schemas.OFFER_CHANGES.names)


def test_late_and_repeated_changes_over_separate_runs(spark, scratch, tables):
    offres, entreprise = tables
    OfferUpkeep(spark, scratch).start(offres, entreprise)
    early = feed(spark, (5, "UPDATE", "1", "Acme SAS"), (7, "UPDATE", "9", "Late"), (8, "DELETE", "2", None), (9, "UPSERT", "1", "x"))
    late = feed(spark, (6, "INSERT", "9", "New"), (3, "UPDATE", "1", "Old"), (4, "INSERT", "2", "Bolt"), (10, "UPDATE", "4", "None"))
    received, logged = None, 0
    for delivery, new in [(early, 3), (early, 0), (late.unionByName(late).unionByName(early), 4), (late, 0)]:
        kept = OfferUpkeep(spark, scratch)
        assert kept.apply(delivery) == new
        logged += new
        received = delivery if received is None else received.unionByName(delivery)
        assert bag(kept.offres()) == bag(changes.apply_changes(offres, received))
        assert bag(kept.entreprise()) == bag(changes.company_table_after_changes(offres, entreprise, received))
        assert kept.trigger_log().count() == kept.trigger_log().select("id").distinct().count() == logged
    assert kept.run == 3  # runs without new changes commit nothing


def test_a_failed_run_leaves_the_tables_as_they_were(spark, scratch, tables):
    OfferUpkeep(spark, scratch).start(*tables)
    delivery = feed(spark, (1, "DELETE", "1", None))

    def fail(step, run):
        if step == "offers":
            raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError):
        OfferUpkeep(spark, scratch, fail).apply(delivery)
    assert OfferUpkeep(spark, scratch).offres().count() == len(OFFERS)
    assert OfferUpkeep(spark, scratch).apply(delivery) == 1
    assert OfferUpkeep(spark, scratch).offres().count() == len(OFFERS) - 1


def test_only_touched_buckets_are_rewritten(spark, scratch, tables):
    OfferUpkeep(spark, scratch).start(*tables)
    before = BucketStore(spark, scratch, TABLES).folders
    OfferUpkeep(spark, scratch).apply(feed(spark, (1, "UPDATE", "1", "Acme")))
    store = BucketStore(spark, scratch, TABLES)
    changed = {k for k in store.folders if k[0] in ("offers", "history") and store.folders[k] != before.get(k)}
    assert len(changed) == 2
    assert all(os.path.isdir(f) for f in store.unused())


def test_two_runs_at_once_cannot_both_commit(spark, scratch, tables):
    OfferUpkeep(spark, scratch).start(*tables)
    one, other = OfferUpkeep(spark, scratch), OfferUpkeep(spark, scratch)
    one.apply(feed(spark, (1, "DELETE", "1", None)))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        other.apply(feed(spark, (2, "DELETE", "2", None)))
    assert OfferUpkeep(spark, scratch).offres().count() == len(OFFERS) - 1


def test_a_run_adds_to_the_offers_and_rewrites_none(spark, scratch, tables):
    OfferUpkeep(spark, scratch).start(*tables)
    before = BucketStore(spark, scratch, TABLES).folders
    OfferUpkeep(spark, scratch).apply(feed(spark, (1, "UPDATE", "1", "Acme"), (2, "DELETE", "2", None)))
    after = BucketStore(spark, scratch, TABLES).folders
    assert all(set(before[k]) <= set(after[k]) for k in before if k[0] == "offers")
