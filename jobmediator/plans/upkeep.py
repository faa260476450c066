"""Keeping offers, companies and the change log over many separate runs.

Changes may come in any order and more than once, in one delivery or in several.
What an offer looks like follows from three maxima per offer: its last change by
``seq``, its last insert and its last delete, where the starting row counts as
an insert before all changes.  They follow from numbers alone, so a run writes
the texts that it received once and never moves or rewrites those of other offers.

The store (:class:`~jobmediator.sources.buckets.BucketStore`) holds:

* ``offers``: the starting rows and those that changes brought;
* ``history``: every change once, without the offer's texts, and the starting
  rows; it tells new changes from repeated ones and is the change log;
* ``renames``: company names before and after each update;
* ``tally``: offers per company, bucket by bucket;
* ``starting_companies`` and ``companies``: the company table before all
  changes, and now.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.operators.joins import mark_listed
from jobmediator.operators.quality import row_hash
from jobmediator.plans import changes, companies
from jobmediator.sources.buckets import BucketStore

#: The ``seq`` of starting rows, lower than that of any change.
START = -(1 << 63)

#: Offers that one bucket holds at the start, about, and the fewest buckets.
OFFERS_PER_BUCKET, FEWEST_BUCKETS = 500_000, 8

_OFFER = ", ".join(f"{c} string" for c in schemas.OFFER_COLUMNS)
TABLES = {
    "offers": f"key string, seq bigint, {_OFFER}",
    "history": "key string, seq bigint, id string, action string, trigger_time timestamp, entreprise_nom string",
    "renames": "id string, old string, new string, seq bigint",
    "tally": "entreprise_nom string, nombre_offres bigint",
    "starting_companies": "nom string, url string",
    "companies": "nom string, url string",
}


def _key(without_id: Column) -> Column:
    return F.coalesce(F.concat(F.lit("+"), F.col("id")), without_id).alias("key")


def _standing(history: DataFrame) -> DataFrame:
    """``bucket, entreprise_nom, offers`` for offers whose last insert no delete
    follows; an update of any other offer has nothing to change.  Starting offers
    without an id that are equal share a key, so they are counted."""
    seq_of = lambda action: F.max(F.when(F.col("action") == action, F.col("seq")))
    maxima = history.groupBy("bucket", "key").agg(
        seq_of("INSERT").alias("inserted"),
        seq_of("DELETE").alias("deleted"),
        F.max_by("entreprise_nom", "seq").alias("entreprise_nom"),
        F.when(F.max("seq") == START, F.count("*")).otherwise(1).alias("offers"),
    )
    return maxima.where("inserted IS NOT NULL AND (deleted IS NULL OR inserted > deleted)")


class OfferUpkeep:
    """The lasting tables under ``root``; ``run`` counts the commits so far."""

    def __init__(self, spark: SparkSession, root: str, after_step: Callable[[str, int], None] = lambda step, run: None):
        self.store, self.after_step = BucketStore(spark, root, TABLES), after_step

    @property
    def run(self) -> int:
        return self.store.run

    def start(self, offres: DataFrame | None = None, entreprise: DataFrame | None = None) -> None:
        """Begin with these offers and companies, unless there was a start
        already.  Without them only the change log is kept."""
        store = self.store
        if store.run:
            return
        store.buckets = FEWEST_BUCKETS
        if offres is not None:
            store.buckets = max(FEWEST_BUCKETS, -(-offres.count() // OFFERS_PER_BUCKET))
            # Offers without an id are told apart by their content; no change reaches them.
            first = offres.select(_key(F.concat(F.lit("-"), F.hex(row_hash(offres)))), F.lit(START).alias("seq"), *schemas.OFFER_COLUMNS)
            store.add("offers", first.select("*", store.bucket_of("key")))
            held = store.read("offers")
            store.replace("history", held.selectExpr("key", "seq", "id", "'INSERT' AS action", "CAST(NULL AS timestamp) AS trigger_time", "entreprise_nom", "bucket"))
            store.replace("starting_companies", entreprise.select("nom", "url", store.bucket_of("nom")))
            self._count_companies(None)
            store.replace("companies", store.read("starting_companies"))
        store.commit()

    def _count_companies(self, buckets: list[int] | None) -> None:
        standing = _standing(self.store.read("history", buckets))
        self.store.replace("tally", standing.groupBy("bucket", "entreprise_nom").agg(F.sum("offers").alias("nombre_offres")), buckets)

    def apply(self, received: DataFrame) -> int:
        """Merge change records into the tables; returns how many valid changes
        no earlier run received.  A run that received nothing new changes
        nothing, so a failed run can simply be repeated."""
        store, run = self.store, self.store.run + 1
        valid = received.where(changes.is_valid_action()).withColumn("key", _key(F.lit("-")))
        valid = valid.withColumn("bucket", store.bucket_of("key"))
        time = F.coalesce("change_time", F.current_timestamp()).alias("trigger_time")
        logged = valid.select("key", "seq", "id", "action", time, "entreprise_nom", "bucket").dropDuplicates(["seq"])
        # Copies of a change name the same offer, so they are in the same bucket.
        new = logged.join(store.read("history", self._buckets(valid)).select("seq"), "seq", "left_anti").select(*logged.columns)
        new, keeps_offers = new.persist(), any(table == "offers" for table, _ in store.folders)
        try:
            counts = {r["bucket"]: r["count"] for r in new.groupBy("bucket").count().collect()}
            touched = sorted(counts)
            if not touched:
                return 0
            store.add("history", new.repartition("bucket"))
            self.after_step("history", run)
            if keeps_offers:
                # A few repeated changes may pass: readers take one row per change.
                marked = mark_listed(valid, "seq", new).where("_listed")
                store.add("offers", marked.select("key", "seq", *schemas.OFFER_COLUMNS, "bucket"))
                self.after_step("offers", run)
        finally:
            new.unpersist()
        if keeps_offers:
            self._count_companies(touched)
            history = store.read("history", touched)
            renames = changes.applied_renames(history.where(F.col("seq") == START), history.where(F.col("seq") > START))
            store.replace("renames", renames.withColumn("bucket", store.bucket_of(_key(F.lit("-")))), touched)
            renamed = companies.rename_companies(store.read("starting_companies"), store.read("renames"))
            named = changes.regroup_companies(renamed, store.read("tally"))
            store.replace("companies", named.withColumn("bucket", store.bucket_of("nom")))
            self.after_step("companies", run)
        store.commit()
        return sum(counts.values())

    @staticmethod
    def _buckets(rows: DataFrame) -> list[int]:
        return [r["bucket"] for r in rows.select("bucket").distinct().collect()]

    def offres(self) -> DataFrame:
        offers, log = self.store.read("offers"), self.store.read("history").where(F.col("seq") > START)
        return changes.apply_summary(offers.where(F.col("seq") == START), offers.where(F.col("seq") > START), changes.change_summary(log))

    def entreprise(self) -> DataFrame:
        return self.store.read("companies").drop("bucket")

    def company_counts(self) -> DataFrame:
        """Offers per company that has any."""
        named = self.store.read("tally").where("entreprise_nom IS NOT NULL")
        return named.groupBy("entreprise_nom").agg(F.sum("nombre_offres").alias("nombre_offres"))

    def trigger_log(self) -> DataFrame:
        """One entry per valid change received so far."""
        entries = self.store.read("history").where(F.col("seq") > START)
        return entries.select(F.col("seq").alias("id"), F.lit("offres").alias("table_name"), "action", "trigger_time")

    def sizes_after(self, new_changes: int) -> DataFrame:
        """One row on a run that brought ``new_changes``: the offers, the
        companies that they name, and the log entries there are now."""
        offers = self.store.read("tally").agg(
            F.lit(new_changes).cast("bigint").alias("nouveaux_changements"),
            F.coalesce(F.sum("nombre_offres"), F.lit(0)).alias("nombre_offres"),
            F.count_distinct("entreprise_nom").alias("nombre_entreprises"),
        )
        return offers.crossJoin(self.trigger_log().agg(F.count("*").alias("entrees_journal")))
