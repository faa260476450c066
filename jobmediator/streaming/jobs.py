"""Streaming entry points: ``job(spark, source_dir, ...) -> DataFrame``.

The sources are read with Structured Streaming's file source from
``source_dir`` (all files named like the source, or a dedicated folder via
``stream_dir``), processed with ``foreachBatch`` and checkpointed under the
state root.  ``trigger='availableNow'`` processes what is there and stops;
running the job again with the same ``state_root`` resumes where it stopped.
Each job returns its final table as stored by the last committed batch.

A batch takes files up to ``BATCH_SIZE``, so many small files cost no more than
one large one; ``max_files`` limits their number instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobmediator import schemas
from jobmediator.plans import alerts, catalog, companies, ingest
from jobmediator.plans.upkeep import OfferUpkeep
from jobmediator.sources import new_run_dir, read_source
from jobmediator.sources.fs import exists, is_folder
from jobmediator.sources.raw import table_path
from jobmediator.streaming.events import process_event_batch, published_events
from jobmediator.streaming.state import BatchState

#: Bytes of the files that one batch takes, about.
BATCH_SIZE = 1 << 30


def _stream(spark: SparkSession, source_dir: str, name: str, stream_dir: str | None, max_files: int | None):
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[name]).option(*limit)
    if stream_dir is None:
        stored = table_path(source_dir, name)
        if not exists(spark, stored):
            raise FileNotFoundError(stored)
        if not is_folder(spark, stored):
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
        stream_dir = stored
    return reader.parquet(stream_dir)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: str) -> None:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime=trigger)
    q = w.start()
    q.awaitTermination()


def run_change_stream(
    spark: SparkSession,
    source_dir: str,
    state_root: str | None = None,
    offers: bool = True,
    views: bool = True,
    stream_dir: str | None = None,
    max_files: int | None = None,
    trigger: str = "availableNow",
    as_of=None,
    after_step: Callable[[str, int], None] | None = None,
) -> OfferUpkeep:
    """Merge arriving change records into the lasting tables under
    ``state_root``, batch by batch, and republish the views after each batch
    that brought changes.  ``offers=False`` keeps the change log only.

    A batch that runs again after a failure finds its changes there already and
    applies nothing twice."""
    root = state_root or new_run_dir(spark, "offer_change_stream")
    kept = OfferUpkeep(spark, os.path.join(root, "tables"), *filter(None, [after_step]))
    if offers and not kept.run:
        feeds = [read_source(spark, source_dir, name) for name in ("offer_feed_flat", "offer_feed_pages")]
        # The tables take the offers from the feeds, so their texts are stored once.
        integrated = ingest.integrate_offers(*feeds)[0]
        kept.start(ingest.offres_table(integrated), companies.company_dimension(integrated))
    kept.start()

    def handler(batch: DataFrame, batch_id: int) -> None:
        if kept.apply(batch) and offers and views:
            tables = {"offres": kept.offres(), "entreprise": kept.entreprise()}
            # Events and stations are read from their sources when a view is.
            tables["networking"] = ingest.integrate_events(read_source(spark, source_dir, "event_exports"))[0]
            tables["transports"] = ingest.integrate_stations(read_source(spark, source_dir, "station_traffic"))[0]
            catalog.publish(spark, tables, as_of)

    stream = _stream(spark, source_dir, "offer_changes", stream_dir, max_files)
    if not offers:  # a batch reads the columns of its stream, used or not
        stream = stream.select("seq", "action", "id", "change_time", "entreprise_nom")
    _run(stream, handler, os.path.join(root, "_checkpoint"), trigger)
    return kept


def stream_offer_maintenance(spark: SparkSession, source_dir: str, state_root: str | None = None, **kw) -> DataFrame:
    """Maintain offres, companies, log and views from the change stream;
    returns the final ``offres``."""
    return run_change_stream(spark, source_dir, state_root, **kw).offres()


def stream_company_offer_counts(spark: SparkSession, source_dir: str, state_root: str | None = None, **kw) -> DataFrame:
    """Live offer counts per company; returns the final counts."""
    return run_change_stream(spark, source_dir, state_root, views=False, **kw).company_counts()


def stream_offer_change_log(spark: SparkSession, source_dir: str, state_root: str | None = None, **kw) -> DataFrame:
    """Append log entries exactly once as changes stream in; returns the log."""
    return run_change_stream(spark, source_dir, state_root, offers=False, **kw).trigger_log()


def stream_offer_alerts(
    spark: SparkSession,
    source_dir: str,
    searches: list[tuple],
    state_root: str | None = None,
    stream_dir: str | None = None,
    max_files: int | None = None,
    trigger: str = "availableNow",
    after_step: Callable[[str, int], None] = lambda step, batch: None,
) -> DataFrame:
    """One alert per saved search, ``(number, sector, city)``, and inserted
    offer that fits it; returns all alerts so far.

    The stream's state remembers every inserted ``seq``, so repeated deliveries
    raise no second alert, in later batches and after restarts too.  A batch
    writes its alerts to its own folder, so one that runs again replaces them.
    With many offers, keep the state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    root = state_root or new_run_dir(spark, "offer_alerts")
    state, wanted = BatchState(spark, root), spark.createDataFrame(searches, alerts.SEARCHES)
    columns = ["seq", "id", "intitule", "entreprise_nom", "lieu_travail_libelle", "secteur"]

    def handler(batch: DataFrame, batch_id: int) -> None:
        found = state.write(alerts.matching_offers(batch, wanted), "alerts", batch_id)
        after_step("alerts", batch_id)
        state.commit(batch_id, found.count())

    offers = _stream(spark, source_dir, "offer_changes", stream_dir, max_files).where("action = 'INSERT'")
    _run(offers.select(columns).dropDuplicates(["seq"]), handler, os.path.join(root, "_checkpoint"), trigger)
    last = state.last_committed()
    if last is None:
        return alerts.matching_offers(spark.createDataFrame([], schemas.OFFER_CHANGES).select(columns), wanted)
    return state.read_upto("alerts", last)


def run_event_stream(
    spark: SparkSession,
    source_dir: str,
    state_root: str | None = None,
    stream_dir: str | None = None,
    max_files: int | None = None,
    trigger: str = "availableNow",
    after_step: Callable[[str, int], None] | None = None,
) -> BatchState:
    root = state_root or new_run_dir(spark, "event_stream")
    state = BatchState(spark, root)
    kwargs = {} if after_step is None else {"after_step": after_step}

    def handler(df, batch_id):
        process_event_batch(spark, df, batch_id, state, **kwargs)

    stream = _stream(spark, source_dir, "event_exports", stream_dir, max_files)
    _run(stream, handler, os.path.join(root, "_checkpoint"), trigger)
    return state


def stream_event_ingest(spark: SparkSession, source_dir: str, state_root: str | None = None, **kw) -> DataFrame:
    """Keep ``networking`` current from the events stream; returns it."""
    state = run_event_stream(spark, source_dir, state_root, **kw)
    last = state.last_committed()
    return spark.createDataFrame([], schemas.NETWORKING) if last is None else published_events(state, last)
