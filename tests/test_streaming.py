"""Streaming jobs end where the batch queries end, whatever the batching,
arrival order, stops, restarts and a crash in the middle of a batch."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from conftest import data_dir
from jobmediator import jobs, schemas
from jobmediator.plans import changes, companies, ingest
from jobmediator.sources import checkpoint_root
from jobmediator.streaming import jobs as sj
from test_upkeep import feed


class Crash(RuntimeError):
    pass


def _split(spark, df, folder, parts):
    """Write ``df`` shuffled into ``parts`` files and return their paths."""
    df.repartition(parts, F.rand(3)).write.mode("overwrite").parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def _feed(files, into):
    os.makedirs(into, exist_ok=True)
    for f in files:
        shutil.copy(f, into)


def _bag(df):
    return as_bag([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def source():
    d = data_dir("odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows tables")
    return d


def test_change_stream_survives_restart_and_crash(spark, source, scratch):
    files = _split(spark, jobs._changes(spark, source), os.path.join(scratch, "all"), 5)
    stream_dir = os.path.join(scratch, "incoming")
    root = os.path.join(scratch, "state")

    _feed(files[:2], stream_dir)
    sj.run_change_stream(spark, source, root, stream_dir=stream_dir, max_files=1)

    _feed(files[2:], stream_dir)

    def crash(step, run):
        if run == 4 and step == "offers":
            raise Crash("simulated failure in the middle of a batch")

    with pytest.raises(Exception):
        sj.run_change_stream(spark, source, root, stream_dir=stream_dir, max_files=1, after_step=crash)
    kept = sj.run_change_stream(spark, source, root, stream_dir=stream_dir, max_files=1)

    assert kept.run == 6  # the start and five batches
    integrated = jobs._integrated(spark, source)
    offres = ingest.offres_table(integrated)
    chg = jobs._changes(spark, source)
    assert _bag(kept.offres()) == _bag(changes.apply_changes(offres, chg))
    expected_companies = changes.company_table_after_changes(offres, companies.company_dimension(integrated), chg)
    assert _bag(kept.entreprise()) == _bag(expected_companies)
    log = kept.trigger_log()
    assert _bag(log.drop("trigger_time")) == _bag(changes.change_log(chg).drop("trigger_time"))
    assert log.count() == log.select("id").distinct().count()
    names = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"offres_view", "formation_events_view", "recent_networking_offres_view"} <= names


def test_change_log_stream_exactly_once(spark, source, scratch):
    chg = jobs._changes(spark, source)
    # Deliver every record twice, in different files.
    files = _split(spark, chg.unionByName(chg), os.path.join(scratch, "all"), 4)
    stream_dir = os.path.join(scratch, "incoming")
    _feed(files, stream_dir)
    log = sj.stream_offer_change_log(spark, source, os.path.join(scratch, "state"), stream_dir=stream_dir, max_files=1)
    assert _bag(log) == _bag(changes.change_log(chg))


def test_company_counts_stream(spark, source, scratch):
    files = _split(spark, jobs._changes(spark, source), os.path.join(scratch, "all"), 3)
    stream_dir = os.path.join(scratch, "incoming")
    _feed(files, stream_dir)
    counts = sj.stream_company_offer_counts(spark, source, os.path.join(scratch, "state"), stream_dir=stream_dir, max_files=1)
    final = changes.apply_changes(ingest.offres_table(jobs._integrated(spark, source)), jobs._changes(spark, source))
    expected = final.where(F.col("entreprise_nom").isNotNull()).groupBy("entreprise_nom").count()
    assert _bag(counts) == _bag(expected)


def test_event_stream_withdraws_conflicting_ids(spark, source, scratch):
    raw = jobs._src(spark, source, "event_exports")
    files = _split(spark, raw, os.path.join(scratch, "all"), 4)
    stream_dir = os.path.join(scratch, "incoming")
    root = os.path.join(scratch, "state")
    _feed(files[:1], stream_dir)
    sj.stream_event_ingest(spark, source, root, stream_dir=stream_dir, max_files=1)
    _feed(files[1:], stream_dir)
    got = sj.stream_event_ingest(spark, source, root, stream_dir=stream_dir, max_files=1)
    assert _bag(got) == _bag(ingest.integrate_events(raw)[0])


def test_small_files_make_one_batch(spark, scratch):
    feed(spark, *[(i, "INSERT", str(i), "Acme") for i in range(6)]).repartition(3).write.parquet(f"{scratch}/incoming")
    kept = sj.run_change_stream(spark, scratch, f"{scratch}/state", offers=False, stream_dir=f"{scratch}/incoming")
    assert kept.run == 2  # the start and one batch
    assert sorted(r["id"] for r in kept.trigger_log().collect()) == [*range(6)]


def test_an_event_batch_writes_its_own_events_only(spark, scratch):
    empty = {c: None for c in schemas.EVENT_EXPORT_COLUMNS}
    made_up = [[("1", "Fair"), ("2", "Forum")], [("2", "Another forum"), ("3", "Meeting")]]
    for i, rows in enumerate(made_up):
        rows = [tuple((empty | {"event_id": k, "event_name": n}).values()) for k, n in rows]
        events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in empty))
        events.coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        state = sj.run_event_stream(spark, scratch, f"{scratch}/state", stream_dir=f"{scratch}/incoming")
        assert {r["id"] for r in state.read("networking", i).collect()} == {r[0] for r in rows}
    got = sj.stream_event_ingest(spark, scratch, f"{scratch}/state", stream_dir=f"{scratch}/incoming")
    assert {r["id"] for r in got.collect()} == {"1", "3"}


def test_the_stream_stores_the_texts_of_offers_once(spark, source, scratch):
    before = glob.glob(f"{checkpoint_root(spark)}/**/stored_offers/*", recursive=True)
    sj.stream_offer_maintenance(spark, source, scratch, views=False)
    assert glob.glob(f"{checkpoint_root(spark)}/**/stored_offers/*", recursive=True) == before
