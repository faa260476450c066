"""Publishing, refreshing and reloading the integrated tables."""

import os

import pytest
from pyspark.sql import functions as F

import golden as G
from compare import as_bag
from conftest import data_dir
from jobmediator import jobs, schemas
from jobmediator.plans import catalog, companies, views
from jobmediator.sources import EVENT_EXPORT_HEADERS, STATION_TRAFFIC_HEADERS, fs, read_source


def _bag(df):
    return as_bag([tuple(r) for r in df.collect()])


def _tables(spark):
    w = G.wrapped(spark)
    return {
        "offres": G.offres(spark),
        "entreprise": companies.company_dimension(w),
        "networking": G.networking(spark),
        "transports": G.transports(spark),
    }


def test_publish_registers_twelve_names_bound_to_new_tables(spark):
    t = _tables(spark)
    out = catalog.publish(spark, t, as_of=G.AS_OF)
    assert sorted((r["kind"], r["name"]) for r in out.collect()) == sorted(
        [("table", n) for n in catalog.TABLE_NAMES] + [("view", n) for n in views.VIEW_NAMES]
    )
    assert _bag(spark.sql("SELECT * FROM offres_transport_view")) == _bag(views.offres_transport_view(t["offres"], t["transports"]))
    # Republishing with fewer offers rebinds the views.
    t2 = dict(t, offres=t["offres"].where(F.col("id") != "A1"))
    catalog.publish(spark, t2, as_of=G.AS_OF)
    assert "A1" not in {r["id"] for r in spark.sql("SELECT id FROM offres_view").collect()}


def _log(spark, rows):
    return spark.createDataFrame([(i, tbl, a, None) for i, tbl, a in rows], schemas.TRIGGER_LOG)


def test_refresh_only_with_pending_offer_entries(spark, scratch):
    t = _tables(spark)
    log = _log(spark, [(1, "offres", "INSERT"), (2, "offres", "DELETE"), (3, "entreprise", "UPDATE")])
    status, remaining = catalog.refresh_if_changed(spark, t, log, None, os.path.join(scratch, "a"))
    assert tuple(status.first()) == (True, 2, 8, 1)
    assert [r["id"] for r in remaining.collect()] == [3]
    status, remaining = catalog.refresh_if_changed(spark, t, log, 2, os.path.join(scratch, "b"))
    assert tuple(status.first()) == (False, 0, 0, 3)
    status, _ = catalog.refresh_if_changed(spark, t, log, 1, os.path.join(scratch, "c"))
    assert tuple(status.first()) == (True, 1, 8, 2)


def test_full_reload_twice_gives_same_tables(spark, scratch):
    d = data_dir("sf0.001")
    root = os.path.join(scratch, "tables")
    first = sorted(tuple(r) for r in jobs.full_reload(spark, d, root).collect())
    tables1 = {n: _bag(df) for n, df in catalog.load_tables(spark, root).items()}
    second = sorted(tuple(r) for r in jobs.full_reload(spark, d, root).collect())
    tables2 = {n: _bag(df) for n, df in catalog.load_tables(spark, root).items()}
    assert first == second and tables1 == tables2
    assert dict(first)["offres"] == jobs.integrated_tables(spark, d)["offres"].count()


def test_full_reload_aborts_before_writing_on_repeated_key(spark, scratch):
    t = _tables(spark)
    t["transports"] = t["transports"].unionByName(t["transports"].limit(1))
    root = os.path.join(scratch, "tables")
    with pytest.raises(catalog.KeyViolation):
        catalog.full_reload(spark, t, root)
    assert not fs.exists(spark, root)


def test_refresh_without_pending_entries_prepares_no_tables(spark):
    log = spark.createDataFrame([(1, "networking")], "id bigint, table_name string")

    def tables():
        raise AssertionError("nothing is pending")

    status, remaining = catalog.refresh_if_changed(spark, tables, log)
    assert tuple(status.first()) == (False, 0, 0, 1)
    assert remaining.count() == 1


def test_reload_from_original_files(spark, scratch):
    stored = data_dir("sf0.001")
    for name in ("offer_feed_flat", "offer_feed_pages"):
        rows = read_source(spark, stored, name).toJSON().collect()
        with open(os.path.join(scratch, f"{name}.json"), "w", encoding="utf-8") as f:
            f.write("[" + ",\n".join(rows) + "]")
    for name, headers, sep in (("event_exports", EVENT_EXPORT_HEADERS, ","), ("station_traffic", STATION_TRAFFIC_HEADERS, ";")):
        table = read_source(spark, stored, name).toPandas().rename(columns={v: k for k, v in headers.items()})
        table.to_csv(os.path.join(scratch, f"{name}.csv"), sep=sep, index=False)
    sizes = lambda folder: {r["table_name"]: r["row_count"] for r in jobs.full_reload(spark, folder).collect()}
    assert sizes(scratch) == sizes(stored)
