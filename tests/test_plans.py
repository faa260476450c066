"""Physical plans of the views and reports have the intended shape."""

import contextlib
import datetime as dt
import io

import pytest

from conftest import data_dir
from jobmediator import jobs
from jobmediator.plans import analytics, views

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    t = jobs.integrated_tables(spark, data_dir("sf0.001"))
    return t


def _view_plans(t):
    o, e, n, s = t["offres"], t["entreprise"], t["networking"], t["transports"]
    as_of = dt.date(2025, 6, 15)
    yield "views", views.build_views(t, as_of)
    yield "reports", {
        "literal": views.recrutement_networking_view(o, n, literal=True),
        "total": views.company_event_match_total(o, n),
        "top_stations": analytics.top_stations_per_offer(o, s),
        "per_station": analytics.offers_per_station(o, s),
        "without_station": analytics.offers_without_station(o, s),
        "context": analytics.offer_context_summary(o, n, s, as_of),
    }


def test_no_pairwise_join_or_python_udf(tables):
    for _, group in _view_plans(tables):
        for name, df in group.items():
            plan = plan_of(df)
            for op in FORBIDDEN:
                assert op not in plan, f"{name} plans {op}"


def test_stored_offers_are_read_with_pruned_columns(spark, tables):
    plan = plan_of(views.offres_transport_view(tables["offres"], tables["transports"]))
    lines = plan.splitlines()
    schemas = []
    for i, line in enumerate(lines):
        if "Location:" in line and "stored_offers" in line:
            schemas.append(next(x for x in lines[i:] if x.startswith("ReadSchema:")))
    # The long description is never read for the station view.
    assert schemas and all("description" not in s for s in schemas)


def test_sector_filter_reaches_the_raw_scan(spark):
    raw = jobs._src(spark, data_dir("sf0.001"), "station_traffic")
    plan = plan_of(raw.where("station IS NOT NULL").select("station", "ville"))
    assert "PushedFilters: [IsNotNull(station)]" in plan
    assert "ReadSchema: struct<station:string,ville:string>" in plan


def test_defining_the_views_runs_nothing(spark, tables):
    context = spark.sparkContext
    context.setJobGroup("define views", "views are defined, not read")
    try:
        list(_view_plans(tables))
        assert list(context.statusTracker().getJobIdsForGroup("define views")) == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_unused_offer_columns_are_not_shuffled(spark):
    plan = plan_of(jobs.company_sector_city_view(spark, data_dir("sf0.001")))
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert exchanges and all("description" not in part for part in exchanges)
