"""The command line runs a query and stores its result."""

import os

import pytest

from conftest import data_dir
from jobmediator import jobs
from jobmediator.plans.upkeep import OfferUpkeep
from jobmediator.__main__ import available, main


def test_lists_queries_only():
    names = available()
    assert "offres_transport_view" in names and "stream_offer_maintenance" in names
    assert "integrated_tables" not in names and "run_change_stream" not in names


def test_runs_and_stores(spark, scratch):
    d = data_dir("sf0.001")
    out = os.path.join(scratch, "recent")
    assert main(["recent_networking_offres_view", d, out, "--as-of", "2025-06-15"]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() == jobs.recent_networking_offres_view(spark, d, as_of="2025-06-15").count()


def test_stream_continues_from_its_state(spark, scratch):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    changes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "offer_changes.parquet"))
    for run, part in enumerate(["crc32(string(seq)) % 2 = 0", "false", "crc32(string(seq)) % 2 = 1"]):
        changes.where(part).coalesce(1).write.mode("append").parquet(os.path.join(source, "offer_changes.parquet"))
        out = os.path.join(scratch, f"log{run}")
        assert main(["stream_offer_change_log", source, out, "--state-root", state]) == 0
        assert OfferUpkeep(spark, os.path.join(state, "tables")).run == [2, 2, 3][run]  # the start commits too
    want = jobs.offer_change_log(spark, data_dir("sf0.001"))
    assert sorted(r[0] for r in spark.read.parquet(out).select("id").collect()) == sorted(
        r[0] for r in want.select("id").collect()
    )


def test_rejects_options_the_query_lacks(scratch):
    with pytest.raises(SystemExit):
        main(["offres_view", data_dir("sf0.001"), os.path.join(scratch, "out"), "--city", "Bray"])
