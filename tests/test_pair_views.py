"""Views that return pairs make those of one large key in several tasks.
All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.plans import views

OFFERS = 20_000


def _offers(spark):
    """Offers of one sector and company, all in one partition."""
    fixed = {"secteur": "Conseil", "entreprise_nom": "Cabinet Orme", "lieu_travail_libelle": "25 - ORMEVAL"}
    columns = [F.lit(fixed.get(c, c)).alias(c) for c in schemas.OFFER_COLUMNS if c != "id"]
    return spark.range(0, OFFERS, 1, 1).select(F.col("id").cast("string"), *columns)


def _tasks_and_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.sum("count")).first()


def _events(spark, category):
    events = [(str(i), "orme", "UTC", "https://orme.example", dt.date(2025, 6, i), category) for i in (1, 2, 3)]
    return spark.createDataFrame(events, schemas.NETWORKING)


def test_sector_pairs(spark):
    tasks, rows = _tasks_and_rows(views.offres_networking_view(_offers(spark), _events(spark, "CONSEIL")))
    assert rows == 3 * OFFERS and tasks > 1


def test_recent_sector_pairs(spark):
    view = views.recent_networking_offres_view(_offers(spark), _events(spark, "CONSEIL"), dt.date(2025, 7, 2))
    tasks, rows = _tasks_and_rows(view)
    assert rows == 2 * OFFERS and tasks > 1


def test_training_event_pairs(spark):
    tasks, rows = _tasks_and_rows(views.formation_events_view(_offers(spark), _events(spark, "Formation")))
    assert rows == 3 * OFFERS and tasks > 1


def test_station_pairs(spark):
    stations = spark.createDataFrame([("GARE", 5, "Ormeval"), ("PORT", 7, "ormeval")], "station string, trafic bigint, ville string")
    tasks, rows = _tasks_and_rows(views.station_pairs(_offers(spark), stations))
    assert rows == 2 * OFFERS and tasks > 1


def _many_stations(spark):
    """300 stations of one city; a third have the same traffic, a tenth none."""
    stations = [(f"GARE {i:03}", None if i % 10 == 0 else 7 if i % 3 == 0 else i * 37 % 300, "Ormeval") for i in range(300)]
    return stations, spark.createDataFrame(stations, "station string, trafic bigint, ville string")


def test_station_view_is_in_order(spark):
    stations, transports = _many_stations(spark)
    offers = _offers(spark).where("id < 200").withColumn("id", F.expr("nullif(id, '17')"))
    view = views.offres_transport_view(offers, transports)
    ids = [None if i == 17 else str(i) for i in range(200)]
    want = [(i, station, trafic) for i in ids for station, trafic, _ in stations]
    want.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0] is None, r[0] or "", r[1]))
    assert [(r["id"], r["station"], r["trafic"]) for r in view.collect()] == want
    assert [(r["id"], r["station"], r["trafic"]) for r in view.limit(500).collect()] == want[:500]


def test_station_view_shuffles_offers_not_pairs(spark):
    """An offer meets its stations after the last shuffle, so it isn't sent once per station."""
    view = views.offres_transport_view(_offers(spark), _many_stations(spark)[1])
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline(_stations" in plan.split("Exchange")[0]
    assert plan.count("rangepartitioning") == 1
