"""Queries without a fixed result: bounds, held-out accuracy and sanity."""

import random
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jobmediator import jobs
from jobmediator.functions.salary import yearly_salary
from jobmediator.plans import approx, recommend, sector_model, views


@pytest.fixture(scope="module")
def src():
    d = data_dir("sf0.01")
    if not os.path.isdir(d):
        d = data_dir("sf0.001")
    return d


@pytest.fixture(scope="module")
def offres(spark, src):
    return jobs._o(spark, src).cache()


def test_distinct_estimates_within_bounds(spark, offres):
    exact = {r[0]: (r[1], r[2]) for r in views.company_sector_city_view(offres).collect()}
    est = {r[0]: (r[1], r[2]) for r in approx.approx_company_sector_city(offres).collect()}
    assert exact.keys() == est.keys()
    for k, (xv, xs) in exact.items():
        ev, es = est[k]
        assert abs(ev - xv) <= max(1, 0.05 * xv) and abs(es - xs) <= max(1, 0.05 * xs)


def test_top_companies_bounds(spark, offres):
    counts = {
        r[0]: r[1]
        for r in offres.where(F.col("entreprise_nom").isNotNull()).groupBy("entreprise_nom").count().collect()
    }
    n = sum(counts.values())
    top = sorted(counts.values(), reverse=True)
    c10 = top[9] if len(top) >= 10 else 0
    got = {r[0]: r[1] for r in approx.approx_top_companies(offres).collect()}
    assert len(got) <= 10
    assert all(name in got for name, c in counts.items() if c > n / 20)
    for name, e in got.items():
        assert abs(e - counts[name]) <= 0.005 * n and counts[name] >= c10 - 0.01 * n


def test_traffic_quantile_ranks(spark, src):
    t = jobs._transports(spark, src)
    groups = {}
    for r in t.where(F.col("ville").isNotNull() & F.col("trafic").isNotNull()).collect():
        groups.setdefault(r["ville"], []).append(r["trafic"])
    got = {r[0]: (r[1], r[2]) for r in approx.approx_traffic_quantiles_by_city(t).collect()}
    assert got.keys() == groups.keys()
    for v, vals in groups.items():
        vals.sort()
        n = len(vals)
        for q, e in zip((0.5, 0.9), got[v]):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == e]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_sector_prediction_held_out(spark, offres):
    res = sector_model.holdout_accuracy(offres)
    assert res["n"] > 0
    assert res["accuracy"] >= 0.5 and res["accuracy"] >= res["majority_share"] + 0.1


def test_missing_sectors_all_predicted(spark, offres):
    todo = offres.where(F.col("id").isNotNull() & (F.col("secteur").isNull() | (F.trim("secteur") == "")))
    pred = sector_model.infer_missing_sector(offres)
    assert pred.count() == todo.count()
    labels = {r[0] for r in offres.select(F.lower(F.trim("secteur"))).distinct().collect()}
    assert {r[0] for r in pred.select("secteur_predit").distinct().collect()} <= labels


def test_yearly_salary_parser(spark):
    # Made-up salary texts in the formats the feeds use.
    rows = [
        ("Annuel de 41000,00 Euros à 53000,00 Euros", 47000.0),
        ("67k€ - 80k€", 73500.0),
        ("Mensuel de 2 300 Euros", 27600.0),
        ("Horaire de 12,50 Euros", 12.5 * 1607),
        ("18\u00a0000 € brut annuel", 18000.0),
        ("Mensuel de 2300,00 Euros sur 12 mois", 27600.0),
        ("35-40k€", 37500.0),
        ("A négocier", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "s string")
    got = [r[0] for r in df.select(yearly_salary("s")).collect()]
    for (text, want), value in zip(rows, got):
        assert (value is None and want is None) or abs(value - want) < 1e-6, text


def test_workplace_city_resolution(spark):
    from jobmediator import schemas

    # Made-up labels and stations.
    offres = spark.createDataFrame(
        [(str(i), "t", "d", lab, "c", "CDI", "D", "s", "x") for i, lab in enumerate(
            ["25 - CRÉVAL", "Créval (25)", "Télétravail", "Bray-la-Lune", "BRAY", "75 - MARVELLE 11", "Région Bray-et-Marne", "Bray, France", None]
        )],
        schemas.OFFRES,
    )
    stations = spark.createDataFrame(
        [("A", 1, None, None, None, None, None, "Créval"), ("B", 2, None, None, None, None, None, "Bray"),
         ("C", 3, None, None, None, None, None, "Bray-la-Lune"), ("D", 4, None, None, None, None, None, "Marvelle"),
         ("E", 5, None, None, None, None, None, "MARVELLE")],
        schemas.TRANSPORTS,
    )
    got = {r[0]: r[1] for r in recommend.resolve_workplace_city(offres, stations).collect()}
    assert got["25 - CRÉVAL"] == "Créval" and got["Créval (25)"] == "Créval"
    assert got["Télétravail"] is None and got[None] is None
    assert got["Bray-la-Lune"] == "Bray-la-Lune" and got["BRAY"] == "Bray"
    assert got["Région Bray-et-Marne"] is None and got["Bray, France"] == "Bray"
    assert got["75 - MARVELLE 11"] in {"Marvelle", "MARVELLE"}


def test_recommendations_are_ranked(spark, src):
    rec = jobs.recommend_offers(spark, src, as_of="2025-06-15", k=20).collect()
    assert [r["rank"] for r in rec] == list(range(1, len(rec) + 1))
    scores = [r["score"] for r in rec]
    assert scores == sorted(scores, reverse=True)
    assert all(0.0 <= r[c] <= 1.0 for r in rec for c in ("score_geo", "score_eco", "score_social"))


def test_recommendation_scores(spark):
    """Made-up offers, with scores worked out by hand from all three criteria."""
    import datetime as dt

    from jobmediator import schemas

    offer = lambda i, town, company, salary, sector: (i, "t", "d", town, company, "CDI", "D", salary, sector)
    offres = spark.createDataFrame(
        [
            offer("1", "Orvin", "Alpha", "Annuel de 20000 Euros", "Data"),
            offer("2", "Bray", "Beta", "Annuel de 40000 Euros", "Sales"),
            offer("3", "Elsewhere", "Gamma", None, None),
            offer("4", "Elsewhere", "Forum Zed SA", None, None),
        ],
        schemas.OFFRES,
    )
    day = dt.date(2025, 6, 20)
    names = [("e1", "Data day", "Data"), ("e2", "S1", "Sales"), ("e3", "S2", "Sales"), ("e4", "S3", "Sales"), ("e5", "Forum Zed", "Other")]
    events = spark.createDataFrame([(i, n, "UTC", "u", day, c) for i, n, c in names], schemas.NETWORKING)
    stations = spark.createDataFrame(
        [("A", 999, None, None, None, None, None, "Orvin"), ("B", 9, None, None, None, None, None, "Bray")],
        schemas.TRANSPORTS,
    )
    got = recommend.recommend_offers(offres, events, stations, as_of="2025-06-15").collect()
    parts = {r["id"]: (r["score_geo"], r["score_eco"], r["score_social"]) for r in got}
    # log(1000) and log(10); 20,000 of 40,000 euros; log(2) and log(4) for one and three events.
    want = {"1": (1, 0.5, 0.5), "2": (1 / 3, 1, 1), "3": (0, 0, 0), "4": (0, 0, 0.5)}
    assert {i: pytest.approx(p) for i, p in want.items()} == parts
    assert [r["id"] for r in got] == ["2", "1", "4", "3"]
    assert [r["score"] for r in got] == pytest.approx([0.4 / 3 + 0.6, 0.7, 0.125, 0])
    assert [r["id"] for r in recommend.recommend_offers(offres, events, stations, "2025-06-15", city="bray").collect()] == ["2"]


def test_salary_quantiles_per_sector(spark, offres):
    from jobmediator.functions.text import label_key
    from jobmediator.plans import analytics

    parsed = offres.select(label_key("secteur").alias("k"), yearly_salary("salaire_libelle").alias("y")).collect()
    groups, totals = {}, {}
    for k, y in parsed:
        totals[k] = totals.get(k, 0) + 1
        if y is not None:
            groups.setdefault(k, []).append(y)
    got = {r["secteur_cle"]: r for r in analytics.offer_salary_by_sector(offres).collect()}
    assert got.keys() == totals.keys()
    for k, r in got.items():
        vals = sorted(groups.get(k, []))
        assert r["nombre_offres"] == totals[k] and r["nombre_avec_salaire"] == len(vals)
        n = len(vals)
        for q, e in ((0.1, r["salaire_p10"]), (0.5, r["salaire_median"]), (0.9, r["salaire_p90"])):
            if n == 0:
                assert e is None
                continue
            target, slack = max(1, math.ceil(q * n)), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == e]
            assert ranks and any(abs(r_ - target) <= slack for r_ in ranks)


def test_top_companies_with_few_tracked_names_meet_bounds(spark, offres):
    counts = {
        r[0]: r[1]
        for r in offres.where(F.col("entreprise_nom").isNotNull()).groupBy("entreprise_nom").count().collect()
    }
    n = sum(counts.values())
    top = sorted(counts.values(), reverse=True)
    c10 = top[9] if len(top) >= 10 else 0
    got = {r[0]: r[1] for r in approx.approx_top_companies(offres, tracked=500).collect()}
    assert len(got) <= 10
    assert all(name in got for name, c in counts.items() if c > n / 20)
    for name, e in got.items():
        assert e == counts[name] and counts[name] >= c10 - 0.01 * n


def test_seeker_ranking_never_puts_a_better_offer_lower(spark):
    # Made-up offers: every pair that one of them dominates must be in order.
    r = random.Random(6)
    texts = lambda *v: r.choice(v)
    rows = [
        (f"{i:03}", texts("it", "IT", "art", None), texts("25 - CRÉVAL", "Orvin", None), texts(None, "30000", "30001", "41000,50", "2000 /mois"))
        for i in range(150)
    ]
    offres = spark.createDataFrame(rows, "id string, secteur string, lieu_travail_libelle string, salaire_libelle string")
    counts = [(i, texts(None, 0, 7, 10**9, 10**9 + 1), texts(0, 1, 2, 500)) for i, *_ in rows]
    context = spark.createDataFrame(counts, "id string, trafic_total bigint, evenements_recents bigint")
    found = recommend.recommend_for_seeker(offres, context, "IT", "Créval").orderBy("rang").collect()
    assert [x["rang"] for x in found] == list(range(1, 151))
    assert found == sorted(found, key=lambda x: (-x["score"], x["id"]))
    traffic = lambda x: -1 if x["trafic_total"] is None else x["trafic_total"]
    values = lambda x: (x["meme_secteur"], x["dans_ville"], traffic(x), x["evenements_recents"], x["salaire_annuel"] or 0.0)
    for a in found:
        for b in found:
            comparable = (a["salaire_annuel"] is None) == (b["salaire_annuel"] is None)
            if comparable and values(a) != values(b) and all(p >= q for p, q in zip(values(a), values(b))):
                assert a["score"] > b["score"]


def test_sketches_of_separate_runs_merge_and_small_ones_stay_small(offres):
    parts = [approx.company_sketches(offres.where(f"crc32(coalesce(id, '')) % 2 = {i}")) for i in (0, 1)]
    merged = approx.merged_sketches(parts[0].unionByName(parts[1]))
    whole = {r[0]: r[1:] for r in approx.approx_company_sector_city(offres).collect()}
    columns = [F.hll_sketch_estimate("lieu_travail_libelle"), F.hll_sketch_estimate("secteur"), F.length("secteur")]
    for company, towns, sectors, size in merged.select("entreprise_nom", *columns).collect():
        assert abs(towns - whole[company][0]) <= max(1, 0.05 * towns) and sectors == whole[company][1]
        assert size < 1000
