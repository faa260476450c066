"""Optimised plans equal their naive forms on random small tables (made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.functions.text import contains_pattern
from jobmediator.plans import changes, companies, views
from test_changes_bruteforce import replay

NAMES = st.one_of(st.none(), st.sampled_from(["Acme", "acme SA", "Bor_a", "Borea", "", "Ac%", "é", "É co"]))
SECTORS = st.one_of(st.none(), st.sampled_from(["Conseil", "conseil", "Conseil ", "IT", "it", "Énergie", "énergie"]))
IDS = st.one_of(st.none(), st.sampled_from(["1", "2", "3", "4", "5"]))
DATES = st.one_of(st.none(), st.sampled_from([dt.date(2025, 1, 1), dt.date(2025, 6, 1)]))

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def offres_df(spark, rows):
    return spark.createDataFrame(
        [(i, "t", "d", "l", nom, "CDI", "D", "s", sect) for i, nom, sect in rows], schemas.OFFRES
    )


def networking_df(spark, rows):
    return spark.createDataFrame(
        [(str(k), nom, "tz", "u", d, cat) for k, (nom, d, cat) in enumerate(rows)], schemas.NETWORKING
    )


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


offers = st.lists(st.tuples(IDS, NAMES, SECTORS), min_size=1, max_size=10)
events = st.lists(st.tuples(NAMES, DATES, SECTORS), min_size=0, max_size=6)


@SLOW
@given(offers, events)
def test_company_event_counts_equal_naive(spark, o_rows, e_rows):
    o, n = offres_df(spark, o_rows), networking_df(spark, e_rows)
    naive = (
        o.alias("o")
        .crossJoin(n.alias("n"))
        .where(F.like(F.lower("o.entreprise_nom"), F.lower(contains_pattern(F.col("n.nom")))))
        .groupBy("o.entreprise_nom", "n.nom", "n.date_debut")
        .agg(F.count("o.id").alias("nombres_offres"))
        .select("entreprise_nom", "nombres_offres", F.col("nom").alias("event_name"), "date_debut")
    )
    assert bag(views.recrutement_networking_view(o, n)) == bag(naive)


@SLOW
@given(offers, events)
def test_sector_counts_equal_naive(spark, o_rows, e_rows):
    o, n = offres_df(spark, o_rows), networking_df(spark, e_rows)
    naive = (
        o.alias("o")
        .join(n.alias("n"), F.lower(F.col("o.secteur")) == F.lower(F.col("n.categorie")), "left")
        .groupBy("o.secteur")
        .agg(F.count("o.id").alias("nombre_offres"), F.count("n.id").alias("nombre_evenements"))
    )
    assert bag(views.sector_networking_view(o, n)) == bag(naive)


change_rows = st.lists(
    st.tuples(
        st.sampled_from(["INSERT", "UPDATE", "DELETE", "UPSERT", None]),
        st.sampled_from(["1", "2", "3", "9"]),
        st.one_of(st.none(), st.sampled_from(["Acme", "Acme SAS", "Borea", "Groupe Acme"])),
    ),
    max_size=12,
)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]), NAMES, SECTORS), max_size=4), change_rows)
def test_changes_equal_replay_and_company_law(spark, o_rows, c_rows):
    # Offer ids must be unique in offres: keep the first row per non-NULL id.
    seen, start = set(), []
    for i, nom, sect in o_rows:
        if i is None or i not in seen:
            start.append((i, nom, sect))
            seen.add(i)
    o = offres_df(spark, start)
    chg = spark.createDataFrame(
        [
            (seq, a, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=seq), i, "t", "d", "l", nom, "CDI", "D", "s", "x")
            for seq, (a, i, nom) in enumerate(c_rows)
        ],
        schemas.OFFER_CHANGES,
    )
    final, _ = replay(o.collect(), chg.collect())
    got = changes.apply_changes(o, chg)
    assert bag(got) == sorted(final, key=repr)
    integrated = o.withColumn("company_url", F.lit(None).cast("string"))
    ent = changes.company_table_after_changes(o, companies.company_dimension(integrated), chg)
    names = {r[4] for r in final if r[4] is not None}
    assert {r["nom"] for r in ent.collect()} == names and ent.count() == len(names)
