"""Known results on small hand-made tables."""

from pyspark.sql import functions as F

import golden as G
from jobmediator.plans import changes, companies, views


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_company_dimension_keeps_smallest_url(spark):
    got = rows(companies.company_dimension(G.wrapped(spark)), "nom", "url")
    assert got == [("Acme Labs", "https://example.org/acme"), ("Borea", None)]


def test_company_rows_as_loaded_has_repeats(spark):
    assert companies.company_rows_as_loaded(G.wrapped(spark)).count() == 6


def test_offres_view_one_row_per_offer(spark):
    w = G.wrapped(spark)
    assert views.offres_view(G.offres(spark), companies.company_dimension(w)).count() == 5
    assert views.offres_view(G.offres(spark), companies.company_rows_as_loaded(w)).count() == 9


def test_sector_matches_ignore_case_and_never_null(spark):
    v = views.offres_networking_view(G.offres(spark), G.networking(spark))
    pairs = sorted((r["id"], r["event_url"][-1]) for r in v.collect())
    assert pairs == [("A1", "1"), ("A2", "2"), ("A2", "3"), ("A3", "2"), ("A3", "3")]


def test_transport_view_order_and_folding(spark):
    v = views.offres_transport_view(G.offres(spark), G.transports(spark))
    assert [(r["id"], r["station"]) for r in v.collect()] == [
        ("A1", "SUD"), ("B1", "SUD"), ("A1", "NORD"), ("B1", "NORD"), ("A3", "LAC"),
    ]
    ascii_v = views.offres_transport_view(G.offres(spark), G.transports(spark), mode="ascii")
    assert "A3" not in {r["id"] for r in ascii_v.collect()}


def test_company_event_counts_add_up_and_wildcards(spark):
    v = views.recrutement_networking_view(G.offres(spark), G.networking(spark))
    got = rows(v, "entreprise_nom", "nombres_offres", "event_name", "date_debut")
    assert got == [("Acme Labs", 4, "acme", G.D(2024, 1, 15)), ("Borea", 2, "B_rea", G.D(2024, 1, 14))]
    lit = views.recrutement_networking_view(G.offres(spark), G.networking(spark), literal=True)
    assert "Borea" not in {r["entreprise_nom"] for r in lit.collect()}
    total = views.company_event_match_total(G.offres(spark), G.networking(spark)).collect()
    assert [r["nombres_offres"] for r in total] == [6]


def test_sector_counts_are_pair_counts(spark):
    v = views.sector_networking_view(G.offres(spark), G.networking(spark))
    got = rows(v.fillna("<null>", ["secteur"]), "secteur", "nombre_offres", "nombre_evenements")
    assert got == sorted(
        [("Conseil", 2, 2), ("conseil", 2, 2), ("Formation", 1, 1), ("Industrie", 1, 0), ("<null>", 1, 0)]
    )


def test_recent_matches_inclusive_cutoff(spark):
    v = views.recent_networking_offres_view(G.offres(spark), G.networking(spark), as_of=G.AS_OF)
    assert sorted((r["id"], r["event_name"]) for r in v.collect()) == [("A1", "acme"), ("A2", "Forum"), ("A3", "Forum")]


def test_company_sector_city_null_group(spark):
    v = views.company_sector_city_view(G.offres(spark))
    got = rows(v.fillna("<null>", ["entreprise_nom"]), "entreprise_nom", "nombre_villes", "nombre_secteurs")
    assert got == [("<null>", 0, 0), ("Acme Labs", 2, 2), ("Borea", 2, 2)]


def test_training_events_keyword_is_substring(spark):
    v = views.formation_events_view(G.offres(spark), G.networking(spark))
    assert sorted((r["id"], r["url"][-1]) for r in v.collect()) == [("A1", "1"), ("A1", "4"), ("A2", "1"), ("A2", "4")]


def test_register_new_companies(spark):
    ent = companies.company_dimension(G.wrapped(spark))
    chg = G.changes(spark, [(1, "INSERT", "C1", "Cirrus"), (2, "INSERT", "C2", "Cirrus")])
    got = rows(companies.register_companies(ent, changes.inserted_names(chg)), "nom", "url")
    assert ("Cirrus", None) in got and len(got) == 3


def test_prune_ignores_or_honours_anonymous_offers(spark):
    ent = companies.company_dimension(G.wrapped(spark))
    remaining = G.offres(spark).where(~F.col("id").isin("A3", "B1"))
    assert {r["nom"] for r in companies.prune_companies(ent, remaining).collect()} == {"Acme Labs"}
    strict = companies.prune_companies(ent, remaining, nulls="sql")
    assert {r["nom"] for r in strict.collect()} == {"Acme Labs", "Borea"}


def test_rename_alone_and_through_changes(spark):
    ent = companies.company_dimension(G.wrapped(spark))
    chg = G.changes(spark, [(1, "UPDATE", "A1", "Acme Group")])
    alone = rows(changes.propagate_renames(G.offres(spark), ent, chg), "nom", "url")
    assert alone == [("Acme Group", "https://example.org/acme"), ("Borea", None)]
    after = changes.company_table_after_changes(G.offres(spark), ent, chg)
    assert rows(after, "nom", "url") == [
        ("Acme Group", "https://example.org/acme"), ("Acme Labs", None), ("Borea", None),
    ]


def test_update_of_missing_offer_does_nothing_and_insert_replaces(spark):
    chg = G.changes(
        spark,
        [
            (1, "UPDATE", "Z9", "Ghost"),  # no such offer: ignored
            (2, "INSERT", "A2", "Acme Labs SAS"),  # replaces the row
            (3, "DELETE", "B1", None),
            (4, "UPDATE", "B1", "Borea SAS"),  # deleted just before: ignored
            (5, "UPSERT", "A1", "Nope"),  # invalid action: set aside
        ],
    )
    out = changes.apply_changes(G.offres(spark), chg)
    got = {r["id"]: r["entreprise_nom"] for r in out.collect()}
    assert got == {"A1": "Acme Labs", "A2": "Acme Labs SAS", "A3": "Borea", "B2": None}
