"""Raw files (JSON array, JSON envelope, quoted CSV, semicolon CSV with BOM)
read back with the declared shapes.  Every row here is made up for the test."""

import json
import os

import pytest

from jobmediator import sources
from jobmediator.plans import ingest


def test_json_array_of_flat_offers(spark, scratch):
    path = os.path.join(scratch, "flat.json")
    offers = [
        {"id": "1", "title": "Dev", "location": "Lyon", "companyName": "Acme", "sector": "IT", "extra": 1},
        {"id": 2, "title": "Ops", "companyUrl": "https://example.org"},
    ]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(offers, f, indent=2)
    df = sources.read_offers_flat_json(spark, path)
    got = sorted((r["id"], r["title"], r["location"], r["companyUrl"]) for r in df.collect())
    assert got == [("1", "Dev", "Lyon", None), ("2", "Ops", None, "https://example.org")]


def test_json_envelope_nested_nulls(spark, scratch):
    path = os.path.join(scratch, "pages.json")
    page = {
        "page_id": 1,
        "requested_at": "2024-05-01T10:00:00Z",
        "resultats": [
            {"id": "X1", "intitule": "A", "lieuTravail": {"libelle": "Lyon"}, "salaire": {"libelle": "Selon profil"}},
            {"id": "X2", "entreprise": None, "salaire": {"commentaire": "40k"}},
        ],
    }
    empty = {"page_id": 2, "requested_at": "2024-05-02T10:00:00Z", "resultats": []}
    with open(path, "w", encoding="utf-8") as f:
        json.dump([page, empty], f, indent=2)
    pages = sources.read_offer_pages_json(spark, path)
    wrapped = sorted(tuple(r) for r in ingest.wrap_offer_pages(pages).select("id", "lieu_travail_libelle", "entreprise_nom", "salaire_libelle").collect())
    assert wrapped == [("X1", "Lyon", None, None), ("X2", None, None, "40k")]


def test_quoted_csv_by_header_name(spark, scratch):
    path = os.path.join(scratch, "events.csv")
    header = ",".join(f'"{h}"' for h in [
        "events.results.id", "events.results.url", "events.results.name", "events.results.timezone",
        "events.results.tickets_url", "events.results.start_date", "suggested_categories[0].name",
    ])
    lines = [
        header,
        '1,https://e/1,"Salon ""Tech""",Europe/Paris,https://t/1,2025-03-20,Formation',
        '2,https://e/2,"Two\nlines",Europe/Paris,https://t/2,2025-02-30,Conseil',
        "*** banner line ***",
    ]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = sources.read_event_export_csv(spark, path, sources.EVENT_EXPORT_HEADERS)
    nets, _ = ingest.integrate_events(raw)
    got = sorted((r["id"], r["nom"], r["url"], str(r["date_debut"]), r["categorie"]) for r in nets.collect())
    assert got == [
        ("1", 'Salon "Tech"', "https://t/1", "2025-03-20", "Formation"),
        ("2", "Two\nlines", "https://t/2", "None", "Conseil"),
    ]


def test_semicolon_csv_with_bom(spark, scratch):
    path = os.path.join(scratch, "stations.csv")
    text = (
        "﻿Rang;Réseau;Station;Trafic;Correspondance_1;Correspondance_2;Correspondance_3;"
        "Correspondance_4;Correspondance_5;Ville;Arrondissement pour Paris\n"
        "1;Métro;GARE;1234567;A;7bis;;;;Paris;10\n"
        "2;RER;PONT;765432;9;;;;;Créteil;\n"
        "3;RER;NUL;n.d.;;;;;;Créteil;\n"
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    raw = sources.read_station_traffic_csv(spark, path, sources.STATION_TRAFFIC_HEADERS)
    t, _ = ingest.integrate_stations(raw)
    got = sorted((r["station"], r["trafic"], r["correspondance2"], r["ville"]) for r in t.collect())
    assert got == [("GARE", 1234567, "7bis", "Paris"), ("NUL", None, None, "Créteil"), ("PONT", 765432, None, "Créteil")]


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "event_exports.csv")
    _write(folder, "a.csv", 'event_id,event_name,venue_city\n1,"Salon, ""A""",\n2,"",Lyon\n')
    _write(folder, "b.csv", 'venue_city,other,event_name,event_id\nParis,x,"Two\nlines",3\n')
    _write(folder, "empty.csv", "")
    _write(folder, "_notes.csv", "not data")
    got = sources.read_event_export_csv(spark, folder).select("event_id", "event_name", "venue_city", "summary").collect()
    expected = [("1", 'Salon, "A"', None, None), ("2", "", "Lyon", None), ("3", "Two\nlines", "Paris", None)]
    assert sorted(map(tuple, got)) == expected


def test_doubled_quotes_in_semicolon_csv(spark, scratch):
    _write(scratch, "s.csv", '\ufeffstation;ville\n"GARE ""X""";"Deux\nlignes"\n')
    got = sources.read_station_traffic_csv(spark, os.path.join(scratch, "s.csv")).select("station", "ville").collect()
    assert [tuple(r) for r in got] == [('GARE "X"', "Deux\nlignes")]


@pytest.mark.parametrize("text", ["event_id,event_name\n1,a,b\n", "event_id,event_name,summary\n1,a\n", "name,summary\na,b\n"])
def test_malformed_csv_fails(spark, scratch, text):
    _write(scratch, "e.csv", text)
    with pytest.raises(Exception, match="header"):
        sources.read_event_export_csv(spark, os.path.join(scratch, "e.csv")).count()


def test_parquet_source_missing_a_key(spark, scratch):
    from jobmediator import schemas

    # A made-up feed that never sends companyUrl nor postedAt.
    rows = [("1", "Dev", "d", "Lyon", "Acme", "CDI", "D", "30k", "IT")]
    cols = ["id", "title", "description", "location", "companyName", "contractType", "experienceLevel", "salary", "sector"]
    spark.createDataFrame(rows, cols).write.parquet(os.path.join(scratch, "offer_feed_flat.parquet"))
    df = sources.read_source(spark, scratch, "offer_feed_flat")
    assert df.schema == schemas.OFFER_FEED_FLAT
    assert [tuple(r) for r in df.select("id", "companyUrl", "postedAt").collect()] == [("1", None, None)]
