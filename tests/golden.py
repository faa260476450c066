"""Small hand-made tables with known results (all rows are made up)."""

import datetime as dt

from jobmediator import schemas

D = dt.date

WRAPPED = [
    # id, lieu_travail_libelle, entreprise_nom, secteur, company_url
    ("A1", "75 - PARIS 11", "Acme Labs", "Formation", "https://example.org/acme"),
    ("A2", "Lyon", "Acme Labs", "Conseil", "https://example.org/acme"),
    ("A3", "94 - CRÉTEIL", "Borea", "conseil", None),
    ("B1", "Cormeilles-en-Parisis", "Borea", "Industrie", None),
    ("B2", None, None, None, None),
]

NETWORKING = [
    ("1", "acme", D(2024, 1, 15), "FORMATION"),
    ("2", "B_rea", D(2024, 1, 14), "Conseil"),
    ("3", "Forum", D(2024, 3, 1), "conseil"),
    ("4", "acme", D(2024, 1, 15), "Formation continue"),
    ("5", None, None, None),
]

TRANSPORTS = [
    ("NORD", 900, "Paris"),
    ("SUD", 10000, "Paris"),
    ("LAC", 500, "Créteil"),
    ("VIDE", 7, None),
]

AS_OF = D(2024, 2, 14)


def wrapped(spark):
    rows = [
        (i, f"Poste {i}", f"Offre {i}", lieu, nom, "CDI", "D", "30k", sect, url)
        for i, lieu, nom, sect, url in WRAPPED
    ]
    return spark.createDataFrame(rows, schemas.WRAPPED_OFFERS)


def offres(spark):
    return wrapped(spark).select(*schemas.OFFER_COLUMNS)


def networking(spark):
    rows = [(i, nom, "Europe/Paris", f"https://example.org/e/{i}", d, cat) for i, nom, d, cat in NETWORKING]
    return spark.createDataFrame(rows, schemas.NETWORKING)


def transports(spark):
    rows = [(s, t, "1", None, None, None, None, v) for s, t, v in TRANSPORTS]
    return spark.createDataFrame(rows, schemas.TRANSPORTS)


def changes(spark, rows):
    """Change records ``(seq, action, id, entreprise_nom)``; other columns filled."""
    full = [
        (seq, action, dt.datetime(2024, 1, 1) + dt.timedelta(hours=seq), i, f"Poste {i}", f"Offre {i}",
         "Lyon", nom, "CDI", "D", "30k", "Conseil")
        for seq, action, i, nom in rows
    ]
    return spark.createDataFrame(full, schemas.OFFER_CHANGES)
