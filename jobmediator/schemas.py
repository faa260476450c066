"""Canonical and raw schemas.

The canonical tables keep the French table and column names of the mediated
schema because they are the public API: ad hoc SQL refers to them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

OFFER_COLUMNS = [
    "id",
    "intitule",
    "description",
    "lieu_travail_libelle",
    "entreprise_nom",
    "type_contrat",
    "experience_exige",
    "salaire_libelle",
    "secteur",
]

# Wrapped offers carry the career-site URL next to the offer columns; the URL
# only feeds the company table and is not stored in ``offres``.
WRAPPED_OFFER_COLUMNS = OFFER_COLUMNS + ["company_url"]

NETWORKING_COLUMNS = ["id", "nom", "timezone", "url", "date_debut", "categorie"]

TRANSPORT_COLUMNS = [
    "station",
    "trafic",
    "correspondance1",
    "correspondance2",
    "correspondance3",
    "correspondance4",
    "correspondance5",
    "ville",
]

OFFRES = T.StructType([T.StructField(c, T.StringType()) for c in OFFER_COLUMNS])
WRAPPED_OFFERS = T.StructType(
    [T.StructField(c, T.StringType()) for c in WRAPPED_OFFER_COLUMNS]
)
ENTREPRISE = T.StructType(
    [T.StructField("nom", T.StringType()), T.StructField("url", T.StringType())]
)
NETWORKING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("date_debut", T.DateType()),
        T.StructField("categorie", T.StringType()),
    ]
)
TRANSPORTS = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("trafic", T.LongType())]
    + [T.StructField(f"correspondance{i}", T.StringType()) for i in range(1, 6)]
    + [T.StructField("ville", T.StringType())]
)
TRIGGER_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("trigger_time", T.TimestampType()),
    ]
)

# ---------------------------------------------------------------- raw sources

# Feed A: a flat JSON array of offers.  Every key may be missing.
OFFER_FEED_FLAT = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in [
            "id",
            "title",
            "description",
            "location",
            "companyName",
            "companyUrl",
            "contractType",
            "experienceLevel",
            "salary",
            "sector",
            "postedAt",
        ]
    ]
)

# Feed B: envelopes of a paged search API; offers sit in ``resultats``.
PAGE_OFFER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("intitule", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField(
            "lieuTravail",
            T.StructType(
                [
                    T.StructField("libelle", T.StringType()),
                    T.StructField("codePostal", T.StringType()),
                ]
            ),
        ),
        T.StructField("entreprise", T.StructType([T.StructField("nom", T.StringType())])),
        T.StructField("typeContrat", T.StringType()),
        T.StructField("experienceExige", T.StringType()),
        T.StructField(
            "salaire",
            T.StructType(
                [
                    T.StructField("libelle", T.StringType()),
                    T.StructField("commentaire", T.StringType()),
                ]
            ),
        ),
        T.StructField("secteurActiviteLibelle", T.StringType()),
        T.StructField("dateCreation", T.StringType()),
    ]
)
OFFER_FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("resultats", T.ArrayType(PAGE_OFFER)),
    ]
)

EVENT_EXPORT_COLUMNS = [
    "event_id",
    "event_name",
    "timezone",
    "tickets_url",
    "start_date",
    "start_time",
    "end_date",
    "event_url",
    "summary",
    "is_online_event",
    "venue_city",
    "is_free",
    "page_number",
    "category_id",
    "category_name",
]
EVENT_EXPORTS = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_EXPORT_COLUMNS])

STATION_TRAFFIC_COLUMNS = [
    "rang",
    "reseau",
    "station",
    "trafic",
    "correspondance_1",
    "correspondance_2",
    "correspondance_3",
    "correspondance_4",
    "correspondance_5",
    "ville",
    "arrondissement",
]
STATION_TRAFFIC = T.StructType(
    [T.StructField(c, T.StringType()) for c in STATION_TRAFFIC_COLUMNS]
)

OFFER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("change_time", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in OFFER_COLUMNS]
)

RAW_SCHEMAS = {
    "offer_feed_flat": OFFER_FEED_FLAT,
    "offer_feed_pages": OFFER_FEED_PAGES,
    "event_exports": EVENT_EXPORTS,
    "station_traffic": STATION_TRAFFIC,
    "offer_changes": OFFER_CHANGES,
}
