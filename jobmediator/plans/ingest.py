"""Ingestion: map each raw source onto the canonical tables.

Wrappers only rename and flatten; values pass through untouched (no
trimming, case change or parsing) except where a column is typed: the event
start date and the yearly station traffic.  Each table then has its key
checked: rows equal in every column count once, and a key carried by two or
more different rows is quarantined with all its rows instead of letting an
arbitrary version win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.functions.dates import parse_iso_date
from jobmediator.functions.numbers import is_whole_number, parse_whole_number
from jobmediator.functions.text import trim_space
from jobmediator.operators.joins import mark_listed
from jobmediator.operators.quality import conflicting_keys, key_violations, quarantine_by_key

# ------------------------------------------------------------------ offers


def wrap_offers_flat(flat: DataFrame) -> DataFrame:
    """Feed A renamed to the canonical offer columns, plus ``company_url``."""
    return flat.select(
        F.col("id").alias("id"),
        F.col("title").alias("intitule"),
        F.col("description").alias("description"),
        F.col("location").alias("lieu_travail_libelle"),
        F.col("companyName").alias("entreprise_nom"),
        F.col("contractType").alias("type_contrat"),
        F.col("experienceLevel").alias("experience_exige"),
        F.col("salary").alias("salaire_libelle"),
        F.col("sector").alias("secteur"),
        F.col("companyUrl").alias("company_url"),
    )


def unnest_offer_pages(pages: DataFrame) -> DataFrame:
    """One row per offer inside the paged feed's envelopes.

    ``posexplode`` gives the 0-based position and drops empty or NULL lists;
    refetched pages give their offers again.  Struct fields are flattened and
    a NULL struct gives NULL fields.
    """
    e = pages.select(
        "page_id",
        "requested_at",
        F.posexplode("resultats").alias("position", "o"),
    )
    return e.select(
        "page_id",
        "requested_at",
        F.col("position").cast("int").alias("position"),
        F.col("o.id").alias("id"),
        F.col("o.intitule").alias("intitule"),
        F.col("o.description").alias("description"),
        F.col("o.lieuTravail.libelle").alias("lieu_travail_libelle"),
        F.col("o.lieuTravail.codePostal").alias("code_postal"),
        F.col("o.entreprise.nom").alias("entreprise_nom"),
        F.col("o.typeContrat").alias("type_contrat"),
        F.col("o.experienceExige").alias("experience_exige"),
        F.col("o.salaire.libelle").alias("salaire_libelle"),
        F.col("o.salaire.commentaire").alias("salaire_commentaire"),
        F.col("o.secteurActiviteLibelle").alias("secteur"),
        F.col("o.dateCreation").alias("date_creation"),
    )


def wrap_offer_pages(pages: DataFrame) -> DataFrame:
    """Feed B flattened to the canonical offer columns.

    The salary text is the envelope's ``salaire.commentaire`` (never its
    ``libelle``), and feed B carries no career-site URL.
    """
    e = pages.select(F.explode("resultats").alias("o"))
    return e.select(
        F.col("o.id").alias("id"),
        F.col("o.intitule").alias("intitule"),
        F.col("o.description").alias("description"),
        F.col("o.lieuTravail.libelle").alias("lieu_travail_libelle"),
        F.col("o.entreprise.nom").alias("entreprise_nom"),
        F.col("o.typeContrat").alias("type_contrat"),
        F.col("o.experienceExige").alias("experience_exige"),
        F.col("o.salaire.commentaire").alias("salaire_libelle"),
        F.col("o.secteurActiviteLibelle").alias("secteur"),
        F.lit(None).cast("string").alias("company_url"),
    )


def wrapped_offers(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Both feeds wrapped and appended, repeats kept."""
    return wrap_offers_flat(flat).unionByName(wrap_offer_pages(pages))


def integrate_offers(flat: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The integrated offers (with ``company_url``) and the quarantined rows.

    Rows equal in all ten columns count once; an id with two or more different
    rows is quarantined with all of them.  Rows with a NULL id are kept.

    Most ids occur once.  Their rows, long texts included, are taken as they are
    read; only rows whose id repeats or is NULL are shuffled and compared.
    """
    rows = wrapped_offers(flat, pages)
    marked = mark_listed(rows, "id", key_violations(rows, "id"))
    compared = F.col("_listed") | F.col("id").isNull()
    clean, quarantined = quarantine_by_key(marked.where(compared).drop("_listed"), "id")
    return marked.where(~compared).drop("_listed").unionByName(clean), quarantined


def offres_table(integrated: DataFrame) -> DataFrame:
    """The ``offres`` table: the integrated offers without ``company_url``."""
    return integrated.select(*schemas.OFFER_COLUMNS)


def offer_key_violations(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Offer ids carried by two or more wrapped records (copies counted)."""
    return key_violations(wrapped_offers(flat, pages), "id")


def offer_id_conflicts(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Offer ids with two or more distinct wrapped rows: versions and rows."""
    return conflicting_keys(wrapped_offers(flat, pages), "id")


# ------------------------------------------------------------------ events

_EVENT_PAYLOAD = [c for c in schemas.EVENT_EXPORT_COLUMNS if c != "event_id"]


def is_banner(events: DataFrame):
    """A banner record: every column but ``event_id`` is NULL."""
    return F.coalesce(*[F.col(c) for c in _EVENT_PAYLOAD]).isNull()


def wrap_events(events: DataFrame) -> DataFrame:
    """Non-banner export records mapped to the ``networking`` columns.

    ``url`` is the ticket page (not the event page); the start date is read
    as an ISO calendar day and becomes NULL when unreadable.
    """
    return events.where(~is_banner(events)).select(
        F.col("event_id").alias("id"),
        F.col("event_name").alias("nom"),
        F.col("timezone").alias("timezone"),
        F.col("tickets_url").alias("url"),
        parse_iso_date("start_date").alias("date_debut"),
        F.col("category_name").alias("categorie"),
    )


def integrate_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``networking`` table and the quarantined rows (conflicting ids)."""
    clean, quarantined = quarantine_by_key(wrap_events(events), "id")
    return clean.where(F.col("id").isNotNull()), quarantined


def event_banners(events: DataFrame) -> DataFrame:
    return events.where(is_banner(events))


def event_key_violations(events: DataFrame) -> DataFrame:
    """Event ids occurring in two or more non-banner records."""
    return key_violations(events.where(~is_banner(events)), "event_id", "id")


def event_record_issues(events: DataFrame) -> DataFrame:
    """Per event id, the records that are banners, conflicting or badly dated.

    A record may be both ``conflicting_id`` and ``bad_date``; a banner is only
    a banner.  ``bad_date`` means the trimmed start date is non-empty and not a
    valid ISO calendar day.
    """
    conflicts = conflicting_keys(wrap_events(events), "id").select(
        F.col("id").alias("event_id"), F.lit(True).alias("_conflict")
    )
    banner = is_banner(events)
    start = trim_space("start_date")
    bad_date = start.isNotNull() & (start != "") & parse_iso_date("start_date").isNull()
    flagged = events.select("event_id", banner.alias("_banner"), bad_date.alias("_bad_date")).join(
        conflicts, "event_id", "left"
    )
    issues = F.when(F.col("_banner"), F.array(F.lit("banner"))).otherwise(
        F.array_compact(
            F.array(
                F.when(F.col("_conflict").isNotNull(), F.lit("conflicting_id")),
                F.when(F.col("_bad_date"), F.lit("bad_date")),
            )
        )
    )
    return (
        flagged.select(F.col("event_id").alias("record_id"), F.explode(issues).alias("issue"))
        .groupBy("record_id", "issue")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------- stations


def wrap_stations(stations: DataFrame) -> DataFrame:
    """Station records mapped to the ``transports`` columns.

    ``trafic`` becomes a 64-bit integer when the text is an optional sign and
    digits (outer white space ignored), else NULL; line codes stay text.
    """
    return stations.select(
        F.col("station"),
        parse_whole_number("trafic").alias("trafic"),
        *[F.col(f"correspondance_{i}").alias(f"correspondance{i}") for i in range(1, 6)],
        F.col("ville"),
    )


def integrate_stations(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``transports`` table and the quarantined rows (conflicting names)."""
    clean, quarantined = quarantine_by_key(wrap_stations(stations), "station")
    return clean.where(F.col("station").isNotNull()), quarantined


def station_key_violations(stations: DataFrame) -> DataFrame:
    """Station names occurring in two or more records."""
    return key_violations(stations, "station")


def invalid_station_traffic(stations: DataFrame) -> DataFrame:
    """Station records whose yearly traffic is not a whole number."""
    return stations.where(~is_whole_number("trafic")).select(
        "station", "reseau", F.col("trafic").alias("trafic_brut")
    )
