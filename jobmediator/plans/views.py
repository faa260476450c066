"""The mediated views that cross offers with companies, events and stations.

Each view is a function from the integrated tables to a lazy DataFrame; the
catalog module registers them by name for ad hoc SQL.  Free-text matches use
the operators in :mod:`jobmediator.operators`: case-folded equi-joins for
sector against category, and the gram-indexed containment join for "label
contains city" and "company contains event name".  Aggregates that would
otherwise run over a many-to-many join are computed on each side first and
multiplied, which gives the same pair counts without materialising the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmediator.functions.dates import cutoff
from jobmediator.functions.text import fold
from jobmediator.operators.skew import lookup_join, pair_join
from jobmediator.operators.substring import containment_pairs

VIEW_NAMES = [
    "offres_view",
    "offres_networking_view",
    "offres_transport_view",
    "recrutement_networking_view",
    "sector_networking_view",
    "recent_networking_offres_view",
    "company_sector_city_view",
    "formation_events_view",
]

OFFRES_VIEW_COLUMNS = [
    "id",
    "intitule",
    "description",
    "lieu_travail_libelle",
    "entreprise_nom",
    "entreprise_url",
    "type_contrat",
    "experience_exige",
    "salaire_libelle",
    "secteur",
]


def offres_view(offres: DataFrame, entreprise: DataFrame) -> DataFrame:
    """Every offer with the URL of the company whose name equals its own.

    Left join on the exact name; with a company table keyed by name the row
    count equals that of ``offres``.  Companies holding many offers and
    anonymous offers are kept off the shuffle (see
    :func:`~jobmediator.operators.skew.lookup_join`).  Given the as-loaded company table (which
    repeats names) offers of named companies repeat accordingly.
    """
    e = entreprise.select(F.col("nom").alias("_nom"), F.col("url").alias("entreprise_url"))
    j = lookup_join(offres, e, "entreprise_nom", "_nom", "left")
    return j.select(*OFFRES_VIEW_COLUMNS)


def _events_by_category(networking: DataFrame) -> DataFrame:
    return networking.select(
        F.col("nom").alias("event_name"),
        F.col("url").alias("event_url"),
        "date_debut",
        fold("categorie").alias("_k"),
    )


def _sector_pairs(offres: DataFrame, events: DataFrame) -> DataFrame:
    """Offers joined to events of their (folded) sector.

    The output holds every offer-event pair of a sector, far more rows than
    the tables, so the pairs of a large sector are made by several tasks.
    """
    o = offres.select("id", "intitule", "secteur", fold("secteur").alias("_k"))
    return pair_join(o, events.withColumnRenamed("_k", "_ek"), "_k", "_ek")


def offres_networking_view(offres: DataFrame, networking: DataFrame) -> DataFrame:
    """Offer-event pairs whose sector equals the event category, ignoring case."""
    return _sector_pairs(offres, _events_by_category(networking)).select(
        "id", "intitule", "secteur", "event_name", "event_url", "date_debut"
    )


def recent_networking_offres_view(
    offres: DataFrame, networking: DataFrame, as_of=None, days: int = 30
) -> DataFrame:
    """Sector matches with events starting on or after ``as_of - days``.

    There is no upper bound, so upcoming events pass; a NULL date fails.  The
    date filter runs on the event side before the join.
    """
    recent = networking.where(F.col("date_debut") >= cutoff(as_of, days))
    return _sector_pairs(offres, _events_by_category(recent)).select(
        "id", "intitule", "secteur", "event_name", "date_debut"
    )


def _stations_by_label(offres: DataFrame, transports: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """The offers with their folded label ``t``, and ``_t, station, trafic``: per
    distinct label, the stations of each city that it contains."""
    o = offres.select("id", "intitule", "lieu_travail_libelle", fold("lieu_travail_libelle", mode).alias("t"))
    s = transports.select("station", "trafic", fold("ville", mode).alias("n"))
    pairs = containment_pairs(o.select("t"), s.select("n")).select(F.col("t").alias("_t"), "n")
    return o, pairs.join(s, "n").drop("n")


def station_pairs(offres: DataFrame, transports: DataFrame, mode: str = "unicode") -> DataFrame:
    """Offer-station pairs where the folded label contains the folded city.

    Returns ``id, intitule, lieu_travail_libelle, station, trafic``.  The
    containment test runs on distinct labels and distinct cities; the matches
    are then joined back to stations and offers by equality.
    """
    o, stations = _stations_by_label(offres, transports, mode)
    return pair_join(o, stations, "t", "_t").select("id", "intitule", "lieu_travail_libelle", "station", "trafic")


def _traffic_sections(o: DataFrame, stations: DataFrame, sections: int) -> DataFrame:
    """Per label, lists ``_stations`` of the stations in each section of the traffic.

    Sections are numbered from the busiest stations down and give about equally
    many offer-station pairs.  Traffic that fills sections of its own, and unknown
    traffic, is ``_tied``: nothing else is in its section, and each list holds one
    station.
    """
    offers = o.where(F.col("t").isNotNull()).groupBy(F.col("t").alias("_label")).agg(F.count(F.lit(1)).alias("_offers"))
    shares = F.array(*[F.lit(i / sections) for i in range(1, sections)])
    limits = stations.join(offers, F.col("_t") == F.col("_label")).agg(
        F.percentile("trafic", shares, F.col("_offers")).cast("array<bigint>").alias("_limits")
    )
    above = F.size(F.filter("_limits", lambda limit: limit > F.col("trafic")))
    equal = F.size(F.filter("_limits", lambda limit: limit == F.col("trafic")))
    tied = F.col("trafic").isNull() | (equal > 1)
    section = F.when(F.col("trafic").isNull(), 2 * sections).otherwise(2 * above + tied.cast("int"))
    found = stations.withColumn("_limits", limits.scalar()).select("*", section.alias("_section"), tied.alias("_tied"))
    return found.groupBy("_t", "_section", "_tied", F.when(F.col("_tied"), F.col("station")).alias("_alone")).agg(
        F.collect_list(F.struct("station", "trafic")).alias("_stations")
    )


def offres_transport_view(offres: DataFrame, transports: DataFrame, mode: str = "unicode") -> DataFrame:
    """Stations of the city each workplace label names, busiest first.

    Ordered by traffic descending (NULL last), then offer id and station
    (then title and label, so that offers without an id sort deterministically).
    ``mode='ascii'`` folds only A-Z, so accented capitals stay distinct.

    The offers of a large city have hundreds of stations each.  Sorting the pairs
    would shuffle an offer once per station; here it travels once per section of
    the traffic, and its pairs are made where they are sorted.
    """
    tasks = int(offres.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    o, stations = _stations_by_label(offres, transports, mode)
    # Pairs of equal traffic are ordered by id, so that their section can be cut by id.
    place = [F.col("_section").asc(), F.col("_cut").asc_nulls_last()]
    cut = F.when(F.col("_tied"), F.col("id")).alias("_cut")
    # What the offers of a label share comes first: rows that begin alike compress well.
    dealt = (
        pair_join(o, _traffic_sections(o, stations, tasks), "t", "_t")
        .select("_section", cut, "_stations", "lieu_travail_libelle", "id", "intitule")
        .repartitionByRange(tasks, *place)
    )
    pairs = dealt.select("id", "intitule", "lieu_travail_libelle", "_section", "_cut", F.inline("_stations"))
    return pairs.orderBy(
        *place,
        F.col("trafic").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("station").asc_nulls_last(),
        F.col("intitule").asc_nulls_last(),
        F.col("lieu_travail_libelle").asc_nulls_last(),
    ).select("id", "intitule", "lieu_travail_libelle", "station", "trafic")


def _company_event_counts(offres: DataFrame, networking: DataFrame, literal: bool) -> DataFrame:
    """``entreprise_nom, event_name, date_debut, nombres_offres`` for matches.

    Offers are first counted per company (non-NULL ids) and events per
    (name, date); a matched pair contributes the product, which equals the
    number of (offer, event) pairs without building them.
    """
    companies = (
        offres.where(F.col("entreprise_nom").isNotNull())
        .groupBy("entreprise_nom")
        .agg(F.count("id").alias("_offers"))
        .withColumn("t", fold("entreprise_nom"))
    )
    events = (
        networking.where(F.col("nom").isNotNull())
        .groupBy("nom", "date_debut")
        .agg(F.count(F.lit(1)).alias("_events"))
        .withColumn("n", fold("nom"))
    )
    pairs = containment_pairs(companies.select("t"), events.select("n"), literal=literal)
    return (
        companies.join(pairs, "t")
        .join(events, "n")
        .select(
            "entreprise_nom",
            (F.col("_offers") * F.col("_events")).alias("nombres_offres"),
            F.col("nom").alias("event_name"),
            "date_debut",
        )
    )


def recrutement_networking_view(offres: DataFrame, networking: DataFrame, literal: bool = False) -> DataFrame:
    """Offer count per company and event, where the company contains the
    event name (``%`` and ``_`` wildcards unless ``literal``).  Events sharing
    a name and date add up in one row."""
    return _company_event_counts(offres, networking, literal)


def company_event_match_total(offres: DataFrame, networking: DataFrame) -> DataFrame:
    """Total number of company-event matches; always exactly one row."""
    return _company_event_counts(offres, networking, literal=False).agg(
        F.coalesce(F.sum("nombres_offres"), F.lit(0)).cast("bigint").alias("nombres_offres")
    )


def sector_networking_view(offres: DataFrame, networking: DataFrame) -> DataFrame:
    """Per exact sector, offer and event counts over the sector-category left join.

    These are pair counts of the join: with n offers (n_id with an id) and m
    matching events a sector has ``n_id * max(m, 1)`` offers and ``n * m``
    events.  Both sides are aggregated first, so no pair is materialised.
    """
    o = offres.groupBy("secteur").agg(
        F.count("id").alias("_ids"), F.count(F.lit(1)).alias("_rows")
    ).withColumn("_k", fold("secteur"))
    e = (
        networking.where(F.col("categorie").isNotNull())
        .groupBy(fold("categorie").alias("_k"))
        .agg(F.count("id").alias("_m"))
    )
    j = o.join(e, "_k", "left").select(
        "secteur",
        (F.col("_ids") * F.greatest(F.coalesce("_m", F.lit(0)), F.lit(1))).alias("nombre_offres"),
        (F.col("_rows") * F.coalesce("_m", F.lit(0))).alias("nombre_evenements"),
    )
    return j.orderBy(
        F.col("nombre_offres").desc(), F.col("nombre_evenements").desc(), F.col("secteur").asc_nulls_last()
    )


def company_sector_city_view(offres: DataFrame) -> DataFrame:
    """Per company (NULL is a group), distinct workplace labels and sectors."""
    return (
        offres.groupBy("entreprise_nom")
        .agg(
            F.count_distinct("lieu_travail_libelle").alias("nombre_villes"),
            F.count_distinct("secteur").alias("nombre_secteurs"),
        )
        .orderBy(
            F.col("nombre_villes").desc(),
            F.col("nombre_secteurs").desc(),
            F.col("entreprise_nom").asc_nulls_last(),
        )
    )


def formation_events_view(offres: DataFrame, networking: DataFrame, keyword: str = "formation") -> DataFrame:
    """Offers whose company name contains the name of a training event.

    Training events are those whose folded category contains ``keyword`` as a
    plain substring; they are filtered before the containment join.
    """
    training = networking.where(fold("categorie").contains(keyword)).select(
        F.col("nom").alias("event_name"), "date_debut", "url", fold("nom").alias("n")
    )
    o = offres.select("id", "intitule", "entreprise_nom", fold("entreprise_nom").alias("t"))
    pairs = containment_pairs(o.select("t"), training.select("n")).select(F.col("t").alias("_t"), "n")
    return pair_join(o, pairs.join(training, "n").drop("n"), "t", "_t").select(
        "id", "intitule", "entreprise_nom", "event_name", "date_debut", "url"
    )


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps n
    rows), so only n rows per partition travel; the rank is numbered on those
    n rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def preview_recent_matches(offres: DataFrame, networking: DataFrame, as_of=None, n: int = 10) -> DataFrame:
    """The first ``n`` recent sector matches in a fixed order, numbered.

    A match among the first ``n`` joins one of the first ``n`` offers of its
    sector to one of the first ``n`` events, so only those are joined.
    """
    latest = [F.col("date_debut").desc_nulls_last()]
    offer = [F.col("id").asc_nulls_last()]
    event = [F.col("event_name").asc_nulls_last()]
    ties = [F.col("intitule").asc_nulls_last(), F.col("secteur").asc_nulls_last()]

    def first(rows: DataFrame, order: list) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("_k").orderBy(*order))
        return rows.where(F.col("_k").isNotNull()).withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")

    recent = _events_by_category(networking.where(F.col("date_debut") >= cutoff(as_of, 30)))
    offers = offres.select("id", "intitule", "secteur", fold("secteur").alias("_k"))
    matches = first(offers, offer + ties).join(first(recent, latest + event), "_k")
    return ranked(matches, latest + offer + event + ties, n).select(
        F.col("rank").cast("int"), "id", "intitule", "secteur", "event_name", "date_debut"
    )


def build_views(tables: dict, as_of=None) -> dict:
    """All eight views over ``tables`` (``offres``, ``entreprise``,
    ``networking``, ``transports``)."""
    o, e, n, t = tables["offres"], tables["entreprise"], tables["networking"], tables["transports"]
    return {
        "offres_view": offres_view(o, e),
        "offres_networking_view": offres_networking_view(o, n),
        "offres_transport_view": offres_transport_view(o, t),
        "recrutement_networking_view": recrutement_networking_view(o, n),
        "sector_networking_view": sector_networking_view(o, n),
        "recent_networking_offres_view": recent_networking_offres_view(o, n, as_of),
        "company_sector_city_view": company_sector_city_view(o),
        "formation_events_view": formation_events_view(o, n),
    }
