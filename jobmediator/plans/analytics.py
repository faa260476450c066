"""Reports a job seeker or a data steward reads off the integrated tables.

Where a report only needs counts or sums over offer-station or offer-event
pairs, it aggregates each side per join key first (per folded workplace
label, per folded category) and joins the aggregates, so the pairs are never
materialised.  Offers are joined to those per-key aggregates with
:func:`~jobmediator.operators.skew.lookup_join`, so a label or sector shared
by a large share of the offers does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmediator.functions.dates import cutoff, month_start
from jobmediator.functions.salary import yearly_salary
from jobmediator.functions.text import fold, label_key, place_key
from jobmediator.operators.skew import lookup_join
from jobmediator.operators.substring import containment_pairs
from jobmediator.plans.views import ranked


def _label_city_pairs(offres: DataFrame, transports: DataFrame) -> DataFrame:
    """Matched (folded label ``t``, folded city ``n``) pairs."""
    return containment_pairs(
        offres.select(fold("lieu_travail_libelle").alias("t")), transports.select(fold("ville").alias("n"))
    )


def top_stations_per_offer(offres: DataFrame, transports: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest stations of the city each offer's label names.

    Stations are ranked per city, then per distinct label, so only ``k`` of
    them are joined to the offers.
    """
    o = offres.where(F.col("id").isNotNull()).select("id", fold("lieu_travail_libelle").alias("t"))
    busiest = [F.col("trafic").desc_nulls_last(), F.col("station").asc_nulls_last()]

    def first(rows: DataFrame, key: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(key).orderBy(*busiest))
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    s = transports.where(F.col("ville").isNotNull()).select("station", "trafic", fold("ville").alias("n"))
    near = _label_city_pairs(offres, transports).join(first(s, "n").drop("rank"), "n")
    near = first(near.select(F.col("t").alias("_t"), "station", "trafic"), "_t")
    return lookup_join(o, near, "t", "_t", "inner").select("id", "rank", "station", "trafic")


def offers_per_station(offres: DataFrame, transports: DataFrame) -> DataFrame:
    """Per station, the number of distinct offer ids whose label names its city.

    Non-NULL ids are unique in ``offres``, so the distinct count is a sum of
    per-label counts over the labels that contain the city.
    """
    per_label = (
        offres.where(F.col("id").isNotNull())
        .groupBy(fold("lieu_travail_libelle").alias("t"))
        .agg(F.count("id").alias("_ids"))
    )
    pairs = _label_city_pairs(offres, transports)
    per_city = pairs.join(per_label, "t").groupBy("n").agg(F.sum("_ids").alias("_ids"))
    s = transports.select("station", "ville", "trafic", fold("ville").alias("n"))
    return s.join(per_city, "n", "left").select(
        "station", "ville", "trafic", F.coalesce("_ids", F.lit(0)).cast("bigint").alias("nombre_offres")
    )


def city_transport_summary(transports: DataFrame) -> DataFrame:
    """Per exact city: stations, total yearly entries, stations without a figure."""
    return (
        transports.where(F.col("ville").isNotNull())
        .groupBy("ville")
        .agg(
            F.count(F.lit(1)).alias("nombre_stations"),
            F.sum("trafic").alias("trafic_total"),
            F.count(F.when(F.col("trafic").isNull(), F.lit(1))).alias("stations_sans_trafic"),
        )
    )


def offers_without_station(offres: DataFrame, transports: DataFrame) -> DataFrame:
    """Offers whose workplace label names no station city (NULL labels included)."""
    matched = _label_city_pairs(offres, transports).select(F.col("t").alias("_t")).distinct()
    o = offres.select("id", "lieu_travail_libelle", fold("lieu_travail_libelle").alias("t"))
    flagged = lookup_join(o, matched.withColumn("_matched", F.lit(True)), "t", "_t", "left")
    return flagged.where(F.col("_matched").isNull()).select("id", "lieu_travail_libelle")


def _recent_events_per_category(networking: DataFrame, as_of, days: int = 30) -> DataFrame:
    return (
        networking.where((F.col("date_debut") >= cutoff(as_of, days)) & F.col("categorie").isNotNull())
        .groupBy(fold("categorie").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_events"))
    )


def offer_context_summary(offres: DataFrame, networking: DataFrame, transports: DataFrame, as_of=None) -> DataFrame:
    """Per offer: matched stations, their total traffic and recent sector events."""
    pairs = _label_city_pairs(offres, transports)
    s = transports.select("trafic", fold("ville").alias("n"))
    per_label = pairs.join(s, "n").groupBy(F.col("t").alias("_t")).agg(
        F.count(F.lit(1)).alias("_stations"), F.sum("trafic").alias("_traffic")
    )
    events = _recent_events_per_category(networking, as_of).withColumnRenamed("_k", "_ek")
    o = offres.where(F.col("id").isNotNull()).select(
        "id", fold("lieu_travail_libelle").alias("t"), fold("secteur").alias("_k")
    )
    with_stations = lookup_join(o, per_label, "t", "_t", "left")
    return (
        lookup_join(with_stations, events, "_k", "_ek", "left", keys=o)
        .select(
            "id",
            F.coalesce("_stations", F.lit(0)).cast("bigint").alias("nombre_stations"),
            F.col("_traffic").cast("bigint").alias("trafic_total"),
            F.coalesce("_events", F.lit(0)).cast("bigint").alias("evenements_recents"),
        )
    )


def upcoming_events_per_offer(offres: DataFrame, networking: DataFrame, as_of=None) -> DataFrame:
    """Per offer, recent or upcoming events whose category is its sector."""
    events = _recent_events_per_category(networking, as_of).withColumnRenamed("_k", "_ek")
    o = offres.where(F.col("id").isNotNull()).select("id", "secteur", fold("secteur").alias("_k"))
    return lookup_join(o, events, "_k", "_ek", "left").select(
        "id", "secteur", F.coalesce("_events", F.lit(0)).cast("bigint").alias("nombre_evenements")
    )


def top_companies_by_offers(offres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most offers (ties by name)."""
    counts = (
        offres.where(F.col("entreprise_nom").isNotNull())
        .groupBy("entreprise_nom")
        .agg(F.count(F.lit(1)).alias("nombre_offres"))
    )
    order = [F.col("nombre_offres").desc(), F.col("entreprise_nom").asc()]
    return ranked(counts, order, k).select(F.col("rank").cast("int"), "entreprise_nom", "nombre_offres")


def events_per_category_month(networking: DataFrame) -> DataFrame:
    """Events per lower-cased category and start month."""
    return (
        networking.where(F.col("categorie").isNotNull() & F.col("date_debut").isNotNull())
        .groupBy(F.lower("categorie").alias("categorie_minuscule"), month_start("date_debut").alias("mois"))
        .agg(F.count(F.lit(1)).alias("nombre_evenements"))
    )


def contract_mix_by_sector(offres: DataFrame) -> DataFrame:
    """Per sector and contract type: offers and their share of the sector.

    The share's window runs over the aggregated rows, one per contract type of
    a sector, never over the offers themselves.
    """
    counts = offres.groupBy("secteur", "type_contrat").agg(F.count(F.lit(1)).alias("nombre_offres"))
    w = Window.partitionBy("secteur")
    return counts.withColumn("part", F.col("nombre_offres") / F.sum("nombre_offres").over(w))


def _variants(values: DataFrame, raw: str, key, key_name: str, count_name: str) -> DataFrame:
    per_value = values.where(F.col(raw).isNotNull()).groupBy(raw).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(key.alias(key_name))
        .agg(F.sort_array(F.collect_list(raw)).alias("variantes"), F.sum("_n").alias(count_name))
        .where(F.size("variantes") > 1)
    )


def sector_label_variants(offres: DataFrame) -> DataFrame:
    """Sector labels equal up to case and outer white space."""
    return _variants(offres, "secteur", label_key("secteur"), "secteur_cle", "nombre_offres")


def station_city_spelling_variants(transports: DataFrame) -> DataFrame:
    """Station cities equal up to case, accents, hyphens, apostrophes and spacing."""
    return _variants(transports, "ville", place_key("ville"), "ville_cle", "nombre_stations")


def offer_salary_by_sector(offres: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Yearly salary levels per sector, read from the free-text salaries.

    Sectors are grouped by their label key (case and outer spaces ignored,
    NULL for offers without a sector).  Quantiles are ``percentile_approx``
    over the parsed yearly amounts, a fixed-size summary per sector, so a
    sector holding most offers costs no more memory than a small one.
    """
    s = offres.select(label_key("secteur").alias("secteur_cle"), yearly_salary("salaire_libelle").alias("_y"))
    return s.groupBy("secteur_cle").agg(
        F.count(F.lit(1)).alias("nombre_offres"),
        F.count("_y").alias("nombre_avec_salaire"),
        F.percentile_approx("_y", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "secteur_cle",
        "nombre_offres",
        "nombre_avec_salaire",
        F.col("_q")[0].alias("salaire_p10"),
        F.col("_q")[1].alias("salaire_median"),
        F.col("_q")[2].alias("salaire_p90"),
    )


def offers_near_station_lines(offres: DataFrame, transports: DataFrame, ligne: str | None = None) -> DataFrame:
    """Per transport line, the offers whose label names a city with a station on
    it: how many such stations, and the busiest of them.

    Stations are counted per line and city, then per line and distinct label,
    before offers are joined.  ``ligne`` keeps one line.
    """
    lines = F.array_distinct(F.array_compact(F.array(*[f"correspondance{i}" for i in range(1, 6)])))
    stops = transports.select("station", "trafic", fold("ville").alias("n"), F.explode(lines).alias("ligne"))
    if ligne is not None:
        stops = stops.where(F.col("ligne") == ligne)
    busiest = F.min(F.struct(F.col("trafic").isNull(), -F.col("trafic"), "station")).alias("best")
    per_city = stops.groupBy("n", "ligne").agg(F.count("*").alias("stations"), busiest)
    per_label = _label_city_pairs(offres, transports).join(per_city, "n").groupBy(F.col("t").alias("_t"), "ligne")
    per_label = per_label.agg(F.sum("stations").alias("nombre_stations"), F.min("best")["station"].alias("station"))
    offers = offres.where("id IS NOT NULL").select("id", "intitule", "lieu_travail_libelle", fold("lieu_travail_libelle").alias("t"))
    found = lookup_join(offers, per_label, "t", "_t", "inner")
    return found.select("ligne", "id", "intitule", "lieu_travail_libelle", "nombre_stations", "station")


def company_event_calendar(offres: DataFrame, networking: DataFrame, as_of=None) -> DataFrame:
    """Per company, the events from ``as_of`` on whose name its own contains."""
    names = offres.where("entreprise_nom IS NOT NULL").select("entreprise_nom", fold("entreprise_nom").alias("t")).distinct()
    events = networking.where(F.col("date_debut") >= cutoff(as_of, 0)).select(
        F.col("id").alias("event_id"), F.col("nom").alias("event_name"), F.col("url").alias("event_url"), "date_debut", fold("nom").alias("n")
    )
    pairs = containment_pairs(names.select("t"), events.select("n"))
    return names.join(pairs, "t").join(events, "n").select("entreprise_nom", "event_id", "event_name", "event_url", "date_debut")


def city_opportunities(
    offres: DataFrame, transports: DataFrame, networking: DataFrame, event_exports: DataFrame, as_of=None
) -> DataFrame:
    """Per station city (in lower case): offers, employers, stations, traffic,
    and recent or upcoming events at venues there.

    Offers are counted per label and company before they meet cities.
    """
    cities = transports.where("ville IS NOT NULL").groupBy(fold("ville").alias("ville")).agg(
        F.count("*").alias("nombre_stations"), F.sum("trafic").alias("trafic_total")
    )
    offers = offres.where("id IS NOT NULL").groupBy(fold("lieu_travail_libelle").alias("t"), "entreprise_nom").count()
    pairs = containment_pairs(offers.select("t"), cities.select(F.col("ville").alias("n")))
    jobs = pairs.join(offers, "t").groupBy(F.col("n").alias("ville")).agg(
        F.sum("count").alias("nombre_offres"), F.count_distinct("entreprise_nom").alias("nombre_entreprises")
    )
    recent = networking.where(F.col("date_debut") >= cutoff(as_of)).select(F.col("id").alias("event_id"))
    venues = event_exports.select("event_id", fold("venue_city").alias("ville")).distinct()
    events = recent.join(venues, "event_id").groupBy("ville").agg(F.count("*").alias("nombre_evenements"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return cities.join(jobs, "ville", "left").join(events, "ville", "left").select(
        "ville", number("nombre_offres"), number("nombre_entreprises"), "nombre_stations", "trafic_total", number("nombre_evenements")
    )
