"""Recommending offers and resolving workplace labels to station cities.

Recommendation combines three criteria per offer, each scaled to [0, 1]:

* geographic -- public-transport access at the workplace: the yearly entries
  of the stations in the city the label names (log-scaled against the best
  served offer);
* economic -- the salary, read from the free-text salary into a yearly
  amount in euros, against the 90th percentile of all offers;
* social -- networking opportunities: recent or upcoming events in the
  offer's sector plus events whose name the company's name contains.

Every input is aggregated per join key (label, sector, company) before it is
joined to the offers, and the final ranking is a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmediator.functions.dates import cutoff
from jobmediator.functions.salary import yearly_salary
from jobmediator.functions.text import contains_pattern, fold, label_key, named_town, word_key
from jobmediator.operators.sequence import row_numbers
from jobmediator.operators.skew import lookup_join
from jobmediator.operators.substring import containment_pairs
from jobmediator.plans.views import ranked, recrutement_networking_view
from jobmediator.sources.store import materialize, new_run_dir

WEIGHTS = {"geo": 0.4, "eco": 0.35, "social": 0.25}


def recommend_offers(
    offres: DataFrame,
    networking: DataFrame,
    transports: DataFrame,
    as_of=None,
    sector: str | None = None,
    city: str | None = None,
    k: int | None = None,
) -> DataFrame:
    """All offers ranked for a seeker, optionally the ``k`` best, or those in a
    sector or city.

    ``sector`` keeps offers whose sector equals it up to case and outer
    spaces; ``city`` keeps offers whose workplace label names it up to case,
    accents and punctuation.  Returns rank, offer columns, the yearly salary,
    the three criteria and the weighted score.
    """
    o = offres.where(F.col("id").isNotNull())
    if sector is not None:
        o = o.where(label_key("secteur") == F.lit(sector.strip().lower()))
    if city is not None:
        o = o.where(named_town("lieu_travail_libelle") == word_key(F.lit(city)))

    # Geographic: traffic of the stations in the city the label names.
    pairs = containment_pairs(o.select(fold("lieu_travail_libelle").alias("t")), transports.select(fold("ville").alias("n")))
    per_label = pairs.join(transports.select("trafic", fold("ville").alias("n")), "n").groupBy(
        F.col("t").alias("_t")
    ).agg(F.sum("trafic").alias("_traffic"))
    # Social: recent sector events and company-event matches.
    recent = (
        networking.where((F.col("date_debut") >= cutoff(as_of)) & F.col("categorie").isNotNull())
        .groupBy(fold("categorie").alias("_ek"))
        .agg(F.count(F.lit(1)).alias("_sector_events"))
    )
    company_events = (
        recrutement_networking_view(offres, networking)
        .groupBy(F.col("entreprise_nom").alias("_company"))
        .agg(F.countDistinct("event_name", "date_debut").alias("_company_events"))
    )
    base = o.select(
        "id", "intitule", "entreprise_nom", "lieu_travail_libelle", "secteur", "salaire_libelle",
        fold("lieu_travail_libelle").alias("t"), fold("secteur").alias("_k"),
    )
    # Per-key lookups that stay even when one label, sector or company holds
    # a large share of the offers.
    offers = base
    base = lookup_join(base, per_label, "t", "_t", "left")
    base = lookup_join(base, recent, "_k", "_ek", "left", keys=offers)
    base = lookup_join(base, company_events, "entreprise_nom", "_company", "left", keys=offers)
    base = (
        base.withColumn("salaire_annuel", yearly_salary("salaire_libelle"))
        .withColumn("_geo_raw", F.log1p(F.coalesce("_traffic", F.lit(0)).cast("double")))
        .withColumn(
            "_social_raw",
            F.log1p((F.coalesce("_sector_events", F.lit(0)) + F.coalesce("_company_events", F.lit(0))).cast("double")),
        )
    )
    # Stored, since both the scale factors and the scores read them.
    spark = base.sparkSession
    base = materialize(spark, base, new_run_dir(spark, "recommend_offers"))
    # One-row scale factors, joined as a broadcast of that single row.
    scale = base.agg(
        F.max("_geo_raw").alias("_geo_max"),
        F.max("_social_raw").alias("_social_max"),
        F.percentile_approx("salaire_annuel", 0.9, 1000).alias("_salary_p90"),
    )

    def unit(x, m):
        return F.when(m > 0, F.least(x / m, F.lit(1.0))).otherwise(F.lit(0.0))

    scored = base.crossJoin(F.broadcast(scale)).select(
        "id", "intitule", "entreprise_nom", "lieu_travail_libelle", "secteur", "salaire_annuel",
        unit(F.col("_geo_raw"), F.col("_geo_max")).alias("score_geo"),
        unit(F.coalesce("salaire_annuel", F.lit(0.0)), F.col("_salary_p90")).alias("score_eco"),
        unit(F.col("_social_raw"), F.col("_social_max")).alias("score_social"),
    )
    scored = scored.withColumn(
        "score",
        F.lit(WEIGHTS["geo"]) * F.col("score_geo")
        + F.lit(WEIGHTS["eco"]) * F.col("score_eco")
        + F.lit(WEIGHTS["social"]) * F.col("score_social"),
    )
    order = [F.col("score").desc(), F.col("id").asc()]
    numbered = row_numbers(scored, order, "rank") if k is None else ranked(scored, order, k)
    return numbered.select(
        F.col("rank").cast("int"), "id", "intitule", "entreprise_nom", "lieu_travail_libelle", "secteur",
        "salaire_annuel", "score_geo", "score_eco", "score_social", "score",
    )


#: What the criteria of one seeker's ranking add to a score, of 1 in all.
SEEKER_WEIGHTS = {"meme_secteur": 0.3, "dans_ville": 0.25, "salaire_annuel": 0.2, "trafic_total": 0.15, "evenements_recents": 0.1}


def recommend_for_seeker(offres: DataFrame, context: DataFrame, secteur: str | None, ville: str | None) -> DataFrame:
    """All offers with an id, ranked for one job seeker.

    ``context`` holds ``id``, ``trafic_total`` and ``evenements_recents`` of the
    offers.  Each criterion adds a share of its weight that grows with every
    difference, large or small: amounts count by their logarithm, and an unknown
    one counts less than any other.  So an offer that is at least as good in all
    criteria and better in one always ranks higher.  Ties go to the smaller id.
    """
    ends = 45.0  # more than the logarithm of any 64-bit number

    def share(amount: Column) -> Column:
        amount = amount.cast("double")
        return F.coalesce((F.signum(amount) * F.log1p(F.abs(amount)) + ends) / (2 * ends), F.lit(0.0))

    no = F.lit(False)
    offers = offres.where("id IS NOT NULL").select(
        "id",
        F.coalesce(fold("secteur") == fold(F.lit(secteur)), no).alias("meme_secteur"),
        F.coalesce(F.like(fold("lieu_travail_libelle"), contains_pattern(fold(F.lit(ville)))), no).alias("dans_ville"),
        yearly_salary("salaire_libelle").alias("salaire_annuel"),
    )
    scored = offers.join(context.select("id", "trafic_total", "evenements_recents"), "id")
    parts = {c: share(F.col(c)) for c in ("trafic_total", "evenements_recents", "salaire_annuel")}
    parts |= {c: F.col(c).cast("double") for c in ("meme_secteur", "dans_ville")}
    score = sum((F.lit(weight) * parts[c] for c, weight in SEEKER_WEIGHTS.items()), F.lit(0.0))
    columns = ["id", "meme_secteur", "dans_ville", "trafic_total", "evenements_recents", "salaire_annuel"]
    scored = scored.select(*columns, score.alias("score"))
    return row_numbers(scored, [F.col("score").desc(), F.col("id").asc()], "rang")


def resolve_workplace_city(offres: DataFrame, transports: DataFrame) -> DataFrame:
    """Each distinct workplace label with the station city it names.

    Labels and cities are compared on spelling-insensitive keys (case,
    accents, hyphens, apostrophes, digits and punctuation ignored), and what a
    label says besides its department, arrondissement and country must be the
    city: a region named after a city is not that city.  ``ville`` is the
    city's most common spelling among stations; labels that name no city get
    NULL.  ``nombre_offres`` counts the offers per label.
    """
    labels = (
        offres.groupBy("lieu_travail_libelle")
        .agg(F.count(F.lit(1)).alias("nombre_offres"))
        .withColumn("n", named_town("lieu_travail_libelle"))
    )
    spellings = transports.where(F.col("ville").isNotNull()).groupBy("ville").agg(F.count(F.lit(1)).alias("_stations"))
    cities = (
        spellings.withColumn("n", word_key("ville"))
        .where(F.length(F.trim("n")) > 0)
        .groupBy("n")
        .agg(F.max_by("ville", F.struct("_stations", F.col("ville"))).alias("ville"))
        .withColumn("ville_cle", F.trim("n"))
    )
    return labels.join(cities, "n", "left").select("lieu_travail_libelle", "ville", "ville_cle", "nombre_offres")
