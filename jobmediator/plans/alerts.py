"""Offers that fit a job seeker's saved search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmediator.functions.text import fold
from jobmediator.operators.substring import containment_pairs

SEARCHES = "recherche int, secteur string, ville string"


def _criterion(value: Column) -> Column:
    """Marks a value, so that it differs from the ``*`` of a free criterion."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit("*"))


def matching_offers(offers: DataFrame, searches: DataFrame) -> DataFrame:
    """Each search with the offers in its sector and city.

    Sectors are equal up to case; the workplace label contains the city, as in
    the station views.  A NULL in a search accepts anything, a NULL in an offer
    fits no criterion.  An offer is entered under its sector and each city that
    searches name and its label contains, and under ``*`` for either; a search
    has one such pair, so searches are looked up and never tried one by one.
    """
    columns, label = offers.columns, fold("lieu_travail_libelle")
    pairs = containment_pairs(offers.select(label.alias("t")), searches.select(fold("ville").alias("n")))
    named = pairs.groupBy(F.col("t").alias("_label")).agg(F.collect_list("n").alias("_cities"))
    offers = offers.join(named, label == F.col("_label"), "left")
    free = F.array(F.lit("*"))
    sector = F.array_distinct(F.concat(free, F.array(_criterion(fold("secteur")))))
    city = F.concat(free, F.transform(F.coalesce("_cities", F.array().cast("array<string>")), _criterion))
    entered = offers.withColumn("_city", F.explode(city)).withColumn("_sector", F.explode(sector))
    wanted = searches.select(
        "recherche", _criterion(fold("secteur")).alias("_in_sector"), _criterion(fold("ville")).alias("_in_city")
    )
    fits = (F.col("_sector") == F.col("_in_sector")) & (F.col("_city") == F.col("_in_city"))
    return entered.join(wanted, fits).select("recherche", *columns)
