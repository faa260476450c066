"""Approximate aggregates for volumes where exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmediator.plans.views import ranked


#: Columns that are counted per company, and the names of the counts.
_COUNTED = {"lieu_travail_libelle": "nombre_villes", "secteur": "nombre_secteurs"}

#: Logarithm of a full sketch's registers: a standard error of 0.8 %.
_REGISTERS = 14


def company_sketches(offres: DataFrame) -> DataFrame:
    """Per company a HyperLogLog sketch of its labels and one of its sectors.

    A sketch lists the few values of a small company and only grows to full
    size with thousands of them.  Sketches can be stored, and those of separate
    runs merged with :func:`merged_sketches`."""
    value = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))
    return offres.groupBy("entreprise_nom").agg(*[F.hll_sketch_agg(value(c), _REGISTERS).alias(c) for c in _COUNTED])


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One row of sketches per company, of any number of :func:`company_sketches`."""
    return sketches.groupBy("entreprise_nom").agg(*[F.hll_union_agg(c).alias(c) for c in _COUNTED])


def approx_company_sector_city(offres: DataFrame) -> DataFrame:
    """Per company, estimates of its distinct labels and sectors.

    Unlike exact distinct counts, the sketches merge map-side, so no (company,
    value) pair has to be shuffled.  An estimate is within 5% of the exact
    value with overwhelming probability; small counts are exact."""
    estimate = [F.hll_sketch_estimate(c).alias(name) for c, name in _COUNTED.items()]
    return company_sketches(offres).select("entreprise_nom", *estimate)


def approx_top_companies(offres: DataFrame, k: int = 10, tracked: int = 10_000, candidates: int = 100) -> DataFrame:
    """The companies posting the most offers.

    1. One pass of a frequent-items sketch over all named offers gives the
       ``candidates`` names with the highest estimates.  A sketch tracks
       ``tracked`` names, so an estimate is off by a few ten-thousandths of the
       rows at most.
    2. The candidates are counted exactly; the list is broadcast, and each task
       sends one partial count per candidate.
    """
    named = offres.where(F.col("entreprise_nom").isNotNull()).select("entreprise_nom")
    top = named.agg(F.expr(f"approx_top_k(entreprise_nom, {candidates}, {tracked})").alias("_top"))
    picked = top.select(F.explode("_top").alias("_x")).select(F.col("_x.item").alias("entreprise_nom"))
    counts = (
        named.join(F.broadcast(picked), "entreprise_nom")
        .groupBy("entreprise_nom")
        .agg(F.count(F.lit(1)).alias("nombre_estime"))
    )
    order = [F.col("nombre_estime").desc(), F.col("entreprise_nom").asc()]
    return ranked(counts, order, k).select("entreprise_nom", "nombre_estime")


def approx_traffic_quantiles_by_city(transports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city, approximate median and 90th percentile of yearly traffic.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = (
        transports.where(F.col("ville").isNotNull() & F.col("trafic").isNotNull())
        .groupBy("ville")
        .agg(F.percentile_approx("trafic", [0.5, 0.9], accuracy).alias("_q"))
    )
    return q.select(
        "ville",
        F.col("_q")[0].cast("bigint").alias("trafic_mediane"),
        F.col("_q")[1].cast("bigint").alias("trafic_p90"),
    )
