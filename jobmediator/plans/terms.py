"""Which words the offers of each sector use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmediator.sources.store import materialize, new_run_dir


def offer_terms_by_sector(offres: DataFrame) -> DataFrame:
    """Per sector and word of its descriptions: the offers that contain it, their
    share of the sector's offers, and the share of all offers that do.

    A word is a run of letters in lower case.  One pass over the texts counts
    offers per sector and word, with NULL as a word of every offer, so sector
    sizes come from the same counts; each offer has one sector, so counts over
    all offers are sums of those.
    """
    words = F.regexp_extract_all("description", F.lit(r"\p{L}+"), F.lit(0))
    words = F.array_distinct(F.transform(F.coalesce(words, F.array().cast("array<string>")), F.lower))
    every = F.concat(F.array(F.lit(None).cast("string")), words)
    counts = offres.select("secteur", F.explode(every).alias("mot")).groupBy("secteur", "mot").agg(F.count("*").alias("nombre_offres"))
    spark = offres.sparkSession
    counts = materialize(spark, counts, new_run_dir(spark, "offer_terms"))

    sizes = counts.where("mot IS NULL").select(F.col("secteur").alias("of"), F.col("nombre_offres").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    in_all = F.sum("nombre_offres").over(Window.partitionBy("mot"))  # a word has one row per sector
    found = counts.where("mot IS NOT NULL").withColumn("in_all", in_all)
    found = found.join(sizes, found["secteur"].eqNullSafe(sizes["of"])).crossJoin(F.broadcast(total))
    share = lambda n, of: (F.col(n) / F.col(of)).cast("double")
    return found.select(
        "secteur", "mot", "nombre_offres", share("nombre_offres", "size").alias("part"), share("in_all", "total").alias("part_ensemble")
    )
