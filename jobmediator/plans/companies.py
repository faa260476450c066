"""The company table (``entreprise``) and its maintenance rules.

The company table is derived from the offers: one row per named company with
its career-site URL.  When offers change, three rules keep it consistent:
new company names are registered, companies no offer names any more are
pruned, and a company renamed on an offer is renamed in the table.  Each rule
is one set operation over the whole batch of changes instead of a per-row
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmediator.operators.joins import null_flag


def company_dimension(integrated: DataFrame) -> DataFrame:
    """One row per distinct non-NULL company name with its smallest URL.

    Names compare exactly (case, accents and white space count; the empty
    string is a name).  ``min`` compares strings in binary order and skips
    NULLs, so a company without any URL gets NULL.  The aggregate combines
    map-side, so a company holding a large share of the offers is reduced
    before the shuffle.
    """
    return (
        integrated.where(F.col("entreprise_nom").isNotNull())
        .groupBy(F.col("entreprise_nom").alias("nom"))
        .agg(F.min("company_url").alias("url"))
    )


def distinct_company_pairs(integrated: DataFrame) -> DataFrame:
    """Distinct ``(name, url)`` pairs across both feeds, NULLs comparing equal."""
    return integrated.select(
        F.col("entreprise_nom").alias("nom"), F.col("company_url").alias("url")
    ).distinct()


def company_rows_as_loaded(integrated: DataFrame) -> DataFrame:
    """The company table as a row-trigger loader leaves it, repeats included.

    Bag union of: one ``(name, NULL)`` per distinct non-NULL name (the insert
    trigger), one ``(NULL, NULL)`` per anonymous offer (the trigger's insert
    for a NULL name), and every distinct ``(name, url)`` pair (the bulk load).
    """
    named = (
        integrated.where(F.col("entreprise_nom").isNotNull())
        .select(F.col("entreprise_nom").alias("nom"))
        .distinct()
        .select("nom", F.lit(None).cast("string").alias("url"))
    )
    anonymous = integrated.where(F.col("entreprise_nom").isNull()).select(
        F.lit(None).cast("string").alias("nom"), F.lit(None).cast("string").alias("url")
    )
    return named.unionByName(anonymous).unionByName(distinct_company_pairs(integrated))


def company_url_conflicts(integrated: DataFrame) -> DataFrame:
    """Companies whose offers give two or more distinct URLs.

    ``urls`` is sorted in binary order without repeats; ``url_retenue`` is the
    first one, the URL the company table keeps.  Pairs are made distinct
    before grouping, so the collected list holds distinct URLs of one company
    only, never its offers.
    """
    pairs = (
        integrated.where(F.col("entreprise_nom").isNotNull() & F.col("company_url").isNotNull())
        .select("entreprise_nom", "company_url")
        .distinct()
    )
    return (
        pairs.groupBy("entreprise_nom")
        .agg(F.sort_array(F.collect_list("company_url")).alias("urls"))
        .where(F.size("urls") > 1)
        .select("entreprise_nom", "urls", F.col("urls")[0].alias("url_retenue"))
    )


def register_companies(entreprise: DataFrame, names: DataFrame, name_col: str = "entreprise_nom") -> DataFrame:
    """Add ``(name, NULL)`` for every non-NULL name not yet in the table."""
    new = (
        names.where(F.col(name_col).isNotNull())
        .select(F.col(name_col).alias("nom"))
        .distinct()
        .join(entreprise.select("nom"), "nom", "left_anti")
        .select("nom", F.lit(None).cast("string").alias("url"))
    )
    return entreprise.unionByName(new)


def prune_companies(entreprise: DataFrame, offres: DataFrame, nulls: str = "ignore") -> DataFrame:
    """Keep the companies that at least one offer still names.

    ``nulls='ignore'`` skips anonymous offers.  ``nulls='sql'`` follows SQL
    ``NOT IN`` semantics: one anonymous offer keeps every company.  The NULL
    test is a one-row aggregate, joined as a broadcast of that single row.
    """
    alive = offres.where(F.col("entreprise_nom").isNotNull()).select(
        F.col("entreprise_nom").alias("nom")
    ).distinct()
    if nulls == "ignore":
        return entreprise.join(alive, "nom", "left_semi")
    if nulls != "sql":
        raise ValueError(f"unknown nulls mode {nulls!r}")
    flag = null_flag(offres, "entreprise_nom")
    marked = entreprise.join(alive.withColumn("_alive", F.lit(True)), "nom", "left")
    return (
        marked.crossJoin(F.broadcast(flag))
        .where(F.col("_alive").isNotNull() | (F.col("has_null") == 1))
        .select("nom", "url")
    )


def rename_companies(entreprise: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename company rows from ``old`` to ``new``, keeping their URL.

    ``renames`` holds ``old, new, seq``; for each old name the lowest ``seq``
    wins and all renames apply at once (no chaining).  The new name may be
    NULL, so the match is tested on the join, not by ``coalesce``.  Rows are
    not regrouped.
    """
    winners = renames.groupBy("old").agg(F.min_by("new", "seq").alias("new"))
    joined = entreprise.join(
        winners.withColumn("_hit", F.lit(True)), entreprise["nom"] == winners["old"], "left"
    )
    return joined.select(
        F.when(F.col("_hit").isNotNull(), F.col("new")).otherwise(F.col("nom")).alias("nom"),
        F.col("url"),
    )
