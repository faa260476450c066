"""Applying the change feed to ``offres`` and reporting on it.

Changes apply in increasing ``seq`` order, whatever their ``change_time``:
``INSERT`` sets the row with that id (replacing any), ``UPDATE`` does the same
only if a row with that id exists at that point, ``DELETE`` removes it.  That
sequential rule reduces to three per-id aggregates that are independent of
arrival order and of repeats (the last change, the last insert and the last
delete), so a batch of any size is applied with one grouping of numbers and a
few joins instead of a row loop.  Offers that no change names are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.functions.dates import instant, utc_day
from jobmediator.operators.graph import connected_components
from jobmediator.operators.joins import mark_listed
from jobmediator.operators.sequence import max_before
from jobmediator.plans.companies import rename_companies

ACTIONS = ["INSERT", "UPDATE", "DELETE"]


def is_valid_action(c="action"):
    return F.coalesce(F.col(c).isin(*ACTIONS), F.lit(False))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes with an action of exactly INSERT, UPDATE or DELETE, one per seq.

    Rows sharing a ``seq`` are copies, so any one of them stands for all.
    """
    return changes.where(is_valid_action()).dropDuplicates(["seq"])


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Changes with any other action (NULL included), one per seq."""
    return (
        changes.where(~is_valid_action())
        .dropDuplicates(["seq"])
        .select("seq", "action", "id", "change_time")
    )


def change_summary(valid: DataFrame) -> DataFrame:
    """Per id: the seqs of the last change, the last insert and the last delete.

    All three are order-independent maxima that combine map-side, and repeated
    changes leave them as they are.
    """
    seq_of = lambda action: F.max(F.when(F.col("action") == action, F.col("seq")))
    return valid.groupBy("id").agg(
        F.max("seq").alias("last"), seq_of("INSERT").alias("last_insert"), seq_of("DELETE").alias("last_delete")
    )


def apply_summary(offres: DataFrame, valid: DataFrame, summary: DataFrame) -> DataFrame:
    """The offers after the ``valid`` changes, given their summary.

    The final state of an id is decided by its last change: a DELETE removes
    it, an INSERT sets it, and an UPDATE sets it only if the row existed just
    before, which depends on the latest INSERT or DELETE before it (or, with
    neither, on the starting table).  Rows of untouched ids, NULL ids
    included, are kept as they are.
    """
    marked = mark_listed(offres.select(*schemas.OFFER_COLUMNS), "id", summary)
    untouched = marked.where(~F.col("_listed")).drop("_listed")
    kept = marked.where("_listed").drop("_listed").join(summary.select("id"), "id", "left_anti")
    start_ids = offres.where(F.col("id").isNotNull()).select("id").distinct().withColumn("_start", F.lit(True))
    present = F.when(
        F.col("last_insert").isNull() & F.col("last_delete").isNull(), F.col("_start").isNotNull()
    ).otherwise(F.col("last_insert").isNotNull() & (F.col("last_delete").isNull() | (F.col("last_insert") > F.col("last_delete"))))
    last = summary.join(start_ids, "id", "left").where(present).select(F.col("last").alias("seq"))
    # Rows sharing a seq are copies, so any one of them stands for all.
    new_rows = valid.select("seq", *schemas.OFFER_COLUMNS).join(last, "seq", "left_semi").dropDuplicates(["seq"])
    return untouched.unionByName(kept.select(*schemas.OFFER_COLUMNS)).unionByName(new_rows.drop("seq"))


def apply_changes(offres: DataFrame, changes: DataFrame) -> DataFrame:
    """``offres`` after every valid change, applied in ``seq`` order."""
    valid = changes.where(is_valid_action())
    return apply_summary(offres, valid, change_summary(valid))


def offers_as_of(offres: DataFrame, changes: DataFrame, at) -> DataFrame:
    """``offres`` as it stood at instant ``at``: only changes recorded on or
    before ``at`` apply, still in ``seq`` order."""
    return apply_changes(offres, changes.where(F.col("change_time") <= instant(at)))


def update_timeline(offres: DataFrame, valid: DataFrame) -> DataFrame:
    """Every valid UPDATE with whether it applied and the company name before it.

    Per id, ordered by seq: an UPDATE applies when the latest INSERT or DELETE
    before it is an INSERT (or, with neither, when the id was in the starting
    table); the name before it is that of the previous change, or of the
    starting row for the first change.  Windows are per offer id, so each
    group is one offer's history.
    """
    w = Window.partitionBy("id").orderBy("seq")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    start = offres.where(F.col("id").isNotNull()).select(
        "id", F.col("entreprise_nom").alias("_start_name"), F.lit(True).alias("_start")
    )
    tl = valid.select("id", "seq", "action", "entreprise_nom").withColumns(
        {
            "_prev_action": F.lag("action").over(w),
            "_prev_name": F.lag("entreprise_nom").over(w),
            "_anchor": F.last(F.when(F.col("action") != "UPDATE", F.col("action")), ignorenulls=True).over(earlier),
        }
    )
    tl = tl.where(F.col("action") == "UPDATE").join(start, "id", "left")
    applied = F.when(F.col("_anchor") == "INSERT", F.lit(True)).when(
        F.col("_anchor") == "DELETE", F.lit(False)
    ).otherwise(F.col("_start").isNotNull())
    old = F.when(F.col("_prev_action").isNull(), F.col("_start_name")).otherwise(F.col("_prev_name"))
    return tl.select(
        "id", "seq", applied.alias("applied"), old.alias("old"), F.col("entreprise_nom").alias("new")
    )


def applied_renames(offres: DataFrame, valid: DataFrame) -> DataFrame:
    """``old, new, seq`` for applied updates that change a non-NULL company name."""
    tl = update_timeline(offres, valid)
    return tl.where(
        F.col("applied") & F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    ).select("id", "old", "new", "seq")


def regroup_companies(renamed: DataFrame, final: DataFrame) -> DataFrame:
    """One company row per distinct non-NULL name of ``final`` offers, with the
    smallest URL among the ``renamed`` company rows bearing that name."""
    urls = renamed.where(F.col("nom").isNotNull()).groupBy("nom").agg(F.min("url").alias("url"))
    names = final.where(F.col("entreprise_nom").isNotNull()).select(F.col("entreprise_nom").alias("nom")).distinct()
    return names.join(urls, "nom", "left")


def company_table_after_changes(
    offres: DataFrame, entreprise: DataFrame, changes: DataFrame, final: DataFrame | None = None
) -> DataFrame:
    """The company table after a change batch.

    Company rows are renamed along the applied renames (lowest seq per old
    name), then regrouped onto the final offers' company names: one row per
    distinct non-NULL name, with the smallest URL among the rows that now bear
    it.  New names get NULL, names no offer uses any more disappear.
    ``final`` may pass the offers after the changes when already computed.
    """
    valid = valid_changes(changes)
    if final is None:
        final = apply_changes(offres, changes)
    renamed = rename_companies(entreprise, applied_renames(offres, valid))
    return regroup_companies(renamed, final)


def propagate_renames(offres: DataFrame, entreprise: DataFrame, changes: DataFrame) -> DataFrame:
    """Rename company rows for updates measured against the starting offers.

    An update renames when its id is in ``offres`` with a non-NULL company
    name that differs from the update's (possibly NULL) one.  Lowest seq wins
    per old name; renames apply at once and rows are not regrouped.
    """
    updates = changes.where(F.col("action") == "UPDATE").dropDuplicates(["seq"])
    start = offres.where(F.col("id").isNotNull() & F.col("entreprise_nom").isNotNull()).select(
        "id", F.col("entreprise_nom").alias("old")
    )
    renames = updates.join(start, "id").where(~F.col("old").eqNullSafe(F.col("entreprise_nom"))).select(
        "old", F.col("entreprise_nom").alias("new"), "seq"
    )
    return rename_companies(entreprise, renames)


def inserted_names(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("action") == "INSERT").dropDuplicates(["seq"]).select("entreprise_nom")


def deleted_ids(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("action") == "DELETE").select("id").distinct()


def change_log(changes: DataFrame, table: str = "offres") -> DataFrame:
    """One log entry per valid change: ``id`` = seq, the action and its time.

    A missing change time falls back to the time of logging.
    """
    return valid_changes(changes).select(
        F.col("seq").alias("id"),
        F.lit(table).alias("table_name"),
        F.col("action"),
        F.coalesce(F.col("change_time"), F.current_timestamp()).alias("trigger_time"),
    )


def change_volume_daily(changes: DataFrame) -> DataFrame:
    """Valid changes per UTC day and action."""
    return (
        valid_changes(changes)
        .groupBy(utc_day("change_time").alias("jour"), "action")
        .agg(F.count(F.lit(1)).alias("nombre"))
    )


def duplicate_deliveries(changes: DataFrame) -> DataFrame:
    """Seq values delivered more than once, with their number of rows."""
    return (
        changes.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("livraisons"))
        .where(F.col("livraisons") > 1)
    )


def late_changes(changes: DataFrame, buckets: int = 64) -> DataFrame:
    """Valid changes recorded earlier than some change with a lower seq.

    ``temps_max_precedent`` is the latest change time among lower seqs,
    computed with the range-bucketed running maximum (no single-task window).
    """
    v = valid_changes(changes).select("seq", "id", "action", "change_time")
    with_max = max_before(v, "seq", "change_time", "temps_max_precedent", buckets)
    return with_max.where(F.col("change_time") < F.col("temps_max_precedent"))


def offer_lifetimes(changes: DataFrame) -> DataFrame:
    """Per id inserted through the feed: first insert, first later delete,
    and the time between them in seconds (negative for late records)."""
    v = valid_changes(changes)
    ins = v.where(F.col("action") == "INSERT").groupBy("id").agg(
        F.min("seq").alias("_ins_seq"), F.min_by("change_time", "seq").alias("inserted_at")
    )
    dels = v.where(F.col("action") == "DELETE").select(
        F.col("id").alias("_del_id"), F.col("seq").alias("_del_seq"), F.col("change_time").alias("_del_time")
    )
    j = ins.join(dels, (ins["id"] == dels["_del_id"]) & (dels["_del_seq"] > ins["_ins_seq"]), "left")
    out = j.groupBy("id", "inserted_at").agg(F.min_by("_del_time", "_del_seq").alias("deleted_at"))
    secs = (F.unix_micros("deleted_at") - F.unix_micros("inserted_at")).cast("double") / F.lit(1e6)
    return out.select("id", "inserted_at", "deleted_at", secs.alias("duree_secondes"))


def rename_groups(offres: DataFrame, changes: DataFrame) -> DataFrame:
    """Company names linked by chains of applied renames.

    Links join the name before and after every applied update where both are
    non-NULL and differ; ``groupe`` is the smallest name of the connected
    group and ``taille`` its number of names.
    """
    tl = update_timeline(offres, valid_changes(changes))
    links = tl.where(
        F.col("applied") & F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))
    ).select(F.col("old").alias("a"), F.col("new").alias("b"))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("taille"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("entreprise_nom"), F.col("component").alias("groupe"), "taille"
    )
