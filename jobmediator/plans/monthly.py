"""How the number of open offers per sector develops.

An offer's state at the end of a month follows from the changes recorded until
then, applied in ``seq`` order.  Two orders meet here: ``change_time`` decides
from which month on a change counts, and ``seq`` which change wins.  So the
changes of an offer are first reduced to three maxima per month (last change,
insert and delete by ``seq``), and running maxima over its months give its state
from each of them on.  Only differences to the month before are counted, and
added up per sector: the changes are read once, however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmediator.functions.dates import month_start, utc_day
from jobmediator.plans.changes import is_valid_action

#: The ``seq`` of starting rows, lower than that of any change.
_START = -(1 << 63)


def monthly_offers_by_sector(offres: DataFrame, changes: DataFrame) -> DataFrame:
    """``mois, secteur, nombre_offres`` for each month from the first to the
    last valid change, and each sector with open offers at its end."""
    valid = changes.where(is_valid_action()).withColumn("month", month_start(utc_day("change_time")))
    span = valid.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    seq_of = lambda action: F.when(F.col("action") == action, F.col("seq"))
    changed = valid.groupBy("id", "month").agg(
        F.max(F.struct("seq", "secteur")).alias("latest"),
        F.max(seq_of("INSERT")).alias("inserted"),
        F.max(seq_of("DELETE")).alias("deleted"),
    )
    # Starting rows count as inserts before all changes; no change reaches those without an id.
    first = offres.select("id", "secteur").crossJoin(F.broadcast(span))
    start = F.lit(_START)
    known = first.where("id IS NOT NULL").select(
        "id",
        F.date_sub("first", 1).alias("month"),
        F.struct(start.alias("seq"), "secteur").alias("latest"),
        start.alias("inserted"),
        F.lit(None).cast("bigint").alias("deleted"),
    )
    offer = Window.partitionBy("id").orderBy("month")
    so_far = lambda c: F.max(c).over(offer.rowsBetween(Window.unboundedPreceding, 0))
    states = known.unionByName(changed).select(
        "id", "month", so_far("latest")["secteur"].alias("secteur"), so_far("inserted").alias("i"), so_far("deleted").alias("d")
    )
    states = states.withColumn("open", F.expr("i IS NOT NULL AND (d IS NULL OR i > d)"))
    before = F.lag(F.struct("open", "secteur")).over(offer)
    count = lambda secteur, n: F.struct(secteur.alias("secteur"), F.lit(n).alias("n"))
    steps = F.array(
        F.when(F.col("open"), count(F.col("secteur"), 1)), F.when(F.col("before")["open"], count(F.col("before")["secteur"], -1))
    )
    steps = states.withColumn("before", before).select("month", F.inline(F.array_compact(steps)))
    steps = steps.unionByName(first.where("id IS NULL").select(F.date_sub("first", 1).alias("month"), "secteur", F.lit(1).alias("n")))
    return _running(steps, span)


def _running(steps: DataFrame, span: DataFrame) -> DataFrame:
    """Running totals of ``n`` per sector, for every month until the next one
    with a difference."""
    steps = steps.groupBy("secteur", "month").agg(F.sum("n").alias("n")).crossJoin(F.broadcast(span))
    # What was there before the first month counts from the first month on.
    steps = steps.groupBy("secteur", F.greatest("month", "first").alias("month"), "last").agg(F.sum("n").alias("n"))
    sector = Window.partitionBy("secteur").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(sector), -1), F.col("last"))
    totals = steps.select("secteur", "month", F.sum("n").over(sector).alias("nombre_offres"), until.alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("mois")
    return totals.where("nombre_offres > 0").select(months, "secteur", "nombre_offres")
