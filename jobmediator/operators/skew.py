"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends all rows of a key to one task, so a company holding a
tenth of all offers (or every offer without a company, whose NULL key hashes
to one partition) makes one task do a tenth of the work.  Adaptive execution
splits such partitions only when both join inputs are plain shuffle stages;
a dimension built by an aggregate is not one.  For lookups into a dimension
with few rows per key, :func:`lookup_join` salts the hot keys itself.

Where both sides hold many rows per key, the result dwarfs the inputs, and the
size of the inputs says little about the work; :func:`pair_join` deals the pairs
of a key out in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a single task joins, about.
ROWS_PER_TASK = 1_000_000

#: Tasks over which rows without a key are spread, at most.
NULL_SALTS = 1 << 16

#: Rows of the left and of the right side that form one block of pairs, at most, about.
#: Few rows on the right, which repeat for every left one, also keep written pairs small.
LEFT_BLOCK, RIGHT_BLOCK = 2_000, 500


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    lkey: str,
    rkey: str,
    how: str = "left",
    repeated: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
    keys: DataFrame | None = None,
) -> DataFrame:
    """``left`` joined to ``right`` on ``left[lkey] == right[rkey]`` (inner or left).

    Same rows as the plain join, and nothing runs until the result is used.
    The join is on the key and a salt.  Rows without a key never match, so any
    salt does for them.  A key with more than ``rows_per_task`` rows has its
    rows dealt over as many salts as it fills tasks, by a hash of the row, so a
    repeated task deals alike; the rows of ``right`` with that key are repeated
    once per salt.  At most one key per ``rows_per_task`` rows of ``left`` is
    that frequent, which bounds the list of them that every task receives.

    ``right`` should hold few rows per key (a dimension), and the column names
    of the two sides must not overlap.  ``repeated=False`` skips the count per
    key where ``left`` holds few rows per key, such as ids.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    spread = F.pmod(row_hash, F.lit(NULL_SALTS)).cast("int")
    if not repeated:
        salted = left.withColumn("_lsalt", F.when(F.col(lkey).isNull(), spread).otherwise(0))
        dealt = right.withColumn("_rsalt", F.lit(0))
    else:
        salts = F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int")
        counted = (left if keys is None else keys).where(F.col(lkey).isNotNull()).groupBy(F.col(lkey).alias("_hot")).agg(salts.alias("_salts"))
        hot = F.broadcast(counted.where("_salts > 1"))
        n = F.coalesce("_salts", F.lit(1))
        own = F.when(F.col(lkey).isNull(), spread).otherwise(F.pmod(row_hash, n).cast("int"))
        salted = left.join(hot, F.col(lkey) == F.col("_hot"), "left").select(*left.columns, own.alias("_lsalt"))
        each = F.explode(F.sequence(F.lit(0), n - 1))
        dealt = right.join(hot, F.col(rkey) == F.col("_hot"), "left").select(*right.columns, each.alias("_rsalt"))
    cond = (F.col(lkey) == F.col(rkey)) & (F.col("_lsalt") == F.col("_rsalt"))
    return salted.join(dealt, cond, how).drop("_lsalt", "_rsalt")


def pair_join(
    left: DataFrame, right: DataFrame, lkey: str, rkey: str, left_block: int = LEFT_BLOCK, right_block: int = RIGHT_BLOCK
) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows with ``left[lkey] == right[rkey]``.

    Same rows as the plain inner join, for sides that both hold many rows per key.
    The rows of a frequent key are dealt into blocks on either side, by a hash of
    the row, and each block of one side meets each of the other.  The blocks go to
    as many tasks as ``spark.sql.shuffle.partitions`` says: left to itself, Spark
    would make few tasks of such small inputs, however many pairs they give.

    Column names of the two sides must not overlap.
    """

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(rows: DataFrame, key: str, size: int, blocks: str) -> DataFrame:
        """The keys with more than one block of rows: fewer than there are blocks."""
        counted = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{blocks}_key"))
        return F.broadcast(counted.agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(blocks)).where(F.col(blocks) > 1))

    many = {"_lblocks": dealt(left, lkey, left_block, "_lblocks"), "_rblocks": dealt(right, rkey, right_block, "_rblocks")}

    def in_blocks(rows: DataFrame, key: str, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        found = rows.where(F.col(key).isNotNull())
        for blocks, keys in many.items():
            found = found.join(keys, F.col(key) == F.col(f"{blocks}_key"), "left")
        block = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.coalesce(own, F.lit(1))).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return found.select(*rows.columns, block.alias(names[0]), each.alias(names[1])).repartition(tasks, key, *sorted(names))

    a = in_blocks(left, lkey, "_lblocks", "_rblocks", ("_ll", "_lr"))
    b = in_blocks(right, rkey, "_rblocks", "_lblocks", ("_rr", "_rl"))
    same = (F.col(lkey) == F.col(rkey)) & (F.col("_ll") == F.col("_rl")) & (F.col("_lr") == F.col("_rr"))
    return a.join(b, same).drop("_ll", "_lr", "_rr", "_rl")
