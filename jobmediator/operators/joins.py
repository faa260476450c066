"""Small helpers for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_flag(df: DataFrame, col: str, name: str = "has_null") -> DataFrame:
    """A one-row frame telling whether ``col`` holds a NULL anywhere."""
    return df.agg(
        F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0)).alias(name)
    )


#: Bits in the map of listed keys: 8 MB, whatever the size of the tables.
KEY_BITS = 1 << 26


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, name: str = "_listed") -> DataFrame:
    """``rows`` with a flag that is false only where ``key`` isn't among the
    values of ``listed``'s column of that name; a NULL is never among them.

    Joining long rows to a list of keys shuffles them all, those without a match
    included.  Here every listed key sets one bit of a map that each task
    receives, so rows are marked where they are read.  A few rows are marked
    because their key shares a bit with a listed one: callers join the marked
    rows to the list and let the others pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    part, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit).cast("int")
    keys = listed.where(F.col(key).isNotNull()).select(part.alias("_part"), position.alias("_position"))
    bits = keys.groupBy("_part").agg(F.bitmap_construct_agg("_position").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(position, F.lit(8)))), F.lit(2)) == 1
    found = rows.join(F.broadcast(bits), part == F.col("_part"), "left")
    return found.select(*rows.columns, F.coalesce(F.col(key).isNotNull() & is_set, F.lit(False)).alias(name))
