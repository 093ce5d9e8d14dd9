"""Joins of a large table with keys that few of its rows have.

A shuffle join moves every row of the large table, whole texts included. Here a bitmap of
key hashes with a fixed size of 8 MB goes to all tasks first; only rows whose bit is set are
shuffled and joined exactly. With very many keys the bitmap fills up and the join becomes an
ordinary one.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def sparse_join(rows: DataFrame, few: DataFrame, key: str, how: str) -> DataFrame:
    """Join `rows` with `few` on `key`, as `inner`, `left`, `left_semi` or `left_anti`.

    A null key matches nothing. `rows` must not have the columns `_bucket`, `_bits`, `_place`.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bitmaps = (few.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    marked = (rows.withColumn("_place", F.bitmap_bit_position(place)).withColumn("_bucket", F.bitmap_bucket_number(place))
              .join(F.broadcast(bitmaps), "_bucket", "left"))  # at most BITS / 8 bytes
    byte = F.conv(F.hex(F.expr("substring(_bits, CAST(_place DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    possible = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, CAST(_place % 8 AS INT))")) != 0, F.lit(False))
    near = marked.where(possible).select(rows.columns).join(few, key, how)
    if how in ("inner", "left_semi"):
        return near
    return near.unionByName(marked.where(~possible).select(rows.columns), allowMissingColumns=True)
