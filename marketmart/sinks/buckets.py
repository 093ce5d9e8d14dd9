"""Catalog tables dealt into buckets by a key, so that work per key needs no shuffle.

A table is written once in buckets. Windows, aggregates and joins on its key then read each
bucket in one task, however often they run. Every write makes a table of its own and moves a view
of the given name over to it, so readers see the old rows or the new ones, never a part.
"""
from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.sinks.store import cut_lineage_counted, shared_folder

ROWS_PER_BUCKET = 2_000_000


def write_bucketed(df: DataFrame, name: str, key: str, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Store `df` in buckets by `key`, each sorted by `key` and `order`, and read it through the view `name`.

    The number of buckets follows the rows. All rows of one key share a bucket, so a key must have
    a bounded number of rows, as a ticker has with one row a day. Earlier tables of the name stay
    on disk for queries that still read them.
    """
    spark = df.sparkSession
    staged, rows = cut_lineage_counted(df, f"{name}-rows")
    buckets = max(1, math.ceil(rows / rows_per_bucket))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    # one task per bucket, so that each bucket is one file
    (staged.repartition(buckets, F.col(key)).write.bucketBy(buckets, key).sortBy(key, order)
     .option("path", f"{shared_folder(spark).rstrip('/')}/{table}").saveAsTable(table))
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{table}`")
    return spark.table(name)
