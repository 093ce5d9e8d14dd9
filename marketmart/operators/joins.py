"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int, rows_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``rows_bound`` is a proven upper bound on the side's row count when the
    caller has one (for instance the roster size for the symbol dimension,
    which groups roster rows); otherwise the rows are counted on the side
    itself.  A larger side is returned unmarked, so Spark plans a shuffle
    join and adaptive execution may still pick a broadcast from runtime
    statistics.
    """
    if rows_bound is not None and rows_bound <= max_rows:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction.

    Only for tables whose row count is fixed by parameters, such as the
    calendar or per-date aggregates over it, never for data-sized tables.
    """
    return F.broadcast(df)
