"""Comparison of the two price sources, for a choice between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.dates import parse_iso_date
from marketmart.functions.text import warehouse_ticker


def latest_document_closes(days: DataFrame) -> DataFrame:
    """ticker, date and close of the latest request for each; `days` is one row per payload and day."""
    rows = days.select(warehouse_ticker("symbol").alias("ticker"), parse_iso_date("date").alias("date"),
                       F.struct("requested_at", "payload_id", "close").alias("row"))
    return (rows.where("ticker IS NOT NULL AND date IS NOT NULL").groupBy("ticker", "date")
            .agg(F.max("row").getField("close").alias("close")))


def compare_price_sources(documents: DataFrame, bars: DataFrame, start: str) -> DataFrame:
    """Per ticker: days of each source and of both, equal closes and the largest gap between closes.

    Both sides have ticker, date and close, one row per ticker and date; dates count from `start`.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        counted = rows.where((F.length("ticker") > 0) & (F.col("date") >= F.lit(start).cast("date")))
        return counted.select("ticker", "date", F.col("close").alias(f"{name}_close"), F.lit(True).alias(name))

    both = side(documents, "document").join(side(bars, "bar"), ["ticker", "date"], "full")
    gap = F.abs(F.try_divide("document_close", "bar_close") - 1)
    return both.groupBy("ticker").agg(
        F.count("document").alias("document_days"), F.count("bar").alias("bar_days"),
        F.count_if(F.col("document") & F.col("bar")).alias("common_days"),
        F.count_if(F.col("document_close") == F.col("bar_close")).alias("equal_closes"),
        F.max(gap).alias("max_close_gap"))
