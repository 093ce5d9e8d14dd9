"""Landed rows that never reach a fact table, each with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.dates import parse_iso_date
from marketmart.functions.numeric import coerce_number
from marketmart.functions.text import strip_ws
from marketmart.operators.joins import broadcast_if_small

UNLOADED_COLUMNS = ["feed", "item", "row_date", "collected_at", "reason"]


def _with_superseded(rows: DataFrame) -> DataFrame:
    """Rejected rows, and all loadable rows but the one kept per item and date.

    Loadable rows (null reason) are counted per collection time before the shuffle to their
    item and date, so an item polled many times is no hot group.
    """
    rivals = rows.where("reason IS NULL").groupBy("item", "row_date", "collected_at").agg(F.count(F.lit(1)).alias("n"))
    newest = F.max("collected_at").over(Window.partitionBy("item", "row_date"))
    surplus = (F.col("n") - (F.col("collected_at") == newest).cast("int")).cast("int")
    superseded = (rivals.withColumn("surplus", surplus)
                  .select("item", "row_date", "collected_at", F.explode(F.array_repeat(F.lit("superseded"), F.col("surplus"))).alias("reason")))
    return rows.where("reason IS NOT NULL").unionByName(superseded)


def _first_reason(*cases: tuple[Column, str]) -> Column:
    return F.coalesce(*[F.when(broken, F.lit(reason)) for broken, reason in cases])


def unloaded_prices(bars: DataFrame, dim_symbol: DataFrame, start: str, end: str,
                    max_broadcast_rows: int = 2_000_000, symbol_rows_bound: int | None = None) -> DataFrame:
    """Bars that do not become a row of the price fact; repeated rows are listed as often as they come."""
    known = broadcast_if_small(dim_symbol.select(F.col("ticker").alias("item"), F.lit(True).alias("known")),
                               max_broadcast_rows, symbol_rows_bound)
    day = parse_iso_date("row_date")
    rows = bars.select(F.upper(strip_ws("symbol")).alias("item"), F.col("trade_date").alias("row_date"), "collected_at")
    reason = _first_reason((F.col("item").isNull(), "no symbol"), (day.isNull(), "bad date"),
                           (F.col("known").isNull(), "off roster"), (~day.between(start, end), "outside calendar"))
    found = rows.join(known, "item", "left").withColumn("reason", reason).drop("known")
    return _with_superseded(found).withColumn("feed", F.lit("prices")).select(*UNLOADED_COLUMNS)


def unloaded_indicators(observations: DataFrame, dim_indicator: DataFrame, start: str, end: str,
                        max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Observations that do not become a row of the indicator fact; repeats stay."""
    known = broadcast_if_small(dim_indicator.select(F.col("indicator_code").alias("item"), F.lit(True).alias("known")),
                               max_broadcast_rows)
    day = parse_iso_date("row_date")
    rows = observations.select(F.upper(strip_ws("code")).alias("item"), F.col("obs_date").alias("row_date"), "collected_at",
                               coerce_number("value").isNull().alias("blank"))
    reason = _first_reason((F.col("item").isNull(), "no code"), (day.isNull(), "bad date"), (F.col("blank"), "no value"),
                           (F.col("known").isNull(), "not seeded"), (~day.between(start, end), "outside calendar"))
    found = rows.join(known, "item", "left").withColumn("reason", reason).drop("known", "blank")
    return _with_superseded(found).withColumn("feed", F.lit("indicators")).select(*UNLOADED_COLUMNS)
