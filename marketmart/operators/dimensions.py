"""The three dimensions: calendar, symbol and indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions.dates import date_key
from marketmart.functions.keys import surrogate_key
from marketmart.functions.text import SQL_STRIP_WS, strip_ws, warehouse_ticker


def dim_date(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    ``is_trading_day`` is Monday to Friday (no holiday calendar).  A reversed
    range gives no rows.  The table is bounded by the calendar length.
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day")))
                  .otherwise(F.array().cast("array<date>"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("long").alias("year"),
        F.quarter("full_date").cast("long").alias("quarter"),
        F.month("full_date").cast("long").alias("month"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.dayofweek("full_date").between(2, 6).alias("is_trading_day"),
    )


def dim_symbol(universe: DataFrame) -> DataFrame:
    """One row per normalised roster ticker, merging indexes and batches.

    ``company_name`` and ``sector`` are the smallest non-null values (code
    point order), ``market`` the smallest with null read as 'US'.
    """
    rows = (universe.select(warehouse_ticker("ticker").alias("ticker"), "company_name", "sector",
                            F.coalesce("market", F.lit("US")).alias("market"))
            .filter(F.length("ticker") > 0))
    merged = rows.groupBy("ticker").agg(
        F.min("company_name").alias("company_name"),
        F.min("sector").alias("sector"),
        F.min("market").alias("market"),
    )
    return merged.select(surrogate_key("ticker").alias("symbol_key"), "ticker", "company_name",
                         "sector", "market")


def seed_entries(seed: DataFrame) -> DataFrame:
    """Seed rows with their normalised code and a rejection reason (null if accepted).

    Entries without a code, name or source are rejected, and so is every
    entry of a code that more than one otherwise usable entry carries.
    """
    entries = seed.select("seed_pos", "code", "name", "unit", "source",
                          F.upper(strip_ws("code")).alias("indicator_code"))
    missing = (
        F.when(F.col("indicator_code").isNull() | (F.length("indicator_code") == 0),
               F.lit("no code"))
        .when(F.col("name").isNull(), F.lit("no name"))
        .when(F.col("source").isNull(), F.lit("no source"))
    )
    usable_per_code = F.sum(F.col("reason").isNull().cast("int")).over(
        Window.partitionBy("indicator_code"))
    return entries.withColumn("reason", missing).withColumn(
        "reason",
        F.coalesce("reason", F.when(usable_per_code > 1, F.lit("repeated code"))),
    )


def seed_rejections(seed: DataFrame) -> DataFrame:
    """Rejected seed entries: ``seed_pos, code, reason``."""
    return seed_entries(seed).filter(F.col("reason").isNotNull()).select("seed_pos", "code", "reason")


def dim_indicator(seed: DataFrame) -> DataFrame:
    """The indicator dimension from the accepted seed entries, keyed by code hash."""
    accepted = seed_entries(seed).filter(F.col("reason").isNull())
    return accepted.select(
        surrogate_key("indicator_code").alias("indicator_key"),
        "indicator_code",
        F.col("name").alias("indicator_name"),
        "source",
        "unit",
    )


def required_dim_indicator(seed: DataFrame) -> DataFrame:
    """``dim_indicator``; a seed without any accepted entry is an error."""
    dimension = dim_indicator(seed)
    if dimension.isEmpty():
        raise ValueError("the indicator seed has no usable entry; see seed_rejections for the reasons")
    return dimension


# DuckDB statement of the indicator dimension over the landed seed.
INDICATOR_DIMENSION_SQL = """
WITH e AS (
  SELECT *, upper({strip}) AS indicator_code FROM indicator_seed),
ok AS (
  SELECT * FROM e WHERE length(indicator_code) > 0 AND name IS NOT NULL AND source IS NOT NULL)
SELECT ('0x' || substr(md5(indicator_code), 1, 15))::BIGINT AS indicator_key, indicator_code,
       name AS indicator_name, source, unit
FROM ok WHERE indicator_code IN (SELECT indicator_code FROM ok GROUP BY 1 HAVING count(*) = 1)
""".replace("{strip}", SQL_STRIP_WS.format("code"))


def symbol_dimension_sql(universe: str) -> str:
    """DuckDB statement of ``dim_symbol`` over a roster relation or subquery."""
    ticker = "upper(" + SQL_STRIP_WS.format("ticker") + ")"
    return f"""
SELECT ('0x' || substr(md5(ticker), 1, 15))::BIGINT AS symbol_key, ticker,
       min(company_name) AS company_name, min(sector) AS sector, min(market) AS market
FROM (SELECT {ticker} AS ticker, company_name, sector, coalesce(market, 'US') AS market
      FROM {universe})
WHERE length(ticker) > 0
GROUP BY ticker
"""
