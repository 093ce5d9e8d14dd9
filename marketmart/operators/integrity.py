"""Integrity audit of the stored raw tables and star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.functions.dates import date_key
from marketmart.functions.text import warehouse_ticker
from marketmart.sinks.store import LoadResult, TableStore


def _rows_that(rule: str, rows: DataFrame, broken: Column) -> DataFrame:
    return rows.agg(F.lit(rule).alias("rule_id"), F.count(F.lit(1)).alias("checked"), F.count_if(broken).alias("violations"))


def _surplus(rule: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first of each key."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.lit(rule).alias("rule_id"), F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))


def _orphans(fact: DataFrame, days: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Whether each fact row lacks its day or its dimension row."""
    marked = (fact.join(days.select("date_key", F.lit(True).alias("has_day")), "date_key", "left")
              .join(dimension.select(key, F.lit(True).alias("has_row")), key, "left"))
    return marked.select((F.col("has_day").isNull() | F.col("has_row").isNull()).alias("orphan"))


def integrity_report(store: TableStore, loads: list[LoadResult]) -> DataFrame:
    """One row per rule: rows checked, rows that break it, and 'warn' or 'pass'.

    IR-001 null keys in the price fact; IR-002 and IR-003 repeated keys in the price and
    indicator facts; IR-004 fact keys missing from a dimension; IR-005 raw rows offered but
    not stored, or the reverse; IR-006 closes that are not positive; IR-007 date keys that
    disagree with their date; IR-008 roster symbols without any raw price.
    """
    prices, indicators = store.read("fact_daily_price"), store.read("fact_economic_indicator")
    days, symbols, raw = store.read("dim_date"), store.read("dim_symbol"), store.read("raw_daily_price")
    offered = sum(r.rows_offered for r in loads)
    differences = sum(abs(r.rows_offered - r.rows) for r in loads)
    priced = raw.select(warehouse_ticker("symbol").alias("ticker"), F.lit(True).alias("priced")).distinct()
    rules = [
        _rows_that("IR-001", prices, F.col("date_key").isNull() | F.col("symbol_key").isNull()),
        _surplus("IR-002", prices, ["date_key", "symbol_key"]),
        _surplus("IR-003", indicators, ["date_key", "indicator_key"]),
        _rows_that("IR-004", _orphans(prices, days, symbols, "symbol_key").unionByName(
            _orphans(indicators, days, store.read("dim_indicator"), "indicator_key")), F.col("orphan")),
        store.spark.createDataFrame([("IR-005", offered, differences)], "rule_id string, checked long, violations long"),
        _rows_that("IR-006", raw, F.col("close") <= 0),
        _rows_that("IR-007", days, ~F.col("date_key").eqNullSafe(date_key("full_date"))),
        _rows_that("IR-008", symbols.join(priced, "ticker", "left"), F.col("priced").isNull()),
    ]
    return reduce(DataFrame.unionByName, rules).withColumn("result", F.when(F.col("violations") > 0, "warn").otherwise("pass"))
