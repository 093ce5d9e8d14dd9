"""The two facts: daily prices and indicator values.

Plan shape for the price fact: the roster and calendar joins run map-side as
broadcast hash joins (dropping off-roster and off-calendar rows before any
shuffle), then one aggregation on (symbol_key, date_key) keeps the latest
collection, combined map-side.  One exchange per fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.dates import parse_iso_date
from marketmart.functions.numeric import coerce_number
from marketmart.functions.text import strip_ws
from marketmart.operators.cleaning import PRICE_MEASURES, PRICE_PRECEDENCE, clean_keys
from marketmart.operators.joins import broadcast_bounded, broadcast_if_small

PRICE_FACT_COLUMNS = ["date_key", "symbol_key", "open_price", "high_price", "low_price",
                      "close_price", "adj_close", "volume"]
INDICATOR_FACT_COLUMNS = ["date_key", "indicator_key", "value"]
_RENAMED = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price"}


def _calendar(dim_date: DataFrame, date_col: str = "date") -> DataFrame:
    return broadcast_bounded(dim_date.select(F.col("full_date").alias(date_col), "date_key"))


def keyed_prices(raw_prices: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame,
                 max_broadcast_rows: int, symbol_rows_bound: int | None = None) -> DataFrame:
    """Clean price rows that belong to the roster and calendar, with their keys."""
    symbols = broadcast_if_small(dim_symbol.select("ticker", "symbol_key"), max_broadcast_rows,
                                 symbol_rows_bound)
    return (clean_keys(raw_prices).join(symbols, "ticker").join(_calendar(dim_date), "date")
            .select("symbol_key", "date_key", *PRICE_PRECEDENCE))


def latest_per_key(rows: DataFrame, keys: list[str], precedence: list[str]) -> DataFrame:
    """One row per key: the maximum of the precedence struct (later, then larger)."""
    won = rows.groupBy(*keys).agg(F.max(F.struct(*precedence)).alias("_w"))
    return won.select(*keys, *[F.col("_w").getField(c).alias(c) for c in precedence])


def price_fact_rows(keyed: DataFrame) -> DataFrame:
    """Deduplicated keyed price rows in fact column names, with collected_at."""
    won = latest_per_key(keyed, ["symbol_key", "date_key"], PRICE_PRECEDENCE)
    return won.select(
        "date_key", "symbol_key",
        *[F.col(c).alias(_RENAMED.get(c, c)) for c in PRICE_MEASURES],
        "volume", "collected_at",
    )


def fact_daily_price(raw_prices: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame,
                     run_ts: dt.datetime, max_broadcast_rows: int = 2_000_000,
                     symbol_rows_bound: int | None = None) -> DataFrame:
    """The daily price fact, one row per roster ticker and calendar day.

    Null, zero and negative prices and weekend rows are kept.  The stored
    fact also carries ``collected_at``, which later upserts compare against.
    """
    rows = price_fact_rows(keyed_prices(raw_prices, dim_symbol, dim_date, max_broadcast_rows,
                                        symbol_rows_bound))
    return rows.select(*PRICE_FACT_COLUMNS, "collected_at",
                       F.lit(run_ts).cast("timestamp").alias("loaded_at"))


def raw_indicator_batch(observations: DataFrame) -> DataFrame:
    """Landed observations in raw-table form: code, parsed date, numeric value."""
    return observations.select(
        F.col("code").alias("indicator_code"),
        parse_iso_date("obs_date").alias("date"),
        coerce_number("value").alias("value"),
        "collected_at",
    )


def keyed_indicators(raw_indicators: DataFrame, dim_indicator: DataFrame, dim_date: DataFrame,
                     max_broadcast_rows: int) -> DataFrame:
    """Seeded, calendar-day indicator rows with a value, with their keys.

    Rows with a null code, date or value go before deduplication, so an
    older number beats a newer missing value.
    """
    codes = broadcast_if_small(dim_indicator.select("indicator_code", "indicator_key"),
                               max_broadcast_rows)
    present = raw_indicators.filter(
        F.col("indicator_code").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull())
    return (present.withColumn("indicator_code", F.upper(strip_ws("indicator_code")))
            .join(codes, "indicator_code").join(_calendar(dim_date), "date")
            .select("indicator_key", "date_key", "collected_at", "value"))


def indicator_fact_rows(keyed: DataFrame) -> DataFrame:
    """Latest collection per (indicator, day), ties by the larger value."""
    return latest_per_key(keyed, ["indicator_key", "date_key"], ["collected_at", "value"]).select(
        "date_key", "indicator_key", "value", "collected_at")


def fact_economic_indicator(raw_indicators: DataFrame, dim_indicator: DataFrame,
                            dim_date: DataFrame, run_ts: dt.datetime,
                            max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The indicator fact, one row per seeded code and calendar day with a value."""
    rows = indicator_fact_rows(keyed_indicators(raw_indicators, dim_indicator, dim_date,
                                                max_broadcast_rows))
    return rows.select(*INDICATOR_FACT_COLUMNS, "collected_at",
                       F.lit(run_ts).cast("timestamp").alias("loaded_at"))


def merge_price_facts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert keyed price rows into a stored fact (both with collected_at).

    Each key keeps its later-collected row, with the fact's tie rule, so
    merging the same batch twice changes nothing.
    """
    cols = ["date_key", "symbol_key", "open_price", "high_price", "low_price", "close_price",
            "adj_close", "volume", "collected_at"]
    precedence = ["collected_at", "open_price", "high_price", "low_price", "close_price",
                  "adj_close", "volume"]
    both = stored.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(both, ["date_key", "symbol_key"], precedence).select(*cols)


def merge_indicator_facts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert keyed indicator rows into a stored fact (both with collected_at)."""
    cols = ["date_key", "indicator_key", "value", "collected_at"]
    both = stored.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(both, ["indicator_key", "date_key"], ["collected_at", "value"]).select(
        *cols)
