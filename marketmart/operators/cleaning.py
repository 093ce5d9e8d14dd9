"""Raw-batch preparation and key cleaning.

``prepare_price_batch`` gives a landed batch raw-table form; ``clean_keys`` puts
price rows in warehouse key form; ``dedup_latest`` keeps the latest collection
per key.  Deduplication is an aggregation of ``max(struct(...))``: Spark
combines it map-side before the shuffle, so a ticker polled many times a day
collapses to one row per map task instead of flooding one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.dates import parse_iso_date
from marketmart.functions.keys import surrogate_key
from marketmart.functions.numeric import nan_to_null
from marketmart.functions.text import SQL_STRIP_WS, normalize_ticker, warehouse_ticker

PRICE_MEASURES = ["open", "high", "low", "close", "adj_close"]
RAW_PRICE_COLUMNS = ["symbol", "date", *PRICE_MEASURES, "volume", "source", "collected_at"]
CLEAN_PRICE_COLUMNS = ["ticker", "date", *PRICE_MEASURES, "volume", "collected_at"]
# Order in which a later collection wins, then ties are broken (each larger first).
PRICE_PRECEDENCE = ["collected_at", *PRICE_MEASURES, "volume"]


def prepare_price_batch(bars: DataFrame, run_ts: dt.datetime | None = None,
                        date_col: str = "trade_date") -> DataFrame:
    """Landed price rows in raw-table form.

    ``date`` is the strict parse of ``date_col``; NaN measures become null;
    ``collected_at`` is kept when present, else stamped with ``run_ts``, and ``source`` is kept.
    """
    cols = set(bars.columns)
    collected = F.col("collected_at") if "collected_at" in cols else F.lit(run_ts).cast("timestamp")
    return bars.select(
        "symbol",
        parse_iso_date(date_col).alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_MEASURES],
        F.col("volume").cast("long").alias("volume"),
        "source",
        collected.alias("collected_at"),
    )


def clean_keys(raw_prices: DataFrame) -> DataFrame:
    """Price rows in warehouse key form: rows without symbol or date dropped,
    ``ticker`` stripped and upper-cased (dots kept), measures unchanged."""
    return raw_prices.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select(
        warehouse_ticker("symbol").alias("ticker"),
        "date", *PRICE_MEASURES, "volume", "collected_at",
    )


def dedup_latest(clean: DataFrame, keys: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """One row per key: the latest ``collected_at``; ties broken by open, high,
    low, close, adj_close, volume, each larger first with nulls last.

    A newer row with a null close still wins over an older one.
    """
    other = [c for c in clean.columns if c not in keys and c not in PRICE_PRECEDENCE]
    won = clean.groupBy(*keys).agg(F.max(F.struct(*PRICE_PRECEDENCE, *other)).alias("_w"))
    return won.select(*keys, *[F.col("_w").getField(c).alias(c) for c in PRICE_PRECEDENCE + other])


def effective_price(clean: DataFrame) -> DataFrame:
    """``px``: the adjusted close when present, else the close (NaN as null)."""
    return clean.select(
        "ticker", "date", "collected_at",
        F.coalesce(nan_to_null("adj_close"), nan_to_null("close")).alias("px"))


def normalized_tickers(raw_values: DataFrame) -> DataFrame:
    """Distinct raw ticker text (column ``raw``) to roster form; empty results dropped."""
    return (raw_values.filter(F.col("raw").isNotNull()).distinct()
            .select("raw", normalize_ticker("raw").alias("ticker"))
            .filter(F.length("ticker") > 0))


def surrogate_keys(bars: DataFrame) -> DataFrame:
    """Distinct warehouse tickers of the price symbols with their 64-bit keys."""
    return (bars.select(warehouse_ticker("symbol").alias("ticker"))
            .filter(F.length("ticker") > 0).distinct()
            .select("ticker", surrogate_key("ticker").alias("symbol_key")))


# DuckDB statements of the cleaning queries over the landed bars.
_SQL_DATE = ("CASE WHEN regexp_full_match(trade_date, '\\d{4}-\\d{2}-\\d{2}') "
             "THEN TRY_CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END")
_SQL_MEASURES = ", ".join(f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}"
                          for c in PRICE_MEASURES)
_SQL_TICKER = "upper(" + SQL_STRIP_WS.format("symbol") + ")"

PREPARED_PRICES_SQL = f"""
SELECT symbol, {_SQL_DATE} AS date, {_SQL_MEASURES}, volume, source, collected_at
FROM daily_bars
"""

CLEAN_PRICES_SQL = f"""
SELECT {_SQL_TICKER} AS ticker, {_SQL_DATE} AS date, {_SQL_MEASURES}, volume, collected_at
FROM daily_bars WHERE symbol IS NOT NULL AND {_SQL_DATE} IS NOT NULL
"""

LATEST_PRICE_ROWS_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume, collected_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY collected_at DESC, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM ({CLEAN_PRICES_SQL}))
WHERE rn = 1
"""

EFFECTIVE_PRICES_SQL = f"""
SELECT ticker, date, collected_at, coalesce(adj_close, close) AS px FROM ({CLEAN_PRICES_SQL})
"""

PRICE_TICKER_KEYS_SQL = f"""
SELECT ticker, ('0x' || substr(md5(ticker), 1, 15))::BIGINT AS symbol_key FROM (
  SELECT DISTINCT {_SQL_TICKER} AS ticker FROM daily_bars)
WHERE length(ticker) > 0
"""

NORMALIZED_TICKERS_SQL = """
SELECT raw, ticker FROM (
  SELECT raw, replace(upper({strip}), '.', '-') AS ticker FROM (
    SELECT symbol AS raw FROM daily_bars UNION SELECT ticker FROM roster_overrides)
  WHERE raw IS NOT NULL)
WHERE length(ticker) > 0
""".replace("{strip}", SQL_STRIP_WS.format("raw"))
