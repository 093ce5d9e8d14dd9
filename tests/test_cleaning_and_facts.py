"""Column functions, key cleaning, deduplication, dimensions and facts on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketmart.functions import coerce_number, normalize_ticker, parse_iso_date, surrogate_key
from marketmart.functions.text import csv_fields, html_text
from marketmart.operators import cleaning, dimensions, facts

UTC = dt.timezone.utc
RAW_SCHEMA = ("symbol string, trade_date string, open double, high double, low double, "
              "close double, adj_close double, volume bigint, source string, "
              "collected_at timestamp")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_tickers(spark):
    got = one_col(spark, [" aapl ", "brk.b", "BF.B", "\t msft\n", " x y ", "  ", None],
                  normalize_ticker)
    assert got == ["AAPL", "BRK-B", "BF-B", "MSFT", "X Y", "", None]


def test_normalizing_twice_changes_nothing(spark):
    once = one_col(spark, [" aapl ", "brk.b", "Ab.c "], normalize_ticker)
    assert one_col(spark, once, normalize_ticker) == once


def test_coerce_number(spark):
    got = one_col(spark, [".", "", "NaN", "n.a.", "1,234.5", " 7.25 ", "-0.5e1", "1e999", None,
                          "3.", ".5", "+2"], coerce_number)
    assert got == [None, None, None, None, None, 7.25, -5.0, None, None, 3.0, 0.5, 2.0]


def test_strict_iso_dates(spark):
    got = one_col(spark, ["2023-02-30", "20230105", "05/01/2023", "N/A", "", "2023-01-05"],
                  parse_iso_date)
    assert got == [None, None, None, None, None, dt.date(2023, 1, 5)]


def test_surrogate_key_is_a_60_bit_md5_prefix(spark):
    assert one_col(spark, ["AAPL"], surrogate_key) == [626297538096313704]


def test_csv_fields_with_quotes_and_empty_fields(spark):
    line = 'UBAX,"79,822,795.95",,"a ""q"" b",'
    assert one_col(spark, [line, ",x", ""], csv_fields) == [
        ["UBAX", "79,822,795.95", "", 'a "q" b', ""], ["", "x"], [""]]


def test_html_text(spark):
    got = one_col(spark, ['<a href="#x" title="A &amp; B">A &amp; B</a>', " &lt;b&gt; &nbsp;",
                          "Café &#39;s &quot;x&quot;", "&amp;lt;"], html_text)
    assert got == ["A & B", "<b>", "Café 's \"x\"", "&lt;"]


def test_raw_to_fact_keeps_latest_roster_calendar_rows(spark):
    def bar(symbol, date, close, hour):
        return (symbol, date, 2.0, 3.0, 1.0, close, None, 10, "yfinance", dt.datetime(2024, 5, 9, hour, tzinfo=UTC))

    bars = spark.createDataFrame([
        bar("QQA", "2024-05-06", 2.0, 7), bar("qqa\t", "2024-05-06", 2.5, 8), bar("QQA", "2024-05-06", 2.25, 6),
        bar("QQB", "2024-05-07", 0.0, 7), bar("QQZ", "2024-05-07", 4.0, 7), bar(None, "2024-05-08", 4.0, 7),
        bar("QQB", "2018-05-08", 4.0, 7)], RAW_SCHEMA)
    universe = spark.createDataFrame([("QQA", "First", "Energy", None), ("QQB", "Second", None, "US")],
                                     "ticker string, company_name string, sector string, market string")
    fact = facts.fact_daily_price(cleaning.prepare_price_batch(bars), dimensions.dim_symbol(universe),
                                  dimensions.dim_date(spark, "2020-01-01", "2026-07-08"), dt.datetime.now(UTC))
    assert {r.date_key: r.close_price for r in fact.collect()} == {20240506: 2.5, 20240507: 0.0}


def test_newer_null_close_wins_but_older_indicator_value_wins(spark):
    t1, t2 = dt.datetime(2026, 1, 2, 9, tzinfo=UTC), dt.datetime(2026, 1, 2, 10, tzinfo=UTC)
    bars = spark.createDataFrame([
        ("A", "2026-01-02", 1.0, 1.0, 1.0, 10.0, None, 1, "yfinance", t1),
        ("A", "2026-01-02", 1.0, 1.0, 1.0, None, None, 1, "yfinance", t2),
    ], RAW_SCHEMA)
    latest = cleaning.dedup_latest(cleaning.clean_keys(cleaning.prepare_price_batch(bars)))
    assert [r.close for r in latest.collect()] == [None]

    obs = spark.createDataFrame([(1, "ind ", "2026-01-02", "1.5", t1), (2, "IND", "2026-01-02", ".", t2)],
                                "obs_id bigint, code string, obs_date string, value string, "
                                "collected_at timestamp")
    seed = spark.createDataFrame([(0, "IND", "Indicator", "x", "FRED")],
                                 "seed_pos bigint, code string, name string, unit string, "
                                 "source string")
    fact = facts.fact_economic_indicator(
        facts.raw_indicator_batch(obs), dimensions.dim_indicator(seed),
        dimensions.dim_date(spark, "2020-01-01", "2026-07-08"), dt.datetime.now(UTC))
    assert [r.value for r in fact.collect()] == [1.5]


def test_ties_break_on_measures_in_order(spark):
    t = dt.datetime(2026, 1, 2, 9, tzinfo=UTC)
    bars = spark.createDataFrame([
        ("A", "2026-01-02", 1.0, 2.0, 1.0, 10.0, None, 1, "yfinance", t),
        ("A", "2026-01-02", 1.0, 3.0, 1.0, 9.0, None, 1, "yfinance", t),
        ("A", "2026-01-02", None, 9.0, 1.0, 9.0, None, 1, "yfinance", t),
    ], RAW_SCHEMA)
    latest = cleaning.dedup_latest(cleaning.clean_keys(cleaning.prepare_price_batch(bars)))
    assert [(r.high, r.close) for r in latest.collect()] == [(3.0, 9.0)]


def test_seed_rejections(spark):
    seed = spark.createDataFrame([
        (0, "A", "a", None, "FRED"), (1, " a ", "a2", "%", "FRED"), (2, None, "n", "%", "FRED"),
        (3, "B", None, "%", "FRED"), (4, " c ", "c", None, "FRED"), (5, "B", "b", "%", "FRED"),
    ], "seed_pos bigint, code string, name string, unit string, source string")
    dim = {r.indicator_code: r for r in dimensions.dim_indicator(seed).collect()}
    assert set(dim) == {"B", "C"}
    reasons = {r.seed_pos: r.reason for r in dimensions.seed_rejections(seed).collect()}
    assert reasons == {0: "repeated code", 1: "repeated code", 2: "no code", 3: "no name"}


def test_calendar(spark):
    days = {r.full_date: r for r in dimensions.dim_date(spark, "2020-01-01", "2026-07-08").collect()}
    assert len(days) == 2381
    fri, sat = days[dt.date(2026, 1, 2)], days[dt.date(2026, 1, 3)]
    assert (fri.date_key, fri.day_of_week, fri.is_trading_day) == (20260102, "Friday", True)
    assert (sat.day_of_week, sat.is_trading_day) == ("Saturday", False)
    assert dimensions.dim_date(spark, "2026-01-02", "2026-01-01").count() == 0


@pytest.mark.parametrize("order", [1, 4])
def test_fact_does_not_depend_on_partitioning(spark, order):
    t = dt.datetime(2026, 1, 2, 9, tzinfo=UTC)
    rows = [("A", f"2026-01-{d:02d}", 1.0, 1.0, 1.0, float(d + k), None, 1, "yfinance",
             t + dt.timedelta(minutes=k)) for d in range(1, 20) for k in range(3)]
    bars = spark.createDataFrame(rows, RAW_SCHEMA).repartition(order)
    latest = cleaning.dedup_latest(cleaning.clean_keys(cleaning.prepare_price_batch(bars)))
    got = sorted((r.date, r.close) for r in latest.collect())
    assert got == [(dt.date(2026, 1, d), float(d + 2)) for d in range(1, 20)]
