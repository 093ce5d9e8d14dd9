"""Risk of any range of whole months from one stored summary per ticker and month.

A summary holds what a longer period needs to know of its month: the first and last price, the
count, mean and squared deviations of the daily returns, and the record highs with the lowest
price under each. `merge` joins two summaries of successive periods, the return across their
edge included, and it doesn't matter in which groups months are merged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.numeric import ratio_minus_one

_HIGHS = "array<struct<peak:double,low:double>>"


def monthly_summaries(panel: DataFrame) -> DataFrame:
    """One row per ticker and month in which it has a price row: ticker, month and ``risk``.

    ``panel`` has ticker, full_date and px.  Rows without a price count as trading days.
    """
    w = Window.partitionBy("ticker", "month").orderBy("full_date")
    px = F.col("px")
    daily = panel.select("ticker", F.trunc("full_date", "month").alias("month"), "full_date", "px").select(
        "*", ratio_minus_one(px, F.lag("px").over(w)).alias("daily_return"),
        F.max("px").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("peak"))
    months = daily.groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("days"), F.min_by("px", "full_date").alias("first"), F.max_by("px", "full_date").alias("last"),
        F.count("daily_return").alias("returns"), F.coalesce(F.avg("daily_return"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("daily_return") * F.count("daily_return"), F.lit(0.0)).alias("squares"),
        F.collect_list(F.when(F.col("px").isNotNull(), F.struct("peak", "px"))).alias("prices"))
    peaks = F.array_sort(F.array_distinct(F.transform("prices", lambda p: p["peak"])))
    highs = F.transform(peaks, lambda peak: F.struct(peak.alias("peak"), F.array_min(
        F.transform(F.filter("prices", lambda p: p["peak"] == peak), lambda p: p["px"])).alias("low")))
    return months.select("ticker", "month", F.struct("days", "first", "last", "returns", "mean", "squares", highs.cast(_HIGHS).alias("highs")).alias("risk"))


def _pooled(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> tuple[Column, Column, Column]:
    """Count, mean and squared deviations of two sets of returns together."""
    n = a[0] + b[0]
    share, apart = F.coalesce(F.try_divide(b[0].cast("double"), n.cast("double")), F.lit(0.0)), b[1] - a[1]
    return n, a[1] + apart * share, a[2] + b[2] + apart * apart * a[0] * share


def merge(a: Column, b: Column) -> Column:
    """The summary of a period from those of its earlier part ``a`` and its later part ``b``."""
    edge = ratio_minus_one(b["first"], a["last"])
    across = (edge.isNotNull().cast("long"), F.coalesce(edge, F.lit(0.0)), F.lit(0.0))
    returns, mean, squares = _pooled(_pooled((a["returns"], a["mean"], a["squares"]), across), (b["returns"], b["mean"], b["squares"]))
    top = F.try_element_at(a["highs"], F.lit(-1))
    under = F.array_min(F.transform(F.filter(b["highs"], lambda h: h["peak"] <= top["peak"]), lambda h: h["low"]))
    highs = F.when(top.isNull(), b["highs"]).otherwise(F.concat(
        F.slice(a["highs"], 1, F.greatest(F.size(a["highs"]) - 1, F.lit(0))),
        F.array(F.struct(top["peak"].alias("peak"), F.least(top["low"], under).alias("low"))),
        F.filter(b["highs"], lambda h: h["peak"] > top["peak"])))
    return F.struct((a["days"] + b["days"]).alias("days"), a["first"].alias("first"), b["last"].alias("last"), returns.alias("returns"),
                    mean.alias("mean"), squares.alias("squares"), highs.cast(_HIGHS).alias("highs"))


def merge_all(summaries: Column) -> Column:
    """One summary from an array of those of successive periods; null if it is empty."""
    return F.aggregate(F.slice(summaries, 2, F.greatest(F.size(summaries) - 1, F.lit(0))), F.try_element_at(summaries, F.lit(1)), merge)


def risk_of(summary: Column, days_per_year: int = 252) -> list[Column]:
    """trading_days, annualized_volatility, annualized_return and max_drawdown of a summary."""
    deviation = F.sqrt(F.try_divide(summary["squares"], F.when(summary["returns"] > 1, summary["returns"] - 1)))
    # Under a negative record high no price is worse than the high itself.
    falls = F.transform(summary["highs"], lambda h: F.when(h["peak"] > 0, ratio_minus_one(h["low"], h["peak"])).when(h["peak"] < 0, 0.0))
    return [summary["days"].alias("trading_days"),
            F.round(deviation * math.sqrt(days_per_year), 4).alias("annualized_volatility"),
            F.round(F.when(summary["returns"] > 0, summary["mean"] * float(days_per_year)), 4).alias("annualized_return"),
            F.round(F.array_min(falls), 4).alias("max_drawdown")]


def risk_between(summaries: DataFrame, first_month: str, last_month: str, days_per_year: int = 252) -> DataFrame:
    """Risk per ticker over the months from ``first_month`` to ``last_month`` (their first days)."""
    chosen = summaries.where(F.col("month").between(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month))))
    listed = chosen.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("month", "risk"))).alias("months"))
    merged = listed.select("ticker", merge_all(F.transform("months", lambda m: m["risk"])).alias("risk"))
    return merged.select("ticker", *risk_of(F.col("risk"), days_per_year))


def trailing_risk(summaries: DataFrame, spans: tuple[int, ...] = (3, 12, 36), days_per_year: int = 252) -> DataFrame:
    """Risk of the months up to each month of a ticker, for every length in ``spans``.

    Returns ticker, month, span_months and the four statistics.  A window holds one summary per
    month, so its size is bounded by the calendar.
    """
    number = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("ticker").orderBy("number")
    numbered = summaries.withColumn("number", number)
    lists = [F.struct(F.lit(span).cast("long").alias("span_months"),
                      F.collect_list("risk").over(w.rangeBetween(1 - span, Window.currentRow)).alias("months")) for span in spans]
    spread = numbered.select("ticker", "month", F.array(*lists).alias("spans")).select("ticker", "month", F.inline("spans"))
    merged = spread.select("ticker", "month", "span_months", merge_all(F.col("months")).alias("risk"))
    return merged.select("ticker", "month", "span_months", *risk_of(F.col("risk"), days_per_year))
