"""Index membership over time, and what a roster of today's members does to returns.

A roster of today's constituents leaves out the companies that an index dropped, mostly after
poor years. Averages over it flatter the past. With the dates on which tickers came and went,
a return counts only while its ticker belonged to an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.numeric import ratio_minus_one
from marketmart.operators.joins import broadcast_if_small


def roster_history(events: DataFrame) -> DataFrame:
    """Validity intervals of index membership from ``in``, ``out`` and ``member`` events.

    An event holds until the next one of its ticker; on one day ``out`` comes before ``in``.
    Before its first event a ticker had the opposite state, and a member without events always
    belonged.  Returns one row per unbroken membership: index_source, ticker, stint (1, 2, ... in
    time), valid_from (null without a known start) and valid_to, the first day no longer a member
    (null while it lasts).  Repeated events change nothing.
    """
    days = (events.where("date IS NOT NULL").groupBy("index_source", "ticker", "date")
            .agg(F.bool_or(F.col("event") == "in").alias("member"), F.bool_or(F.col("event") == "out").alias("left")))
    before = (events.select("index_source", "ticker").distinct()
              .join(days.groupBy("index_source", "ticker").agg(F.min_by("left", "date").alias("left")), ["index_source", "ticker"], "left")
              .select("index_source", "ticker", F.lit(None).cast("date").alias("date"), F.coalesce("left", F.lit(True)).alias("member")))
    w = Window.partitionBy("index_source", "ticker").orderBy(F.asc_nulls_first("date"))
    changes = (before.unionByName(days.drop("left")).withColumn("previous", F.lag("member").over(w))
               .where(F.col("previous").isNull() | (F.col("previous") != F.col("member"))))
    stints = changes.withColumn("valid_to", F.lead("date").over(w)).where("member")
    return stints.select("index_source", "ticker", F.row_number().over(w).cast("long").alias("stint"),
                         F.col("date").alias("valid_from"), "valid_to")


def survivorship_bias(prices: DataFrame, dim_symbol: DataFrame, history: DataFrame, excluded: DataFrame,
                      max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Market return over today's tickers beside that over the members of each day.

    ``prices`` has one row per ticker and date with the effective price px, tickers that left
    the roster included.  A ticker counts on the days of its intervals, whichever index they are
    of, or always if it is in ``dim_symbol`` and has no history; excluded tickers never count.
    Returns full_date, current_return, member_return and members (returns averaged), for the
    dates on which a ticker of ``dim_symbol`` has a row.
    """
    stints = (history.join(excluded, "ticker", "left_anti").groupBy("ticker")
              .agg(F.collect_set(F.struct("valid_from", "valid_to")).alias("stints")))
    always = F.array(F.struct(F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    today = dim_symbol.select("ticker", F.lit(True).alias("today"))
    known = history.select("ticker").unionByName(excluded).distinct().select("ticker", F.lit(True).alias("told"))
    tickers = (today.join(stints, "ticker", "full").join(known, "ticker", "left")
               .select("ticker", F.coalesce("today", F.lit(False)).alias("today"),
                       F.coalesce("stints", F.when(F.col("told").isNull(), always)).alias("stints")))
    w = Window.partitionBy("ticker").orderBy("date")
    returns = prices.select("ticker", "date", ratio_minus_one(F.col("px"), F.lag("px").over(w)).alias("daily_return"))
    rows = returns.join(broadcast_if_small(tickers, max_broadcast_rows), "ticker")
    member = F.exists("stints", lambda s: F.coalesce(s["valid_from"] <= F.col("date"), F.lit(True))
                      & F.coalesce(F.col("date") < s["valid_to"], F.lit(True)))
    return (rows.withColumn("member_return", F.when(member, F.col("daily_return"))).groupBy(F.col("date").alias("full_date"))
            .agg(F.avg(F.when(F.col("today"), F.col("daily_return"))).alias("current_return"),
                 F.avg("member_return").alias("member_return"), F.count("member_return").alias("members"),
                 F.bool_or("today").alias("today")).where("today").drop("today"))
