"""Price requests that fill the gaps in the stored history, dealt to days and minutes.

A request brings one ticker's prices for a stretch of market days, so neighbouring gaps share
one. The source's quota sets how many requests a day and a minute may have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.joins import broadcast_bounded
from marketmart.sinks.store import cut_lineage

DAYS_PER_REQUEST = 100
REQUESTS_PER_DAY = 25
REQUESTS_PER_MINUTE = 5


def market_days(fact: DataFrame) -> DataFrame:
    """Weekdays on which any ticker has a price, numbered from 0: date_key, day.

    One row per calendar day at most, so numbering them is work for one task.
    """
    days = fact.select("date_key").distinct()
    weekday = F.dayofweek(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).between(2, 6)
    return days.where(weekday).select("date_key", (F.row_number().over(Window.orderBy("date_key")) - 1).alias("day"))


def _requests(missing: Column, length: int) -> Column:
    """First day, last day and number of missing days of each request, from sorted missing days."""
    kind = "array<struct<start:int,stop:int,days:int>>"

    def add(requests: Column, day: Column) -> Column:
        last = F.try_element_at(requests, F.lit(-1))
        grown = F.struct(last["start"].alias("start"), day.alias("stop"), (last["days"] + 1).alias("days"))
        fresh = F.struct(day.alias("start"), day.alias("stop"), F.lit(1).alias("days"))
        return F.when(day < last["start"] + length, F.concat(
            F.slice(requests, 1, F.greatest(F.size(requests) - 1, F.lit(0))), F.array(grown))).otherwise(
            F.concat(requests, F.array(fresh))).cast(kind)

    return F.aggregate(missing, F.array().cast(kind), add)


def price_gaps(fact: DataFrame, dim_symbol: DataFrame, days_per_request: int = DAYS_PER_REQUEST) -> DataFrame:
    """The fewest requests that cover every market day a ticker misses.

    Returns ticker, from_date, to_date (first and last missing day of the request) and
    missing_days.  A ticker's days are bounded by the calendar.
    """
    days = cut_lineage(market_days(fact), "market-days")
    count = days.count()
    held = (fact.select("symbol_key", "date_key").join(broadcast_bounded(days), "date_key")
            .groupBy("symbol_key").agg(F.collect_set("day").alias("held")))
    every = F.sequence(F.lit(0), F.lit(count - 1)) if count else F.array().cast("array<int>")
    missing = F.array_except(every, F.coalesce("held", F.array().cast("array<int>")))
    requests = (dim_symbol.select("symbol_key", "ticker").join(held, "symbol_key", "left")
                .select("ticker", F.inline(_requests(missing, days_per_request))))

    def dated(name: str) -> DataFrame:
        return broadcast_bounded(days.select(F.col("day").alias(name), F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias(f"{name}_date")))

    return requests.join(dated("start"), "start").join(dated("stop"), "stop").select(
        "ticker", F.col("start_date").alias("from_date"), F.col("stop_date").alias("to_date"), F.col("days").cast("long").alias("missing_days"))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with their place, from 0, in an order without ties.

    The rows are sorted in ranges, one per task, and each range begins behind the rows of those before.
    """
    sorted_rows = cut_lineage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    counts = sorted_rows.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1 + F.col("before")
    return sorted_rows.join(broadcast_bounded(counts), "range").withColumn("place", place).drop("range", "before")


def collection_plan(gaps: DataFrame, per_day: int = REQUESTS_PER_DAY, per_minute: int = REQUESTS_PER_MINUTE) -> DataFrame:
    """Requests with the day and minute of the plan, those with most missing days first."""
    placed = ranked(gaps, F.desc("missing_days"), F.asc("ticker"), F.asc("from_date"))
    return placed.withColumns({"plan_day": F.floor(F.col("place") / per_day) + 1,
                               "plan_minute": F.floor(F.col("place") % per_day / per_minute) + 1}).drop("place")
