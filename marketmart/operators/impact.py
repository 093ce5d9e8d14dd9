"""Market returns after the release of economic indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.joins import broadcast_bounded

HORIZONS = (1, 5, 21)


def indicator_releases(keyed: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Releases of each indicator: its code, release_date and direction against the value before.

    `keyed` has every usable observation (indicator_key, date_key, collected_at, value). The
    latest collection gives the value and the earliest the release day in UTC. An
    indicator's first value is no release.
    """
    values = keyed.groupBy("indicator_key", "date_key").agg(
        F.max(F.struct("collected_at", "value")).getField("value").alias("value"),
        F.min("collected_at").alias("first_seen"))
    before = F.lag("value").over(Window.partitionBy("indicator_key").orderBy("date_key"))
    direction = F.when(F.col("value") > before, "up").when(F.col("value") < before, "down").when(before.isNotNull(), "flat")
    release_date = F.date_from_unix_date(F.floor(F.unix_seconds("first_seen") / 86400).cast("int"))
    return (values.select("indicator_key", direction.alias("direction"), release_date.alias("release_date"))
            .where("direction IS NOT NULL").join(dim_indicator.select("indicator_key", "indicator_code"), "indicator_key"))


def returns_after(market: DataFrame) -> DataFrame:
    """Summed market returns over the next 1, 5 and 21 market days, for every day before the last.

    One row per calendar day since 1970, so the table is bounded by the calendar.
    """
    by_date = Window.orderBy("full_date")  # one row per market day

    def total(days: int):
        ahead = by_date.rowsBetween(0, days - 1)
        return F.when(F.count("market_return").over(ahead) == days, F.sum("market_return").over(ahead)).alias(f"return_{days}")

    since = F.coalesce(F.lag("full_date").over(by_date), F.lit("1970-01-01").cast("date"))
    return (market.where("market_return IS NOT NULL")
            .select(F.sequence(since, F.date_sub("full_date", 1)).alias("days"), *[total(n) for n in HORIZONS])
            .select(F.explode("days").alias("release_date"), *[f"return_{n}" for n in HORIZONS]))


def indicator_impact(releases: DataFrame, market: DataFrame) -> DataFrame:
    """Per indicator and direction: releases and the mean market return after them."""
    return (releases.join(broadcast_bounded(returns_after(market)), "release_date", "left")
            .groupBy("indicator_code", "direction")
            .agg(F.count(F.lit(1)).alias("releases"), *[F.avg(f"return_{n}").alias(f"mean_return_{n}") for n in HORIZONS]))
