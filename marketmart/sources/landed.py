"""Access to the landed tables a batch collector writes.

Each landed feed is one Parquet dataset named after the feed inside a landing
folder.  The reader applies no transformation, so Catalyst prunes columns and
pushes filters straight into the Parquet scan of whatever the operators use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

ROSTER_PAGES = "roster_pages"
HOLDINGS_FILES = "holdings_files"
PRICE_PAYLOADS = "price_payloads"
DAILY_BARS = "daily_bars"
INDICATOR_OBSERVATIONS = "indicator_observations"
INDICATOR_SEED = "indicator_seed"
ROSTER_OVERRIDES = "roster_overrides"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed feed, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Landed:
    """The landed feeds of one landing folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    @cached_property
    def roster_pages(self) -> DataFrame:
        return self._read(ROSTER_PAGES)

    @cached_property
    def holdings_files(self) -> DataFrame:
        return self._read(HOLDINGS_FILES)

    @cached_property
    def price_payloads(self) -> DataFrame:
        return self._read(PRICE_PAYLOADS)

    @cached_property
    def daily_bars(self) -> DataFrame:
        return self._read(DAILY_BARS)

    @cached_property
    def indicator_observations(self) -> DataFrame:
        return self._read(INDICATOR_OBSERVATIONS)

    @cached_property
    def indicator_seed(self) -> DataFrame:
        return self._read(INDICATOR_SEED)

    @cached_property
    def roster_overrides(self) -> DataFrame:
        return self._read(ROSTER_OVERRIDES)
