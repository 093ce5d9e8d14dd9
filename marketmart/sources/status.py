"""Per-item outcome of every landed request: price payloads, indicators, rosters.

A bad item never stops the batch: each is judged on its own row, and the
result is one table of ``kind, item, ref, status, rows, message``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.text import normalize_ticker
from marketmart.sources.holdings import FUND_LAYOUTS, header_first_lines, preamble_lines
from marketmart.sources.indicators import ingest_indicator_series
from marketmart.sources.prices import payload_outcomes
from marketmart.sources.roster_html import parse_pages

STATUS_COLUMNS = ["kind", "item", "ref", "status", "rows", "message"]


def _outcome(ok, rows, message):
    return (F.when(ok, F.lit("success")).otherwise(F.lit("failure")).alias("status"),
            F.when(ok, rows).cast("long").alias("rows"),
            F.when(~ok, message).alias("message"))


def price_status(payloads: DataFrame, start: str | None = "2020-01-01",
                 end: str | None = None) -> DataFrame:
    """One row per payload: success with its rows in the window, or the message."""
    out = payload_outcomes(payloads, start, end)
    return out.select(F.lit("price").alias("kind"), F.col("symbol").alias("item"),
                      F.col("payload_id").cast("long").alias("ref"),
                      *_outcome(F.col("ok"), F.col("rows"), F.col("message")))


def indicator_status(observations: DataFrame, seed: DataFrame, start: str | None = "2020-01-01",
                     end: str | None = None) -> DataFrame:
    """One row per distinct seed code: success with its rows, else 'no data'."""
    series = ingest_indicator_series(observations, seed, start, end)
    counts = series.groupBy(F.col("indicator_code").alias("code")).agg(
        F.count(F.lit(1)).alias("n"))
    codes = seed.filter(F.col("code").isNotNull()).select("code").distinct()
    joined = codes.join(counts, "code", "left")
    ok = F.coalesce(F.col("n") > 0, F.lit(False))
    return joined.select(F.lit("indicator").alias("kind"), F.col("code").alias("item"),
                         F.lit(None).cast("long").alias("ref"),
                         *_outcome(ok, F.col("n"), F.lit("no data")))


def holdings_outcomes(files: DataFrame) -> DataFrame:
    """``file_id, index_source, fund, parsed, n`` (roster rows) of every holdings file.

    Each file is parsed once, by its fund's layout. A repeated row keeps its own outcome.
    """
    numbered = files.withColumn(
        "file_id", F.struct("file_id", F.monotonically_increasing_id().alias("row")))
    layout = {name: F.col("fund").isin(*[f for f, used in FUND_LAYOUTS.items() if used == name])
              for name in ("preamble", "header_first")}
    keys = ["file_id", "index_source", "fund"]
    lines = (preamble_lines(numbered.filter(layout["preamble"]))
             .unionByName(header_first_lines(numbered.filter(layout["header_first"]))))
    known = lines.groupBy(*keys).agg(
        F.bool_or(F.coalesce("parsed", F.lit(False))).alias("parsed"), F.count_if("keep").alias("n"))
    other = numbered.filter(~F.coalesce(F.col("fund").isin(*FUND_LAYOUTS), F.lit(False))).select(
        *keys, F.lit(False).alias("parsed"), F.lit(0).cast("long").alias("n"))
    return known.unionByName(other).withColumn("file_id", F.col("file_id.file_id"))


def roster_status(pages: DataFrame, files: DataFrame) -> DataFrame:
    """One row per roster page and holdings file.

    Success when the document yields a parsed table (rows may be 0). The fund
    alone decides a file's layout; a file of any other fund is a failure.
    """
    page_rows = parse_pages(pages).select(
        "page_id", "index_source", "parsed",
        F.size(F.filter(F.coalesce("rows", F.array()),
                        lambda r: F.length(normalize_ticker(r["ticker_raw"])) > 0)).alias("n"))
    page_out = page_rows.select(
        F.lit("roster").alias("kind"), F.col("index_source").alias("item"),
        F.col("page_id").cast("long").alias("ref"),
        *_outcome(F.col("parsed"), F.col("n"), F.lit("no roster table on the page")))

    file_out = holdings_outcomes(files).select(
        F.lit("roster").alias("kind"), F.col("index_source").alias("item"),
        F.col("file_id").cast("long").alias("ref"),
        *_outcome(F.col("parsed"), F.col("n"), F.when(
            F.col("fund").isin(*FUND_LAYOUTS), F.lit("no holdings header in the file"))
            .otherwise(F.lit("no layout is known for the fund"))))
    return page_out.unionByName(file_out)


def ingest_status(payloads: DataFrame, observations: DataFrame, seed: DataFrame,
                  pages: DataFrame, files: DataFrame) -> DataFrame:
    """Outcome of every requested symbol, seeded indicator and roster document."""
    return (price_status(payloads).unionByName(indicator_status(observations, seed))
            .unionByName(roster_status(pages, files)).select(*STATUS_COLUMNS))
