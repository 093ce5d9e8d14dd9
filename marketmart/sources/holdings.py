"""Fund holdings files to roster rows.

Two layouts are landed:

* preamble layout (``CORE500``): free-text preamble lines, then a header line
  starting with ``Ticker``, equity rows mixed with cash, money-market and
  futures rows, and a footer;
* header-first layout (``TECH100``): the header on line 1, with columns found
  loosely by header text.

A body is split into lines and every line into CSV fields with Spark's
string and array functions; ``posexplode_outer`` turns lines into rows (the
outer form keeps Spark from inferring a filter that would split the body
twice), so a file is parsed by the task that reads it.  Limit: a newline inside a quoted field is
not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.functions.numeric import coerce_number
from marketmart.functions.text import csv_fields, normalize_ticker

_LINE_BREAK = r"\r?\n"

# Header names the preamble layout is read by, matched exactly.
PREAMBLE_COLUMNS = {
    "ticker": "Ticker",
    "name": "Name",
    "sector": "Sector",
    "asset_class": "Asset Class",
    "weight": "Weight (%)",
}

# Candidate header names per field for the header-first layout, in the order
# they are tried; a header matches when its lower-case text contains one.
HEADER_CANDIDATES = {
    "ticker": ("holding ticker", "ticker"),
    "name": ("name", "security"),
    "sector": ("sector",),
    "weight": ("weight",),
}

# The fund configured for each index, and the layout of its files.
CONFIGURED_FUNDS = {"SP500": "CORE500", "NASDAQ100": "TECH100"}
FUND_LAYOUTS = {"CORE500": "preamble", "TECH100": "header_first"}


def _lines(body: Column) -> Column:
    return F.split(F.coalesce(body, F.lit("")), _LINE_BREAK)


def resolve_position(headers: Column, candidates: tuple[str, ...]) -> Column:
    """1-based position of the header answering a field, or null.

    Candidates are tried in order; the first contained in some header's
    lower-case text wins, and among the headers containing it the leftmost.
    """
    positions = [
        F.nullif(F.array_position(F.transform(headers, lambda h: F.lower(h).contains(c)), True),
                 F.lit(0))
        for c in candidates
    ]
    return F.coalesce(*positions).cast("long")


def header_fields(line: Column) -> Column:
    """Header names of a CSV header line, double quotes removed."""
    return F.transform(csv_fields(line), lambda h: F.replace(h, F.lit('"'), F.lit("")))


def _cell(fields: Column, pos: Column) -> Column:
    return F.try_element_at(fields, pos.cast("int"))


def _blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def parse_preamble(files: DataFrame) -> DataFrame:
    """Locate the header of every preamble-layout file.

    Returns ``file_id, batch_id, index_source, fund, parsed, header, data``
    where ``data`` holds the lines after the header.
    """
    lines = _lines(F.col("body"))
    is_header = F.transform(
        lines, lambda ln: F.lower(F.regexp_replace(ln, F.lit('^"+'), F.lit(""))).startswith("ticker"))
    return (
        files.select("file_id", "batch_id", "index_source", "fund", lines.alias("lines"),
                     F.array_position(is_header, True).alias("header_idx"))
        .select(
            "file_id", "batch_id", "index_source", "fund",
            (F.col("header_idx") > 0).alias("parsed"),
            F.when(F.col("header_idx") > 0,
                   header_fields(F.try_element_at("lines", F.col("header_idx").cast("int"))))
            .alias("header"),
            F.when(F.col("header_idx") > 0,
                   F.slice("lines", (F.col("header_idx") + 1).cast("int"),
                           F.greatest(F.size("lines") - F.col("header_idx"), F.lit(0)).cast("int")))
            .alias("data"),
        )
    )


def preamble_lines(files: DataFrame) -> DataFrame:
    """Every data line of every preamble-layout file, parsed or not.

    Columns: file_id, batch_id, index_source, fund, parsed (the header was
    found), keep (the line is a roster row: an equity line with a ticker),
    ticker, company_name, sector, weight, doc_pos.  A file whose header is
    missing gives one row with ``parsed`` false, so callers see every file.
    """
    header = F.col("header")
    pos = {k: F.nullif(F.array_position(header, v), F.lit(0)) for k, v in PREAMBLE_COLUMNS.items()}
    rows = parse_preamble(files).select(
        "file_id", "batch_id", "index_source", "fund", "parsed",
        *[p.alias(f"pos_{k}") for k, p in pos.items()],
        F.posexplode_outer("data").alias("line_no", "line"),
    ).withColumn("fields", csv_fields("line")).select(
        "file_id", "batch_id", "index_source", "fund", "parsed", "line_no", "line",
        F.col("pos_asset_class").isNotNull().alias("has_asset_class"),
        *[_cell(F.col("fields"), F.col(f"pos_{k}")).alias(k) for k in PREAMBLE_COLUMNS],
    )
    equity = ~F.col("has_asset_class") | F.coalesce(
        F.lower("asset_class").contains("equity"), F.lit(False))
    ticker = normalize_ticker("ticker")
    return rows.select(
        "file_id", "batch_id", "index_source", "fund", "parsed",
        (F.col("parsed") & F.col("line").isNotNull() & equity
         & F.coalesce(F.length(ticker) > 0, F.lit(False))).alias("keep"),
        ticker.alias("ticker"),
        _blank_to_null(F.col("name")).alias("company_name"),
        _blank_to_null(F.col("sector")).alias("sector"),
        coerce_number("weight").alias("weight"),
        (F.col("line_no") + 1).cast("long").alias("doc_pos"),
    )


ROW_COLUMNS = ["ticker", "company_name", "sector", "index_source", "weight", "batch_id"]


def ingest_preamble_holdings(files: DataFrame) -> DataFrame:
    """Roster rows of preamble-layout holdings files.

    Skips to the ticker header, keeps rows whose Asset Class contains
    'equity' (when that column exists), and reads ticker, name, sector and
    weight.  Columns: ticker, company_name, sector, index_source, weight,
    batch_id, plus file_id and doc_pos.
    """
    return preamble_lines(files).filter("keep").select(*ROW_COLUMNS, "file_id", "doc_pos")


def parse_header_first(files: DataFrame) -> DataFrame:
    """Resolve the columns of every header-first file from its first line.

    Returns ``file_id, batch_id, index_source, fund, parsed, pos_<field>``
    and ``data`` (the lines after line 1).  A file parses when a ticker
    column is found.
    """
    lines = _lines(F.col("body"))
    header = header_fields(F.try_element_at(lines, F.lit(1)))
    positions = {k: resolve_position(F.col("header"), c) for k, c in HEADER_CANDIDATES.items()}
    return (
        files.select("file_id", "batch_id", "index_source", "fund",
                     lines.alias("lines"), header.alias("header"))
        .select(
            "file_id", "batch_id", "index_source", "fund",
            positions["ticker"].isNotNull().alias("parsed"),
            *[p.alias(f"pos_{k}") for k, p in positions.items()],
            F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))).alias("data"),
        )
    )


def header_first_lines(files: DataFrame) -> DataFrame:
    """Every data line of every header-first file, parsed or not.

    Same columns as ``preamble_lines``; ``keep`` marks lines with a ticker.
    """
    rows = parse_header_first(files).select(
        "file_id", "batch_id", "index_source", "fund", "parsed",
        *[f"pos_{k}" for k in HEADER_CANDIDATES],
        F.posexplode_outer("data").alias("line_no", "line"),
    ).withColumn("fields", csv_fields("line")).select(
        "file_id", "batch_id", "index_source", "fund", "parsed", "line_no", "line",
        *[_cell(F.col("fields"), F.col(f"pos_{k}")).alias(k) for k in HEADER_CANDIDATES],
    )
    ticker = normalize_ticker("ticker")
    return rows.select(
        "file_id", "batch_id", "index_source", "fund", "parsed",
        (F.col("parsed") & F.col("line").isNotNull()
         & F.coalesce(F.length(ticker) > 0, F.lit(False))).alias("keep"),
        ticker.alias("ticker"),
        _blank_to_null(F.col("name")).alias("company_name"),
        _blank_to_null(F.col("sector")).alias("sector"),
        coerce_number("weight").alias("weight"),
        (F.col("line_no") + 1).cast("long").alias("doc_pos"),
    )


def ingest_header_holdings(files: DataFrame) -> DataFrame:
    """Roster rows of header-first holdings files.

    Columns: ticker, company_name, sector, index_source, weight, batch_id,
    plus file_id and doc_pos.  Absent optional columns give null.
    """
    return header_first_lines(files).filter("keep").select(*ROW_COLUMNS, "file_id", "doc_pos")


def resolve_columns(files: DataFrame) -> DataFrame:
    """Which header column answers each wanted field, per file.

    One row per file and field: ``file_id, field, position, header``; both
    null when no header contains any candidate.
    """
    header = header_fields(F.try_element_at(_lines(F.col("body")), F.lit(1)))
    fields = F.array(*[
        F.struct(F.lit(k).alias("field"), resolve_position(F.col("header"), c).alias("position"))
        for k, c in HEADER_CANDIDATES.items()
    ])
    return (
        files.select("file_id", header.alias("header"))
        .select("file_id", "header", F.inline(fields))
        .select(
            "file_id", "field", "position",
            _cell(F.col("header"), F.col("position")).alias("header"),
        )
    )
