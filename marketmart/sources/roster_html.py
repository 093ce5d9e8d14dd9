"""Index constituent pages to roster rows.

A landed page is a whole HTML document with several tables (a changes table
usually comes first).  The roster is the first table whose header row names
both a ticker and a company column.  Parsing is done with Spark's regular
expression and higher-order array functions, so every page is parsed inside
the task that reads it and nothing leaves the JVM.

Limits: flat tables only (no nested tables, ``rowspan`` or ``colspan``), and
the common named entities listed in ``functions.text.HTML_ENTITIES``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.functions.dates import parse_iso_date
from marketmart.functions.text import html_text, normalize_ticker

_TABLE = r"(?is)<table\b.*?</table>"
_ROW = r"(?is)<tr\b.*?</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"

# Header names per index: (ticker, company, sector candidates in order).
# A header matches a name when its lower-case text contains it.
PAGE_LAYOUTS = {
    "SP500": ("symbol", "security", ("gics sector", "sector")),
    "NASDAQ100": ("ticker", "company", ("icb industry", "gics sector", "sector")),
}


def _layout_column(index_source: Column, part: int) -> Column:
    """The index's layout entry ``part`` as a Column, chosen per row."""
    expr = None
    for index, layout in PAGE_LAYOUTS.items():
        value = layout[part]
        lit = F.array(*[F.lit(v) for v in value]) if isinstance(value, tuple) else F.lit(value)
        expr = (F.when(index_source == index, lit) if expr is None
                else expr.when(index_source == index, lit))
    return expr


def _leftmost(headers: Column, name: Column) -> Column:
    """1-based position of the leftmost header containing ``name``; 0 if none."""
    return F.array_position(F.transform(headers, lambda h: F.lower(h).contains(name)), True)


def _page_tables(pages: DataFrame) -> DataFrame:
    """Every page with its ``tables``: their rows, the header row's position and its cells.

    A table without header cells has position 0 and null headers.  The work is staged (tables,
    then rows, then header) so every regular expression runs once per table.
    """
    tables = pages.select(
        "page_id", "batch_id", "index_source",
        F.transform(F.regexp_extract_all(F.col("html"), F.lit(_TABLE), 0),
                    lambda t: F.regexp_extract_all(t, F.lit(_ROW), 0)).alias("tables"))
    with_header = tables.select(
        "page_id", "batch_id", "index_source",
        F.transform("tables", lambda rows: F.struct(
            rows.alias("rows"),
            F.array_position(F.transform(rows, lambda r: F.lower(r).contains("<th")), True)
            .alias("hidx"))).alias("tables"))
    return with_header.select(
        "page_id", "batch_id", "index_source",
        F.transform("tables", lambda t: F.struct(
            t["rows"].alias("rows"), t["hidx"].alias("hidx"),
            F.transform(F.regexp_extract_all(
                F.try_element_at(t["rows"], F.nullif(t["hidx"].cast("int"), F.lit(0))),
                F.lit(_CELL), 1), html_text).alias("headers")))
        .alias("tables"))


def _data_rows(t: Column) -> Column:
    """Cells of the rows below a table's header, with their position in the table."""
    body = F.slice(t["rows"], (t["hidx"] + 1).cast("int"),
                   F.greatest(F.size(t["rows"]) - t["hidx"], F.lit(0)).cast("int"))
    data = F.filter(body, lambda r: F.lower(r).contains("<td"))
    return F.transform(
        data,
        lambda r, i: F.struct(
            (i + 1).cast("long").alias("doc_pos"),
            F.transform(F.regexp_extract_all(r, F.lit(_CELL), 1), html_text).alias("cells"),
        ),
    )


def _cell(cells: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Find the roster table of every page.

    Returns one row per page: ``page_id, batch_id, index_source, parsed``
    (true when a roster table was found) and ``rows``, an array of
    ``struct(doc_pos, ticker_raw, company_name, sector)`` in document order.
    """
    index = F.col("index_source")
    ticker_name, company_name, sector_names = (_layout_column(index, i) for i in range(3))

    def positions(t: Column) -> Column:
        sector = F.aggregate(
            sector_names, F.lit(0).cast("long"),
            lambda acc, n: F.when(acc > 0, acc).otherwise(_leftmost(t["headers"], n)))
        ticker = _leftmost(t["headers"], ticker_name)
        company = _leftmost(t["headers"], company_name)
        return F.struct(
            t["rows"].alias("rows"), t["hidx"].alias("hidx"),
            ((t["hidx"] > 0) & (ticker > 0) & (company > 0)).alias("ok"),
            ticker.alias("ticker"), company.alias("company"), sector.alias("sector"))

    with_table = _page_tables(pages).select(
        "page_id", "batch_id", "index_source",
        F.try_element_at(F.filter(F.transform("tables", positions), lambda t: t["ok"]), F.lit(1))
        .alias("chosen"))
    chosen = F.col("chosen")

    rows = F.transform(
        _data_rows(chosen),
        lambda r: F.struct(
            r["doc_pos"].alias("doc_pos"),
            _cell(r["cells"], chosen["ticker"]).alias("ticker_raw"),
            _cell(r["cells"], chosen["company"]).alias("company_name"),
            _cell(r["cells"], chosen["sector"]).alias("sector"),
        ),
    )
    return with_table.select(
        "page_id",
        "batch_id",
        "index_source",
        chosen.isNotNull().alias("parsed"),
        F.when(chosen.isNotNull(), rows).alias("rows"),
    )


def page_lines(pages: DataFrame) -> DataFrame:
    """Every data row of every page's roster table, and one row per page
    without a roster table.

    Columns: page_id, batch_id, index_source, parsed, keep (the row has a
    non-empty ticker), ticker, company_name, sector, weight (null), doc_pos.
    """
    # explode_outer, not explode: for explode Spark infers a non-empty filter on
    # the array and pushes it below the parse, evaluating the parse twice.
    parsed = parse_pages(pages).select(
        "page_id", "batch_id", "index_source", "parsed", F.explode_outer("rows").alias("r"))
    ticker = normalize_ticker(F.col("r.ticker_raw"))
    return parsed.select(
        "page_id", "batch_id", "index_source", "parsed",
        (F.col("parsed") & F.coalesce(F.length(ticker) > 0, F.lit(False))).alias("keep"),
        ticker.alias("ticker"),
        F.col("r.company_name").alias("company_name"),
        F.col("r.sector").alias("sector"),
        F.lit(None).cast("double").alias("weight"),
        F.col("r.doc_pos").alias("doc_pos"),
    )


def ingest_roster_pages(pages: DataFrame) -> DataFrame:
    """Roster rows of the landed constituent pages, one per table data row.

    Columns: ticker, company_name, sector, index_source, weight (null),
    batch_id, plus page_id and doc_pos, the row's position in its page.
    Rows whose normalised ticker is empty are dropped.
    """
    return page_lines(pages).filter("keep").select(
        "ticker", "company_name", "sector", "index_source", "weight", "batch_id", "page_id",
        "doc_pos")


def membership_events(pages: DataFrame) -> DataFrame:
    """What constituent pages state about the dates of index membership.

    Columns: index_source, ticker, event and date.  ``event`` is ``in`` or ``out`` with a date,
    or ``member`` (date null) for each constituent of a page.  A constituent is ``in`` from its
    "Date added", where the table has that column.  The page's first table of changes (headers
    with date, added and removed) tells of tickers that came and went.  Pages without a roster
    table, rows without ticker and dates not written yyyy-MM-dd are left out.
    """
    index = F.col("index_source")
    ticker_name, company_name = _layout_column(index, 0), _layout_column(index, 1)

    def place(t: Column, *names: Column | str) -> list[Column]:
        return [F.coalesce(_leftmost(t["headers"], name if isinstance(name, Column) else F.lit(name)), F.lit(0)) for name in names]

    def first_table(names: tuple[str, ...], *wanted: Column | str) -> Column:
        """The first table with all wanted headers, and the places of these by name."""
        placed = F.transform("tables", lambda t: F.struct(
            t["rows"].alias("rows"), t["hidx"].alias("hidx"),
            *[at.alias(name) for name, at in zip((*names, "joined"), place(t, *wanted, "date added"))]))
        return F.try_element_at(F.filter(placed, lambda t: reduce(and_, [t[name] > 0 for name in names])), F.lit(1))

    found = _page_tables(pages).select(
        "index_source", first_table(("ticker", "company"), ticker_name, company_name).alias("roster"),
        first_table(("date", "added", "removed"), "date", "added", "removed").alias("changes")).where("roster IS NOT NULL")

    def event(name: str, ticker: Column, date: Column) -> Column:
        return F.struct(F.lit(name).alias("event"), normalize_ticker(ticker).alias("ticker"), date.alias("date"))

    def events(table: Column, make: Callable[[Column], list[Column]]) -> Column:
        return F.coalesce(F.flatten(F.transform(_data_rows(table), lambda r: F.array(*make(r["cells"])))), F.array())

    roster, changes = F.col("roster"), F.col("changes")
    stated = F.concat(
        events(roster, lambda cells: [event("member", _cell(cells, roster["ticker"]), F.lit(None).cast("string")),
                                      event("in", _cell(cells, roster["ticker"]), _cell(cells, roster["joined"]))]),
        events(changes, lambda cells: [event(name, _cell(cells, changes[column]), _cell(cells, changes["date"]))
                                       for name, column in (("in", "added"), ("out", "removed"))]))
    rows = found.select("index_source", F.explode_outer(stated).alias("e")).select(
        "index_source", "e.ticker", "e.event", parse_iso_date("e.date").alias("date"))
    return rows.where((F.length("ticker") > 0) & ((F.col("event") == "member") | F.col("date").isNotNull()))
