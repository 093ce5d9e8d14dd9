"""Text expressions: white space, tickers, HTML cell text and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space characters stripped from both ends of text: tab,
# line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, the spaces U+2000 to U+200A, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# HTML entities decoded in cell text, in the order they are replaced; the
# ampersand goes last so that "&amp;lt;" becomes "&lt;", not "<".
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&amp;", "&"),
]

# One CSV field after a separating comma: either a double-quoted field with
# "" as an escaped quote, or an unquoted run without commas.  Lines are
# prefixed with a comma so that every field, the first included, follows one.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    A character-set trim, not a regular expression, so it stays cheap on
    every row of the largest feeds.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def normalize_ticker(c: Column | str) -> Column:
    """Roster form of a ticker: stripped, upper-cased, '.' mapped to '-'.

    The caller drops empty results; null stays null.
    """
    return F.translate(F.upper(strip_ws(c)), ".", "-")


def warehouse_ticker(c: Column | str) -> Column:
    """Warehouse key form of a symbol: stripped and upper-cased, dots kept."""
    return F.upper(strip_ws(c))


def html_text(c: Column | str) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, stripped."""
    out = F.regexp_replace(_col(c), F.lit(r"(?s)<[^>]*>"), F.lit(""))
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return strip_ws(out)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into an array of field values.

    Handles standard double-quote escaping and any number of fields; quotes
    around a field are removed and "" becomes ".  An empty line gives one
    empty field.  A newline inside a quoted field is not supported: the
    caller splits documents into lines first.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )

# DuckDB form of strip_ws, used by the SQL statements of query results: RE2's
# \s is ASCII only, so Unicode separators and the two other white-space
# characters are listed.
SQL_STRIP_WS = "regexp_replace({}, '^[\\s\\p{{Z}}\\x0B\\x85]+|[\\s\\p{{Z}}\\x0B\\x85]+$', '', 'g')"


def sql_strip_ws(expr: str) -> str:
    """DuckDB form of ``strip_ws`` applied to an expression."""
    return SQL_STRIP_WS.format(expr)


def sql_cell_text(expr: str) -> str:
    """DuckDB form of ``html_text`` applied to an expression."""
    out = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for entity, char in HTML_ENTITIES:
        quoted = char.replace("'", "''")
        out = f"replace({out}, '{entity}', '{quoted}')"
    return sql_strip_ws(out)


def sql_csv_fields(expr: str) -> str:
    """DuckDB form of ``csv_fields`` applied to an expression."""
    raw = f"""regexp_extract_all(',' || {expr}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return (f"""list_transform({raw}, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') """
            f"""AND ends_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') """
            f"""ELSE x END)""")
