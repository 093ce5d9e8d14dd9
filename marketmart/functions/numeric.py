"""Numeric expressions: strict coercion, NaN handling and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmart.functions.text import sql_strip_ws, strip_ws

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.  Anything else, such
# as '.', 'NaN', 'n.a.', '1,234.5', '1d' or '', is not a number.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(c: Column | str) -> Column:
    """Text (or a number) to a finite double; anything else becomes null."""
    text = strip_ws(_col(c).cast("string"))
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def ratio_minus_one(num: Column, den: Column) -> Column:
    """``num / den - 1``; null when either side is null or the base is zero."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0))) - F.lit(1.0)


def sql_number(expr: str) -> str:
    """DuckDB form of ``coerce_number`` applied to a text expression."""
    s = sql_strip_ws(expr)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")
