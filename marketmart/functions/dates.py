"""Date expressions: strict ISO parsing and the yyyyMMdd date key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date text, exactly yyyy-MM-dd.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text has the yyyy-MM-dd shape (the calendar is not checked)."""
    return F.coalesce(_col(c).rlike(ISO_DATE), F.lit(False))


def parse_iso_date(c: Column | str) -> Column:
    """yyyy-MM-dd text to a date; other shapes and impossible dates become null."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def date_key(c: Column | str) -> Column:
    """The yyyyMMdd integer key of a date."""
    return F.date_format(_col(c), "yyyyMMdd").cast("long")
