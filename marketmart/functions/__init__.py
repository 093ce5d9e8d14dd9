"""Column expressions shared by the operators.

All are compositions of ``pyspark.sql.functions`` built-ins, so they run
inside whole-stage code generation with no Python on the executors.
"""

from marketmart.functions.dates import date_key, is_iso_date_text, parse_iso_date
from marketmart.functions.keys import surrogate_key
from marketmart.functions.numeric import coerce_number, nan_to_null, ratio_minus_one
from marketmart.functions.text import (
    csv_fields,
    html_text,
    normalize_ticker,
    strip_ws,
    warehouse_ticker,
)

__all__ = [
    "coerce_number",
    "csv_fields",
    "date_key",
    "html_text",
    "is_iso_date_text",
    "nan_to_null",
    "normalize_ticker",
    "parse_iso_date",
    "ratio_minus_one",
    "strip_ws",
    "surrogate_key",
    "warehouse_ticker",
]
