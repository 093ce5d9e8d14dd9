"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column | str) -> Column:
    """64-bit key of a normalised natural key, stable across rebuilds.

    The first 15 hexadecimal digits of the MD5 digest of the UTF-8 text,
    read as a base-16 integer, so ``0 <= key < 2**60``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("long")
