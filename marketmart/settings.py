"""Run parameters shared by the operators.

Every parameter that changes a result is an argument, so a run is repeatable:
the calendar, the collection window, the annualisation constants and the
run timestamp stamped on loaded rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def utc_now() -> dt.datetime:
    """Current time as an aware UTC datetime (Spark stores microseconds)."""
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class Settings:
    """Parameters of one batch run.

    calendar_start, calendar_end: the date dimension, both inclusive.
    window_start, window_end: the collection window for landed feeds
        (``window_end`` ``None`` means no upper bound).
    lags: row offsets of the daily, weekly and monthly returns.
    trading_days_per_year: annualisation factor of the risk mart.
    run_ts: the load time stamped on facts and raw rows (aware, UTC).
    roster_sources: the enabled indexes, each with the fund whose holdings files
        list it, or None for its constituent pages.
    max_dim_broadcast_rows: largest dimension joined by broadcast; a larger
        one is joined by a shuffle join instead.
    """

    calendar_start: str = "2020-01-01"
    calendar_end: str = "2026-07-08"
    window_start: str = "2020-01-01"
    window_end: str | None = None
    lags: tuple[int, int, int] = (1, 5, 21)
    trading_days_per_year: int = 252
    run_ts: dt.datetime = field(default_factory=utc_now)
    roster_sources: dict[str, str | None] = field(
        default_factory=lambda: {"SP500": "CORE500", "NASDAQ100": "TECH100"})
    max_dim_broadcast_rows: int = 2_000_000
