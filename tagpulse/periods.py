"""Trailing report periods and their cutoffs.

A period report counts rows strictly newer than ``as_of - period`` with no
upper bound, so rows stamped after ``as_of`` count as well.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# The report periods offered to users: last hour, last day, and "all time",
# which is 300 days.
PERIODS = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "all_time": timedelta(days=300),
}

# Numeric period options of report requests: 0 = hour, 1 = day, 2 = all_time.
# Any other option puts the cutoff at the request time itself.
PERIOD_OPTIONS = {0: "hour", 1: "day", 2: "all_time"}


def period_length(period: str | timedelta) -> timedelta:
    """The length of a named period (or a timedelta passed through)."""
    if isinstance(period, timedelta):
        return period
    try:
        return PERIODS[period]
    except KeyError:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(PERIODS)}") from None


def utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime (naive values are taken as UTC)."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def cutoff(as_of: datetime, period: str | timedelta) -> datetime:
    return utc(as_of) - period_length(period)


def now_utc() -> datetime:
    return datetime.now(timezone.utc)
