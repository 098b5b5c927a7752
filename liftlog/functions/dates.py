"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

_SECONDS_PER_DAY = 86_400


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def date_literal(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_midnight(date: str) -> str:
    return f"timestamp_seconds(unix_date({date}) * {_SECONDS_PER_DAY}L)"


def trunc_to_week(date: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({date}, 'week')"


def trunc_to_month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"
