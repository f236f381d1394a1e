"""Reporting period presets.

Bounds are resolved once on the driver from ``as_of`` and enter plans as
date literals, so Spark folds them and pushes them into scans.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.parsing import as_of_instant

# Preset keys: this month to date, the previous month, the last 7, 30 and 90
# days (today minus N through today), this year to date, and everything.
PRESETS = ("this_month", "last_month", "last_7_days", "last_30_days", "last_90_days", "this_year", "all")


def today_of(as_of: str | datetime | None) -> date:
    """The UTC calendar date of ``as_of``."""
    return as_of_instant(as_of).date()


def month_start(day: date) -> date:
    return day.replace(day=1)


def previous_month(day: date) -> tuple[date, date]:
    """First and last day of the month before ``day``'s month."""
    last = month_start(day) - timedelta(days=1)
    return last.replace(day=1), last


def period_bounds(preset: str, as_of: str | datetime | None = None) -> tuple[date | None, date]:
    """Inclusive ``(start, end)`` of a preset. ``all`` has no lower bound
    (``None``); every preset ends today except ``last_month``."""
    today = today_of(as_of)
    if preset == "this_month":
        return month_start(today), today
    if preset == "last_month":
        return previous_month(today)
    if preset == "last_7_days":
        return today - timedelta(days=7), today
    if preset == "last_30_days":
        return today - timedelta(days=30), today
    if preset == "last_90_days":
        return today - timedelta(days=90), today
    if preset == "this_year":
        return today.replace(month=1, day=1), today
    if preset == "all":
        return None, today
    raise ValueError(f"unknown period preset {preset!r}; expected one of {', '.join(PRESETS)}")


def in_period(c: str | Column, preset: str, as_of: str | datetime | None = None) -> Column:
    """Predicate: the date column lies inside the preset's bounds (NULL never does)."""
    col = F.col(c) if isinstance(c, str) else c
    start, end = period_bounds(preset, as_of)
    cond = col <= F.lit(end)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    return cond & col.isNotNull()
