"""Column expressions shared by the plans.  All are built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses a transfer can carry, and the groups the rules use.
TXN_STATUSES = ["COMPLETED", "PENDING", "FAILED", "BLOCKED", "UNDER_REVIEW"]
LIVE_STATUSES = ["COMPLETED", "PENDING"]
# Transaction types of the feed.
TXN_TYPES = ["TRANSFER", "UPI", "NEFT", "IMPS", "RTGS", "DEPOSIT", "WITHDRAWAL", "BILL_PAYMENT"]
# Alert severities from most to least urgent.
SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def pan_key(c: Column | str) -> Column:
    """PAN comparison key: letter case and trailing blanks ignored, leading blanks kept."""
    return F.upper(F.rtrim(F.col(c) if isinstance(c, str) else c))


def name_key(c: Column | str) -> Column:
    """Name comparison key: trimmed, inner blank runs collapsed, case ignored."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))


def event_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp, for range frames and buckets."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def severity_rank(c: Column | str) -> Column:
    """1 for CRITICAL ... 4 for LOW, 0 for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), c).cast("int")


def round_half_up(c: Column, scale: int, precision: int) -> Column:
    """Decimal rounding half away from zero to ``scale`` digits, typed decimal(precision, scale)."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def is_live(status: Column | str) -> Column:
    """COMPLETED or PENDING."""
    status = F.col(status) if isinstance(status, str) else status
    return status.isin(*LIVE_STATUSES)


def date_key(c: Column | str) -> Column:
    """yyyymmdd integer key of a date or timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyyMMdd").cast("int")


def week_of_year_monday(d: Column | str) -> Column:
    """Week number with Monday as first day, 0..53, never the neighbour year.

    Week 1 is the first week with four or more days in the year; days before
    it are week 0.  Derived from the ISO week: early-January days that ISO
    puts in the previous year become 0, late-December days that ISO puts in
    week 1 of the next year continue the count of the current year.
    """
    d = F.col(d) if isinstance(d, str) else d
    iso = F.weekofyear(d)
    return (
        F.when((F.month(d) == 1) & (iso >= 52), F.lit(0))
        .when((F.month(d) == 12) & (iso == 1), F.weekofyear(F.date_sub(d, 7)) + 1)
        .otherwise(iso)
    ).cast("int")


def thousands(c: Column) -> Column:
    """Whole-number text with thousands separators, halves rounded away from zero."""
    return F.format_number(F.round(c, 0), 0)


def utc_instant(value: dt.date | dt.datetime) -> Column:
    """Timestamp literal for a date (its midnight) or a naive datetime, read as UTC.

    Built from an aware datetime so the instant does not depend on the
    Python process's local time zone; compares directly with timestamp
    columns, so Parquet filters still push down.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
