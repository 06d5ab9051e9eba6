"""Column-level helpers (built-in Spark expressions only)."""

from .columns import (
    LIVE_STATUSES, MICROS_PER_DAY, MICROS_PER_HOUR, SEVERITY_ORDER, TXN_STATUSES, TXN_TYPES,
    date_key, event_micros, is_live, name_key, pan_key, round_half_up, severity_rank,
    thousands, week_of_year_monday,
)

__all__ = [
    "LIVE_STATUSES", "MICROS_PER_DAY", "MICROS_PER_HOUR", "SEVERITY_ORDER", "TXN_STATUSES",
    "TXN_TYPES", "date_key", "event_micros", "is_live", "name_key", "pan_key", "round_half_up",
    "severity_rank", "thousands", "week_of_year_monday",
]
