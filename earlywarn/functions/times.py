"""Timestamp arithmetic in UTC, independent of the session time zone."""

MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: str, end: str) -> str:
    """Count the full 24-hour periods between timestamps. ``datediff`` counts calendar days and can be one higher."""
    return f"floor((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    return (
        f"date_from_unix_date(int(floor(unix_micros({timestamp}) / {MICROS_PER_DAY})))"
    )
