"""Date and duration expressions that are independent of the session time zone."""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_divide(dividend: str, divisor: int) -> str:
    """Build an integer division that rounds towards negative infinity."""
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int({floor_divide(f'unix_micros({timestamp})', MICROS_PER_DAY)}))"
