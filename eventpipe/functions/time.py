"""Time expressions for epoch-aligned tumbling windows.

Windows are computed from microseconds since the epoch, so they are aligned to
1970-01-01 00:00:00 UTC whatever the session time zone is, and they are
half-open: ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}


def window_seconds(size: int | str) -> int:
    """Window size in seconds from a number of seconds or text like ``"1 minute"``."""
    if isinstance(size, int):
        seconds = size
    else:
        count, unit = size.split()
        seconds = int(count) * _UNITS[unit.rstrip("s").lower()]
    if seconds <= 0:
        raise ValueError(f"window size must be positive: {size!r}")
    return seconds


def window_start_micros(event_time: Column, size: int | str) -> Column:
    micros = F.unix_micros(event_time)
    return micros - F.pmod(micros, F.lit(window_seconds(size) * 1_000_000))


def window_start(event_time: Column, size: int | str) -> Column:
    return F.timestamp_micros(window_start_micros(event_time, size))


def window_end(event_time: Column, size: int | str) -> Column:
    return F.timestamp_micros(window_start_micros(event_time, size) + F.lit(window_seconds(size) * 1_000_000))


def window_label_from_start(start_micros: Column, size: int | str) -> Column:
    """The window's last whole second: ``start + size - 1 second``."""
    return F.timestamp_micros(start_micros + F.lit((window_seconds(size) - 1) * 1_000_000))
