"""Report windows over message time.

A report run in hour ``H`` covers whole hours that end one hour before ``H``:
the six hours ``[H-7h, H-1h)`` for reports 1 and 3 and the three hours
``[H-4h, H-1h)`` for report 2.  The running hour and the last completed hour
are left out, so late messages of the last hour still count.

Two modes exist:

* ``absolute`` (default): the bounds are instants, compared with the raw
  millisecond ``mtime`` so the filter can be pushed into a Parquet scan.
* ``hour_of_day``: only the clock hour of ``mtime`` is compared, so the same
  hours of every day the log holds are in, as a job that looks at the hour of
  day alone would count them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpkit.functions.messages import utc_hour
from rsvpkit.schema import HOUR_MS

SIX_HOURS = 6
THREE_HOURS = 3


def as_of_ms(as_of: datetime | str | int) -> int:
    """Epoch milliseconds of a report hour given as ms, ISO text or datetime (naive = UTC)."""
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp() * 1000)


def bounds(as_of: datetime | str | int, hours: int) -> tuple[int, int]:
    """Half-open ``[start, end)`` in epoch ms of the window of ``hours`` hours before ``as_of``."""
    end = as_of_ms(as_of) - HOUR_MS
    return end - hours * HOUR_MS, end


def in_window(mtime: Column, as_of: datetime | str | int, hours: int, mode: str = "absolute") -> Column:
    """Predicate on epoch-ms ``mtime``; null mtime is never in."""
    if mode == "absolute":
        lo, hi = bounds(as_of, hours)
        return (mtime >= F.lit(lo)) & (mtime < F.lit(hi))
    if mode == "hour_of_day":
        report_hour = (as_of_ms(as_of) // HOUR_MS) % 24
        back = F.pmod(F.lit(report_hour) - utc_hour(mtime), F.lit(24))
        return mtime.isNotNull() & back.between(2, hours + 1)
    raise ValueError(f"unknown window mode {mode!r}; use 'absolute' or 'hour_of_day'")


def date_range(lo_ms: int, hi_ms: int) -> Column:
    """Predicate on ``message_date`` covering ``[lo_ms, hi_ms)``, for pruning a date-partitioned store."""
    first = datetime.fromtimestamp(lo_ms / 1000, tz=timezone.utc).date().isoformat()
    last = datetime.fromtimestamp((hi_ms - 1) / 1000, tz=timezone.utc).date().isoformat()
    return F.col("message_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def window(messages: DataFrame, as_of: datetime | str | int, hours: int, mode: str = "absolute") -> DataFrame:
    """Messages whose mtime lies in the report window."""
    return messages.where(in_window(F.col("mtime"), as_of, hours, mode))


def label(hour: int) -> str:
    """Clock label of an hour, not zero-padded: ``4:00``, ``22:00``."""
    return f"{hour % 24}:00"


def window_labels(as_of: datetime | str | int, hours: int) -> tuple[str, str]:
    """``(time_start, time_end)`` of the window, hours taken modulo 24."""
    report_hour = (as_of_ms(as_of) // HOUR_MS) % 24
    return label(report_hour - hours - 1), label(report_hour - 1)
