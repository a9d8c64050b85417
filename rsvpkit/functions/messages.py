"""Column expressions over parsed messages: ids, topics, time and field checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rsvpkit.schema import HOUR_MS, MAX_INSTANT_MS, MIN_INSTANT_MS

# Digits only, anchored at the very start and end (``$`` would allow a final newline).
_DIGITS = r"\A[0-9]+\z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def numeric_id(raw: Column) -> Column:
    """64-bit value of an id made of ASCII digits only (leading zeros allowed), else null.

    Signs, spaces, decimal points, exponents and values above 2**63 - 1 give null.
    The digit guard comes first because Spark's casts trim spaces and accept
    decimals, which an id must not.
    """
    return F.when(raw.rlike(_DIGITS), raw.try_cast("bigint"))


def topic_names_of(topics: Column) -> Column:
    """Names of an array of topic structs, in order; null entries stay null."""
    return F.transform(topics, lambda t: t.getField("topic_name"))


def topic_names_or_empty(names: Column) -> Column:
    """Topic names with a null array read as ``[]``."""
    return F.coalesce(names, F.array().cast("array<string>"))


def valid_instant(ms: Column) -> Column:
    """True when epoch milliseconds fall in years 1 to 9999 UTC."""
    return ms.between(MIN_INSTANT_MS, MAX_INSTANT_MS)


def utc_datetime(ms: Column) -> Column:
    """Epoch milliseconds as a zone-free ``timestamp_ntz`` holding the UTC wall clock.

    Null outside years 1 to 9999.  Working in ``timestamp_ntz`` keeps every
    derived text, hour and date independent of the session time zone.
    """
    return F.when(valid_instant(ms), F.timestamp_add("MILLISECOND", ms, _epoch_ntz()))


def utc_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    return F.date_format(utc_datetime(ms), "yyyy-MM-dd HH:mm:ss.SSS")


def utc_hour(ms: Column) -> Column:
    """UTC hour of day, 0 to 23, by integer arithmetic on the millisecond value."""
    return F.floor(F.pmod(ms, F.lit(24 * HOUR_MS)) / F.lit(HOUR_MS)).cast("int")


def hour_floor_ms(ms: Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour; null outside years 1 to 9999."""
    return F.when(valid_instant(ms), ms - F.pmod(ms, F.lit(HOUR_MS)))


def utc_date(ms: Column) -> Column:
    """UTC calendar date; null when the instant is outside years 1 to 9999."""
    return utc_datetime(ms).cast("date")


def instant(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant; null outside years 1 to 9999."""
    return F.when(valid_instant(ms), F.timestamp_millis(ms))


def epoch_ms(ts: Column) -> Column:
    """TIMESTAMP instant as epoch milliseconds."""
    return F.unix_millis(ts)
