"""Correcting stored hourly reports once late messages have arrived.

An hourly run counts only what has arrived by then.  A message that comes later
belongs to reports that were stored without it.  Those reports follow from the hours of
arrival and of message time alone, so only they are computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.functions.messages import epoch_ms, hour_floor_ms, instant
from rsvpkit.operators import documents
from rsvpkit.operators.windows import SIX_HOURS
from rsvpkit.schema import HOUR_MS
from rsvpkit.sources import store


def outdated_hours(messages: DataFrame) -> DataFrame:
    """``as_of`` of every report that some message arrived too late for.

    A message of hour ``m`` belongs to reports from ``m + 2`` to ``m + 7`` and is missing from those
    up to its arrival.
    """
    m_h, t_h = hour_floor_ms(F.col("mtime")), hour_floor_ms(epoch_ms(F.col("timestamp")))
    first = F.col("m_h") + 2 * HOUR_MS
    last = F.least(F.col("m_h") + (SIX_HOURS + 1) * HOUR_MS, F.col("t_h"))
    late = messages.select(m_h.alias("m_h"), t_h.alias("t_h")).distinct().where(last >= first)
    hours = late.select(F.explode(F.sequence(first, last, F.lit(HOUR_MS))).alias("as_of_ms")).distinct()
    return hours.select(F.timestamp_millis("as_of_ms").alias("as_of"))


def restated_documents(messages: DataFrame, hours: DataFrame) -> DataFrame:
    """The reports of ``hours`` from all messages, whenever they arrived."""
    in_time = messages.withColumn("timestamp", instant(F.col("mtime")))
    return documents.documents_for_hours(documents.arrival_counts(in_time), hours)


def restate_reports(spark: SparkSession, messages: DataFrame, report_store: str, changes: store.VersionedTable) -> DataFrame:
    """Replaces every stored report that late messages have made wrong, and returns the replaced ones.

    ``messages`` are parsed messages with their arrival ``timestamp``.  Returns ``as_of``, ``question``,
    ``stored_document`` and ``document``.  These are stored in ``changes`` first, so a run that
    breaks off can be repeated.  Reports never stored stay absent, right ones are not written.
    """
    stored = store.read_reports(spark, report_store).withColumnRenamed("document", "stored_document")
    fresh = restated_documents(messages, outdated_hours(messages))
    keyed = fresh.select("as_of", *store.keys_of(F.col("as_of"), F.col("question")), "document")
    # Both texts come from the same code, which writes equal statistics alike.
    changed = keyed.join(stored, store.REPORT_KEYS).where(F.col("document") != F.col("stored_document"))
    changes.replace(spark, changed)
    replaced = changes.read(spark)
    if not replaced.isEmpty():
        store.write_reports(replaced, report_store)
    return replaced.select("as_of", "question", "stored_document", "document")
