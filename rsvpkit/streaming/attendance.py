"""How many members attend and decline each event, kept current from the RSVP stream.

A member who changes an RSVP sends it again under its ``rsvp_id``, possibly for
another event.  Only the latest version counts, so a newer one must take back
what the older one added.  The stream keeps the counted version of every RSVP as
its state and turns each newer version into *changes*: minus one where the old
version counted, plus one where the new one does.  A micro-batch writes the sum of
its changes per event as one slice; readers add up the slices.

RSVP ids are serial numbers, so RSVPs sent together have close ids.  State is kept per page of
neighbouring ids, which makes one state update serve many RSVPs; ids in any other
order only make it slower.

State and slices are both tied to the checkpoint's batch ids.  A replayed micro-batch starts from
the state before it and writes the same slice again, so nothing is lost or
counted twice.  Versions are ordered as in the keyed tables (see
``operators.tables``), so records may come in any order, repeated, and in any batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rsvpkit.functions.messages import numeric_id
from rsvpkit.operators import parse
from rsvpkit.session import settings
from rsvpkit.sources.log import LogSource, read_log_stream
from rsvpkit.sources.store import KeyedTable
from rsvpkit.streaming.runner import DISK_STATE, start

# Neighbouring RSVP ids share their state: those that are equal but for so many bits.
PAGE_BITS = 8
COUNTS = ["rsvps", "attending", "declined"]
CHANGES = "event_id long, rsvps long, attending long, declined long"
VERSION = ["timed", "mtime", "partition", "offset"]
FIELDS = ["rsvp_id", *VERSION, "event_id", "attending", "declined"]
# The counted version of every RSVP of a page, column by column.
STATE = ", ".join(f"{field} array<long>" for field in FIELDS)


def rsvp_versions(log: DataFrame) -> DataFrame:
    """``FIELDS`` of every message that has an RSVP id and a numeric event id, as numbers without nulls.

    A missing time ranks lowest.
    """
    rows = parse.parse_rsvps(log)
    known = F.coalesce("response", F.lit(""))
    columns = {
        "rsvp_id": F.col("rsvp_id"),
        "timed": F.col("mtime").isNotNull(),
        "mtime": F.coalesce("mtime", F.lit(0)),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "event_id": numeric_id(F.col("event_id")),
        "attending": known == "yes",
        "declined": known == "no",
    }
    versions = rows.select(*(columns[field].cast("long").alias(field) for field in FIELDS))
    return versions.where(F.col("rsvp_id").isNotNull() & F.col("event_id").isNotNull())


def count_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that new versions of a page's RSVPs make to the counts of events."""
    known = [pd.DataFrame(dict(zip(FIELDS, state.get, strict=True)))] if state.exists else []
    versions = pd.concat([*known, *(batch[FIELDS] for batch in batches)])
    latest = versions.sort_values(VERSION, kind="stable").drop_duplicates("rsvp_id", keep="last")
    state.update(tuple(latest[field].tolist() for field in FIELDS))
    counted = [latest.assign(rsvps=1)[["event_id", *COUNTS]]]
    for old in known:
        taken_back = old.assign(rsvps=1)[["event_id", *COUNTS]]
        taken_back[COUNTS] *= -1
        counted.append(taken_back)
    changes = pd.concat(counted).groupby("event_id", as_index=False).sum()
    yield changes[changes[COUNTS].any(axis=1)]


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("event_id").agg(*(F.sum(c).alias(c) for c in COUNTS))


class AttendanceStream:
    """The attendance table under ``root``, which other processes can read while the stream runs."""

    def __init__(self, root: str):
        self.table = KeyedTable(root, "attendance", _added_up)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Write the sum of a micro-batch's changes per event."""
        self.table.write_slice(_added_up(changes), batch_id)

    def run(self, spark: SparkSession, source: LogSource, checkpoint: str, trigger: dict | None = None):
        """Take in what the log holds since the last run, in whichever process that was."""
        log = read_log_stream(spark, source).select("partition", "offset", "value")
        versions = rsvp_versions(log).withColumn("page", F.shiftright("rsvp_id", PAGE_BITS))
        changes = versions.groupBy("page").applyInPandasWithState(
            count_latest, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout
        )
        with settings(spark, DISK_STATE):
            return start(changes.writeStream.outputMode("update").foreachBatch(self.process), checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """``event_id``, ``attending`` and ``declined`` of every event that some RSVP's latest version names."""
        counts = self.table.read(spark)
        if counts is None:
            return spark.createDataFrame([], "event_id long, attending long, declined long")
        return counts.where(F.col("rsvps") > 0).select("event_id", "attending", "declined")
