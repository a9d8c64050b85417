"""Upsert event versions from the log into a stored event table.

The stored table holds one row per ``(group_id, event_id)`` as an earlier run
left it.  Candidates are its rows plus every event version of the log; per
key the greatest ``mtime`` wins (null lowest), on equal ``mtime`` a log version
beats the stored one, and among log versions the higher ``(partition,
offset)`` wins.  Keys only in the store keep their row unchanged.  Merging the
result with the same log again changes nothing, because the stored winner
ties with its own log version and the log side takes it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpkit.operators.tables import latest_per_key

STORE_COLUMNS = [
    "group_id",
    "event_id",
    "event_name",
    "time",
    "group_name",
    "group_country",
    "group_city",
    "group_topics",
    "mtime",
]


def merge_order() -> list:
    """Newest first: mtime (nulls lowest), log before store, then log position."""
    return [
        F.col("mtime").desc_nulls_last(),
        F.col("_from_log").desc(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
    ]


def merge_event_store(stored: DataFrame, log_versions: DataFrame) -> DataFrame:
    """The merged table: one row per key of either side, all columns from the winner.

    Only stored rows whose key the log touches are ranked against the log's
    versions; the others (most of a large store) pass through a semi- and an
    anti-join on the log's distinct keys, which adaptive execution broadcasts
    when they are small, so the untouched store is neither shuffled nor sorted.
    """
    keys = log_versions.select("group_id", "event_id").distinct()
    touched = stored.join(keys, ["group_id", "event_id"], "left_semi")
    untouched = stored.join(keys, ["group_id", "event_id"], "left_anti").select(*STORE_COLUMNS)
    old = touched.select(
        *[F.col(c) for c in STORE_COLUMNS],
        F.lit(False).alias("_from_log"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )
    new = log_versions.select(*STORE_COLUMNS, F.lit(True).alias("_from_log"), "partition", "offset")
    winners = latest_per_key(old.unionByName(new), ["group_id", "event_id"], merge_order())
    return winners.select(*STORE_COLUMNS).unionByName(untouched)
