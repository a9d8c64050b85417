"""The four keyed lookup tables and the version rule that keeps them current.

Each table is denormalised for one access path (lookup column first):

==============================  =============================  ==========================
table                           key                            rows
==============================  =============================  ==========================
cities                          group_country, group_city      distinct non-null pairs
event_by_event_id               event_id                       latest version per event
groups_by_city_and_group_id     group_city, group_id           latest name per group/city
event_by_group_id               group_id, event_id             latest version per event
==============================  =============================  ==========================

Version rule (``latest_per_key``): among the versions of one key, the greatest
``mtime`` wins, a null ``mtime`` ranking lowest; on equal ``mtime`` the record
at the higher ``(partition, offset)`` wins.  The rule is a total order on log
records, so replays, re-runs and any split into micro-batches agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.functions.messages import numeric_id, topic_names_or_empty
from rsvpkit.schema import EVENT_COLUMNS, TABLE_COLUMNS


def version_order() -> list[Column]:
    """Version order, newest first: mtime (nulls lowest), then log position."""
    return [
        F.col("mtime").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
    ]


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """The first row of each key under ``order``.

    Planned as a ranked window with ``rank = 1``; Spark inserts a partial
    group limit before the shuffle, so each task ships at most one version
    per key and a hot key cannot pile up on one reducer.
    """
    order = version_order() if order is None else order
    ranked = rows.withColumn("_version", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_version") == 1).drop("_version")


def event_versions(messages: DataFrame) -> DataFrame:
    """Flat event rows of messages with a group id and a numeric event id.

    Carries ``mtime``, ``partition`` and ``offset`` so the version rule can be
    applied again later, for instance when batches are merged on read.
    """
    return (
        messages.select(
            "group_id",
            numeric_id(F.col("event_id")).alias("event_id"),
            "event_name",
            F.col("event_time").alias("time"),
            "group_name",
            "group_country",
            "group_city",
            topic_names_or_empty(F.col("topic_names")).alias("group_topics"),
            "mtime",
            "partition",
            "offset",
        )
        .where(F.col("group_id").isNotNull() & F.col("event_id").isNotNull())
    )


def group_versions(messages: DataFrame) -> DataFrame:
    """``(group_city, group_id, group_name)`` of messages with both keys, whatever their event id."""
    return messages.where(F.col("group_city").isNotNull() & F.col("group_id").isNotNull()).select(
        "group_city", "group_id", "group_name", "mtime", "partition", "offset"
    )


def city_pairs(messages: DataFrame) -> DataFrame:
    """``(group_country, group_city)`` of messages where both are non-null."""
    return messages.where(F.col("group_country").isNotNull() & F.col("group_city").isNotNull()).select(
        "group_country", "group_city"
    )


def cities_table(messages: DataFrame) -> DataFrame:
    """Distinct country and city pairs; values compare exactly."""
    return city_pairs(messages).distinct()


def events_by_group_table(messages: DataFrame) -> DataFrame:
    """event_by_group_id: latest version of each ``(group_id, event_id)``."""
    return latest_per_key(event_versions(messages), ["group_id", "event_id"]).select(
        *TABLE_COLUMNS["event_by_group_id"]
    )


def events_by_id_table(messages: DataFrame) -> DataFrame:
    """event_by_event_id: latest version of each event id, across groups."""
    return latest_per_key(event_versions(messages), ["event_id"]).select(*TABLE_COLUMNS["event_by_event_id"])


def groups_by_city_table(messages: DataFrame) -> DataFrame:
    """groups_by_city_and_group_id: each group seen in each city, with its latest name."""
    return latest_per_key(group_versions(messages), ["group_city", "group_id"]).select(
        *TABLE_COLUMNS["groups_by_city_and_group_id"]
    )


def winning_records(messages: DataFrame) -> DataFrame:
    """Position and mtime of the winning record of each numeric event id, any group."""
    rows = messages.select(
        numeric_id(F.col("event_id")).alias("event_id"), "partition", "offset", "mtime"
    ).where(F.col("event_id").isNotNull())
    return latest_per_key(rows, ["event_id"])


__all__ = [
    "EVENT_COLUMNS",
    "cities_table",
    "city_pairs",
    "event_versions",
    "events_by_group_table",
    "events_by_id_table",
    "group_versions",
    "groups_by_city_table",
    "latest_per_key",
    "version_order",
    "winning_records",
]
