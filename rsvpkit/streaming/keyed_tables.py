"""Stream the message log into the four keyed lookup tables.

Each micro-batch is parsed once (and cached for its four writes), reduced to
its own winners per key, and written as one slice per table under
``batch_id=<n>``.  Readers resolve the slices with the tables' version rule
(see ``operators.tables``), so the result is the same however the log falls
into batches, and a replayed batch only rewrites its own identical slice.
Cities are append-only: a batch writes just the pairs no earlier batch wrote.

Slices pile up while the stream runs.  ``compact`` rewrites every table to one
version per key; with ``compact_every`` the stream does so itself, between
two micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpkit.operators import parse, tables
from rsvpkit.schema import TABLE_COLUMNS, TABLE_KEYS
from rsvpkit.sources.log import LogSource, read_log_stream
from rsvpkit.sources.store import KeyedTable
from rsvpkit.streaming.runner import start

ALL_TABLES = ("cities", "event_by_event_id", "groups_by_city_and_group_id", "event_by_group_id")
EVENT_TABLES = ("event_by_event_id", "event_by_group_id")


def _resolve_events_by_group(rows: DataFrame) -> DataFrame:
    return tables.latest_per_key(rows, TABLE_KEYS["event_by_group_id"])


def _resolve_events_by_id(rows: DataFrame) -> DataFrame:
    return tables.latest_per_key(rows, TABLE_KEYS["event_by_event_id"])


def _resolve_groups(rows: DataFrame) -> DataFrame:
    return tables.latest_per_key(rows, TABLE_KEYS["groups_by_city_and_group_id"])


def _resolve_cities(rows: DataFrame) -> DataFrame:
    return rows.distinct()


_RESOLVE = {
    "cities": _resolve_cities,
    "event_by_event_id": _resolve_events_by_id,
    "groups_by_city_and_group_id": _resolve_groups,
    "event_by_group_id": _resolve_events_by_group,
}


class KeyedTableStream:
    """Maintains some or all of the four keyed tables under ``root`` from a log stream.

    ``compact_every`` is the number of micro-batches after which all tables are compacted.
    """

    def __init__(self, root: str, names: tuple[str, ...] = ALL_TABLES, compact_every: int | None = None):
        self.names = names
        self.compact_every = compact_every
        self.tables = {name: KeyedTable(root, name, _RESOLVE[name]) for name in names}

    def _batch_rows(self, messages: DataFrame, name: str, batch_id: int) -> DataFrame:
        spark = messages.sparkSession
        if name == "cities":
            pairs = tables.cities_table(messages)
            seen = self.tables["cities"].slices(spark, before=batch_id)
            return pairs if seen is None else pairs.join(seen.drop("batch_id"), list(pairs.columns), "left_anti")
        if name == "event_by_group_id":
            return _resolve_events_by_group(tables.event_versions(messages))
        if name == "event_by_event_id":
            return _resolve_events_by_id(tables.event_versions(messages)).drop("group_id")
        return _resolve_groups(tables.group_versions(messages))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write this batch's slice of every table; empty batches write nothing."""
        if self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, before=batch_id)
        if batch.isEmpty():
            return
        messages = parse.parse_log(batch).persist()
        try:
            for name in self.names:
                self.tables[name].write_slice(self._batch_rows(messages, name, batch_id), batch_id)
        finally:
            messages.unpersist()

    def compact(self, spark: SparkSession, before: int | None = None) -> None:
        """Rewrite every table to one stored version per key, from all micro-batches (or those below ``before``).

        Of these micro-batches none may still be running.
        """
        for table in self.tables.values():
            table.compact(spark, before)

    def run(self, spark: SparkSession, source: LogSource, checkpoint: str, trigger: dict | None = None):
        stream = read_log_stream(spark, source).select("partition", "offset", "value")
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, trigger)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The resolved table ``name`` with its published columns."""
        resolved = self.tables[name].read(spark)
        columns = TABLE_COLUMNS[name]
        if resolved is None:
            return spark.createDataFrame([], _EMPTY_SCHEMAS[name])
        return resolved.select(*columns)


_EVENT_FIELDS = (
    "event_name string, time bigint, group_name string, group_country string, "
    "group_city string, group_topics array<string>"
)
_EMPTY_SCHEMAS = {
    "cities": "group_country string, group_city string",
    "event_by_event_id": f"event_id bigint, {_EVENT_FIELDS}",
    "groups_by_city_and_group_id": "group_city string, group_id bigint, group_name string",
    "event_by_group_id": f"group_id bigint, event_id bigint, {_EVENT_FIELDS}",
}
