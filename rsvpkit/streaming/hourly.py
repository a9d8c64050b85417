"""Hourly reports from the message stream, each hour emitted once when its window closes.

Report hour ``A`` may use only records that arrived before ``A``.  The log's
arrival ``timestamp`` never decreases within a partition, so hour ``A`` is
closed once every expected partition has delivered a record at or after ``A``:
the *log clock* is the smallest, over partitions, of the latest arrival seen.  A
partition that has delivered nothing yet holds every hour open.  So does a silent
one, until it delivers again, ``finish`` closes the log, or it lags the newest
arrival by more than ``silent_after_ms``, if that is set.  Records that arrive for
hours already emitted are counted (``late_records``).

Per micro-batch (``foreachBatch``, idempotent by batch id):

1. the batch's records are counted per arrival hour, message hour and report
   key (``documents.arrival_counts``) and written as the batch's cell slice;
2. the latest and earliest arrival per partition so far (the previous
   batch's state plus this batch) give the log clock;
3. every hour after the last emitted one and up to the clock is computed
   from the cell slices that can feed it (cells are stored by message hour,
   so other hours' folders are never opened) and written as the batch's
   output slice;
4. the new cumulative state, with the last emitted hour, is written as the
   batch's progress slice, so the next batch reads one small slice rather
   than the whole history.

A replayed batch recomputes the same slices from the same previous state.  The source must deliver
each partition in arrival order: Kafka does; a folder of log files must
receive them in that order (the file source reads files by modification time).  Holding per-partition
clocks instead of Spark's global watermark means a lagging partition delays
the report rather than having its records dropped as late.  A bounded run
(a replay of a finished log) ends with ``finish``, which closes the hours
after the last arrival, up to the first run whose window ends after it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.functions.messages import epoch_ms
from rsvpkit.operators import documents, parse
from rsvpkit.schema import HOUR_MS, LOG_RECORD
from rsvpkit.sources import store
from rsvpkit.sources.log import LogSource, read_log_stream
from rsvpkit.sources.store import KeyedTable
from rsvpkit.streaming.runner import start

# What a stream emits per report hour.
KINDS = ("events_per_country", "groups_per_state", "top_topic_per_country", "documents")
_QUESTION = {"events_per_country": 1, "groups_per_state": 2, "top_topic_per_country": 3}

_EMPTY = {
    "events_per_country": "as_of timestamp, group_country string, count bigint",
    "groups_per_state": "as_of timestamp, group_state string, group_names array<string>",
    "top_topic_per_country": "as_of timestamp, group_country string, group_topic string, count bigint",
    "documents": "as_of timestamp, question int, time_start string, time_end string, document string",
}


def _as_is(rows: DataFrame) -> DataFrame:
    """Slices that are summed or unioned on read need no version rule."""
    return rows


class HourlyReportStream:
    """Emits one report kind for every closed hour; state lives in slices under ``root``.

    ``partitions`` are the log partitions to wait for.  By default they are those that
    the files hold when a run starts; a Kafka source needs them named.
    """

    def __init__(
        self,
        root: str,
        kind: str,
        report_store: str | None = None,
        partitions: Iterable[int] | None = None,
        silent_after_ms: int | None = None,
    ):
        if kind not in KINDS:
            raise ValueError(f"unknown report kind {kind!r}; one of {KINDS}")
        self.kind = kind
        self.root = root
        self.report_store = report_store
        self.questions = (1, 2, 3) if kind == "documents" else (_QUESTION[kind],)
        self.cells = KeyedTable(root, "cells", _as_is)
        self.progress = KeyedTable(root, "progress", _as_is)
        self.output = KeyedTable(root, "emitted", _as_is)
        self.closing = KeyedTable(root, "closed_at_end", _as_is)
        self.late = KeyedTable(root, "late", _as_is)
        self.partitions = None if partitions is None else set(partitions)
        self.silent_after_ms = silent_after_ms
        self._expected = self.partitions or set()

    # -- per batch ----------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        messages = parse.parse_log(batch, keep=("partition", "offset", "timestamp")).persist()
        try:
            counts = documents.arrival_counts(messages).where(F.col("q").isin(*self.questions))
            self.cells.write_slice_by(counts, batch_id, "m_h")
        finally:
            messages.unpersist()
        arrivals = batch.groupBy("partition").agg(
            F.max(epoch_ms(F.col("timestamp"))).alias("last_ms"),
            F.min(epoch_ms(F.col("timestamp"))).alias("first_ms"),
        )
        previous = self._previous_progress(spark, batch_id)
        if previous is not None:
            arrivals = arrivals.unionByName(previous.select("partition", "last_ms", "first_ms"))
        progress = arrivals.groupBy("partition").agg(F.max("last_ms").alias("last_ms"), F.min("first_ms").alias("first_ms"))
        seen = progress.collect()
        first = min(row["first_ms"] for row in seen)
        first_hour = hour_floor_ms_py(first) + HOUR_MS
        last = None if previous is None else previous.select(F.max("emitted_until")).first()[0]
        closed = self._closed_until(spark, batch_id)
        if closed is not None:
            last = closed if last is None else max(last, closed)
        if last is not None:
            late = batch.where(epoch_ms(F.col("timestamp")) < F.lit(last))
            self.late.write_slice(late.groupBy("partition").agg(F.count("*").alias("records")), batch_id)
        lo = first_hour if last is None else max(first_hour, last + HOUR_MS)
        hi = hour_floor_ms_py(self._clock({row["partition"]: row["last_ms"] for row in seen}, first))
        if hi >= lo:
            self.output.write_slice(self._reports(spark, lo, hi, batch_id), batch_id)
            self._store(self.output.read_slice(spark, batch_id).withColumn("batch_id", F.lit(batch_id)))
            last = hi
        # Written last: a batch that fails before this point is replayed from the previous state.
        self.progress.write_slice(progress.withColumn("emitted_until", F.lit(last).cast("bigint")), batch_id)

    def _clock(self, reached: dict[int, int], first: int) -> int:
        """The arrival time that every partition has reached, from each one's latest and the log's first arrival."""
        times = (dict.fromkeys(self._expected, first) | reached).values()
        if self.silent_after_ms is None:
            return min(times)
        return min(time for time in times if time >= max(times) - self.silent_after_ms)

    def _previous_progress(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The cumulative per-partition arrival state after the latest batch before ``batch_id``."""
        earlier = [b for b in self.progress.batch_ids(spark) if b < batch_id]
        return self.progress.read_slice(spark, earlier[-1]) if earlier else None

    def _last_emitted(self, spark: SparkSession) -> int | None:
        """The last report hour emitted by any batch or by the end-of-log close."""
        ids = self.progress.batch_ids(spark)
        latest = None
        if ids:
            latest = self.progress.read_slice(spark, ids[-1]).select(F.max("emitted_until")).first()[0]
        closed = self._closed_until(spark)
        if closed is not None:
            latest = closed if latest is None else max(latest, closed)
        return latest

    def _closed_until(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The last report hour that ``finish`` has closed (before batch ``before`` began)."""
        closed = self.closing.slices(spark, before)
        return None if closed is None else closed.agg(F.max(epoch_ms(F.col("as_of")))).first()[0]

    def _all_cells(self, spark: SparkSession, upto: int | None, lo: int, hi: int) -> DataFrame:
        """Cells that can feed report hours ``lo..hi``; the m_h folders outside are never opened."""
        rows = self.cells.slices(spark, before=None if upto is None else upto + 1)
        inside = (F.col("m_h") >= F.lit(lo - 7 * HOUR_MS)) & (F.col("m_h") <= F.lit(hi - 2 * HOUR_MS))
        return rows.where(inside & (F.col("t_h") <= F.lit(hi - HOUR_MS))).drop("batch_id")

    def _reports(self, spark: SparkSession, lo: int, hi: int, upto: int | None) -> DataFrame:
        hours = documents.hour_range(spark, lo, hi)
        counts = self._all_cells(spark, upto, lo, hi)
        if self.kind == "documents":
            return documents.documents_for_hours(counts, hours)
        question = self.questions[0]
        cells = {question: documents.split_counts(counts, ["t_h", "m_h"])[question]}
        with_ms = hours.select("as_of", epoch_ms(F.col("as_of")).alias("as_of_ms"))
        tidy = documents.hour_reports(cells, with_ms)[question]
        as_of = F.timestamp_millis(F.col("as_of_ms")).alias("as_of")
        return tidy.select(as_of, *[c for c in tidy.columns if c != "as_of_ms"])

    # -- running ----------------------------------------------------------------------

    def run(self, spark: SparkSession, source: LogSource, checkpoint: str, trigger: dict | None = None):
        self._expected = self._partitions_of(spark, source) if self.partitions is None else self.partitions
        stream = read_log_stream(spark, source).select("partition", "offset", "timestamp", "value")
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, trigger)

    def _partitions_of(self, spark: SparkSession, source: LogSource) -> set[int]:
        if source.fmt == "kafka":
            raise ValueError("a Kafka source needs the topic's partitions named")
        log = spark.read.format(source.fmt).schema(LOG_RECORD).options(**source.options).load(source.path)
        return {row["partition"] for row in log.select("partition").distinct().collect()}

    def late_records(self, spark: SparkSession) -> int:
        """Records that arrived for hours already emitted; later hours still count them."""
        rows = self.late.slices(spark)
        return 0 if rows is None else rows.agg(F.sum("records")).first()[0] or 0

    def finish(self, spark: SparkSession, until_ms: int | None = None) -> None:
        """Close the hours after the last arrival of a finished log.

        Should the log go on after all, these hours are not emitted again: records that come for
        them count as late.

        ``until_ms`` defaults to the first report hour whose window ends after
        the last arrival: last arrival hour + 2h.
        """
        ids = self.progress.batch_ids(spark)
        if not ids:
            return
        got = self.progress.read_slice(spark, ids[-1]).agg(
            F.min("first_ms").alias("first"), F.max("last_ms").alias("last")
        ).first()
        first_hour = hour_floor_ms_py(got["first"]) + HOUR_MS
        until = until_ms if until_ms is not None else hour_floor_ms_py(got["last"]) + 2 * HOUR_MS
        last = self._last_emitted(spark)
        lo = first_hour if last is None else max(first_hour, last + HOUR_MS)
        if until >= lo:
            # Named after the last batch, so that a later one knows these hours and a replay of this one does not.
            self.closing.write_slice(self._reports(spark, lo, until, None), ids[-1])
            self._store(self.closing.read_slice(spark, ids[-1]))

    def result(self, spark: SparkSession) -> DataFrame:
        """Everything emitted so far: one set of rows per report hour."""
        parts = [t.slices(spark) for t in (self.output, self.closing)]
        parts = [p.drop("batch_id") for p in parts if p is not None]
        if not parts:
            return spark.createDataFrame([], _EMPTY[self.kind])
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return out

    def _store(self, emitted: DataFrame | None) -> None:
        """Write emitted documents to the report store, keyed by question, date and hour."""
        if self.kind != "documents" or self.report_store is None or emitted is None:
            return
        keyed = emitted.select(*store.keys_of(F.col("as_of"), F.col("question")), "document")
        store.write_reports(keyed, self.report_store)


def hour_floor_ms_py(ms: int) -> int:
    """Epoch milliseconds truncated to the hour (Python side, for scalar bounds)."""
    return ms - ms % HOUR_MS
