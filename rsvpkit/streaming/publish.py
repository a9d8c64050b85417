"""Publish landed feed lines to the message log.

The landed files are read as a stream (the checkpoint remembers finished
files, so a restart publishes none of them again).  Empty keep-alive lines are
dropped and every other line is wrapped as a UTF-8 JSON string literal, the
log's envelope.  Records go to a Kafka topic, or, for replays and tests, to a
Parquet copy of the log written by Spark's exactly-once file sink.  The number
of published lines is observed per micro-batch and collected as each batch ends,
since a query keeps only its latest progress reports.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from rsvpkit.functions.envelope import wrap_line
from rsvpkit.sources.feed import drop_keepalives
from rsvpkit.streaming.runner import start

LOG_TOPIC = "rsvp_events"
# How long to wait for the last reports of a query that has ended.
REPORTS_S = 300


def publishable(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)`` for every non-empty line, value being the wrapped line."""
    return drop_keepalives(lines).select("file_name", "line_no", wrap_line(F.col("line")).alias("value"))


class _Counter(StreamingQueryListener):
    """Collects the lines that each micro-batch of the query called ``name`` published."""

    def __init__(self, name: str, counts: dict[int, int]):
        self.name, self.counts = name, counts
        self.run_id = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get("published") if event.progress.name == self.name else None
        if metrics is not None:
            self.counts[event.progress.batchId] = metrics["lines"]

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()


class FeedPublisher:
    """Streams landed lines into the log and reports how many were published."""

    def __init__(self, target: str, fmt: str = "parquet", topic: str = LOG_TOPIC, options: dict | None = None):
        self.target = target
        self.fmt = fmt
        self.topic = topic
        self.options = options or {}
        self.counts: dict[int, int] = {}

    def run(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None):
        records = publishable(lines).observe("published", F.count(F.lit(1)).alias("lines"))
        if self.fmt == "kafka":
            # Source position travels in record headers; the topic takes key and value only.
            out = records.select(
                F.lit(self.topic).alias("topic"),
                "value",
                F.array(
                    F.struct(F.lit("file_name").alias("key"), F.encode("file_name", "UTF-8").alias("value")),
                    F.struct(F.lit("line_no").alias("key"), F.encode(F.col("line_no").cast("string"), "UTF-8").alias("value")),
                ).alias("headers"),
            )
            writer = out.writeStream.format("kafka").options(**self.options)
        else:
            writer = records.writeStream.format("parquet").option("path", self.target)
        self.counts = {}
        name = f"publish-{uuid.uuid4().hex}"
        counter = _Counter(name, self.counts)
        streams = lines.sparkSession.streams
        streams.addListener(counter)
        query = start(writer.queryName(name), checkpoint, trigger)
        if not query.isActive:
            if not counter.ended.wait(REPORTS_S):
                raise RuntimeError("the query's last progress reports did not arrive")
            streams.removeListener(counter)
        return query

    def published(self, spark: SparkSession) -> DataFrame:
        """The records published so far (file sink only)."""
        return spark.read.parquet(self.target).select("file_name", "line_no", "value")

    def lines_in_log(self, spark: SparkSession) -> int:
        """Lines published by all runs, restarts and other processes included (file sink only).

        Read from the files' footers; the sink's own record says which files count.
        """
        return self.published(spark).count()

    @property
    def lines_published(self) -> int:
        """Lines published by the last run, summed over its micro-batches."""
        return sum(self.counts.copy().values())
