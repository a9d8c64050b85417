"""Streams over the message log: raw records, parsed messages, cities and ingest counts.

These use Spark's exactly-once file sink (or the state store) directly: the
sink's metadata log lists only files of committed batches, so a reader never
sees a half-written or replayed batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.operators import parse, tables
from rsvpkit.schema import PARSED_COLUMNS
from rsvpkit.sources.log import LogSource, read_log_stream
from rsvpkit.sources.store import KeyedTable
from rsvpkit.streaming.runner import start


def stream_records(spark: SparkSession, source: LogSource, out: str, checkpoint: str, trigger: dict | None = None):
    """Copy every record's ``(partition, offset, value)`` once, in log order per partition."""
    records = read_log_stream(spark, source).select("partition", "offset", "value")
    return start(records.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def stream_parsed(spark: SparkSession, source: LogSource, out: str, checkpoint: str, trigger: dict | None = None):
    """Parse the stream into the flat message table, appended by UTC message date."""
    rows = parse.with_message_date(parse.parsed_message_rows(read_log_stream(spark, source)))
    writer = rows.writeStream.format("parquet").option("path", out).partitionBy("message_date")
    return start(writer, checkpoint, trigger)


def read_parsed(spark: SparkSession, out: str) -> DataFrame:
    """The streamed parsed message table (committed batches only)."""
    return spark.read.parquet(out).select(*PARSED_COLUMNS, F.col("message_date").cast("date"))


def stream_city_pairs(spark: SparkSession, source: LogSource, out: str, checkpoint: str, trigger: dict | None = None):
    """Keep the cities table unique across batches: the state store remembers seen pairs,
    so each batch appends only pairs never written before."""
    pairs = tables.city_pairs(parse.parse_log(read_log_stream(spark, source))).dropDuplicates(
        ["group_country", "group_city"]
    )
    return start(pairs.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


class IngestCounter:
    """Per-partition record and message counts of each micro-batch, summed on read.

    Each batch writes its own counts slice (a replay rewrites the same slice)
    and publishes the batch totals as observed metrics in the query progress.
    """

    def __init__(self, root: str):
        self.slices = KeyedTable(root, "ingest_counts", lambda rows: rows)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = parse.partition_counts(batch).select("partition", "records", "messages")
        self.slices.write_slice(counts, batch_id)

    def run(self, spark: SparkSession, source: LogSource, checkpoint: str, trigger: dict | None = None):
        stream = read_log_stream(spark, source).observe(
            "ingest", F.count(F.lit(1)).alias("records"), F.count(F.col("value")).alias("non_null")
        )
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, trigger)

    def result(self, spark: SparkSession) -> DataFrame:
        rows = self.slices.slices(spark)
        if rows is None:
            return spark.createDataFrame([], "partition int, records bigint, messages bigint")
        return rows.groupBy("partition").agg(
            F.sum("records").cast("bigint").alias("records"), F.sum("messages").cast("bigint").alias("messages")
        )
