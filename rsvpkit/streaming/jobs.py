"""Streaming jobs over a folder of tables, one function per stream the library runs.

Each function takes ``(spark, tables_dir)``, reads ``rsvp_log.parquet`` (or
``feed_lines.parquet``) of that folder as a stream from the earliest record,
keeps its checkpoint and output under the session's shared checkpoint folder,
processes everything available and returns the final table it maintains.
Calling a function again in the same application resumes from its
checkpoint: nothing already committed is processed or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpkit.operators import answers
from rsvpkit.operators.answers import AnswerStore
from rsvpkit.session import work_dir
from rsvpkit.sources.feed import read_feed_stream
from rsvpkit.sources.log import LogSource
from rsvpkit.streaming import log_streams
from rsvpkit.streaming.attendance import AttendanceStream
from rsvpkit.streaming.hourly import HourlyReportStream
from rsvpkit.streaming.keyed_tables import EVENT_TABLES, KeyedTableStream
from rsvpkit.streaming.publish import FeedPublisher


def _log_source(tables_dir: str) -> LogSource:
    return LogSource(path=f"{tables_dir.rstrip('/')}/rsvp_log.parquet")


def _dirs(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    root = work_dir(spark, job, tables_dir)
    return root, f"{root}/checkpoint"


def log_scan_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload, delivered once across restarts."""
    root, checkpoint = _dirs(spark, "log_scan_stream", tables_dir)
    log_streams.stream_records(spark, _log_source(tables_dir), f"{root}/records", checkpoint)
    return spark.read.parquet(f"{root}/records")


def stream_parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat, date-partitioned message table, appended continuously."""
    root, checkpoint = _dirs(spark, "stream_parsed_messages", tables_dir)
    log_streams.stream_parsed(spark, _log_source(tables_dir), f"{root}/messages", checkpoint)
    return log_streams.read_parsed(spark, f"{root}/messages")


def stream_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cities table kept unique across micro-batches by the state store."""
    root, checkpoint = _dirs(spark, "stream_cities", tables_dir)
    log_streams.stream_city_pairs(spark, _log_source(tables_dir), f"{root}/cities", checkpoint)
    return spark.read.parquet(f"{root}/cities")


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and decodable messages per partition, counted per micro-batch."""
    root, checkpoint = _dirs(spark, "stream_ingest_counts", tables_dir)
    counter = log_streams.IngestCounter(root)
    counter.run(spark, _log_source(tables_dir), checkpoint)
    return counter.result(spark)


def stream_keyed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four keyed tables upserted from the stream; returns event_by_group_id."""
    root, checkpoint = _dirs(spark, "stream_keyed_tables", tables_dir)
    job = KeyedTableStream(f"{root}/tables")
    job.run(spark, _log_source(tables_dir), checkpoint)
    return job.read(spark, "event_by_group_id")


def lookup_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored answer to every distinct lookup asked, from the keyed tables that the stream keeps.

    The stream first takes in what has arrived since its last run, in whichever process that was;
    records that it has seen are not parsed again.
    """
    root, checkpoint = _dirs(spark, "stream_keyed_tables", tables_dir)
    job = KeyedTableStream(f"{root}/tables")
    job.run(spark, _log_source(tables_dir), checkpoint)
    requests = spark.read.parquet(f"{tables_dir.rstrip('/')}/lookup_requests.parquet")
    store = AnswerStore(f"{work_dir(spark, 'lookup_answers', tables_dir)}/answers")
    store.replace(answers.lookup_answers(requests, {name: job.read(spark, name) for name in job.names}))
    return store.read(spark)


def stream_event_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the two event tables upserted from the stream; returns event_by_group_id."""
    root, checkpoint = _dirs(spark, "stream_event_tables", tables_dir)
    job = KeyedTableStream(f"{root}/tables", EVENT_TABLES)
    job.run(spark, _log_source(tables_dir), checkpoint)
    return job.read(spark, "event_by_group_id")


def stream_event_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members attending and declining each event, counted once per RSVP by its latest response."""
    root, checkpoint = _dirs(spark, "stream_event_attendance", tables_dir)
    job = AttendanceStream(root)
    job.run(spark, _log_source(tables_dir), checkpoint)
    return job.read(spark)


def _hourly(spark: SparkSession, tables_dir: str, kind: str, job_name: str) -> DataFrame:
    root, checkpoint = _dirs(spark, job_name, tables_dir)
    job = HourlyReportStream(f"{root}/state", kind, report_store=f"{root}/report_store")
    job.run(spark, _log_source(tables_dir), checkpoint)
    job.finish(spark)
    return job.result(spark)


def stream_events_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 for every hour, emitted as each window closes."""
    return _hourly(spark, tables_dir, "events_per_country", "stream_events_per_country")


def stream_groups_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 for every hour, emitted as each window closes."""
    return _hourly(spark, tables_dir, "groups_per_state", "stream_groups_per_state")


def stream_top_topic_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 for every hour, emitted as each window closes."""
    return _hourly(spark, tables_dir, "top_topic_per_country", "stream_top_topic_per_country")


def stream_report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three documents of every hour, emitted as windows close and stored by key."""
    return _hourly(spark, tables_dir, "documents", "stream_report_documents")


def feed_publish_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish landed feed lines to the message log as JSON string literals."""
    root, checkpoint = _dirs(spark, "feed_publish_stream", tables_dir)
    publisher = FeedPublisher(f"{root}/log")
    lines = read_feed_stream(spark, f"{tables_dir.rstrip('/')}/feed_lines.parquet")
    publisher.run(lines, checkpoint)
    return publisher.published(spark)
