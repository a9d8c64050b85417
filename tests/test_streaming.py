"""Streaming jobs equal their batch counterparts however the log falls into batches.

The sf0.01 log is cut by arrival time into six files.  Each stream first
reads three of them (one file per micro-batch), stops, and resumes from its
checkpoint once the other three land; then the last batch is replayed by
removing its commit mark.  The final tables must equal the batch results.
"""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from rsvpkit.functions.envelope import payload_text
from rsvpkit.operators import documents, parse, tables
from rsvpkit.sources.feed import read_feed_stream
from rsvpkit.sources.log import LogSource
from rsvpkit.streaming import log_streams
from rsvpkit.streaming.hourly import HourlyReportStream
from rsvpkit.streaming.keyed_tables import ALL_TABLES, KeyedTableStream
from rsvpkit.streaming.publish import FeedPublisher
from feed_messages import log_frame, message, ms, wrapped

CHUNKS = 6


def _land(df, target_dir: str, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` inside ``target_dir``."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (part,) = glob.glob(f"{staging}/out/part-*.parquet")
    os.makedirs(target_dir, exist_ok=True)
    shutil.move(part, os.path.join(target_dir, name))


@pytest.fixture(scope="module")
def log_chunks(spark, sf001):
    log = spark.read.parquet(f"{sf001}/rsvp_log.parquet")
    span = log.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    width = (span["hi"] - span["lo"]).total_seconds() / CHUNKS
    chunked = log.withColumn(
        "_chunk",
        F.least(
            F.floor((F.unix_micros("timestamp") - F.lit(int(span["lo"].timestamp() * 1e6))) / F.lit(width * 1e6)),
            F.lit(CHUNKS - 1),
        ),
    )
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k in range(CHUNKS):
        _land(chunked.where(F.col("_chunk") == k).drop("_chunk"), staged, f"chunk-{k}.parquet")
    return log, staged


def _copy_in_order(staged: str, source_dir: str, chunks: range) -> None:
    """Land chunk files with increasing modification times, the order the file source reads them in."""
    for k in chunks:
        target = shutil.copy(f"{staged}/chunk-{k}.parquet", source_dir)
        stamp = 1_700_000_000 + k
        os.utime(target, (stamp, stamp))


def _feed_in_two_runs(run, log_chunks, source_dir):
    """Run a stream over the first half of the files, then again after the rest land."""
    _, staged = log_chunks
    os.makedirs(source_dir, exist_ok=True)
    _copy_in_order(staged, source_dir, range(CHUNKS // 2))
    run()
    _copy_in_order(staged, source_dir, range(CHUNKS // 2, CHUNKS))
    run()


def _replay_last_batch(checkpoint):
    commits = sorted(int(os.path.basename(p)) for p in glob.glob(f"{checkpoint}/commits/[0-9]*"))
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    crc = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return last


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_keyed_tables_equal_batch_tables(spark, log_chunks, scratch):
    log, _ = log_chunks
    source = LogSource(path=f"{scratch}/log", max_per_trigger=1)
    job = KeyedTableStream(f"{scratch}/tables")
    checkpoint = f"{scratch}/checkpoint"
    _feed_in_two_runs(lambda: job.run(spark, source, checkpoint), log_chunks, source.path)
    replayed = _replay_last_batch(checkpoint)
    job.run(spark, source, checkpoint)
    assert replayed >= CHUNKS - 1
    msgs = parse.parse_log(log)
    expected = {
        "cities": tables.cities_table(msgs),
        "event_by_event_id": tables.events_by_id_table(msgs),
        "groups_by_city_and_group_id": tables.groups_by_city_table(msgs),
        "event_by_group_id": tables.events_by_group_table(msgs),
    }
    for name in ALL_TABLES:
        assert _rows(job.read(spark, name)) == _rows(expected[name]), name


def test_hourly_documents_equal_the_batch_pass(spark, log_chunks, scratch):
    log, _ = log_chunks
    source = LogSource(path=f"{scratch}/log", max_per_trigger=1)
    job = HourlyReportStream(f"{scratch}/state", "documents", report_store=f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    _feed_in_two_runs(lambda: job.run(spark, source, checkpoint), log_chunks, source.path)
    _replay_last_batch(checkpoint)
    job.run(spark, source, checkpoint)
    job.finish(spark)
    got = job.result(spark)
    cells = documents.arrival_counts(parse.parse_log(log, keep=("partition", "offset", "timestamp")))
    expected = documents.documents_for_hours(cells, documents.log_hours(log))
    assert got.count() == expected.count() == 219
    assert _rows(got.select("as_of", "question", "document")) == _rows(expected.select("as_of", "question", "document"))
    stored = spark.read.text(f"{scratch}/store").count()
    assert stored == 219


def test_each_hour_is_emitted_once(spark, log_chunks, scratch):
    source = LogSource(path=f"{scratch}/log", max_per_trigger=1)
    job = HourlyReportStream(f"{scratch}/state", "events_per_country")
    checkpoint = f"{scratch}/checkpoint"
    _feed_in_two_runs(lambda: job.run(spark, source, checkpoint), log_chunks, source.path)
    job.finish(spark)
    emitted = spark.read.parquet(f"{scratch}/state/emitted").unionByName(
        spark.read.parquet(f"{scratch}/state/closed_at_end")
    )
    per_hour = emitted.groupBy("as_of").agg(F.countDistinct("batch_id").alias("batches"))
    assert per_hour.where("batches > 1").count() == 0
    assert emitted.select("batch_id").distinct().count() > 2


def test_hours_wait_for_a_partition_that_appears_later(spark, scratch):
    for partition in (0, 1):
        times = [f"2026-06-01T0{hour}:{30 + partition}:00" for hour in (0, 3)]
        records = [(partition, i, t, wrapped(message(ms(t), str(i)))) for i, t in enumerate(times)]
        _land(log_frame(spark, records), f"{scratch}/log", f"{partition}.parquet")
        os.utime(f"{scratch}/log/{partition}.parquet", (1_700_000_000 + partition,) * 2)
    source = LogSource(path=f"{scratch}/log", max_per_trigger=1)
    counts, late = [], []
    for name, settings in (("all", {}), ("one", {"partitions": [0]})):
        job = HourlyReportStream(f"{scratch}/{name}", "events_per_country", **settings)
        job.run(spark, source, f"{scratch}/checkpoint-{name}")
        at_two = job.result(spark).where("as_of = timestamp'2026-06-01 02:00:00'")
        counts.append([row["count"] for row in at_two.collect()])
        late.append(job.late_records(spark))
    assert (counts, late) == ([[2], [1]], [0, 1])
    silent = HourlyReportStream(f"{scratch}/silent", "documents", partitions=[0, 1], silent_after_ms=10)
    assert [silent._clock(reached, 5) for reached in ({0: 15}, {0: 16}, {0: 30, 1: 25})] == [5, 16, 25]


def test_hours_closed_by_finish_are_not_emitted_again_when_the_log_goes_on(spark, scratch):
    def arrive(offset, hour):
        at = f"2026-06-01 {hour:02}:05:00"
        return log_frame(spark, [(0, offset, at, wrapped(message(ms(f"2026-06-01T{hour:02}:05:00"), "1")))])

    job = HourlyReportStream(f"{scratch}/state", "events_per_country", partitions=[0])
    job.process(arrive(0, 1), 0)
    job.finish(spark)
    emitted = [r["as_of"].hour for r in job.result(spark).collect()]
    assert emitted == [3]
    job.process(arrive(1, 2), 1)
    job.process(arrive(2, 5), 2)
    job.finish(spark)
    hours = sorted(r["as_of"].hour for r in job.result(spark).collect())
    assert hours == [3, 4, 5, 6, 7]
    assert job.late_records(spark) == 1


def test_cities_parsed_store_records_and_counts(spark, log_chunks, scratch):
    log, _ = log_chunks
    source = LogSource(path=f"{scratch}/log", max_per_trigger=1)

    def run():
        log_streams.stream_city_pairs(spark, source, f"{scratch}/cities", f"{scratch}/ck_cities")
        log_streams.stream_parsed(spark, source, f"{scratch}/parsed", f"{scratch}/ck_parsed")
        log_streams.stream_records(spark, source, f"{scratch}/records", f"{scratch}/ck_records")
        counter.run(spark, source, f"{scratch}/ck_counts")

    counter = log_streams.IngestCounter(f"{scratch}/counts")
    _feed_in_two_runs(run, log_chunks, source.path)
    msgs = parse.parse_log(log)
    assert _rows(spark.read.parquet(f"{scratch}/cities")) == _rows(tables.cities_table(msgs))
    records = spark.read.parquet(f"{scratch}/records")
    assert records.count() == log.count() == records.select("partition", "offset").distinct().count()
    parsed = log_streams.read_parsed(spark, f"{scratch}/parsed")
    assert _rows(parsed.drop("message_date")) == _rows(parse.parsed_message_rows(log))
    expected_counts = parse.partition_counts(log).select("partition", "records", "messages")
    assert _rows(counter.result(spark)) == _rows(expected_counts)


def test_feed_publishing_round_trip_and_restart(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    src = f"{scratch}/landed"
    half = len(files) // 2
    for i, name in enumerate(files[:half]):
        _land(lines.where(F.col("file_name") == name), src, f"f{i:04d}.parquet")
    publisher = FeedPublisher(f"{scratch}/log")
    checkpoint = f"{scratch}/checkpoint"
    publisher.run(read_feed_stream(spark, src, max_files_per_trigger=50), checkpoint)
    first = publisher.lines_published
    for i, name in enumerate(files[half:], start=half):
        _land(lines.where(F.col("file_name") == name), src, f"f{i:04d}.parquet")
    publisher.run(read_feed_stream(spark, src, max_files_per_trigger=50), checkpoint)
    published = publisher.published(spark)
    expected = lines.where(F.length("line") > 0)
    assert published.count() == expected.count() == first + publisher.lines_published
    back = published.select("file_name", "line_no", payload_text(F.col("value")).alias("line"))
    assert _rows(back) == _rows(expected.select("file_name", "line_no", "line"))
    one = json.loads(bytes(published.first()["value"]).decode("utf-8"))
    assert isinstance(one, str)


def test_every_batch_of_a_long_feed_is_counted(spark, scratch):
    # Invented landed lines, one per file.
    os.makedirs(f"{scratch}/raw")
    publisher = FeedPublisher(f"{scratch}/log")
    for first, last in ((0, 105), (105, 108)):
        for i in range(first, last):
            with open(f"{scratch}/raw/{i}.jsonl", "w", encoding="utf-8") as out:
                out.write(f'{{"mtime": {i}}}\n')
        publisher.run(read_feed_stream(spark, f"{scratch}/raw", fmt="text", max_files_per_trigger=1), f"{scratch}/checkpoint")
        assert publisher.lines_published == last - first
    assert FeedPublisher(f"{scratch}/log").lines_in_log(spark) == 108


def test_raw_landed_files_are_numbered_from_one(spark, scratch):
    # Invented landed lines: JSON, an empty keep-alive, spaces and a truncated message.
    landed = f"{scratch}/raw"
    os.makedirs(landed)
    with open(f"{landed}/a.jsonl", "w", encoding="utf-8") as out:
        out.write('{"mtime": 1, "event": {"event_name": "Café"}}\n\n   \n{"mtime": 2, "ev\n')
    with open(f"{landed}/b.jsonl", "w", encoding="utf-8") as out:
        out.write('{"mtime": 3}\n')
    publisher = FeedPublisher(f"{scratch}/log")
    publisher.run(read_feed_stream(spark, landed, fmt="text"), f"{scratch}/checkpoint")
    back = publisher.published(spark).select(
        F.regexp_extract("file_name", r"([ab])\.jsonl$", 1).alias("f"), "line_no", payload_text(F.col("value")).alias("line")
    )
    assert sorted(map(tuple, back.collect())) == [
        ("a", 1, '{"mtime": 1, "event": {"event_name": "Café"}}'),
        ("a", 3, "   "),
        ("a", 4, '{"mtime": 2, "ev'),
        ("b", 1, '{"mtime": 3}'),
    ]
