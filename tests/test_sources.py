"""Source settings: Kafka options for batch and stream reads, and single-file stream paths."""

from __future__ import annotations

from rsvpkit.sources.log import LogSource, _kafka_options, stream_path


def test_kafka_batch_reads_the_whole_topic():
    source = LogSource(fmt="kafka", options={"kafka.bootstrap.servers": "broker:9092", "subscribe": "rsvp_events"})
    opts = _kafka_options(source, streaming=False)
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["subscribe"] == "rsvp_events"


def test_kafka_stream_bounds_each_batch():
    source = LogSource(fmt="kafka", options={"subscribe": "rsvp_events"}, max_per_trigger=50_000)
    opts = _kafka_options(source, streaming=True)
    assert opts["startingOffsets"] == "earliest" and "endingOffsets" not in opts
    assert opts["maxOffsetsPerTrigger"] == "50000"


def test_a_single_file_streams_as_a_one_name_glob(spark, sf001):
    assert stream_path(spark, f"{sf001}/rsvp_log.parquet").endswith("/{rsvp_log.parquet}")
    assert stream_path(spark, sf001) == sf001
