"""The message log as a batch or streaming DataFrame.

In production the log is a Kafka topic read with Spark's Kafka source.  Copies
of the log stored as Parquet with the Kafka source's columns (key, value,
topic, partition, offset, timestamp, timestampType) read the same way, which
is how tests and replays run.  Both sources split the work by partition or
file, so ingest scales with the cluster rather than a single receiver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rsvpkit.schema import LOG_RECORD

# Session setting: the number of tasks to which a batch read deals the log, for logs held in a few large splits.
MIN_PARTITIONS = "spark.rsvpkit.log.minPartitions"

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


@dataclass(frozen=True)
class LogSource:
    """Where the log lives.

    ``fmt`` is ``"parquet"`` (``path`` is a file, folder or glob of Parquet
    log copies) or ``"kafka"`` (``options`` hold ``kafka.bootstrap.servers`` and
    ``subscribe``).  ``max_per_trigger`` bounds one micro-batch: files for
    Parquet, offsets for Kafka.  ``min_partitions`` deals a batch read out to so
    many tasks at the cost of a shuffle, for a log held in a few large splits.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_per_trigger: int | None = None
    min_partitions: int | None = None


def _kafka_options(source: LogSource, streaming: bool) -> dict[str, str]:
    opts = {"startingOffsets": "earliest"}
    if not streaming:
        opts["endingOffsets"] = "latest"
    elif source.max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(source.max_per_trigger)
    opts.update(source.options)
    return opts


def read_log(spark: SparkSession, source: LogSource | str) -> DataFrame:
    """The whole log as a batch, from the earliest offset, every record kept."""
    source = LogSource(path=source) if isinstance(source, str) else source
    if source.fmt == "kafka":
        log = spark.read.format("kafka").options(**_kafka_options(source, False)).load()
    else:
        log = spark.read.format(source.fmt).options(**source.options).load(source.path)
    parts = source.min_partitions or int(spark.conf.get(MIN_PARTITIONS, "0"))
    return log.repartition(parts) if parts else log


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-name glob in its folder.

    The file source watches folders; naming one file as ``folder/{name}``
    streams just that file while new files can still be added beside it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    return path


def read_log_stream(spark: SparkSession, source: LogSource | str) -> DataFrame:
    """The log as a stream from the earliest offset; the checkpoint tracks progress."""
    source = LogSource(path=source) if isinstance(source, str) else source
    if source.fmt == "kafka":
        return spark.readStream.format("kafka").options(**_kafka_options(source, True)).load()
    reader = spark.readStream.format(source.fmt).schema(LOG_RECORD).options(**source.options)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
    return reader.load(stream_path(spark, source.path))


def log_records(log: DataFrame) -> DataFrame:
    """Every record with its identity, arrival time and payload bytes unchanged."""
    return log.select(*RECORD_COLUMNS)
