"""Landed feed files: raw JSON lines as the feed delivered them, before publishing.

Landed lines come either as a table of ``(file_name, line_no, line,
landed_at)`` rows, or as raw ``.jsonl`` text files read whole and split into
numbered lines.  Empty keep-alive lines are dropped before publishing; lines
of spaces, truncated lines and repeats are real records and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.schema import FEED_LINE
from rsvpkit.sources.log import stream_path


def drop_keepalives(lines: DataFrame) -> DataFrame:
    """Lines with at least one character."""
    return lines.where(F.length("line") > 0)


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """Landed files as a stream of ``(file_name, line_no, line)``; the checkpoint remembers finished files.

    ``fmt="parquet"`` reads tables of landed lines; ``fmt="text"`` reads raw
    line files, each whole, and numbers its lines from 1.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = stream_path(spark, path)
    if fmt == "text":
        files = reader.text(path, wholetext=True)
        numbered = files.select(
            F.input_file_name().alias("file_name"),
            F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"),
        )
        return numbered.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    return reader.schema(FEED_LINE).parquet(path).select("file_name", "line_no", "line")
