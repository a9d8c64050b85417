"""Dealing documents to shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpkit.llm.ordering import with_positions
from rsvpkit.llm.storage import saved

# What a document takes in a shard beside its text.
ROW_BYTES = 8


def shard_by_size(documents: DataFrame, shards: int) -> DataFrame:
    """The shard of every document, and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, ``shard`` from 0 and ``slot`` from 0 without gaps.  Shards
    differ in size by about one document.

    Documents are ordered by a hash of their text, which spreads every source
    and language over all shards and puts equal texts side by side.  Sampled
    splitters cut that order into ranges, which are subdivided where one text
    is very common.  A document's shard follows from the bytes before its middle.  A
    null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed, _, total = with_positions(saved(sized, "sizes"), "text_hash", "doc_id", "size")
    middle = F.col("amount_before") + F.expr("size div 2")
    shard = F.floor(middle.cast("decimal(38,0)") * shards / F.lit(max(total, 1))).cast("int")
    placed = saved(placed.withColumn("shard", shard), "shards")
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("rows_before").alias("first")).collect()}
    starts = F.array(*(F.lit(first.get(s, 0)).cast("long") for s in range(shards)))
    slot = F.col("rows_before") - F.element_at(starts, F.col("shard") + 1)
    return placed.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(documents: DataFrame, placed: DataFrame, folder: str) -> None:
    """Writes the documents to a new folder with one subfolder per shard, in slot order."""
    rows = documents.join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(folder)
