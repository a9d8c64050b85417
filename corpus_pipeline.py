"""From raw documents to packed training sequences, in stages that each keep a table.

Each stage takes ``(spark, docs, sf_dir)``: the session, the documents its
predecessor kept, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.llm import decontaminate, line_dedup, quality, simhash
from rsvpkit.llm.queries import pack_documents
from rsvpkit.llm.storage import saved


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.join(quality.resample(docs, labels).select("doc_id"), "doc_id", "left_semi")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen before; one that had nothing else is left out."""
    cleaned = line_dedup.without_repeated_lines(docs)
    left = cleaned.where((F.size("removed_lines") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    changed = F.when(F.size("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
