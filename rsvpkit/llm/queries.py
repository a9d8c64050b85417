"""The text operators applied to whole tables, with the parameters used in production.

Each function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.llm import (
    alignment,
    decontaminate,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    warc,
)
from rsvpkit.llm.storage import new_folder, saved
from rsvpkit.llm.tokens import ID_BYTES

SEQUENCE_IDS = 4096
SHARDS = 24
# Weights of the sources in turn, the mix's size as a share of all words, and how often it may repeat a document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_COPIES = 2
# One vector in this many asks for its neighbours.
QUERY_STEP = 100


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer for packing and token files, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled for reading like those labelled good: the others are rejected."""
    return quality.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from newly written WARC archives."""
    folder = new_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(spark, folder).select(*columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line, and which those were."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, and its ids' checksum."""
    pieces = packing.cut_documents(documents, word_tokenizer(), SEQUENCE_IDS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(saved(pieces, "pieces"), SEQUENCE_IDS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    placed = sharding.shard_by_size(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, start and checksum, read back from newly written token files."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, word_tokenizer())
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    documents = _table(spark, tables_dir, "documents")
    mix = mixing.mix_sources(documents, SOURCE_WEIGHTS, MIX_SHARE, MIX_COPIES)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How byte-level and piece tokens correspond in every document."""
    byte_level, pieces = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"), byte_level, pieces)
