"""Token-id files: entropy-coded blocks that decode on their own.

A file holds the ids of whole documents in ascending id order.  Its layout::

    magic
    blocks: final coder states (uint64), coder words (uint32), document table
    frequency table, shared by the file's blocks

The coder is a range asymmetric numeral system with static frequencies.  The
ids of a block go to interleaved lanes in turn, so one array operation codes a
step of every lane.  The manifest beside the files lists each block's place,
checksum and token count, which are the checkpoints from which blocks decode in
parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpkit.llm.ordering import in_key_order
from rsvpkit.llm.storage import SMALL_BATCHES, NewFile, filesystem
from rsvpkit.llm.tokens import ID_BYTES, encode_document
from rsvpkit.session import settings

MAGIC = b"tokids01"
# Frequencies of a file's ids add up to this power of two.
PRECISION = 18
# A coder state stays at or above this value and below 2**32 times it.
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 23
MOST_LANES = 4096
# Each lane stores a final state of eight bytes, so it should code many ids.
IDS_PER_LANE = 256

MANIFEST = (
    "file string, block int, first_doc_id long, documents long, tokens long, "
    "offset long, states int, words long, table_bytes long, checksum long, header_offset long, header_bytes long"
)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least one, adding up to ``2**PRECISION``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    spare = (1 << PRECISION) - len(symbols)
    if spare < 0:
        raise ValueError(f"more than {1 << PRECISION} distinct ids in a file")
    share = 1 + counts * spare // counts.sum()
    share[np.argmax(counts)] += (1 << PRECISION) - share.sum()
    return symbols.astype(np.uint32), share.astype(np.uint32)


def encode_block(positions: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final lane states and coder words of the symbols at ``positions`` in the table."""
    lanes = int(np.clip(len(positions) // IDS_PER_LANE, 1, MOST_LANES))
    steps = -(-len(positions) // lanes)
    grid = np.zeros(steps * lanes, np.int64)
    grid[: len(positions)] = positions
    grid = grid.reshape(steps, lanes)
    wide = share.astype(np.uint64)
    below = np.cumsum(wide) - wide
    ceiling = wide * (np.uint64(int(LOWEST) >> PRECISION) << WORD_BITS)
    state, words = np.full(lanes, LOWEST, np.uint64), []
    for step in grid[::-1]:
        full = state >= ceiling[step]
        words.append(state[full].astype(np.uint32))
        state[full] >>= WORD_BITS
        times, rest = np.divmod(state, wide[step])
        state = (times << np.uint64(PRECISION)) + rest + below[step]
    return state, np.concatenate(words[::-1])


def decode_block(state: np.ndarray, words: np.ndarray, share: np.ndarray, count: int) -> np.ndarray:
    """The positions that :func:`encode_block` was given."""
    wide = share.astype(np.uint64)
    below = np.cumsum(wide) - wide
    symbol_at = np.repeat(np.arange(len(share)), share)
    steps, used, state = -(-count // len(state)), 0, state.copy()
    out = np.empty((steps, len(state)), np.int64)
    mask = np.uint64((1 << PRECISION) - 1)
    for step in range(steps):
        slot = state & mask
        out[step] = found = symbol_at[slot]
        state = wide[found] * (state >> np.uint64(PRECISION)) + slot - below[found]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << WORD_BITS) | words[used : used + len(low)]
        used += len(low)
    return out.reshape(-1)[:count]


def _table_bytes(doc_ids: list, counts: list[int]) -> bytes:
    table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "tokens": pa.array(counts, pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return zlib.compress(sink.getvalue())


def _write_file(folder: str, name: str, doc_ids: list, texts: list[bytes]) -> pd.DataFrame:
    """Writes one file of whole documents and returns its rows of the manifest."""
    counts = [len(t) // ID_BYTES for t in texts]
    ids = np.frombuffer(b"".join(texts), "<u4")
    symbols, share = frequencies(ids)
    position = np.zeros(int(symbols[-1]) + 1, np.int64)
    position[symbols] = np.arange(len(symbols))
    out, rows = NewFile(folder, name), []
    out.write(MAGIC)
    first, at = 0, 0
    while first < len(counts):
        last, size = first, 0
        while last < len(counts) and (last == first or size + counts[last] <= BLOCK_IDS):
            size += counts[last]
            last += 1
        block = ids[at : at + size]
        state, words = encode_block(position[block], share)
        table = _table_bytes(doc_ids[first:last], counts[first:last])
        rows.append(
            {
                "file": name, "block": len(rows), "first_doc_id": doc_ids[first], "documents": last - first,
                "tokens": size, "offset": out.size, "states": len(state), "words": len(words),
                "table_bytes": len(table), "checksum": zlib.crc32(block.tobytes()),
            }
        )
        out.write(state.astype("<u8").tobytes() + words.astype("<u4").tobytes() + table)
        first, at = last, at + size
    header_offset = out.size
    out.write(zlib.compress(symbols.astype("<u4").tobytes() + share.astype("<u4").tobytes()))
    header_bytes = out.size - header_offset
    out.commit()
    return pd.DataFrame(rows, dtype=object).assign(header_offset=header_offset, header_bytes=header_bytes)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str) -> None:
    """Encodes ``text`` by ``doc_id`` and writes files and their manifest to a new folder.

    A null text counts as empty.  A null ``doc_id`` comes first.  Documents
    with the same ``doc_id`` stay apart, next to each other.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, texts, held, files, part = [], [], 0, 0, None
        for batch in batches:
            for doc_id, text, range_no in zip(batch["doc_id"], batch["text"], batch["range_no"], strict=True):
                if texts and (held >= FILE_IDS * ID_BYTES or range_no != part):
                    yield _write_file(folder, f"tokens-{part:06d}-{files:06d}.bin", doc_ids, texts)
                    doc_ids, texts, held, files = [], [], 0, files + 1
                part = range_no
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(encode_document(tokenizer, text))
                held += len(texts[-1])
        if texts:
            yield _write_file(folder, f"tokens-{part:06d}-{files:06d}.bin", doc_ids, texts)

    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    ordered = in_key_order(documents.select("doc_id", "text"), "doc_id", weight)
    # As texts, since pandas would turn long ids beside nulls into rounded doubles.
    ordered = ordered.withColumn("doc_id", F.col("doc_id").cast("string"))
    with settings(documents.sparkSession, SMALL_BATCHES):
        ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Blocks are decoded
    independently; one that does not match its checksum raises an error.
    """
    blocks = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("file").agg(F.sum("tokens").alias("file_tokens"))
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before.orderBy("file")), F.lit(0)).alias("file_start"))
    in_file = F.coalesce(F.sum("tokens").over(before.partitionBy("file").orderBy("block")), F.lit(0))
    placed = blocks.withColumn("in_file", in_file).join(files, "file").withColumn("start", F.col("file_start") + F.col("in_file"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = filesystem(folder)
        for batch in batches:
            for row in batch.itertuples():
                with store.open_input_file(f"{root}/{row.file}") as source:
                    header = zlib.decompress(source.read_at(row.header_bytes, row.header_offset))
                    size = 8 * row.states + 4 * row.words
                    data = source.read_at(size + row.table_bytes, row.offset)
                symbols, share = np.frombuffer(header, "<u4").reshape(2, -1)
                state = np.frombuffer(data, "<u8", row.states)
                words = np.frombuffer(data, "<u4", row.words, 8 * row.states).astype(np.uint64)
                ids = symbols[decode_block(state, words, share, row.tokens)]
                if zlib.crc32(ids.tobytes()) != row.checksum:
                    raise ValueError(f"block {row.block} of {row.file} does not match its checksum")
                table = pa.ipc.open_stream(zlib.decompress(data[size:])).read_all()
                ends = np.cumsum(table["tokens"].to_numpy())
                starts = ends - table["tokens"].to_numpy()
                yield pd.DataFrame(
                    {
                        "doc_id": table["doc_id"].to_pandas(integer_object_nulls=True),
                        "start": starts + row.start,
                        "n_tokens": ends - starts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                    }
                )

    tasks = max(1, min(blocks.count(), 4 * spark.sparkContext.defaultParallelism))
    return placed.repartition(tasks).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
