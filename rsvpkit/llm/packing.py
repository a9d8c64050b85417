"""Packing documents into training sequences of fixed length with little padding.

The plan works on the histogram of piece lengths, which has one entry per
length however many documents there are: best fit, longest first, for all pieces
of a length at once.  Pieces then find their planned places by their rank among
the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.llm.tokens import ID_BYTES, encode_document

# Groups into which the pieces of one length are dealt for ranking, as one length may be very common.
RANK_GROUPS = 64


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers and ``start`` counts the
    document's ids before the piece.  A null text has the end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = capacity * ID_BYTES
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode_document(tokenizer, text)
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces, given how many there are of each length.

    A row covers the pieces of ``length`` from rank ``first`` on: they fill the
    sequences from ``sequence`` on, ``each`` to a sequence, from ``offset`` on.
    """
    open_groups: dict[int, list[tuple[int, int]]] = {}  # free places: (first sequence, number of sequences)
    free_sizes: list[int] = []
    rows, sequences = [], 0

    def keep(free: int, first: int, number: int) -> None:
        if number and free:
            if free not in open_groups:
                open_groups[free] = []
                insort(free_sizes, free)
            open_groups[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free_sizes, length)
            if at < len(free_sizes):
                free = free_sizes[at]
                first, number = open_groups[free].pop()
                if not open_groups[free]:
                    del open_groups[free], free_sizes[at]
            else:
                free, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = free // length
            filled = min(number, left // each)
            rows.append((length, rank, first, each, capacity - free))
            keep(free - each * length, first, filled)
            rank, left = rank + filled * each, left - filled * each
            if filled < number and left:
                keep(free - left * length, first + filled, 1)
                filled, left = filled + 1, 0
            keep(free, first + filled, number - filled)
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Lengths must lie between 1 and ``capacity``.  The rows are read twice, so
    they should be a saved table.  What reaches the driver is one count for
    each length and ranking group.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    counts = np.zeros((capacity + 1, RANK_GROUPS), np.int64)
    for row in grouped.groupBy("length", "_group").count().collect():
        counts[row["length"], row["_group"]] = row["count"]
    before = np.cumsum(counts, axis=1) - counts
    totals = counts.sum(axis=1)
    plan = plan_sequences({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, capacity)
    plan = plan.sort_values(["length", "first"], ignore_index=True)
    most = int(totals.max()) + 1
    starts = (plan["length"] * most + plan["first"]).to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = before[length, group] + number.to_numpy() - 1
        row = plan.iloc[np.searchsorted(starts, length.to_numpy() * most + rank, "right") - 1]
        among = rank - row["first"].to_numpy()
        each = row["each"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": row["sequence"].to_numpy() + among // each,
                "offset": row["offset"].to_numpy() + among % each * length.to_numpy(),
            }
        )

    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_place", F.row_number().over(in_group))
    placed = ranked.withColumn("_place", place("length", "_group", "_place"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ``doc_ids`` and ``ids`` in order, from packed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return rows.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
