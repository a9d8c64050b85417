"""Aligning the tokens that two tokenizers cut from the same text, by the byte offsets where both end."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.llm.storage import saved

# How a byte-level vocabulary splits text before it merges bytes; published with the vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of linked ids is one number: the first tokenizer's id, then the second's in so many bits.
ID_BITS = 20
# Text aligned at once, in bytes; a longer document is aligned on its own.
PART_BYTES = 1 << 20
# The most id pairs whose counts every task may receive.
COMMON_PAIRS = 250_000

LINK = pa.struct([("pair", pa.int64()), ("times", pa.int32())])


@lru_cache(maxsize=1)
def _byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The tokenizer of a rank file and the bytes of each of its ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), spelled


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The tokenizer of a piece model and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    spelled = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)])
        if model.is_byte(i)
        else model.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    return model, spelled


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value, the index of the first of the ascending ``ends`` that is not below it.

    Each search leaves its own ``start`` in steps that double until they
    enclose the value, then halves what they enclose.  The last end must not be below any wanted value.
    """
    above = start.copy()
    below = start - 1
    step, open_ = 1, np.flatnonzero(ends[above] < wanted)
    while open_.size:
        below[open_] = above[open_]
        above[open_] = np.minimum(above[open_] + step, len(ends) - 1)
        step, open_ = step * 2, open_[ends[above[open_]] < wanted[open_]]
    step, open_ = 1, np.flatnonzero((below >= 0) & (ends[below] >= wanted))
    while open_.size:
        above[open_] = below[open_]
        below[open_] = np.maximum(below[open_] - step, -1)
        step, open_ = step * 2, open_[(below[open_] >= 0) & (ends[below[open_]] >= wanted[open_])]
    open_ = np.flatnonzero(above - below > 1)
    while open_.size:
        middle = (below[open_] + above[open_]) // 2
        low = ends[middle] < wanted[open_]
        below[open_[low]], above[open_[~low]] = middle[low], middle[~low]
        open_ = open_[above[open_] - below[open_] > 1]
    return above


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists in turn, and where each list starts."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, starts[-1]), starts


class Aligner:
    """Aligns texts for one pair of tokenizers.

    Tokens of both are numbered together: the second tokenizer's ids follow the first's.
    """

    def __init__(self, byte_level: str, pieces: str):
        self._first, first = _byte_level(byte_level)
        self._second, second = _pieces(pieces)
        self._size, self._spelled = len(first), (first, second)
        self._lengths = np.array([len(token) for token in chain(first, second)], np.int64)
        numbers = [str(i) for i in chain(range(len(first)), range(len(second)))]
        last = ["|"] * len(first) + [";"] * len(second)
        # Each token as the digest writes it: inside its group's list, then at that list's end.
        self._written = [n + "," for n in numbers] + [n + mark for n, mark in zip(numbers, last, strict=True)]

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both token lists of every text; two empty ones where either does not spell a space and the text."""
        first = [self._first.encode_ordinary(" " + text) if text else [] for text in texts]
        second = self._second.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            bytes_ = b" " + text.encode()
            for ids, spelled in zip((first[i], second[i]), self._spelled, strict=True):
                if b"".join(map(spelled.__getitem__, ids)) != bytes_:
                    first[i], second[i] = [], []
                    break
        return first, [[t + self._size for t in ids] for ids in second]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` but the first two, with one value per text."""
        first, second = self._encode(texts)
        swapped = np.array([len(b) < len(a) for a, b in zip(first, second, strict=True)], bool)
        short, short_at = _flat([b if s else a for a, b, s in zip(first, second, swapped, strict=True)])
        long, long_at = _flat([a if s else b for a, b, s in zip(first, second, swapped, strict=True)])
        if not len(short):
            none = pa.array(np.zeros(len(texts), np.int64))
            return [none, none, none, none, pa.array([""] * len(texts)), pa.array([[]] * len(texts), pa.list_(LINK))]
        text_of = np.repeat(np.arange(len(texts)), np.diff(short_at))
        # Both tokenizers spell the same bytes, so ends counted through all texts agree.
        short_ends, long_ends = np.cumsum(self._lengths[short]), np.cumsum(self._lengths[long])
        reach = gallop(long_ends, short_ends, long_at[text_of] + np.arange(len(short)) - short_at[text_of])
        common = long_ends[reach] == short_ends
        # A short token overlaps the long ones from where its predecessor stopped to the one that covers its end.
        onward = np.concatenate([[0], (reach + common)[:-1]])
        times = reach - onward + 1
        return [
            pa.array([len(ids) for ids in first], pa.int64()),
            pa.array([len(ids) for ids in second], pa.int64()),
            pa.array(np.bincount(text_of, common, len(texts)).astype(np.int64)),
            pa.array(np.bincount(text_of, times, len(texts)).astype(np.int64)),
            pa.array(self._digests(short, short_at, long, long_at, reach[common], common, swapped)),
            self._links(text_of, short, long, onward, times, len(texts)),
        ]

    def _links(self, text_of, short, long, onward, times, texts: int) -> pa.Array:
        """Each text's distinct pairs of overlapping tokens, with how often they occur there."""
        one = np.repeat(np.arange(len(short)), times)
        other = np.arange(len(one)) - np.repeat(np.cumsum(times) - times - onward, times)
        a, b = np.minimum(short[one], long[other]), np.maximum(short[one], long[other]) - self._size
        keys, counts = np.unique((text_of[one] << (2 * ID_BITS)) | (a << ID_BITS) | b, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(texts + 1) << (2 * ID_BITS))
        pairs = keys & ((1 << (2 * ID_BITS)) - 1)
        links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(counts.astype(np.int32))], fields=list(LINK))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), links)

    def _digests(self, short, short_at, long, long_at, closing, common, swapped) -> list[str]:
        """Each text's groups, written as lists of ids and hashed; empty for a text without tokens.

        ``common`` marks the short tokens that end a group, ``closing`` holds the long ones.
        """
        short_group = np.cumsum(common) - common
        ends_group = np.zeros(len(long), np.int64)
        ends_group[closing] = 1
        long_group = np.cumsum(ends_group) - ends_group
        shorts, longs = np.bincount(short_group), np.bincount(long_group)
        begin = np.concatenate([[0], np.cumsum(shorts + longs)])[:-1]
        # In each group the first tokenizer's tokens come first, whichever list is the short one.
        second_is_short = short[common] >= self._size
        order = np.empty(len(short) + len(long), np.int64)
        written = len(self._lengths)
        at = np.arange(len(short)) - (np.cumsum(shorts) - shorts)[short_group]
        order[(begin + np.where(second_is_short, longs, 0))[short_group] + at] = short + written * common
        at = np.arange(len(long)) - (np.cumsum(longs) - longs)[long_group]
        order[(begin + np.where(second_is_short, 0, shorts))[long_group] + at] = long + written * ends_group
        bounds, tokens = short_at + long_at, order.tolist()
        texts = ("".join(map(self._written.__getitem__, tokens[a:b])) for a, b in zip(bounds, bounds[1:]))
        return [hashlib.sha256(text[:-1].encode()).hexdigest() if text else "" for text in texts]


ALIGNED = (
    "row_no long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<struct<pair: long, times: int>>"
)
COLUMNS = ["row_no", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]


def _parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Stretches of texts of about ``PART_BYTES`` each."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PART_BYTES:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def aligned_texts(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's alignment on its own: the columns of ``ALIGNED``.

    ``byte_level`` is the rank file of a byte-level tokenizer, which reads a space
    and the text; ``pieces`` is the model of a piece tokenizer, which adds that
    space itself.  A text that is null or empty, or that either tokenizer does not spell
    byte for byte, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            for begin, end in _parts(texts):
                ids = [batch.column(i).slice(begin, end - begin) for i in range(2)]
                yield pa.RecordBatch.from_arrays([*ids, *aligner.align(texts[begin:end])], names=COLUMNS)

    numbered = documents.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids: in how many ``documents`` it is linked, and whether no pair of its first id has more."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # One first id has at most as many pairs as the second tokenizer has ids.
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.select("pair", "documents", (F.col("documents") == highest).alias("best"))


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Byte offsets where tokens of both end cut a text into groups; tokens of
    different tokenizers are linked if their bytes overlap.  Returns ``doc_id``, the tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and, over the
    document's links, ``n_best`` (those whose pair of ids is linked in as many
    documents as any pair of its first id) and ``count_sum`` (the sum of these document
    counts).  Every row counts as a document of its own, also with a null or repeated id.  See
    :func:`aligned_texts` for texts without tokens, whose numbers are 0 and whose digest is empty.
    """
    aligned = saved(aligned_texts(documents, byte_level, pieces), "aligned")
    counts = saved(pair_counts(aligned), "pairs")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # The counts add up to the total, so at most COMMON_PAIRS of them reach this share of it.
    common = F.col("documents") * COMMON_PAIRS >= total
    frequent, rare = F.broadcast(counts.where(common)), counts.where(~common)
    links = aligned.select("row_no", F.inline("links"))
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    ]
    # Frequent pairs are counted where the document lies; only rare ones travel, so no pair fills a task.
    near = links.join(frequent, "pair").groupBy("row_no").agg(*sums)
    far = links.join(frequent, "pair", "left_anti").join(rare, "pair").groupBy("row_no").agg(*sums)
    both = near.unionByName(far).groupBy("row_no").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("links").join(both, "row_no", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256",
    )
