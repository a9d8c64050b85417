"""Hard negatives for contrastive training, found by threshold joins over an index of partly indexed vectors."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpkit.llm.storage import NewFile, filesystem, new_folder, saved

# Numbers in one index block and in one block of anchors: what a task holds at once.
INDEX_NUMBERS = 1 << 19
ANCHOR_NUMBERS = 1 << 14
# Dimensions accumulated between two looks at the bounds.
STRIDE = 8
# Thresholds in turn, as shares of the highest score that an anchor could have in the block; the last finds all.
LEVELS = (0.6, 0.4, 0.25, 0.1, -np.inf)
# Scores stay exact up to this squared length of a vector.
LONGEST = 2.0**52

SCORES = "anchor_id long, window int, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """``vec_id``, ``label``, ``values`` (the components times ``scale``, rounded down) and ``anchor``.

    Rows whose id, label, vector or any component is null or not finite take no
    part, nor do those whose scores could not be exact (see ``LONGEST``).
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).where(finite & (F.size(value) > 0))
    # The product stays a double: rounding down to a long would fail beyond 64 bits.
    values = F.transform(value, lambda x: x.cast("double") * scale)
    length = F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x)
    rows = usable.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        values.alias("values"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    return rows.where(length < LONGEST).withColumn("values", F.transform("values", lambda x: F.floor(x).cast("double")))


def _write(folder: str, arrays: dict[str, np.ndarray]) -> str:
    data = io.BytesIO()
    np.savez(data, **arrays)
    file = NewFile(folder, f"{uuid.uuid4().hex}.npz")
    file.write(data.getvalue())
    file.commit()
    return file.name


def _read(folder: str, name: str) -> dict[str, np.ndarray]:
    store, path = filesystem(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        return dict(np.load(io.BytesIO(file.read())))


def write_blocks(rows: DataFrame, folder: str, numbers: int) -> list[str]:
    """Writes the rows as files of at most ``numbers`` vector components each, and returns the file names.

    A file holds the vectors of one length as a matrix and every other column as an array.
    """
    size = rows.agg(F.sum(F.size("values")).alias("n")).first()["n"] or 0

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[pd.DataFrame]] = {}
        for batch in batches:
            for length, part in batch.groupby(batch["values"].map(len)):
                step = max(1, numbers // int(length))
                held.setdefault(length, []).append(part)
                while sum(map(len, held[length])) >= step:
                    whole = pd.concat(held[length])
                    yield pd.DataFrame({"name": [_block(folder, whole[:step])]})
                    held[length] = [whole[step:]]
        for parts in held.values():
            if sum(map(len, parts)):
                yield pd.DataFrame({"name": [_block(folder, pd.concat(parts))]})

    dealt = rows.repartition(max(1, -(-size // numbers)))
    return sorted(r["name"] for r in saved(dealt.mapInPandas(write, "name string"), "blocks").collect())


def _block(folder: str, rows: pd.DataFrame) -> str:
    columns = {c: np.array(rows[c].tolist()) for c in rows.columns}
    return _write(folder, columns)


class PartialIndex:
    """Vectors of one length, of which each is indexed only as far as a threshold needs it.

    Dimensions come in the order of their weight in the block.  The tail of a vector stays out of the
    index while its norm is too small to reach the threshold by itself: a vector at or
    above the threshold then shows in the indexed dimensions.
    """

    def __init__(self, block: dict[str, np.ndarray]):
        values = block["values"]
        self.ids, self.labels = block["vec_id"], block["label"]
        self.order = np.argsort(-np.square(values).sum(axis=0), kind="stable")
        self.values = np.ascontiguousarray(values[:, self.order].T)
        self.steps = range(0, values.shape[1], STRIDE)
        self.tails = tail_norms(self.values)
        self.longest = self.tails[0].max()

    def indexed(self, level: float) -> np.ndarray:
        """How many steps of each vector the index holds at a level."""
        if not np.isfinite(level):
            return np.full(len(self.ids), len(self.steps))
        return (self.tails[:-1] > level * self.longest).sum(axis=0)


def tail_norms(values: np.ndarray) -> np.ndarray:
    """The norm of what is left of each column from every step on, and after the last."""
    squares = np.add.reduceat(np.square(values), np.arange(0, len(values), STRIDE), axis=0)
    left = np.concatenate([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, values.shape[1]))])
    return np.sqrt(left)


class Search:
    """The scores of a block of anchors in an index, completed only where they can matter."""

    def __init__(self, index: PartialIndex, anchors: np.ndarray):
        self._index = index
        self._anchors = np.ascontiguousarray(anchors[:, index.order])
        self._tails = tail_norms(self._anchors.T)
        self._done = np.zeros(len(index.ids), np.int64)
        self.scores = np.zeros((len(anchors), len(index.ids)))

    def complete(self, level: float, open_: np.ndarray) -> np.ndarray:
        """Completes all scores of the ``open_`` anchors at or above their thresholds, which it returns.

        Every vector's partial scores grow by its indexed dimensions; from there on
        only vectors go on whose partial score and remaining norms still reach a threshold.
        """
        index = self._index
        highest = self._tails[0] * index.longest
        thresholds = level * highest if np.isfinite(level) else np.full(len(highest), level)
        indexed = index.indexed(level)
        for step, first in enumerate(index.steps):
            due = np.flatnonzero(self._done == step)
            later = due[indexed[due] <= step]
            if later.size:
                bound = self.scores[np.ix_(open_, later)] + np.outer(self._tails[step, open_], index.tails[step, later])
                # The bound is rounded, so a score just at the threshold gets some room.
                dropped = later[(bound * (1 + 1e-9) + 1 < thresholds[open_, None]).all(axis=0)]
                due = np.setdiff1d(due, dropped, assume_unique=True)
            part = slice(first, first + STRIDE)
            if due.size:
                self.scores[:, due] += self._anchors[:, part] @ index.values[part, due]
                self._done[due] = step + 1
        return thresholds

    def completed(self) -> np.ndarray:
        """The vectors whose scores are final."""
        return np.flatnonzero(self._done == len(self._index.steps))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return places[np.lexsort((ids[places], -scores[places]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _found(anchors: dict[str, np.ndarray], index: PartialIndex, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The best ``k`` of the index for each anchor's every window: anchor, window, found vector and score.

    The threshold falls until every window is full or lies above it.
    """
    search, open_ = Search(index, anchors["values"]), np.arange(len(anchors["vec_id"]))
    for level in LEVELS:
        thresholds = search.complete(level, open_)
        final, left = search.completed(), []
        ids, labels = index.ids[final], index.labels[final]
        for i in open_:
            own, scores = anchors["vec_id"][i], search.scores[i, final]
            fits = (scores >= thresholds[i]) & (ids != own) & ((labels == anchors["label"][i]) == anchors["alike"][i])
            near, scores, found, filled = ids[fits], scores[fits], [], True
            for number, (low, high) in enumerate(zip(anchors["low"][i], anchors["high"][i], strict=True)):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[_best(scores[inside], near[inside], k)]
                found.append((np.full(len(best), own), np.full(len(best), number), near[best], scores[best]))
                filled &= len(best) == k or thresholds[i] <= low
            if filled:
                yield from found
            else:
                left.append(i)
        open_ = np.array(left, np.int64)
        if not left:
            return


def search_blocks(spark: SparkSession, folder: str, index: list[str], anchors: list[str], k: int) -> DataFrame:
    """The best ``k`` for every window of every anchor, over all index blocks: ``SCORES`` and ``rank`` from 1.

    A task holds one index block at a time and sends the anchors through it block by block.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, built = None, None
        for batch in batches:
            for number in batch["id"]:
                name, asked = index[number // len(anchors)], _read(folder, anchors[number % len(anchors)])
                if name != held:
                    held, built = name, PartialIndex(_read(folder, name))
                if len(built.values) != asked["values"].shape[1]:
                    continue
                found = list(_found(asked, built, k))
                if found:
                    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                    yield pd.DataFrame(dict(zip(("anchor_id", "window", "vec_id", "score"), columns, strict=True)))

    meetings = len(index) * len(anchors)
    tasks = max(len(index), min(meetings, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1)
    scores = spark.range(0, meetings, 1, tasks).mapInPandas(search, SCORES)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _asking(anchors: DataFrame, alike: bool, low: Column, high: Column) -> DataFrame:
    """Anchors that look for their own label (``alike``) or for others, in windows from a lowest to a highest score."""
    return anchors.select("vec_id", "label", "values", F.lit(alike).alias("alike"), low.alias("low"), high.alias("high"))


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """The hardest fitting negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says which rows ask.  A score is
    the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down; higher scores come first, ties by smaller ``vec_id``.  An anchor's positives are
    its first rows of the same label.  A positive's negatives are the anchor's first rows of
    other labels with scores within ``window``, in per cent of the positive's score: below it they are easy,
    above it probably mislabelled.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  See :func:`scaled_vectors` for rows
    that take no part.  Of rows with one id, the one with the least label and vector counts.  Vectors of
    different length are never compared.  Where fewer rows fit, fewer are returned.
    """
    one = scaled_vectors(vectors, is_anchor, scale).groupBy("vec_id").agg(F.min(F.struct("label", "values", "anchor")).alias("row"))
    rows = saved(one.select("vec_id", "row.*"), "vectors")
    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "negatives")
    index = write_blocks(rows.select("vec_id", "label", "values"), folder, INDEX_NUMBERS)
    anchors, nothing = rows.where("anchor"), float("inf")
    asked = _asking(anchors, True, F.array(F.lit(-nothing)), F.array(F.lit(nothing)))
    near = search_blocks(spark, folder, index, write_blocks(asked, folder, ANCHOR_NUMBERS), positives)
    near = saved(near.select("anchor_id", (F.col("rank") - 1).alias("window"), "vec_id", "score"), "positives")
    # Whole numbers between the two shares of the positive's score; a window that holds none stays empty.
    low, high = -F.floor(-F.col("score") * window[0] / 100), F.floor(F.col("score") * window[1] / 100)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("window", low.cast("double").alias("low")))).alias("lows"),
        F.map_from_entries(F.collect_list(F.struct("window", high.cast("double").alias("high")))).alias("highs"),
    )
    # Anchors with fewer positives get windows without any scores for the missing ones.
    asked = _asking(
        anchors.join(windows, "vec_id"),
        False,
        F.array(*(F.coalesce(F.col("lows")[w], F.lit(nothing)) for w in range(positives))),
        F.array(*(F.coalesce(F.col("highs")[w], F.lit(-nothing)) for w in range(positives))),
    )
    far = search_blocks(spark, folder, index, write_blocks(asked, folder, ANCHOR_NUMBERS), negatives)
    far = far.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", "window", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
