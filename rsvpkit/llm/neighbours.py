"""Nearest vectors by Euclidean distance, found by counting collisions of hashed projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.llm.storage import saved

# Random projections, and the share of them in which a vector must lie within the window to be verified.
PROJECTIONS = 60
COLLISION_SHARE = 0.6
# Queries broadcast at once, and vectors indexed at once in a task.
QUERY_BLOCK = 2000
INDEX_BLOCK = 20_000
SEED = 7

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null, not all zero, and finite throughout."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where("vec_id is not null").where(finite & F.exists(value, lambda x: x != 0))


class ProjectionIndex:
    """Vectors sorted along each of several random directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._directions = np.random.default_rng(SEED).standard_normal((PROJECTIONS, vectors.shape[1]))
        projected = self._directions @ vectors.T
        self._order = np.argsort(projected, axis=1, kind="stable")
        self._sorted = np.take_along_axis(projected, self._order, axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, other than ``own``.

        Windows around the query's projections start at a thousandth of the
        projections' spread and double.  What has collided in enough of them is
        verified.  The search ends when ``k`` verified vectors are closer than the
        half-width reached, or all are verified.
        """
        centre = self._directions @ query
        needed = int(np.ceil(COLLISION_SHARE * PROJECTIONS))
        collisions = np.zeros(len(self.ids), np.int32)
        verified = self.ids == own
        low = np.array([np.searchsorted(s, c) for s, c in zip(self._sorted, centre, strict=True)])
        high = low.copy()
        width = max(float(np.ptp(self._sorted, axis=1).mean()) / 1000, 1e-12)
        near_ids, near = np.empty(0, self.ids.dtype), np.empty(0)
        while not verified.all():
            for i in range(PROJECTIONS):
                a = np.searchsorted(self._sorted[i], centre[i] - width)
                b = np.searchsorted(self._sorted[i], centre[i] + width, "right")
                a, b = min(a, low[i]), max(b, high[i])
                collisions[self._order[i, a : low[i]]] += 1
                collisions[self._order[i, high[i] : b]] += 1
                low[i], high[i] = a, b
            chosen = np.flatnonzero((collisions >= needed) & ~verified)
            verified[chosen] = True
            distance = np.sqrt(np.square(self.vectors[chosen] - query).sum(axis=1))
            near_ids, near = np.concatenate([near_ids, self.ids[chosen]]), np.concatenate([near, distance])
            best = np.lexsort((near_ids, near))[:k]
            near_ids, near = near_ids[best], near[best]
            if len(near) == k and near[-1] <= width:
                break
            width *= 2
        return near_ids, near


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in vectors])


def _search_block(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest to each query in every block of vectors."""
    asked = {size: block for size, block in queries.groupby(queries["embedding"].map(len))}
    asked = {size: (block["vec_id"].to_numpy(), _matrix(block["embedding"])) for size, block in asked.items()}

    def search(held: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for size, block in held.groupby(held["embedding"].map(len)):
            if size in asked:
                index = ProjectionIndex(block["vec_id"].to_numpy(), _matrix(block["embedding"]))
                for own, query in zip(*asked[size], strict=True):
                    ids, distances = index.search(own, query, k)
                    yield pd.DataFrame({"query_id": own, "vec_id": ids, "score": distances})

    def search_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= INDEX_BLOCK:
                yield from search(pd.concat(held))
                held = []
        if held:
            yield from search(pd.concat(held))

    found = vectors.mapInPandas(search_all, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; ``score`` is the Euclidean
    distance in double precision, ties go to the smaller ``vec_id``, and a row
    with the query's own id is no candidate.  Unusable vectors take no part (see
    :func:`usable_vectors`); vectors of different length are never compared.
    Queries are taken in blocks of fixed size, each against all vectors.
    """
    candidates, waiting, last, found = usable_vectors(vectors), usable_vectors(queries), None, []
    while True:
        rest = waiting if last is None else waiting.where(F.col("vec_id") > last)
        block = rest.orderBy("vec_id").limit(QUERY_BLOCK).toPandas()
        if block.empty and found:
            break
        found.append(saved(_search_block(candidates, block, k), "nearest"))
        if len(block) < QUERY_BLOCK:
            break
        last = int(block["vec_id"].iloc[-1])
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("query_id", "rank", "vec_id", "score")
