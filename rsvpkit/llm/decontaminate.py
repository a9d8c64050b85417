"""Finding the items of a benchmark inside training documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rsvpkit.llm.ngrams import word_shingles, words_of
from rsvpkit.llm.storage import saved

# Benchmark items searched for in one pass over the documents.
ITEM_BLOCK = 50_000
FOUND = "doc_id long, item_id long, shared long, item_shingles long, containment double"


class ItemIndex:
    """The smallest shingle hashes of each benchmark item.

    Items are partitioned by size, in powers of two.  An item of a partition
    whose largest has ``n`` shingles is indexed by its ``(1 - containment) * n + 1``
    smallest hashes: a document that contains the item to that degree can't lack
    all of them, however long it is.
    """

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float):
        self.size, self.containment = size, containment
        self.items: list[tuple[int, set[tuple[str, ...]]]] = []
        hashes, owners = [], []
        for item_id, text in items:
            words = words_of(text)
            found = np.unique(word_shingles(words, size))
            if len(found):
                largest = (1 << (len(found) - 1).bit_length()) if len(found) > 1 else 1
                signature = found[: int((1 - containment) * largest + 1e-9) + 1]
                hashes.append(signature)
                owners.append(np.full(len(signature), len(self.items)))
                self.items.append((item_id, self._shingles(words)))
        joined = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self._hashes, self._owners = joined[order], np.concatenate([*owners, np.empty(0, np.int64)])[order].astype(int)

    def _shingles(self, words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[i:] for i in range(self.size)), strict=False))

    def search(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """Items that the text contains: id, shared shingles, the item's shingles, and their ratio."""
        words = words_of(text)
        hashes = word_shingles(words, self.size)
        if not len(self._hashes) or not len(hashes):
            return []
        first = np.searchsorted(self._hashes, hashes)
        met = np.flatnonzero(self._hashes[np.minimum(first, len(self._hashes) - 1)] == hashes)
        if not len(met):
            return []
        last = np.searchsorted(self._hashes, hashes[met], "right")
        candidates = {int(o) for a, b in zip(first[met], last, strict=True) for o in self._owners[a:b]}
        own, found = self._shingles(words), []
        for item_id, shingles in (self.items[c] for c in sorted(candidates)):
            shared = len(shingles & own)
            if shared >= self.containment * len(shingles):
                found.append((item_id, shared, len(shingles), shared / len(shingles)))
        return found


def contaminated(documents: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item whose word shingles it holds to the given degree.

    Returns ``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and ``containment``.
    Case and punctuation don't count.  Items with fewer than ``words`` words,
    null ones included, are too short to tell from chance and match nothing.
    Items are searched for in blocks of fixed size, each in all documents.
    """
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    found: list[DataFrame] = []
    while (block := [(r["item_id"], r["text"]) for r in islice(rows, ITEM_BLOCK)]) or not found:
        index = ItemIndex(block, words, containment)

        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                pairs = [(d, *hit) for d, text in zip(batch["doc_id"], batch["text"], strict=True) for hit in index.search(text)]
                yield pd.DataFrame(pairs, columns=[part.split()[0] for part in FOUND.split(", ")])

        found.append(saved(documents.select("doc_id", "text").mapInPandas(search, FOUND), "contaminated"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item."""
    held = contaminated(documents, benchmark, words, containment).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti")
