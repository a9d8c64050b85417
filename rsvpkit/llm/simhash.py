"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpkit.llm.components import components
from rsvpkit.llm.storage import saved

BYTES = 8
SEED = 42
# Fingerprints in an index list from which on the list is divided by two more bytes.
LONG_LIST = 1000


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A bit is set if more than half the shingles' hashes have it.  A text of
    fewer words has one shingle; one without words has fingerprint zero.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :].tolist(), strict=False)] or [digest(joined, SEED)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in text], np.uint64).view(np.int64))

    return documents.select("doc_id", simhash("text").alias("fingerprint"))


def _key(positions: tuple[int, ...]) -> Column:
    """The bytes at the positions, in place, with the others blank, and which positions they are."""
    mask = sum(255 << 8 * p for p in positions)
    return F.struct(
        F.lit(sum(1 << p for p in positions)).alias("positions"),
        F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bytes"),
    )


def _index_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that two fingerprints sharing ``shared`` bytes share one set in full.

    Of five shared bytes, three lie in the same half of the fingerprint.
    """
    size = -(-shared // 2)
    return [p for half in (range(BYTES // 2), range(BYTES // 2, BYTES)) for p in combinations(half, size)]


def link_list(fingerprints_of_list: np.ndarray, distance: int, shared: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within ``distance`` bits, directly or in steps.

    For each pair it tallies the shared positional bytes, keeps pairs with at
    least ``shared`` of them, and verifies those by their bits.  A fingerprint
    that is already linked isn't compared again as a target, so a dense list
    gives one link per fingerprint, not one per pair.
    """
    rest, links = fingerprints_of_list, []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            different = rest ^ one
            tally = (different.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = tally >= shared
            near[near] = np.bitwise_count(different[near].view(np.uint64)) <= distance
            found = rest[near]
            links += [(one, other) for other in found]
            waiting += list(found)
            rest = rest[~near]
    return links


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``distance`` bits.

    ``distance`` differing bits leave at least ``8 - distance`` of the eight
    bytes equal.  The inverted index lists fingerprints by several positional
    bytes at once, since a list for one byte would hold a 256th of all.  A long
    list is divided by two more of the bytes that a match must share.
    """
    shared = BYTES - distance
    if shared != 5:
        raise ValueError("the index is laid out for a distance of three bits")
    positions = _index_positions(shared)
    index = distinct.select("fingerprint", F.explode(F.array(*map(_key, positions))).alias("key"))
    long_lists = index.groupBy("key").count().where(F.col("count") > LONG_LIST).select("key", F.lit(True).alias("long"))
    index = index.join(long_lists, "key", "left")

    def finer(held: tuple[int, ...]) -> Column:
        others = [p for p in range(BYTES) if p not in held]
        return F.array(*(_key(tuple(sorted((*held, *more)))) for more in combinations(others, shared - len(held))))

    keys = F.array("key")
    for held in positions:
        own = F.col("key.positions") == sum(1 << p for p in held)
        keys = F.when(F.col("long") & own, finer(held)).otherwise(keys)
    lists = index.select("fingerprint", F.explode(keys).alias("key")).groupBy("key").agg(F.collect_set("fingerprint").alias("list"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in link_list(np.asarray(x, np.int64), distance, shared)] for x in lists])

    found = lists.where(F.size("list") > 1).select(F.explode(links("list")).alias("link"))
    return found.select("link.a", "link.b").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` that a document's links
    reach.  Null, empty and blank texts have fingerprint zero and are linked
    like any other.
    """
    marked = saved(fingerprints(documents, words), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(near_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
