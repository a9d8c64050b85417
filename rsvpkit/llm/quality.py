"""Choosing documents that read like good text, by importance resampling.

Two generative models of hashed character n-grams are compared: one of the
target text (documents labelled good) and one of raw text (all documents).  The
mean log ratio over a document's n-grams ranks every document, whatever its
length; text that repeats itself or is built unlike the target falls far below.

A few words can spoil text that is otherwise like the target.  So telling n-grams
and words, those that labelled documents have but good ones nearly never, lower
the ratio by their own.  The labels must be evidence enough that this is no
accident, so few suffice for a clear case.

Documents are then sampled without replacement in proportion to their ratio:
the ratio's logarithm plus Gumbel noise, of which the largest are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpkit.llm.ngrams import character_ngrams, word_shingles, words_of
from rsvpkit.llm.ordering import with_positions
from rsvpkit.llm.storage import SMALL_BATCHES, saved
from rsvpkit.session import settings

NGRAM = 5
BUCKET_BITS = 18
WORD_BITS = 20
# Words are counted behind the n-grams.
BUCKETS, FEATURES = 1 << BUCKET_BITS, (1 << BUCKET_BITS) + (1 << WORD_BITS)
# Labelled documents used: half fit the target model and the raw model of labelled text, half set the limits.
LABELLED_ROWS = 40_000
# Share of the labelled good documents whose telling n-grams or words may count against them.
GOOD_LOST = 0.005
# Weights are those of a text of this many n-grams, so that long documents gain nothing by length.
TYPICAL_NGRAMS = 1000
# Occurrences added to every count of a weight.
SMOOTHING = 3.0
# The log ratio from which an n-gram or word can be telling, and what is added to its counts for this.
TELLING = 2.0
TELLING_SMOOTHING = 0.5

UNKNOWN, REJECTED, GOOD = 0, 1, 2


def _buckets(text: str | None) -> np.ndarray:
    return (character_ngrams((text or "").encode(), NGRAM) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _words(text: str | None) -> np.ndarray:
    """The places of the text's distinct words among the features."""
    return np.unique(word_shingles(words_of(text), 1) >> np.uint64(64 - WORD_BITS)).astype(np.int64) + BUCKETS


class Labels:
    """Labelled documents by id: for fitting (``held_out`` false) or for setting limits."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("doc_id", ignore_index=True)
        self._ids, self._good = rows["doc_id"].to_numpy(np.int64), rows["good"].to_numpy(bool)
        self._held_out = rows["held_out"].to_numpy(bool)

    def of(self, doc_ids: pd.Series, held_out: bool) -> np.ndarray:
        """The label of each document in the chosen half, else ``UNKNOWN``."""
        if not len(self._ids):
            return np.zeros(len(doc_ids), np.int64)
        ids = doc_ids.fillna(-1).to_numpy(np.int64)
        at = np.minimum(np.searchsorted(self._ids, ids), len(self._ids) - 1)
        known = (self._ids[at] == ids) & doc_ids.notna().to_numpy() & (self._held_out[at] == held_out)
        return np.where(known, np.where(self._good[at], GOOD, REJECTED), UNKNOWN)


def labelled_sample(labels: DataFrame) -> Labels:
    """At most ``LABELLED_ROWS`` labelled documents, chosen by a hash of their id.

    A document is good if its ``quality`` is 1 and ``toxic`` is 0, and rejected if
    either says otherwise; rows that leave this open are not used.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = labels.where("doc_id is not null").select("doc_id", F.when(bad, False).when(good, True).alias("good")).dropna()
    one = known.groupBy("doc_id").agg(F.min("good").alias("good"))
    chance = F.xxhash64("doc_id")
    rows = one.orderBy(chance, "doc_id").limit(LABELLED_ROWS)
    return Labels(rows.select("doc_id", "good", (F.pmod(chance, F.lit(2)) == 1).alias("held_out")).toPandas())


def _counts(documents: DataFrame, labels: Labels) -> np.ndarray:
    """Four counts per feature: occurrences in all and in good text (n-grams only); labelled and good documents that have it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((4, FEATURES), np.int64)
        for batch in batches:
            for label, text in zip(labels.of(batch["doc_id"], held_out=False), batch["text"], strict=True):
                found = np.bincount(_buckets(text), minlength=BUCKETS) if text and len(text) > 20_000 else None
                buckets, times = (np.flatnonzero(found), found[found > 0]) if found is not None else np.unique(_buckets(text), return_counts=True)
                total[0, buckets] += times
                if label != UNKNOWN:
                    present = np.concatenate([buckets, _words(text)])
                    total[2, present] += 1
                    if label == GOOD:
                        total[1, buckets] += times
                        total[3, present] += 1
        met = np.flatnonzero(total[0] + total[2])
        yield pd.DataFrame({"bucket": met, **{f"n{i}": total[i, met] for i in range(4)}})

    columns = [f"n{i}" for i in range(4)]
    rows = documents.select("doc_id", "text").mapInPandas(count, "bucket int, n0 long, n1 long, n2 long, n3 long")
    # One row per feature at most, fetched as packed columns rather than as one object per value.
    with settings(documents.sparkSession, SMALL_BATCHES):
        summed = rows.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    out, buckets = np.zeros((4, FEATURES)), summed["bucket"].to_numpy()
    for i, column in enumerate(columns):
        out[i, buckets] = summed[column].to_numpy()
    return out


def _log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's share of the target to its share of raw text."""
    if not target.sum():
        return np.zeros(len(raw), np.float32)
    expected = raw * (target.sum() / raw.sum())
    return np.log((target + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)


def _telling(labelled: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The log ratio of each feature that is telling, else zero.

    The likelihood ratio between the feature's own share of good documents and the
    usual share must exceed the number of features, as so many get a chance to stand out.
    """
    if not good.sum():
        return np.zeros(len(labelled), np.float32)
    expected = labelled * (good.sum() / labelled.sum())
    evidence = _surprise(good, expected) + _surprise(labelled - good, labelled - expected)
    ratio = np.log((good + TELLING_SMOOTHING) / (expected + TELLING_SMOOTHING))
    telling = (evidence > np.log(np.count_nonzero(labelled))) & (np.abs(ratio) >= TELLING)
    return np.where(telling, _log_ratio(labelled, good), 0).astype(np.float32)


def _surprise(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
    some = (count > 0) & (expected > 0)
    return count * np.log(np.where(some, count, 1) / np.where(some, expected, 1))


def _limit(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight, zero at most, that puts the fewest labelled documents on the wrong side.

    Good documents belong at or above it.  It lies halfway between two documents.
    """
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    gain = np.concatenate([[0], np.cumsum(np.where(good, -1, 1))])
    gain[np.concatenate([[False], weights[:-1] == weights[1:], [False]])[: len(gain)]] = -len(gain)
    at = int(np.argmax(gain))
    around = weights[max(at - 1, 0) : at + 1]
    return min(0.0, float(around.mean())) if good.any() else 0.0


def importance(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The log importance weight of every document: ``doc_id``, ``log_weight``.

    A weight of zero or more means that the document reads like the target.
    Empty and null texts hold no evidence against them.  Without any good
    labelled document no weight is negative.
    """
    sample = labelled_sample(labels)
    every, good, labelled, labelled_good = _counts(documents, sample)
    by_occurrence = _log_ratio(every[:BUCKETS], good[:BUCKETS])
    by_presence = _telling(labelled[:BUCKETS], labelled_good[:BUCKETS])
    by_word = _telling(labelled[BUCKETS:], labelled_good[BUCKETS:])
    views = ["occurrence", "presence", "words"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [score_text(text) for text in batch["text"]]
            scores = pd.DataFrame(rows, columns=views)
            yield scores.assign(doc_id=batch["doc_id"], label=sample.of(batch["doc_id"], held_out=True))[["doc_id", *views, "label"]]

    def score_text(text: str | None) -> tuple[float, ...]:
        if not text:
            return 0.0, 0.0, 0.0
        found = _buckets(text)
        telling = by_presence[np.unique(found)], by_word[_words(text) - BUCKETS]
        mean = by_occurrence[found].mean(dtype=np.float64) if len(found) else 0.0
        return float(mean), *(float(w.sum(dtype=np.float64)) for w in telling)

    schema = "doc_id long, occurrence double, presence double, words double, label long"
    scores = saved(documents.select("doc_id", "text").mapInPandas(score, schema), "scores")
    lowest = scores.where(F.col("label") == GOOD).agg(*(F.percentile(c, GOOD_LOST) for c in views[1:])).first()
    against = (F.least(F.lit(0.0), F.col(c) - min(0.0, value or 0.0)) for c, value in zip(views[1:], lowest, strict=True))
    ratios = scores.select("doc_id", "label", sum(against, F.col("occurrence")).alias("ratio"))
    # At most half of the labelled sample.
    known = ratios.where(F.col("label") != UNKNOWN).select("ratio", "label").toArrow()
    limit = _limit(known["ratio"].to_numpy(), known["label"].to_numpy() == GOOD)
    return ratios.select("doc_id", (TYPICAL_NGRAMS * (F.col("ratio") - limit)).alias("log_weight"))


def resample(documents: DataFrame, labels: DataFrame, size: int | None = None) -> DataFrame:
    """A sample of ``size`` documents without replacement, weighted by importance.

    Returns ``doc_id``, ``log_weight`` and ``sampling_key``, the weight with Gumbel
    noise.  Without ``size``, as many are taken as have a weight of zero or more.
    The noise is a hash of ``doc_id``, so equal input gives an equal sample.
    """
    weights = importance(documents, labels)
    uniform = (F.xxhash64("doc_id", F.lit("gumbel")) / 2.0**64) + 0.5
    noise = -F.log(-F.log(F.greatest(F.least(uniform, F.lit(1 - 1e-16)), F.lit(1e-300))))
    keyed = saved(weights.withColumn("sampling_key", F.col("log_weight") + noise), "keys")
    if size is None:
        size = keyed.where("log_weight >= 0").count()
    ordered = keyed.select("doc_id", "log_weight", (-F.col("sampling_key")).alias("place"), F.lit(1).alias("one"))
    placed, _, _ = with_positions(ordered, "place", "doc_id", "one")
    chosen = placed.where(F.col("rows_before") < size)
    return chosen.select("doc_id", "log_weight", (-F.col("place")).alias("sampling_key"))
