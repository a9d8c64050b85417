"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rsvpkit.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, anchor string"


def _plain(rows, positives=5, negatives=3):
    """The expected result by comparing every anchor with every row; rows are (id, vector, label)."""
    rows = [(i, [math.floor(float(x) * 256) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor and len(v) == len(vector)]
        scores.sort()
        for high, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 50 * -high <= 100 * -s[0] <= 95 * -high][:negatives]
            out += [(anchor, positive, rank, i, -high, -low) for rank, (low, i, _) in enumerate(fits, 1)]
    return sorted(out)


def _mined(spark, rows):
    frame = spark.createDataFrame(rows, VECTORS)
    return sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "INDEX_NUMBERS", 20 * 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", 20 * 8)
    chance = np.random.default_rng(4)
    centres = chance.standard_normal((4, 20))
    vectors = [(centres[i % 4] + spread * chance.standard_normal(20)) * 0.2 for i in range(300)]
    vectors[20:40] = vectors[:20]  # ties
    rows = [(i, np.float32(v).tolist(), int(chance.integers(4)) if i % 3 else i % 4) for i, v in enumerate(vectors)]
    rows += [(900, [0.5] * 7, 1), (901, [0.4] * 7, 1), (902, [0.3] * 7, 2), (910, [0.0] * 20, 3)]
    got, want = _mined(spark, [(*r, "x") for r in rows]), _plain(rows)
    assert want and got == want


def test_large_ids_stay_whole_and_unusable_rows_take_no_part(spark):
    big = 10 * 2**56
    rows = [(big, [1.0, 0.0], 1, None), (big + 1, [1.0, 0.0], 1, None), (big + 3, [0.75, 0.0], 2, None)]
    odd = [(5, [1.0, None], 1, None), (6, None, 1, None), (7, [float("nan"), 1.0], 2, None), (8, [1.0, 0.0], None, None)]
    odd += [(9, [float("inf"), 1.0], 2, None), (11, [], 2, None), (12, [1e30, 0.0], 2, None), (None, [0.9, 0.0], 2, None)]
    expected = [(big, big + 1, 1, big + 3, 65536, 49152)]
    assert _mined(spark, rows + odd) == expected
    assert _mined(spark, rows + rows) == expected  # a repeated row counts once
    assert _mined(spark, []) == []
