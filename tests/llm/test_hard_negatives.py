"""Hard negatives against a plain loop over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolake.llm import hard_negatives
from repolake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute(rows, is_anchor, wanted=5):
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor, (label, own) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(map(int.__mul__, own, vector)), i) for i, (_, vector) in usable.items() if i != anchor)
        for minus, positive in [s for s in scores if usable[s[1]][0] == label][:wanted]:
            fits = [(m, i) for m, i in scores if usable[i][0] != label and 80 * -minus <= 100 * -m <= 100 * -minus]
            found |= {(anchor, positive, rank, i, -minus, -m) for rank, (m, i) in enumerate(fits[:wanted], 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_matches_plain_loop(spark, monkeypatch, spread):
    """Close clusters, where lists end early, and directions spread out, with copies and small blocks."""
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "PER_CENTRE", 4)
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(6, 8))
    vectors = middles[draw.integers(0, 6, 400)] + spread * draw.normal(size=(400, 8))
    vectors[200:260] = vectors[100]
    rows = [(i, int(draw.integers(0, 3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == brute(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.8, 0.0]), (3, 2, [0.0, 0.0]), (4, 2, None),
            (5, None, [1.0, 1.0]), (6, 2, [float("nan"), 1.0]), (7, 2, [float("inf"), 1.0]), (8, 2, [None, 1.0]),
            (None, 2, [0.85, 0.0]), (9, 2, [0.8])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"block": F.lit("x"), "tops": F.lit(1)})
    found = mine_hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in sorted(found)] == [(0, 1, 1, 2, 58880, 52224), (0, 1, 2, 9, 58880, 52224)]


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
