"""Hard negatives against a search through all pairs. All vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlytics.llm import negatives

VECTORS = "vec_id long, embedding array<double>, label int, anchor string, width int, tops int"


def all_pairs(rows, positives, negatives_):
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in sorted(
        (r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2], r[1]), reverse=True)}
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, kind) for i, (kind, other) in usable.items()
                        if i != anchor and len(other) == len(vector))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [(i, -s) for s, i, kind in ranked if kind != label and -50 * score <= -100 * s <= -95 * score][:negatives_]
            out += [(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e3, 1e6])
def test_every_window_is_answered_whatever_the_blocks(spark, monkeypatch, scale):
    """Few distinct vectors, so many scores tie; one label holds half of all rows; scores need three number types."""
    monkeypatch.setattr(negatives, "BLOCK", 60)
    draw = random.Random(5)
    rows = [(i, [scale * draw.choice([-0.2, 0.1, 0.4, 0.5]) for _ in range(4)], draw.choice([0, 0, 0, 1, 2])) for i in range(240)]
    rows += [(240 + i, [scale * draw.random() for _ in range(3)], i % 2) for i in range(20)]  # another width
    rows += [(300, None, 1), (301, [0.1, None, 0.2, 0.3], 1), (302, [math.nan] * 4, 1), (303, [math.inf] * 4, 0), (304, [0.1] * 4, None),
             (None, [0.5] * 4, 0), (305, [0.0] * 4, 0), (5, rows[5][1], rows[5][2]), (310, [0.3] * 4, 7)]
    table = spark.createDataFrame([(*row, "x", 9, 9) for row in rows], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = all_pairs(rows, 5, 3)
    assert len(expected) > 200 and sorted(tuple(r) for r in found.collect()) == expected


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_leading_scores_prefer_the_lower_column():
    scores = np.array([[5.0, 7, 7, 7], [1, 2, 3, 4]])
    row, column = negatives.leading(scores, scores != 4, 2)
    assert list(zip(row.tolist(), column.tolist(), strict=True)) == [(0, 1), (0, 2), (1, 2), (1, 1)]
