"""Hard negatives against brute force over all pairs of anchor and row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregrid.llm.hard_negatives import BoxTree, Search, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part int, block string"


def _expected(rows, every=10, scale=256):
    valid = [
        (i, label, [math.floor(scale * float(np.float32(x))) for x in vector]) for i, vector, label in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = set()
    for anchor, label, query in valid:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in valid)
        for score, positive, _ in [row for row in scored if row[2] == label and row[1] != anchor][:5]:
            fits = [(-s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            out |= {(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fits, 1)}
    return out


def _rows(n, seed, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    labels = rng.integers(0, 4, n)
    return [(i, (centres[c] * 0.6 + rng.normal(size=width) * 0.4).round(2).tolist(), int(c)) for i, c in enumerate(labels)]


def _mined(spark, rows, **sizes):
    docs = spark.createDataFrame([(*row, 1, "b") for row in rows], SCHEMA)
    return [tuple(row) for row in hard_negatives(docs, F.col("vec_id") % 10 == 0, **sizes).collect()]


@pytest.mark.parametrize("sizes", [{}, {"part": 70, "block": 9}])
def test_same_as_brute_force(spark, sizes):
    rows = _rows(600, 1)
    same = rows[3][1]
    # Many rows share one vector, so ties decide; others have something missing.
    rows += [(600 + i, same, i % 3) for i in range(300)]
    rows += [(900, None, 1), (901, same, None), (910, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (920, [math.nan] * 6, 1), (930, [math.inf] * 6, 2), (None, same, 1)]
    rows += [(940, [0.0] * 6, 0), (950, [-x for x in same], 2), (960, [0.5, 0.5], 3), (970, [], 3)]
    found = _mined(spark, rows, **sizes)
    assert len(found) == len(set(found)) and set(found) == _expected(rows)


def test_empty_tables_and_lonely_labels(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 1)]) == []


def test_search_skips_boxes_that_cannot_matter():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8)) * 100
    points = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 8)))
    tree, ids = BoxTree(points, leaf=50), np.arange(2000)
    for anchor in points[::97]:
        low, high = (x[0] for x in tree.intervals(anchor[None]))
        search = Search(tree, ids, anchor, low, high)
        rows, scores = search.best(np.ones(2000, bool), 10)
        all_scores = points @ anchor
        assert rows.tolist() == np.lexsort((ids, -all_scores))[:10].tolist() and (scores == all_scores[rows]).all()
        assert len(search.scores) < tree.leaves / 2
