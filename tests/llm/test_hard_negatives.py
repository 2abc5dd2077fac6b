import numpy as np
import pytest
from pyspark.sql import functions as F

from lineledger.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, numbers array<long>, score int"


def brute_force(rows, wanted=5, negatives=3):
    rows = sorted(r for r in rows if r[0] is not None and r[1] is not None)
    ids, labels, points = (np.array(x) for x in zip(*[r[:3] for r in rows]))
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[a]
        order = np.argsort(-scores, kind="stable")
        order = order[ids[order] != ids[a]]
        for p in order[labels[order] == labels[a]][:wanted]:
            fits = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:negatives]
            out += [(ids[a], ids[p], i + 1, ids[n], scores[p], scores[n]) for i, n in enumerate(fits)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("kind", ["spread", "clustered", "one common vector"])
def test_negatives_equal_a_comparison_with_all_vectors(spark, monkeypatch, kind):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1_500, 12))
    if kind != "spread":
        points = 3 * rng.normal(size=(30, 12))[rng.integers(30, size=1_500)] + points / 5
    if kind == "one common vector":
        points[::3] = points[0]
    # Small limits, so that few rows already fill several regions, packs and blocks.
    for name, value in {"CELL": 40, "REGION": 100, "PACK": 60, "FIRST": 60, "BLOCK": 2_000}.items():
        monkeypatch.setattr(mining, name, value)
    rows = [(i, int(rng.integers(4)), np.floor(p * 64).astype(int).tolist(), 0) for i, p in enumerate(points)]
    rows += [(None, 1, [9] * 12, 0), (5_000, None, [9] * 12, 0)]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_cells_ahead_are_left_out_once_windows_are_full():
    rng = np.random.default_rng(1)
    centres = 100 * rng.normal(size=(4, 8))
    sample = np.concatenate([c + rng.normal(size=(50, 8)) for c in centres])
    books = mining.learn_halves(sample, 4)
    radii = tuple(np.full(4, 10.0) for _ in books)
    cells = mining.Cells(books, radii, np.full(16, 2_000), np.arange(16), np.ones(16, dtype=int))
    bounds = [b for b, _, _ in mining.best_cells(np.array([3.0, 9, 1]), np.array([2.0, 8]))]
    assert bounds == [17, 11, 11, 9, 5, 3]
    anchor = centres[0]
    assert len(list(cells.visits(anchor, -np.inf, True))) == 1
    assert len(list(cells.visits(anchor, -np.inf, False))) == 15
    assert len(list(cells.visits(anchor, float(anchor @ anchor) * 0.9, False))) < 8


def test_few_or_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(10, 1, [5, 5], 0), (11, 2, [4, 4], 0)], SCHEMA)
    assert mining.hard_negatives(alone, F.lit(True)).collect() == []
