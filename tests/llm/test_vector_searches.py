"""Searches over embeddings agree with plain versions that compare every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from folioscope.llm import hard_negatives, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def table(spark, rows):
    """A table with a further column whose name the operators use themselves."""
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def plain_hard_negatives(rows, step):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and usable(v)}
    out = []
    for anchor, (label, v) in rows.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != anchor)
        for high, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -high <= 100 * -s <= 100 * -high][:5]
            out += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def made_up_vectors(n, width, kinds, seed):
    """Rounded vectors, so that many scores tie, some rows alike, and odd rows."""
    rng = np.random.default_rng(seed)
    values = np.round(rng.standard_normal((n, width)) * 2).clip(-3, 3) / 8
    values[n // 2:n // 2 + n // 6] = values[0]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(values, rng.integers(0, kinds, n)))]
    return rows + [(n, None, 1), (n + 1, [0.5, None] + [0.1] * (width - 2), 1), (n + 2, [float("nan")] * width, 0),
                   (n + 3, [float("inf")] + [0.0] * (width - 1), 0), (n + 4, [0.25] * width, None), (n + 5, [0.0] * width, 0),
                   (n + 6, [0.5, 0.25], 1), (None, [0.5] * width, 1)]


@pytest.mark.parametrize("block", [64, 8192])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors(300, 6, 3, 5)
    found = hard_negatives.mine_hard_negatives(table(spark, [*rows, *rows[:20]]), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows, 10)


def test_hard_negatives_of_large_components(spark):
    rows = [(0, [9000.0, -8000.5], 1), (1, [8999.0, -7000.0], 1), (2, [8998.0, -6900.25], 2), (3, [1.0, 1.0], 2)]
    found = hard_negatives.mine_hard_negatives(table(spark, rows), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [r for r in plain_hard_negatives(rows, 4)]


def test_empty_vector_tables(spark):
    empty = table(spark, [])
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 100 == 0).collect() == []
    assert hard_negatives.mine_hard_negatives(table(spark, [(0, None, None)]), F.col("vec_id") % 100 == 0).collect() == []


def plain_neighbours(rows, step, k):
    rows = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i is not None and usable(v) and any(v)}
    width = max(map(len, rows.values()))
    rows = {i: np.pad(v, (0, width - len(v))) for i, v in rows.items()}
    return {q: sorted((-round(float((v * w).sum()), 9), i) for i, w in rows.items() if i != q)[:k] for q, v in rows.items() if q % step == 0}


def share_found(found, expected):
    """Check ranks, scores and order; the share of true neighbours found."""
    lists = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        lists.setdefault(r["query_id"], []).append((-round(r["score"], 9), r["vec_id"]))
        assert r["rank"] == len(lists[r["query_id"]])
    assert lists.keys() == expected.keys()
    assert all(found == sorted(found) for found in lists.values())
    return np.mean([len(set(lists[q]) & set(true)) / len(true) for q, true in expected.items()])


def test_neighbours_of_odd_rows(spark):
    rows = made_up_vectors(300, 6, 3, 5)
    found = nearest.nearest_neighbours(table(spark, [*rows, *rows[:20]]), F.col("vec_id") % 10 == 0).collect()
    assert share_found(found, plain_neighbours(rows, 10, 20)) >= 0.9


@pytest.mark.parametrize("cell", [100, nearest.CELL])
def test_neighbours_of_vectors_of_unlike_length(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL", cell)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    values = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.standard_normal((3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    found = nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0, k=10).collect()
    assert share_found(found, plain_neighbours(rows, 20, 10)) >= 0.9


def test_few_vectors(spark):
    search = lambda rows: nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert search([]) == search([(0, [1.0], 1)]) == search([(0, [0.0], 1), (1, [1.0], 1)]) == []
    assert [tuple(r) for r in search([(0, [1.0, 0.0], 1), (1, [2.0, 1.0], 1), (2, [2.0], 1)])] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
