"""Hard negatives against a plain computation over all pairs."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, positives=5, k=10):
    ok = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
          if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in ok:
        if i % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), j, other == label) for j, other, w in ok if j != i)
        for p, j, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:k]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(out)


def vectors(n, dims=6):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.5))) for c in centres[i % 4]], rng.choice([0, 1, 2]), "mine") for i in range(n)]
    return rows + [(n + i, rows[5][1], 1, None) for i in range(20)]


@pytest.mark.parametrize("at_once,block", [(16_384, 1024), (7, 16)])
def test_mines_what_all_pairs_give(spark, monkeypatch, at_once, block):
    lay_out = negatives.lay_out
    monkeypatch.setattr(negatives, "lay_out", lambda rows, scale: lay_out(rows, scale, block))
    odd = [(900, None, 1, None), (910, [0.5] * 6, None, None), (920, [math.nan] * 6, 1, None), (930, [None] * 6, 1, None), (940, [0.7, 0.2], 1, None),
           (950, [], 2, None), (960, [math.inf] * 6, 1, None), (None, [0.1] * 6, 1, None)]
    rows = vectors(300) + odd
    found = negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, at_once=at_once)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_without_rows_or_anchors(spark):
    rows = spark.createDataFrame(vectors(20), SCHEMA)
    assert negatives.mine(rows.where("vec_id < 0"), F.lit(True)).count() == 0
    assert negatives.mine(rows, F.col("vec_id") < 0).count() == 0


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2)])
def test_the_curve_passes_from_cell_to_neighbour(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = negatives.hilbert_keys(cells, bits)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_zones_rule_out_far_blocks():
    windows = negatives.Windows(np.array([[1.0, -2.0]]), np.array([0]), np.array([0]), np.array([0]), np.array([5]), np.array([9]), same=False)
    low, high = np.array([[0.0, 0.0], [4.0, -3.0], [20.0, 0.0]]), np.array([[4.0, 9.0], [6.0, 1.0], [30.0, 1.0]])
    assert windows.needed(low, high, np.int64(0))[:, 0].tolist() == [False, True, False]
