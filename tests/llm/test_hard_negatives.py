"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest

from tillsight.llm import hard_negatives


def all_pairs(rows, positives=5, negatives=5):
    whole = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            new = (label, [min(max(math.floor(256 * x), -2**63), 2**63 - 1) for x in v])
            whole[i] = min(new, whole.get(i, new))
    out = set()
    for i, (label, v) in whole.items():
        if i % 10:
            continue
        scores = sorted((-min(max(sum(a * b for a, b in zip(v, w)), -2**63), 2**63 - 1), j, other) for j, (other, w) in whole.items() if len(w) == len(v))
        near = [(-s, j) for s, j, other in scores if other == label and j != i][:positives]
        for best, j in near:
            hard = [(-s, k) for s, k, other in scores if other != label and 80 * best <= -100 * s <= 100 * best][:negatives]
            out |= {(i, j, n, k, best, s) for n, (s, k) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, int(random.integers(0, 4)), (centres[random.integers(0, 6)] + random.choice([0, 0.2]) * random.normal(size=8)).round(2).tolist()) for i in range(300)]
    rows += [(400, None, [1.0] * 8), (410, 1, None), (420, 1, [None] + [1.0] * 7), (430, 1, [float("inf")] + [1.0] * 7), (None, 1, [1.0] * 8),
             (440, 1, [1.0, 2.0]), (441, 1, [2.0, 2.0]), (442, 2, [1.5, 2.0]), (450, 2, [3e7] * 8), (451, 2, [-1e300, 2e300] * 4), (460, 3, []), rows[10], rows[11]]
    frame = spark.createDataFrame([(*r, 0, 1) for r in rows], "vec_id long, label int, embedding array<double>, anchor int, score int")
    got = hard_negatives.mine_hard_negatives(frame, frame.vec_id % 10 == 0).collect()
    assert {tuple(r) for r in got} == all_pairs(rows) and len(got) == len(set(got)) > 100


def test_packed_products_are_exact():
    random = np.random.default_rng(1)
    for size, top in ((64, 200), (3, 2 ** 20), (5, 2 ** 60), (1, 1)):
        a, c = random.integers(-top, top + 1, (7, size)), random.integers(-top, top + 1, (30, size))
        want = [[min(max(sum(x * y for x, y in zip(p, q)), -2**63), 2**63 - 1) for q in c.tolist()] for p in a.tolist()]
        assert hard_negatives.inner_products(a, c).tolist() == want


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(frame, frame.vec_id % 100 == 0).isEmpty()
