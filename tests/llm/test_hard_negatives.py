"""Hard negatives against sorting all rows for every anchor."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from editscope.llm import hard_negatives
from editscope.llm.hard_negatives import AnchorTree

ROWS = "vec_id bigint, embedding array<double>, label int, id string, score string"


def _expected(rows, anchors, percent=80):
    good = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v):
            good.setdefault(i, (np.array(v), label))
    out = set()
    for a in anchors & set(good):
        va, la = good[a]
        scored = sorted((-float(va[: len(v)] @ v[: len(va)]), i, label) for i, (v, label) in good.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == la][:5]:
            near = [(n, -t) for t, n, label in scored if label != la and percent * -s <= 100 * -t <= 100 * -s][:5]
            out |= {(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [3, 4096])
def test_equals_sorting_all_rows(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (4, 8))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.integers(-60, 60, 8)], int(rng.integers(0, 3))) for i in range(400)]
    rows += [(i, rows[i - 400][1], i % 3) for i in range(400, 440)]  # ties
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")] * 8, 1), (503, rows[0][1], None), (None, rows[0][1], 1),
             (504, [300.0, 5.0], 1), (505, [], 2), (506, [float("inf")] * 8, 0), rows[7], rows[20]]
    table = spark.createDataFrame([(*r, "own", "columns") for r in rows], ROWS).repartition(4)
    got = hard_negatives.mine_hard_negatives(spark, table, F.col("vec_id") % 20 == 0, block=block)
    want = _expected(rows, set(range(0, 600, 20)))
    assert len(want) > 100
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_bounds_hold_and_spare_scores():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 16)) * 100
    anchors = centres[np.arange(60) % 5] + rng.standard_normal((60, 16))
    rows = centres[np.arange(300) % 5] + rng.standard_normal((300, 16))
    tree, scored = AnchorTree(np.arange(60), np.zeros(60), anchors), 0
    exact = rows @ anchors.T

    def wanted(a, low, high):
        assert (low <= exact[:, a] + 1e-6).all() and (high >= exact[:, a] - 1e-6).all()
        return high >= exact[:, a].max() * 0.9

    for a, some, scores in tree.scores(rows, wanted):
        assert np.allclose(scores, exact[some, a]) and set(np.flatnonzero(exact[:, a] >= exact[:, a].max() * 0.9)) <= set(some)
        scored += len(some)
    assert scored < exact.size / 2


def test_an_empty_table_or_one_without_anchors_gives_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives.mine_hard_negatives(spark, empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", "")], ROWS)
    assert hard_negatives.mine_hard_negatives(spark, one, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark, one, F.lit(True)).count() == 0
