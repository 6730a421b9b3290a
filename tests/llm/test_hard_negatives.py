import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives as module
from riskframe.llm.hard_negatives import ColumnStore, hard_negatives


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = []
    for anchor, label, x in (r for r in rows if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(x, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            below = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(below)]
    return sorted(out)


@pytest.mark.parametrize("groups", [module.GROUP_ROWS, (40, 60)])
@pytest.mark.parametrize("largest", [4, 100, 10**6, 10**8])
def test_equals_brute_force(spark, monkeypatch, groups, largest):
    monkeypatch.setattr(module, "GROUP_ROWS", groups)
    draw = np.random.default_rng(largest)
    rows = [(i, int(draw.integers(3)), draw.integers(-largest, largest, 20).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, [largest] * 20) for i in range(30)]  # one common vector: ties
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>")
    got = hard_negatives(table, F.col("vec_id") % 30 == 0).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, 30)


def test_scan_drops_only_rows_out_of_range():
    values = np.random.default_rng(1).integers(-9, 9, (500, 24))
    scores = values @ values[0]
    found, exact = ColumnStore(values, 9).scan(values[0], np.arange(500), 100, 300)
    assert found.tolist() == np.flatnonzero((scores >= 100) & (scores <= 300)).tolist()
    assert exact.tolist() == scores[found].tolist()


def test_odd_rows(spark):
    rows = [(0, 1, [2, 2]), (0, 1, [2, 2]), (1, 1, [3]), (2, 2, [2, 0, 9]), (3, None, [1, 1]), (4, 1, None), (5, 2, [None, 1]), (6, 2, []), (None, 2, [2, 2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<int>, rank string")
    run = lambda t: [tuple(r) for r in hard_negatives(t, F.col("vec_id") == 0, least_percent=50).collect()]
    assert run(table) == [(0, 1, 1, 2, 6, 4)]
    assert run(table.limit(0)) == [] and run(table.where("vec_id > 0")) == []
