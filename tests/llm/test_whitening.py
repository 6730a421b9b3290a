import numpy as np
import pytest

from riskframe.llm import whitening
from riskframe.llm.whitening import whiten, whitened_embeddings


def expected(values: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(projections, shares of the variance) by dense linear algebra."""
    centred = values - values.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(values))
    first = slice(None, -components - 1, -1)
    return centred @ axes[:, first] / np.sqrt(variance[first]), variance[first] / variance.sum()


@pytest.mark.parametrize("block", [8 << 20, 1000])
def test_equals_dense_algebra(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", block)
    values = np.random.default_rng(5).normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], "vec_id long, embedding array<double>, index string")
    result = whiten(rows.repartition(3), components=4)
    want, shares = expected(values, 4)
    got = np.zeros((300, 4))
    for r in result.rows.collect():
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(shares[r.component - 1]) and r["index"] == "x"
    signs = np.sign((got * want).sum(0))
    assert np.allclose(got * signs, want, atol=1e-9) and result.identity_error < 1e-9


def test_whitened_table_has_unit_covariance(spark, odd):
    rows = whitened_embeddings(spark, odd).toPandas()
    table = rows.pivot_table(index="vec_id", columns="component", values="whitened")
    assert list(table.columns) == list(range(1, 9)) and rows.n.iloc[0] == len(rows) / 8
    first = rows[rows.component == 1]  # repeated ids count each time
    assert abs((first.whitened**2).mean() - 1) < 1e-9 and abs(first.whitened.mean()) < 1e-9
    # The squared distances from the mean add up to all of the variance.
    assert (rows.identity_error < 1e-9).all() and (rows.deviation >= 0).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 0.0], [0.0, 1.0], [3.0, 1.0], [3.0, 1.0]]
    bad = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0], [1.0, 2.0, 3.0]]
    schema = "vec_id long, embedding array<double>, component string"
    rows = spark.createDataFrame([(i, v, None) for i, v in enumerate(bad + good)], schema).coalesce(1)
    result = whiten(rows)
    assert result.count == 4 and sorted(r.vec_id for r in result.rows.collect()) == [7, 7, 8, 8, 9, 9, 10, 10]
    for none in (rows.limit(0), rows.where("vec_id = 7"), rows.where("vec_id > 8"), rows.where("vec_id = 0")):
        assert whiten(none).rows.collect() == []
