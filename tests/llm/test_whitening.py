import numpy as np
import pytest

from starloom.llm.vectors import common_width
from starloom.llm.whitening import leading_components, whiten


def _matrices():
    random = np.random.default_rng(1)
    a = random.standard_normal((40, 40))
    turn = np.linalg.qr(a)[0]
    return {
        "full": a @ a.T,
        "repeated": turn @ np.diag([9.0] * 12 + [4.0] * 20 + [1.0] * 8) @ turn.T,
        "diagonal": np.diag([3.0, 3.0, 3.0, 1.0, 0.0]),
        "low rank": np.outer(a[0], a[0]) + np.outer(a[1], a[1]),
        "one": np.array([[2.0]]),
        "two": np.array([[2.0, 1.0], [1.0, 2.0]]),
        "zero": np.zeros((4, 4)),
    }


@pytest.mark.parametrize("name", _matrices())
def test_components_are_eigenvectors(name):
    matrix = _matrices()[name]
    values, vectors = leading_components(matrix, 32)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-12 * scale, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11


def test_whitened_rows(spark):
    random = np.random.default_rng(2)
    good = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6)) * 50).astype(int) + 10**6
    rows = [(i, x) for i, x in enumerate(good.tolist())]
    odd = [(900, None), (901, [1, None, 2, 3, 4, 5]), (902, [1] * 9), (903, [])]
    found = whiten(spark.createDataFrame(rows + odd, "n int, x array<long>").withColumnRenamed("n", "id").repartition(4), "x", 4).toPandas()
    assert sorted(found["id"]) == list(range(300)) and set(found["n"]) == {300}
    far = 300 * good - good.sum(axis=0)
    assert [int(d) for d in found.sort_values("id")["deviation"]] == (far**2).sum(axis=1).tolist()
    whitened = np.stack(found.sort_values("id")["whitened"])
    assert np.allclose(whitened.T @ whitened / 300, np.eye(4), atol=1e-10)
    values, vectors = np.linalg.eigh(np.cov(good.T, bias=True))
    expected = (far / 300) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"].iloc[0], values[::-1][:4] / values.sum())
    assert found["identity_error"].max() < 1e-9


def test_rows_without_variance_and_no_rows(spark):
    equal = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id int, x array<long>")
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in whiten(equal, "x").collect()] == [([], [], 0)] * 2
    assert whiten(equal.limit(0), "x").collect() == []
    assert common_width(equal.limit(0), "x") == 0
