"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64])
@pytest.mark.parametrize("kind", ["random", "flat", "rank one", "equal", "clustered"])
def test_components_match_a_dense_solver(n, kind):
    rng = np.random.default_rng(n)
    a = rng.standard_normal((3 * n, n))
    if kind == "flat":
        a[:, (n + 1) // 2:] = 0
    elif kind == "rank one":
        a = np.outer(a[:, 0], np.arange(n) + 1.0)
    elif kind == "equal":
        a = np.linalg.qr(a)[0]
    elif kind == "clustered":
        a = np.linalg.qr(a)[0] * (1 + 1e-9 * np.arange(n))
        a = a @ np.linalg.qr(rng.standard_normal((n, n)))[0]
    matrix = a.T @ a
    values, vectors = whitening.leading_components(matrix, 4)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:4]
    scale = wanted[0]
    assert np.abs(values - wanted).max() < 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def _plain(vectors, k):
    """The same figures from one matrix."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, basis = values[::-1][:k], basis[:, ::-1][:, :k]
    return n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ basis / np.sqrt(values), values / np.cov(fit.T, bias=True).trace()


def test_rows_are_whitened_by_the_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0]] * 200
    odd = [(1000, None), (1001, []), (1002, [1.0] * 5 + [None]), (1003, [1.0] * 5 + [float("nan")]),
           (1004, [float("-inf")] * 6), (1005, [1.0] * 5)]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)] + odd, SCHEMA).withColumn("x", F.lit("clash"))
    got = whitening.whiten(rows).orderBy("vec_id", "component").toPandas()
    assert len(got) == 4 * len(vectors)
    n, deviation, white, explained = _plain(vectors, 4)
    assert set(got["n"]) == {n}
    assert got["deviation"].tolist()[::4] == deviation.astype(int).tolist()
    found = got["whitened"].to_numpy().reshape(-1, 4)
    signs = np.sign((found * white).sum(0))
    assert np.abs(found - white * signs).max() < 1e-9
    assert np.allclose(got["explained"].to_numpy()[:4], explained, rtol=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
    one_way = spark.createDataFrame([(1, [1.0, 2.0]), (1, [2.0, 2.0]), (None, [2.0, 2.0])], SCHEMA)
    assert sorted((r.component, round(abs(r.whitened), 9)) for r in whitening.whiten(one_way).collect()) == [(1, 1.0)] * 3


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[2**40, 0], [0, 0]])
    assert whitening._deviations(x, 2, x.sum(0)) == [None, None]
    x = np.array([[2**30, 1], [0, 0]])
    assert whitening._deviations(x, 2, x.sum(0)) == [2**60 + 1] * 2
