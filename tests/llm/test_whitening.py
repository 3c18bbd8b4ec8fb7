import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm.queries import whitened_embeddings
from clicktrail.llm.whitening import on_grid, whiten

SCHEMA = "id long, x array<long>"


def fitted(x, weights=None):
    """Mean, variances and components of the rows of ``x``, centred first."""
    weights = np.ones(len(x)) if weights is None else np.asarray(weights, float)
    mean = weights @ x / weights.sum()
    variance, directions = np.linalg.eigh(((x - mean) * weights[:, None]).T @ (x - mean) / weights.sum())
    return mean, variance[::-1], directions[:, ::-1]


def same_but_for_signs(found, wanted):
    signs = np.sign((found * wanted).sum(axis=0))
    np.testing.assert_allclose(found * signs, wanted, atol=1e-6)


def test_whole_table(spark, sf001, sample_rows):
    found = defaultdict(dict)
    for r in whitened_embeddings(spark, sf001).collect():
        found[r.vec_id][r.component] = r
    rows = sample_rows("embeddings")
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in rows])
    mean, variance, directions = fitted(x)
    sums = x.sum(axis=0)
    assert found.keys() == {r.vec_id for r in rows}
    for r, own in zip(rows, x, strict=True):
        mine = found[r.vec_id]
        assert sorted(mine) == list(range(1, 33))
        assert {c.deviation for c in mine.values()} == {sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(own, sums))}
        assert {c.n for c in mine.values()} == {len(x)} and mine[1].identity_error < 1e-9
    values = np.array([[found[r.vec_id][c].whitened for c in range(1, 33)] for r in rows])
    same_but_for_signs(values, ((x - mean) @ directions / np.sqrt(variance))[:, :32])
    explained = [found[rows[0].vec_id][c].explained for c in range(1, 33)]
    np.testing.assert_allclose(explained, variance[:32] / variance.sum(), rtol=1e-9)


@pytest.mark.parametrize("by_count", [True, False])
def test_identical_vectors_count_or_not(spark, by_count):
    distinct, copies = np.array([[0, 0], [4, 1], [1, 5], [7, 7]]) + 10**9, [50, 1, 2, 1]
    rows = [(i, v.tolist()) for v, n in zip(distinct, copies, strict=True) for i in range(n)]
    found, fit = whiten(spark.createDataFrame(rows, SCHEMA), "x", by_count=by_count)
    mean, variance, directions = fitted(distinct, copies if by_count else None)
    assert fit.n == (54 if by_count else 4) and fit.identity_error < 1e-9
    assert found.count() == 54 and found.select("x", "whitened").distinct().count() == 4
    values = {tuple(r.x): r.whitened for r in found.collect()}
    same_but_for_signs(np.array([values[tuple(v)] for v in distinct.tolist()]), (distinct - mean) @ directions / np.sqrt(variance))


def test_odd_rows(spark):
    rows = [(1, [1, 2, 3]), (1, [1, 2, 3]), (None, [3, 2, 3]), (2, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' AS whitened", "1 AS weight", "2 AS vector")
    found, fit = whiten(table, "x")  # varies in one direction only
    assert found.columns == ["id", "x", "weight", "vector", "deviation", "whitened"]
    assert sorted(round(abs(r.whitened[0]), 6) for r in found.collect()) == [0.707107, 0.707107, 1.414214]
    assert len(fit.explained) == 1 and fit.n == 3
    alike, fit = whiten(table.where("id = 1"), "x")
    assert [r.whitened for r in alike.collect()] == [[], []] and fit.identity_error is None
    assert whiten(table.where("x IS NULL"), "x")[0].count() == 0
    huge = spark.createDataFrame([(1, [0]), (2, [4 * 10**12])], SCHEMA)
    assert {int(r.deviation) for r in whiten(huge, "x")[0].collect()} == {16 * 10**24}
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whiten(spark.createDataFrame([(1, [0]), (2, [1, 2])], SCHEMA), "x")


def test_grid_leaves_out_unsound_vectors(spark):
    vectors = [[0.5, -0.01], [None, 1.0], [math.nan], [math.inf], None, []]
    table = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    found = [r.x for r in table.select(on_grid(F.col("v"), 64, 100).alias("x")).collect()]
    assert found == [[132, 99], None, None, None, None, []]
