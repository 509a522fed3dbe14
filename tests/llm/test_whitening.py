"""Whitened vectors against a singular value decomposition of all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import whitening


def frame(spark, vectors, kind="long"):
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"id long, x array<{kind}>, place string, part string").repartition(3)


def components(found, rows):
    out = {r.id: r.w for r in rows.select("id", found.whitened("x").alias("w")).collect()}
    return np.array([out[i] for i in sorted(out)])


@pytest.mark.parametrize("kind", ["long", "double"])
def test_components_equal_those_of_a_plain_decomposition(spark, kind):
    rnd = np.random.default_rng(2)
    # Columns of very different sizes, far from zero.
    values = np.floor(rnd.normal(size=(500, 12)) @ rnd.normal(size=(12, 12)) * 3.0 ** np.arange(1, 13)) + 1_000_000
    rows = frame(spark, values.astype(int if kind == "long" else float).tolist(), kind)
    found = whitening.fit(rows, "x", 8)
    centred = values - values.mean(axis=0)
    _, sizes, directions = np.linalg.svd(centred)
    variances = sizes**2 / len(values)
    np.testing.assert_allclose(found.variances, variances[:8], rtol=1e-10)
    np.testing.assert_allclose(found.total, variances.sum())
    expected = centred @ directions[:8].T / np.sqrt(variances[:8])
    signs = np.sign((expected * components(found, rows)).sum(axis=0))
    np.testing.assert_allclose(components(found, rows), expected * signs, atol=1e-6)
    assert found.centre.n == 500 and found.centre.sums.tolist() == values.sum(axis=0).tolist()
    assert whitening.identity_error(rows, "x", found) < 1e-9


def test_directions_without_variance_give_no_component(spark):
    rnd = np.random.default_rng(3)
    some = rnd.integers(-50, 50, (200, 3))
    values = np.c_[some, some[:, 0] + some[:, 1], np.full(200, 7), some[:, 2]]
    rows = frame(spark, values.tolist())
    found = whitening.fit(rows, "x", 6)
    assert len(found.variances) == 3
    assert whitening.identity_error(rows, "x", found) < 1e-9
    assert components(found, rows).shape == (200, 3)


def test_fewer_rows_than_entries(spark):
    rows = frame(spark, [[1, 5, 2, 9], [2, 2, 2, 2], [9, 1, 0, 4]])
    found = whitening.fit(rows, "x", 4)
    assert len(found.variances) == 2 and whitening.identity_error(rows, "x", found) < 1e-9


def test_rows_without_a_finite_vector_of_the_usual_length_are_left_out(spark):
    inf, nan = float("inf"), float("nan")
    rows = frame(spark, [[1.0, 2.0], None, [nan, 1.0], [1.0, -inf], [None, 1.0], [3.0], [], [2.0, 2.0], [2.0, 2.0]], "double")
    assert sorted(r.id for r in whitening.usable(rows, "x").collect()) == [0, 7, 8]


def test_without_variance_there_is_nothing_to_whiten(spark):
    assert whitening.fit(whitening.usable(frame(spark, []), "x"), "x", 3) is None
    assert whitening.fit(frame(spark, [[4, 5]]), "x", 3) is None
    assert whitening.fit(frame(spark, [[4, 5]] * 9), "x", 3) is None
