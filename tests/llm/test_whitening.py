"""Whitened vectors against a direct eigendecomposition.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ridelake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string"


def test_rotations_find_eigenpairs_of_any_size():
    rng = np.random.default_rng(3)
    for d in (1, 2, 7, 40):
        base = rng.normal(size=(d, 2 * d)) * np.logspace(0, -4, d)[:, None]
        matrix = base @ base.T
        values, directions = whitening.eigenpairs(matrix)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=1e-9)
        assert np.allclose(directions @ directions.T, np.eye(d), atol=1e-9)
        assert np.allclose(matrix @ directions.T, directions.T * values, atol=1e-12 * values[0])


def test_dependent_dimensions_give_fewer_components():
    base = np.random.default_rng(4).normal(size=(6, 3))
    values, directions = whitening.eigenpairs(base @ base.T)
    assert (len(values), directions.shape) == (3, (3, 6))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    found = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 900).astype(np.float32).tolist()
    found += [found[0]] * 90
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    return [(i if i % 50 else None, v, 1, "clash") for i, v in enumerate(found + odd)]


def test_whitened_vectors_match_direct_computation(spark, rows):
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id", "embedding", components=4).collect()
    kept = [(k, np.floor(64 * np.array(v, float))) for k, v, *_ in rows[:390]]
    points = np.unique([x for _, x in kept], axis=0)
    n, total = len(points), points.sum(0).astype(int)
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert len(got) == 390 and {r.n for r in got} == {n}
    assert np.allclose(got[0].explained, values / np.trace(np.cov(points.T, bias=True)), rtol=1e-9)
    assert got[0].identity_error < 1e-9
    by_id = {r.vec_id: r for r in got if r.vec_id is not None}
    for key, x in kept:
        if key is not None:
            assert np.allclose(np.abs(by_id[key].whitened), np.abs((x - points.mean(0)) @ vectors / np.sqrt(values)), atol=1e-8)
            assert by_id[key].deviation == sum(int(d) ** 2 for d in n * x.astype(int) - total)


def test_nothing_to_tell_apart(spark, rows):
    for some in ([], rows[390:391], [rows[0]] * 3):
        assert whitening.whiten(spark.createDataFrame(some, SCHEMA), "vec_id", "embedding").collect() == []
