import math

import numpy as np
import pytest

from tillroll.llm.whitening import orthogonal_columns, pivoted_cholesky, run_whitening_report, whiten

VECTORS = "vec_id long, embedding array<float>, n string"


def test_factor_and_directions_match_a_library():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(40, 12)) * np.logspace(0, -6, 12)
    matrix = rows.T @ rows
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-14 * matrix.max())
    columns = orthogonal_columns(factor)
    lengths = np.sort(np.square(columns).sum(axis=0))
    assert lengths == pytest.approx(np.linalg.eigvalsh(matrix), rel=1e-9)
    assert pivoted_cholesky(np.outer([1, 2], [1, 2])).shape == (2, 1)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def check(found, rows):
    """Compares a report with a plain computation in exact whole numbers."""
    x = [(i, [math.floor(1024 * float(np.float32(c))) + 100000 for c in v]) for i, v in rows]
    n, d = len(x), len(x[0][1])
    sums = [sum(v[k] for _, v in x) for k in range(d)]
    centred = np.array([[(n * v[k] - sums[k]) / n for k in range(d)] for _, v in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(8, int((values > 1e-12 * values[0]).sum()))
    whitened = centred @ vectors[:, :k] / np.sqrt(values[:k])
    expected = sorted((i, c + 1, n, sum((n * v[j] - sums[j]) ** 2 for j in range(d)), abs(whitened[r, c]),
                       values[c] / values.sum()) for r, (i, v) in enumerate(x) for c in range(k))
    got = sorted((r.vec_id, r.component, r.n, r.deviation, abs(r.whitened), r.explained) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert np.allclose([g[4:] for g in got], [e[4:] for e in expected], rtol=1e-8, atol=1e-9)
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-8


def test_matches_a_plain_computation(spark, sf_small):
    stored = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    check(run_whitening_report(spark, sf_small).collect(), [(r.vec_id, r.embedding) for r in stored])


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    good = [(i, [float(np.float32(c)) for c in rng.normal(size=3)]) for i in range(30)] + [(5, [1.0, 2.0, 3.0])] * 2
    bad = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [1.0, math.nan, 2.0]), (94, [1.0, math.inf, 2.0]),
           (95, [1.0, 2.0]), (96, [1.0, 1e30, 2.0])]
    table = spark.createDataFrame([(*row, "clash") for row in good + bad], VECTORS).repartition(5)
    check(whiten(table).collect(), good)
    wide = [(i, [float(i % 3) * 1e8, float(i)]) for i in range(50)]  # sums of squares beyond 64 bits
    assert {r.deviation for r in whiten(spark.createDataFrame([(*row, "x") for row in wide], VECTORS)).collect()} == {None}
    flat = spark.createDataFrame([(i, [1.0, float(i)], "x") for i in range(4)], VECTORS)
    assert {r.component for r in whiten(flat).collect()} == {1}
    for none in ([], [(1, [1.0, 2.0], "x")] * 3, [(1, None, "x")]):
        assert whiten(spark.createDataFrame(none, VECTORS)).collect() == []
