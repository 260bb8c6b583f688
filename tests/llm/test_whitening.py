import numpy as np

from eddy.llm import whitening as operator
from eddy.llm.whitening import whiten, whitened_embeddings
from eddy.sources.tables import load


def _check(got, rows, components=8):
    """Compare with the same sums in Python integers and one local eigenproblem."""
    rows = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    width = max(len(v) for _, v in rows)
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] + [100_000] * (width - len(v)) for _, v in rows], object)
    n, total = len(x), x.sum(0)
    deviation = ((n * x - total) ** 2).sum(1)
    centred = ((n * x - total) / n).astype(float)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    want = centred @ axes / np.sqrt(variance)
    assert len(got) == n * len(variance)
    by_id = {}
    for r in got:
        by_id.setdefault(r[0], {})[r.component] = r
    column = np.array([[by_id[i][c + 1].whitened for c in range(len(variance))] for i, _ in rows])
    signs = np.sign((column * want).sum(0))
    np.testing.assert_allclose(column * signs, want, atol=1e-6)
    for (i, _), d in zip(rows, deviation):
        assert all(r.deviation == d and r.n == n and r.identity_error < 1e-6 for r in by_id[i].values())
        np.testing.assert_allclose([by_id[i][c + 1].explained for c in range(len(variance))], variance / np.trace(centred.T @ centred / n), rtol=1e-6)


def test_stored_embeddings(spark, sf_tiny):
    rows = [(r.vec_id, r.embedding) for r in load(spark, sf_tiny, "embeddings").collect()]
    _check(whitened_embeddings(spark, sf_tiny).collect(), rows)


def test_odd_vectors_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(operator, "BLOCK_BYTES", 400)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=5) * [9, 5, 3, 2, 1]).tolist()) for i in range(200)]
    rows += [(300, [1.0, 2.0]), (301, []), (302, None), (303, [float("nan")] * 5), (304, [None] * 5), (305, [float("inf")] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as index", "'a' as part").repartition(7)
    _check(whiten(df, components=3).collect(), rows, components=3)
    assert whiten(df.limit(0)).count() == 0


def test_without_variance(spark):
    df = spark.createDataFrame([(i, [float(i % 2), 7.0]) for i in range(4)], "vec_id long, embedding array<float>")
    got = {(r.vec_id, r.component): r for r in whiten(df).collect()}
    assert len(got) == 8
    assert {abs(got[i, 1].whitened) for i in range(4)} == {1.0} and all(got[i, 2].whitened is None for i in range(4))
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whiten(huge).collect()} == {None}
