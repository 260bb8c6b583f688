import numpy as np
import pytest

from eddy.llm import cover_search as operator
from eddy.llm.cover_search import embedding_products, grow, nearest_products
from eddy.sources.tables import load


def _brute(rows, every=50, top=5):
    """Score every pair in Python integers."""
    rows = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in rows if i is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    out = set()
    for q, x in {(i, tuple(v)) for i, v in rows if i % every == 0}:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)[:top]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return out


def _result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stored_embeddings(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in load(spark, sf_small, "embeddings").collect()]
    assert _result(embedding_products(spark, sf_small)) == _brute(rows)


@pytest.mark.parametrize("sample", [3, 100])
def test_clusters_copies_and_odd_vectors(spark, monkeypatch, sample):
    for name, value in {"DATA_BYTES": 2400, "QUERY_BYTES": 600, "LEAF": 4}.items():
        monkeypatch.setattr(operator, name, value)
    rng = np.random.default_rng(9)
    base = rng.normal(size=(8, 6))
    rows = [(i, (base[i % 8] + rng.normal(size=6) * 0.02).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[3][1]) for i in range(150)]
    rows += [(50, [9.0]), (2000, []), (2050, None), (2100, [float("nan")] * 6), (2150, [None] * 6), (2200, [-float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as node", "2 as x")
    assert _result(nearest_products(df, sample=sample)) == _brute(rows)
    assert nearest_products(df.limit(0)).count() == 0
    assert nearest_products(df.where("vec_id = 50").limit(1)).count() == 0


def test_nodes_cover_their_rows(monkeypatch):
    monkeypatch.setattr(operator, "LEAF", 2)
    rng = np.random.default_rng(2)
    x = (rng.integers(0, 4, (300, 1)) * 100 + rng.normal(size=(300, 2))).astype(float)
    asks = np.arange(300) % 3 == 0

    def check(node):
        for rows, reach in ((node.queries, node.query_reach), (node.data, node.data_reach)):
            assert (np.linalg.norm(x[rows] - node.centre, axis=1) <= reach + 1e-9).all()
        if node.children:
            radius = max(node.query_reach, node.data_reach)
            assert all(max(c.query_reach, c.data_reach) <= radius / 2 for c in node.children)
            assert sum(len(c.queries) + len(c.data) for c in node.children) == len(node.queries) + len(node.data)
            assert all(np.linalg.norm(a.centre - b.centre) > radius / 2 for a in node.children for b in node.children if a is not b)
        return 1 + sum(map(check, node.children))

    assert check(grow(x, asks, np.arange(300))) > 4
