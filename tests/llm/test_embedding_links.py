import math

import numpy as np

from eddy.llm import embedding_links as operator
from eddy.llm.embedding_links import embedding_families, link_embeddings
from eddy.sources.tables import load


def _brute(rows, cosine=0.93):
    """Links and components by comparing all pairs."""
    sound = {
        i: np.array(v, float) for i, v, label in rows
        if v and label is not None and all(c is not None and math.isfinite(c) for c in v) and any(v)
    }
    label = {i: k for i, _, k in rows}
    ids = list(sound)
    width = max(map(len, sound.values()))
    x = np.array([np.pad(sound[i], (0, width - len(sound[i]))) / np.linalg.norm(sound[i]) for i in ids])
    same = np.array([[label[a] == label[b] and len(sound[a]) == len(sound[b]) for b in ids] for a in ids])
    linked = (x @ x.T >= cosine) & same
    np.fill_diagonal(linked, False)
    reach = {i: i for i, _, _ in rows}
    for _ in ids:
        new = {i: min([reach[i], *(reach[ids[j]] for j in np.flatnonzero(linked[k]))]) for k, i in enumerate(ids)}
        if all(reach[i] == new[i] for i in ids):
            break
        reach |= new
    return {i: (0, reach[i]) for i, _, _ in rows} | {i: (int(linked[k].sum()), reach[i]) for k, i in enumerate(ids)}


def _result(df):
    rows = df.collect()
    assert all(r.kept == (r.component_id == r.vec_id) for r in rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_stored_embeddings_equal_all_pairs(spark, sf_small):
    rows = [(r.vec_id, r.embedding, r.label) for r in load(spark, sf_small, "embeddings").collect()]
    want, got = _brute(rows), _result(embedding_families(spark, sf_small))
    assert got.keys() == want.keys()
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)


def test_odd_vectors_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(operator, "BLOCK", 40)
    monkeypatch.setattr(operator, "LIST_SIZE", 30)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(10 * i, (base[i % 12] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(240)]
    copy = rows[5][1]
    rows += [(5 + 10 * i, copy, 1) for i in range(60)] + [(3, [2 * c for c in copy], 1), (13, copy, None), (23, copy, 0)]
    rows += [(93, copy[:3], 1), (103, copy[:3], 1), (113, copy[:3] + [0.0], 1), (123, [5 * c for c in copy[:3]], 1)]
    nan, none = [float("nan")] * 16, [None] * 16
    rows += [(33, None, 1), (43, [], 1), (53, [0.0] * 16, 1), (63, nan, 1), (73, none, 1), (83, [float("inf")] * 16, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as list")
    assert _result(link_embeddings(df)) == _brute(rows)
    assert link_embeddings(df.limit(0)).count() == 0
