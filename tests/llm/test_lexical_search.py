import math
import re
from collections import Counter

import numpy as np

from eddy.llm import lexical_search as operator
from eddy.llm.lexical_search import Lists, benchmark_rankings, rank_documents
from eddy.sources.tables import load

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _brute(docs, queries, top=20):
    """Score every document for every query."""
    docs = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n, length, holding = len(docs), sum(d[2] for d in docs), Counter(t for _, c, _ in docs for t in c)
    out = []
    for q, text in {(q, t) for q, t in queries if q is not None and t is not None}:
        scores = []
        for i, c, size in docs:
            m = 100 - 25 + 25 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_stored_documents(spark, sf_tiny):
    docs = [tuple(r) for r in load(spark, sf_tiny, "documents", "doc_id", "text").collect()]
    items = [tuple(r) for r in load(spark, sf_tiny, "benchmark", "item_id", "text").collect()]
    assert sorted(map(tuple, benchmark_rankings(spark, sf_tiny).collect())) == _brute(docs, items)


def test_ties_odd_rows_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(operator, "POSTINGS", 40)
    monkeypatch.setattr(operator, "STEP", 1)
    rng = np.random.default_rng(4)
    vocabulary = ["Äpfel", "äpfel", "ONE", "one", "x1", "日本", "b", "c", "d", "rare"]
    docs = [(i, " ".join(rng.choice(vocabulary[:9], rng.integers(1, 30)))) for i in range(300)]
    docs += [(1000 + i, "b,c-d\x7fone") for i in range(40)] + [(7, docs[7][1]), (2000, None), (2001, ""), (2002, " \n."), (None, "b")]
    docs += [(2003, "rare " * 50_000)]
    queries = [(1, "b b c ONE"), (2, "rare"), (3, "absent"), (4, None), (5, ""), (1, "日本_äpfel"), (2, "rare"), (None, "b"), (6, " ".join(vocabulary))]
    left = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as item_id").repartition(3)
    right = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "1 as id")
    assert sorted(map(tuple, rank_documents(left, right).collect())) == _brute(docs, queries)
    assert sorted(map(tuple, rank_documents(left, right, query_bytes=20).collect())) == _brute(docs, queries)
    assert rank_documents(left.limit(0), right).count() == 0
    assert rank_documents(left, right.limit(0)).count() == 0


def test_reading_stops_early():
    """One list decides the result, so the rest of both lists is not read."""
    ids, n = np.arange(10_000), 10_000
    impact = np.concatenate([np.arange(n, 0, -1) ** 3, np.ones(n, int)])
    lists = Lists(ids, np.tile(ids, 2), np.repeat([0, 1], n), impact, 2)
    docs, scores, read = lists.best(np.array([0, 1]), np.array([2, 1]), 5)
    assert docs.tolist() == [0, 1, 2, 3, 4] and scores[0] == 2 * n**3 + 1 and read < 200
