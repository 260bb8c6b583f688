import math
import re
import zlib
from collections import Counter

import pytest

from eddy.llm import language_model as operator
from eddy.llm.language_model import document_likelihood, score_texts
from eddy.sources.tables import load


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _base(texts, learnt):
    counts = Counter(w for i, t in texts.items() if learnt(i) for w in _tokens(t))
    n, v = sum(counts.values()), len(counts)
    out = {}
    for i, t in texts.items():
        own = _tokens(t)
        total = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        out[i] = (len(own), sum(counts[w] > 0 for w in own), n, total)
    return out


def _compare(rows, want):
    assert len(rows) == len(want)
    for r in rows:
        n_tokens, n_known, total, base = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def test_base_scores_of_stored_documents(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(operator, "RANGE_KEYS", 5000)
    texts = {r.doc_id: r.text for r in load(spark, sf_tiny, "documents").collect()}
    rows = document_likelihood(spark, sf_tiny).collect()
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    assert {r.doc_id for r in rows if r.held_out} == held
    _compare(rows, _base(texts, lambda i: i not in held))


def test_model_prefers_known_order(spark):
    texts = {i: "the cat sat on the mat and the dog lay on the rug" for i in range(40)}
    texts |= {100: "the cat sat on the rug", 102: "rug the on sat cat the", 104: None, 106: "", 108: "new", 110: "The\tCAT " * 40_000}
    rows = [(i, t, i < 100) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean").selectExpr("*", "1 as id", "2 as block")
    got = score_texts(df).collect()
    _compare(got, _base(texts, lambda i: i < 100))
    score = {r.doc_id: r.score for r in got}
    base = {r.doc_id: r.base_score for r in got}
    assert base[100] == pytest.approx(base[102])
    assert score[100] > score[102] + 2
    assert score_texts(df.limit(0)).count() == 0
    assert score_texts(df.where("not learnt")).where("score > 0 or n_known > 0").count() == 0


def test_pairs_seen_once_count(spark):
    known = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(known), True), (2, " ".join(known), False), (3, " ".join(known[::-1]), False)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")).collect()}
    # Each word follows the one before it in every training text that has it: a probability of at least a half.
    assert score[2] > 61 * math.log10(0.5)
    assert score[3] < score[2] - 60


def _model(texts, learnt):
    """The score of every text from exact counts, with those of pairs moved to the middle of their power of two."""
    pairs_of = lambda t: [*zip([None, *_tokens(t)], _tokens(t))]
    words = Counter(w for i, t in texts.items() if learnt(i) for w in _tokens(t))
    pairs = Counter(p for i, t in texts.items() if learnt(i) for p in pairs_of(t))
    n, v = sum(words.values()), len(words)

    def chance(pair):
        before, word = words[pair[0]], words[pair[1]]
        alone = (word + 0.1) / (n + 0.1 * (v + 1))
        middle = 0.75 * 2 ** pairs[pair].bit_length() - 0.5 if pairs[pair] else 0
        return 0.5 * alone + 0.5 * (min(middle, before, word) / before if before else alone)

    return {i: sum(math.log10(chance(p)) for p in pairs_of(t)) for i, t in texts.items()}


@pytest.mark.parametrize("range_keys", [3000, 2_000_000])
def test_scores_follow_from_exact_counts(spark, sf_tiny, monkeypatch, range_keys):
    monkeypatch.setattr(operator, "RANGE_KEYS", range_keys)
    texts = {r.doc_id: r.text for r in load(spark, sf_tiny, "documents").collect()}
    texts |= {-1: None, -2: "", -3: "one", -4: "one two " * 3000, -5: "never seen"}
    rows = [(i, t, i % 10 > 0 and i != -5) for i, t in texts.items()]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")).collect()
    got, want = {r.doc_id: r.score for r in scored}, _model(texts, lambda i: i % 10 > 0 and i != -5)
    assert got.keys() == want.keys()
    # The filter takes few unseen pairs for seen ones, which can only raise a score.
    wrong = [i for i in want if got[i] != pytest.approx(want[i], rel=1e-9)]
    assert len(wrong) < 0.1 * len(want) and all(want[i] < got[i] < 0.97 * want[i] for i in wrong)
