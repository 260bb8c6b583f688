import random
import re

import pytest

from eddy.llm import near_duplicates as operator
from eddy.llm.near_duplicates import near_duplicates


def _set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _families(rows):
    sets = {i: _set(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = list(sets)
    edges = [
        (a, b) for k, a in enumerate(ids) for b in ids[:k]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {i: (len(sets[i]), label[i]) for i in ids}


def _edited(rng, words, rate):
    return [rng.choice("vwxyz") * 3 + str(rng.randrange(99)) if rng.random() < rate else w for w in words]


@pytest.mark.parametrize("group_tokens", [operator.GROUP_TOKENS, 700])
def test_families_equal_all_pairs(spark, monkeypatch, group_tokens):
    monkeypatch.setattr(operator, "GROUP_TOKENS", group_tokens)
    rng = random.Random(5)
    line = [f"common{i}" for i in range(30)]
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 6, 40, 120, 500]))]
        if family % 3 == 0:
            base = line + base
        for _ in range(rng.choice([1, 4, 30])):
            rows.append(" ".join(_edited(rng, base, rng.choice([0, 0.005, 0.01, 0.02, 0.03]))))
    rows += [None, "", " \t\n", "one", "One", "two words", "x" * 50_000, "é É e", rows[3].upper()]
    rng.shuffle(rows)
    rows = [(10 * i, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as n", "3 as tokens")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == _families(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).count() == 0
