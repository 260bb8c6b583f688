import random
from collections import Counter

import numpy as np

from eddy.llm.repeated_text import remove_repeats, suffix_order


def _kept(texts, length=200):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i: i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i: i + length]] > 1:
                gone[i: i + length] = True
        spans = int((gone[1:] > gone[:-1]).sum() + gone[:1].sum())
        out.append((len(d), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_kept_bytes_equal_all_strings_counted(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    passages = [prose(n) for n in (150, 199, 200, 201, 260, 700)]
    texts = [None, "", "x", "y" * 1000, "ab " * 300, "ab " * 80, prose(199), prose(200)]
    for _ in range(70):
        texts.append("".join(rng.choice([prose(rng.randint(0, 200)), rng.choice(passages), rng.choice(passages)[:230]]) for _ in range(5)))
    texts += [texts[20], texts[21], texts[21][:150] + "#" + texts[21][151:]]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as anchor", "2 as start")
    got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in remove_repeats(df).collect()}
    want = dict(enumerate(_kept(texts)))
    assert [i for i in want if got[i] != want[i]] == []
    assert remove_repeats(df.limit(0)).count() == 0


def test_suffixes_in_order():
    rng = random.Random(6)
    text = "".join(rng.choices("ab", k=300)).encode() + b"ab" * 200
    starts = np.arange(len(text) - 60)
    got = [text[i: i + 60] for i in suffix_order(text, starts, 60)]
    assert got == sorted(text[i: i + 60] for i in starts)
