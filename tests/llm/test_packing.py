import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eddy.llm import packing
from eddy.sources.tables import load


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _check(rows, texts, encode, length):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = encode(text), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[at: at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length and at & at - 1 == 0


def test_every_token_in_one_piece(spark, sf_tiny, encode):
    docs = load(spark, sf_tiny, "documents", "doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    _check(packing.pack(docs, packing.default_ranks()).collect(), texts, encode, 2048)


def test_odd_texts_and_merge_levels(spark, encode, monkeypatch):
    monkeypatch.setattr(packing, "MERGE_TOKENS", 100)
    texts = {0: None, 1: "", 2: " \n", 3: "a <|endoftext|><|endoftext|> é́ \U0001F600 <|endoftext|", 4: "long " * 5000, 5: "x" * 70_000}
    texts |= {i: f"text {i} " * (i % 40) for i in range(6, 300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "5 as start", "'i' as ids")
    rows = packing.pack(docs.repartition(6), packing.default_ranks(), length=64, windows=3).collect()
    _check(rows, texts, encode, 64)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.default_ranks()).count() == 0


def test_endless_white_space(spark, encode):
    texts = {1: " " * 2_000_000, 2: "a" + "\n" * 2_000_000 + "b", 3: "word\t \n" * 300_000 + " end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    _check(packing.pack(docs, packing.default_ranks()).collect(), texts, encode, 2048)
