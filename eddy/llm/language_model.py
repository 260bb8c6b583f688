"""Score texts with a bigram model held in a log-frequency Bloom filter.

Each text is read once into blocks of word numbers. Word counts are exact: every
block sends its distinct words to tasks by range of hash and gets their counts over
all training texts back. Its distinct pairs of words travel the same way. The task of
a range enters the power of two below each pair's count into its part of the Bloom
filter, as one entry for each power up to it, and probes it level by level until one
is missing, which gives a pair's count to within a factor of two. The filter grows
with the texts, so its parts stay where they are and only answers travel: the work
grows in proportion to the texts, and neither the driver nor a worker holds the filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches, stored
from eddy.llm.words import BASE, blocks, mix, text_buffer, words
from eddy.sources.tables import load

END = np.uint64(0x5DEECE66D)
SMOOTHING = 0.1
PAIR_WEIGHT = 0.5
#: With these, one unseen pair in about 1,700 passes for one that was seen once.
PROBES = 8
BITS_PER_ENTRY = 16
#: Distinct words or pairs, summed over blocks, that one range of hashes gets.
RANGE_KEYS = 2_000_000
BLOCK_BYTES = 1 << 20


def _array(value, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer() if isinstance(value, pa.Scalar) else value, kind)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its texts, its distinct tokens, and the text as numbers of these."""
    n = TaskContext.get().partitionId() << 32
    for batch in blocks(batches, "text", BLOCK_BYTES):
        hashes, _, _, first = words(*text_buffer(batch.column(0)))
        begin = first + np.arange(len(first))
        tokens = np.full(begin[-1], END)
        is_word = np.ones(len(tokens), bool)
        is_word[begin[1:] - 1] = False
        tokens[is_word] = hashes
        keys, index = np.unique(tokens, return_inverse=True)
        index = index.astype("<u2" if len(keys) <= 1 << 16 else "<u4")
        row = {
            "block": n, "ids": batch.column(1).to_pylist(), "learnt": batch.column(2).to_pylist(), "begin": begin.astype("<i8").tobytes(),
            "n_keys": len(keys), "n_tokens": len(tokens), "tokens": index.tobytes(),
            "high": (keys >> np.uint64(32)).astype("<u4").tobytes(), "low": keys.astype("<u4").tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row], BLOCKS_ARROW)
        n += 1


#: Words are told apart by both halves of their hash, pairs of words by the high halves.
BLOCKS = (
    "block long, ids array<long>, learnt array<boolean>, begin binary, n_keys long, n_tokens long, high binary, low binary, tokens binary"
)
BLOCKS_ARROW = pa.schema([
    ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("learnt", pa.list_(pa.bool_())), ("begin", pa.binary()), ("n_keys", pa.int64()),
    ("n_tokens", pa.int64()), ("high", pa.binary()), ("low", pa.binary()), ("tokens", pa.binary()),
])


def _tokens(row: dict) -> np.ndarray:
    return _array(row["tokens"], "<u2" if row["n_keys"] <= 1 << 16 else "<u4")


def _pairs(row: dict, begin: np.ndarray) -> np.ndarray:
    """For each token the hash of it and the one before; a text begins after an end."""
    hashes = _array(row["high"], "<u4").astype(np.uint64)[_tokens(row)]
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[begin[:-1]] = END >> np.uint64(32)
    return mix(before * np.uint64(BASE) + hashes)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _sent(ranges: int, pairs: bool):
    """Distinct words or pairs of a block with their counts in training texts, cut by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                begin, index = _array(row["begin"], "<i8"), _tokens(row)
                if pairs:
                    keys, index = np.unique(_pairs(row, begin), return_inverse=True)
                else:
                    keys = _array(row["high"], "<u4").astype(np.uint64) << np.uint64(32) | _array(row["low"], "<u4")
                learnt = np.repeat(np.array(row["learnt"], bool), np.diff(begin))
                counts = np.bincount(index[learnt], minlength=len(keys))
                own, cuts = np.unique(_range_of(keys, ranges), return_index=True)
                if pairs:  # the range and 32 bits tell pairs apart well enough for the filter
                    keys = keys.astype("<u4")
                parts = [[a.tobytes() for a in np.split(values, cuts[1:])] for values in (keys, counts.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(np.full(len(own), row["block"])), *[pa.array(p, pa.binary()) for p in parts]], ["range", "block", "keys", "counts"]
                )

    return run


SENT = "range long, block long, keys binary, counts binary"


def _total(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([_array(k, kind) for k in table.column("keys")]), return_inverse=True)
    counts = np.concatenate([_array(c, "<u4") for c in table.column("counts")])
    return keys, at, np.bincount(at, counts, len(keys)).astype(np.int64)


def _split(answers: np.ndarray, table: pa.Table, width: int) -> pa.Array:
    """The answers to each row's keys, which are ``width`` bytes long."""
    sizes = [len(k.as_buffer()) // width for k in table.column("keys")]
    return pa.array([a.tobytes() for a in np.split(answers, np.cumsum(sizes)[:-1])], pa.binary())


def _answer_words(table: pa.Table) -> pa.Table:
    """Send the total counts back to the blocks that asked; one row also carries
    the range's number of distinct training words and of training tokens."""
    _, at, total = _total(table, "<u8")
    once = np.zeros((2, len(table)), np.int64)
    once[:, 0] = (total > 0).sum(), total.sum()
    return pa.table({
        "block": table.column("block"), "range": table.column("range"), "answer": _split(total[at].astype("<i8"), table, 8),
        "distinct": once[0], "total": once[1],
    })


def _positions(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    h = mix(keys.astype(np.uint64) + np.uint64((level << 32) + 1))
    step = h >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield ((h & np.uint64(0xFFFFFFFF)) + np.uint64(i) * step) % np.uint64(size)


class PairCounts:
    """A log-frequency Bloom filter of the pairs of one range."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.frexp(counts)[1]  # one entry for each power of two up to the count
        self.bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY + 8, bool)
        for level in range(int(levels.max(initial=0))):
            for at in _positions(keys[levels > level], level, len(self.bits)):
                self.bits[at] = True

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many entries each pair has; 0 if unseen."""
        found = np.zeros(len(keys), "u1")
        asked = np.arange(len(keys))
        for level in range(64):
            there = np.ones(len(asked), bool)
            for at in _positions(keys[asked], level, len(self.bits)):
                there &= self.bits[at]
            asked = asked[there]
            if not len(asked):
                break
            found[asked] = level + 1
        return found


def _answer_pairs(table: pa.Table) -> pa.Table:
    keys, at, total = _total(table, "<u4")
    found = PairCounts(keys[total > 0], total[total > 0]).levels(keys)
    return pa.table({"block": table.column("block"), "range": table.column("range"), "answer": _split(found[at], table, 4)})


def _joined(answers: list[dict], kind: str) -> np.ndarray:
    """A block's answers in the order of its keys."""
    return np.concatenate([_array(a["answer"], kind) for a in sorted(answers, key=lambda a: a["range"])])


SCORES = {
    "id": "long", "learnt": "boolean", "n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double",
}


def score_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", learnt: str = "learnt") -> DataFrame:
    """Score every text with a model of those where ``learnt`` is true.

    Returns per row ``id``, ``learnt``, ``n_tokens``, ``n_known`` (tokens that training
    texts hold), ``train_tokens``, ``base_score`` (words taken alone) and ``score`` (the
    model), both log10 probabilities. Tokens are words without ASCII white space,
    A-Z lower-cased, and one end per text. Null and empty texts are an end only; a
    null ``learnt`` is false; repeated rows each count; an empty table gives an empty
    result.
    """
    read = stored(
        bound_batches(docs).select(F.col(text).alias("text"), F.col(id).cast("long").alias("id"), F.coalesce(F.col(learnt), F.lit(False)).alias("learnt"))
        .mapInArrow(_read, BLOCKS),
        "blocks",
    )
    keys = read.agg(F.sum("n_keys")).first()[0] or 0
    answers = stored(
        read.select("block", "learnt", "begin", "n_keys", "high", "low", "tokens")
        .mapInArrow(_sent(max(1, math.ceil(keys / RANGE_KEYS)), False), SENT).groupBy("range")
        .applyInArrow(_answer_words, "block long, range long, answer binary, distinct long, total long"),
        "counts",
    )
    sums = answers.agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = sums[0] or 0, sums[1] or 0
    tokens = read.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(1, math.ceil(tokens / RANGE_KEYS))
    levels = (
        read.select("block", "learnt", "begin", "n_keys", "high", "tokens")
        .mapInArrow(_sent(ranges, True), SENT).groupBy("range").applyInArrow(_answer_pairs, "block long, range long, answer binary")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                begin, tokens = _array(row["begin"], "<i8"), _tokens(row)
                known = _joined(row["words"], "<i8")
                base = (known + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
                count, alone = known[tokens], base[tokens]
                before = np.empty(len(tokens), np.int64)
                before[1:] = count[:-1]
                before[begin[:-1]] = count[begin[1] - 1]  # every text closes with an end
                level = _joined(row["pairs"], "u1")[np.unique(_pairs(row, begin), return_inverse=True)[1]]
                middle = np.where(level > 0, 0.75 * 2.0**level - 0.5, 0)  # of the counts with this level
                seen = np.minimum(middle, np.minimum(before, count))
                follow = np.where(before > 0, seen / np.maximum(before, 1), alone)
                smooth = np.log10(PAIR_WEIGHT * follow + (1 - PAIR_WEIGHT) * alone)
                add = lambda values: np.add.reduceat(values, begin[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], pa.int64()), pa.array(row["learnt"], pa.bool_()), pa.array(np.diff(begin)),
                        pa.array(add((count > 0).astype(np.int64))), pa.array(np.full(len(begin) - 1, total, np.int64)),
                        pa.array(add(np.log10(base)[tokens])), pa.array(add(smooth)),
                    ],
                    list(SCORES),
                )

    # A block has at most as many answers as it has words and pairs, so their lists are bounded.
    answer = F.struct("range", "answer")
    both = answers.select("block", answer.alias("words"), F.lit(None).alias("pairs")).unionByName(
        levels.select("block", F.lit(None).alias("words"), answer.alias("pairs")))
    both = both.groupBy("block").agg(F.collect_list("words").alias("words"), F.collect_list("pairs").alias("pairs"))
    asked = read.select("block", "ids", "learnt", "begin", "n_keys", "high", "tokens").join(both, "block")
    scores = asked.mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in SCORES.items()))
    return scores.select(F.col("id").alias(id), F.col("learnt").alias(learnt), *list(SCORES)[2:])


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine documents in ten."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = score_texts(docs.withColumn("learnt", ~held_out))
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
