"""Pack tokenised documents into sequences of fixed length.

Bounded-space online packing: each partition keeps a fixed number of open
windows. A piece goes to the window it fills best; when none has room, the
fullest is filled to the brim with the head of the piece and emitted. What is
left open at the end of the partitions is merged by the same steps over fewer
and fewer partitions, until one sequence may be short; that one is divided into
lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches, stored
from eddy.llm.words import blocks
from eddy.sources.tables import load

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
NAMES = [field.split()[0] for field in PIECES.split(", ")]
#: Tokens of open windows that one partition takes when they are merged.
MERGE_TOKENS = 4 << 20
# How the vocabulary divides text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text that the vocabulary keeps as one token of its own.
SPECIAL = {"<|endoftext|>": 50256}
#: White space in a row that the fast encoder is not given: it fails on about a million.
LONG_SPACE = re.compile(r"\s{50000}")


@lru_cache(maxsize=2)
def encoding(ranks: str):
    """The byte-level BPE vocabulary in a file of ``base64-token rank`` lines."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, ranks: str) -> list[int]:
    """Ids of a text. Both encoders give the same; the one that reads the JSON file
    beside ``ranks`` is slower but takes any text."""
    if len(text) >= 50_000 and LONG_SPACE.search(text):
        return tokenizer(os.path.splitext(ranks)[0] + ".json").encode(text, add_special_tokens=False).ids
    return encoding(ranks).encode(text, allowed_special="all")


class _Window:
    def __init__(self):
        self.pieces: list[tuple] = []
        self.used = 0


class Packer:
    """Open windows of one partition; ``out`` collects rows of finished sequences."""

    def __init__(self, length: int, windows: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open = [_Window() for _ in range(windows)]
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids):
            room = [(self.length - w.used, i) for i, w in enumerate(self.open)]
            fits = [r for r in room if r[0] >= len(ids)]
            size, i = min(fits or room)
            head, ids = ids[:size], ids[size:]
            window = self.open[i]
            window.pieces.append((doc_id, start, head, doc_tokens))
            window.used += len(head)
            start += len(head)
            if window.used == self.length:
                self.emit(window.pieces)
                self.open[i] = _Window()

    def emit(self, pieces: list[tuple], finished: bool = True) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            data = ids.tobytes()
            self.out.append((doc_id, start, len(ids), zlib.crc32(data), total, self.next_id, offset, None if finished else data))
            offset += len(ids)
        self.next_id += 1

    def close(self, last: bool) -> None:
        """Hand on the open windows, or end them if no other partition has any."""
        rest = [piece for window in self.open for piece in window.pieces]
        self.open = [_Window()]
        if not last:
            self.emit(rest, finished=False)
            return
        for piece in rest:
            self.add(*piece)
        left, size = self.open[0].pieces, self.length
        while left:
            size = 1 << min(size, sum(len(p[2]) for p in left)).bit_length() - 1
            now, room = [], size
            while room:
                doc_id, start, ids, total = left.pop(0)
                now.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(now[-1][2])
            self.emit(now)

    def rows(self) -> pa.RecordBatch:
        columns, self.out = list(zip(*self.out)) or [[]] * len(NAMES), []
        kinds = [pa.int64()] * (len(NAMES) - 1) + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)


def _first_id(level: int) -> int:
    """Sequence ids of partitions and merge levels do not meet; a retried task repeats its own."""
    return level << 58 | TaskContext.get().partitionId() << 34


def pack(docs: DataFrame, ranks: str, end_id: int = 1, length: int = 2048, windows: int = 16) -> DataFrame:
    """Sequences of at most ``length`` tokens holding every token of ``docs``
    (``doc_id``, ``text``) once, each document followed by ``end_id``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document,
    CRC-32 of its token ids (little-endian, 32 bits), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. ``length`` is a power of two. A null or empty
    text is a document of one token; repeated rows and null ids are packed like
    any other; an empty table gives an empty result. Other columns are not read.
    """
    if length & length - 1:
        raise ValueError("length must be a power of two")
    docs = bound_batches(docs).select(F.col("doc_id").cast("long"), "text")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, windows, _first_id(0))
        for batch in blocks(batches, "text"):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*token_ids(text or "", ranks), end_id], "<u4")
                packer.add(doc_id, 0, ids, len(ids))
            yield packer.rows()
        packer.close(last=False)
        yield packer.rows()

    def merge(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(length, windows, _first_id(level))
            for batch in batches:
                for row in batch.to_pylist():
                    packer.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
                yield packer.rows()
            packer.close(last)
            yield packer.rows()

        return run

    packed = stored(docs.mapInArrow(first, PIECES), "packed")
    level, whole = 1, packed.where("ids is null")
    share = max(MERGE_TOKENS, 4 * windows * length)  # each level leaves a quarter of the partitions at most
    while True:
        left = packed.where("ids is not null")
        parts = math.ceil((left.agg(F.sum("length")).first()[0] or 0) / share) or 1
        packed = stored(left.coalesce(parts).mapInArrow(merge(level, parts == 1), PIECES), "merged")
        whole = whole.unionByName(packed.where("ids is null"))
        if parts == 1:
            return whole.drop("ids")
        level += 1


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 2,048 tokens."""
    return pack(load(spark, data_dir, "documents", "doc_id", "text"), default_ranks())
