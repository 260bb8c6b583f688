"""Find passages of benchmark items in a corpus by pigeonhole edit matching.

An item may occur with up to ``error_rate`` of its characters edited. Cut into
one piece more than it may have errors, at least one piece must occur unchanged;
all pieces are looked up in one pass over each text. Around each hit, Myers'
bit-parallel algorithm gives the exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches
from eddy.sources.tables import load

MATCHES = "item_id long, start long, end long, distance long"


def plain(text: str) -> str:
    """Lower case with every white space character as a space, of equal length."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    return lower


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any substring of ``text``, and
    the end of the first substring that has it."""
    m = len(pattern)
    mask, top = (1 << m) - 1, 1 << (m - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    up, down, score = mask, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = at.get(c, 0)
        same = (((eq & up) + up) ^ up) | eq | down
        grows, falls = down | (mask & ~(same | up)), up & same
        score += bool(grows & top) - bool(falls & top)
        grows, falls = grows << 1 & mask, falls << 1 & mask
        up, down = falls | (mask & ~(eq | down | grows)), grows & (eq | down)
        if score < best:
            best, end = score, j
    return best, end


class Items:
    """Pieces of the items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, p, int(len(p) * error_rate)) for i, t in items if (p := plain(t).strip())]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, errors) in enumerate(self.items):
            # Pieces get equal shares of the letters: one of spaces alone would occur
            # everywhere in a long run of them.
            letters = [i for i, c in enumerate(text) if c != " "]
            if len(letters) <= errors:
                letters = range(len(text))
            cuts = [0, *[letters[len(letters) * j // (errors + 1)] for j in range(1, errors + 1)], len(text)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Each occurrence as item id, start, end and distance. Occurrences of an
        item that overlap count once."""
        if not text or not self.items:
            return
        text = plain(text)
        hits = sorted({
            (k, end + 1 - size - at) for end, (size, places) in self.automaton.iter(text) for k, at in places
        })
        done = (-1, 0)
        for k, start in hits:
            item, pattern, errors = self.items[k]
            if done[0] == k and start < done[1]:
                continue
            left = max(0, start - errors)
            around = text[left: start + len(pattern) + errors]
            distance, end = best_end(pattern, around)
            if distance > errors:
                continue
            _, size = best_end(pattern[::-1], around[:end][::-1])
            yield item, left + end - size, left + end, distance
            done = (k, left + end)


def find_items(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", error_rate: float = 0.08, item_bytes: int = 16 << 20,
) -> DataFrame:
    """Occurrences of ``items`` in ``docs``: document id, ``item_id``, ``start`` and
    ``end`` in characters, and edit ``distance``.

    Letter case and the kind of white space do not count as errors. Null, empty
    and blank texts and items match nothing; repeated rows each give their own
    result; empty tables give an empty one. Only the named columns are read.
    Items are sent to the workers; more than ``item_bytes`` of them are handled
    in several passes of about that size.
    """
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    passes = math.ceil(total / item_bytes) or 1
    docs = bound_batches(docs).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for part in range(passes):
        rows = (
            items.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == part).where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull())
            .select(F.col(item_id).cast("long"), item_text).distinct().collect()
        )
        chosen = sorted(map(tuple, rows))

        def search(batches: Iterator[pa.RecordBatch], chosen=chosen) -> Iterator[pa.RecordBatch]:
            matcher = Items(chosen, error_rate)
            for batch in batches:
                out = [
                    (i.as_py(), *match) for i, t in zip(batch.column("id"), batch.column("text")) for match in matcher.find(t.as_py())
                ]
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item_id", "start", "end", "distance"])

        matches = docs.mapInArrow(search, f"id long, {MATCHES}")
        found = matches if found is None else found.unionByName(matches)
    return found.withColumnRenamed("id", id)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents."""
    return find_items(load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "benchmark", "item_id", "text"))
