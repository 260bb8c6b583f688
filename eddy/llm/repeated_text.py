"""Remove passages that occur more than once, byte for byte, in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Only strings that can repeat are ever sorted: each string belongs to the
anchor with the smallest hash in it, a short run of bytes, so equal strings have
equal anchors, and an anchor that occurs once rules out all its strings. The
texts around repeated anchors are sorted onward from the anchor and backward
from it, as suffix arrays by deep-shallow sorting: one array sort by the first
three words of eight bytes, then blind tries for groups that agree so far. How
far two neighbourhoods agree in both directions gives the strings they
share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches, stored
from eddy.llm.words import blocks, mix, prefix_hashes, text_buffer
from eddy.sources.tables import load

ANCHOR = 48
SHALLOW = 3
#: Segments that are sorted together.
BUCKET_SEGMENTS = 20_000


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(length: int):
    """Runs of neighbouring strings with one anchor: its hash, a hash of the bytes
    they cover, their first start, their number and where the anchor lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, offsets = text_buffer(batch.column(2))
            if len(data) < length:
                continue
            sums, down = prefix_hashes(data)
            anchors = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
            # High bits of the hash, then the place: of equal anchors the first counts.
            place = np.uint64((1 << len(anchors).bit_length()) - 1)
            least = _smallest_in_windows(anchors & ~place | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
            doc = np.repeat(np.arange(len(batch)), np.diff(offsets))
            starts = np.flatnonzero(doc[: len(least)] == doc[length - 1:])
            if not len(starts):
                continue
            at = (least[starts] & place).astype(np.int64)
            first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
            count = np.diff(np.append(first, len(starts)))
            begin, at = starts[first], at[first]
            end = begin + count + length - 1
            covered = mix((sums[end] - sums[begin]) * down[begin] + (count + (at - begin << 20)).astype(np.uint64))
            rows = batch.select(["r1", "r2"]).take(pa.array(doc[begin]))
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns, pa.array(anchors[at].view(np.int64)), pa.array(covered.view(np.int64)),
                    pa.array(begin - offsets[doc[begin]]), pa.array(count), pa.array(at - begin),
                ],
                ["r1", "r2", "anchor", "covered", "start", "strings", "lead"],
            )

    return run


SEGMENT = pa.schema([
    ("anchor", pa.int64()), ("covered", pa.int64()), ("strings", pa.int64()), ("lead", pa.int64()), ("bytes", pa.binary())
])


def _segments(length: int):
    """The bytes of each chosen run, cut from its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = text.as_py().encode()
                rows = [r | {"bytes": data[r["start"]: r["start"] + r["strings"] + length - 1]} for r in runs.as_py()]
                yield pa.RecordBatch.from_pylist(rows, SEGMENT)

    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of equal length."""
    if a == b:
        return len(a)
    return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class BlindTrie:
    """Strings of equal length in order. A node holds the depth at which strings
    part and the bytes there, not what lies between: a search follows it blindly
    to some leaf, and one comparison there shows where the new string parts."""

    def __init__(self, text: bytes, at: int, length: int):
        self.text, self.length = text, length
        self.root: tuple | list[int] = [at]  # a leaf lists equal strings

    def add(self, at: int) -> None:
        new = self.text[at: at + self.length]
        node = self.root
        while isinstance(node, tuple):
            depth, keys, children = node
            node = children[min(bisect_left(keys, new[depth]), len(keys) - 1)]
        other = self.text[node[0]: node[0] + self.length]
        depth = _common(new, other)
        if depth == self.length:
            node.append(at)
            return
        parent, slot, node = None, 0, self.root
        while isinstance(node, tuple) and node[0] < depth:
            slot = bisect_left(node[1], new[node[0]])
            parent, node = node, node[2][slot]
        if isinstance(node, tuple) and node[0] == depth:
            slot = bisect_left(node[1], new[depth])
            node[1].insert(slot, new[depth])
            node[2].insert(slot, [at])
            return
        pair = [(other[depth], node), (new[depth], [at])]
        pair.sort(key=lambda p: p[0])
        branch = (depth, [p[0] for p in pair], [p[1] for p in pair])
        if parent is None:
            self.root = branch
        else:
            parent[2][slot] = branch

    def leaves(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack += reversed(node[2])
            else:
                out += node
        return out


def suffix_order(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """``starts`` in the order of the ``length`` bytes that follow each."""
    data = np.frombuffer(text + bytes(8), np.uint8)
    words = [
        np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)[starts + 8 * i]).view(">u8").ravel().astype(np.uint64) for i in range(SHALLOW)
    ]
    order = np.lexsort(words[::-1])
    starts = starts[order]
    differs = np.zeros(len(starts), bool)
    differs[:1] = True
    for w in words:
        differs[1:] |= w[order][1:] != w[order][:-1]
    edges = np.append(np.flatnonzero(differs), len(starts))
    for a, b in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
        trie = BlindTrie(text, int(starts[a]), length)
        for at in starts[a + 1: b].tolist():
            trie.add(at)
        starts[a:b] = trie.leaves()
    return starts


def _agreement(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the texts and how many bytes each shares with the next one in it.
    Texts are filled up with a byte that UTF-8 never has."""
    text = b"".join(t[:length].ljust(length, b"\xff") for t in texts)
    order = suffix_order(text, np.arange(0, len(text), length), length) // length
    rows = np.frombuffer(text, np.uint8).reshape(-1, length)[order]
    differs = rows[1:] != rows[:-1]
    return order, np.where(differs.any(1), differs.argmax(1), length)


def _shared_with(place: int, order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Bytes that the text at ``place`` in the order shares with every text."""
    out = np.zeros(len(order), np.int64)
    out[order[place + 1:]] = np.minimum.accumulate(common[place:])
    out[order[:place]] = np.minimum.accumulate(common[:place][::-1])[::-1]
    return out


def _repeats(length: int):
    """For each segment the strings, as ranges of their number, that another one has too."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        anchors, lead, strings = (table.column(c).to_numpy() for c in ("anchor", "lead", "strings"))
        segments = table.column("bytes").to_pylist()
        edges = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
        ranges: list[list[int]] = []
        for a, b in zip(edges, edges[1:]):
            right, more = _agreement([s[k:] for s, k in zip(segments[a:b], lead[a:b])], length)
            left, less = _agreement([s[:k][::-1] for s, k in zip(segments[a:b], lead[a:b])], length)
            right_place, left_place = np.argsort(right), np.argsort(left)
            for i in range(b - a):
                # A string that starts o bytes before the anchor needs o bytes on the left and the rest on the right.
                far = np.minimum(_shared_with(left_place[i], left, less), lead[a + i])
                near = np.maximum(length - _shared_with(right_place[i], right, more), lead[a + i] - strings[a + i] + 1)
                far[i] = -1
                marks = np.zeros(lead[a + i] + 2, np.int64)
                good = near <= far
                np.add.at(marks, lead[a + i] - far[good], 1)
                np.add.at(marks, lead[a + i] - near[good] + 1, -1)
                inside = np.diff(np.concatenate([[0], np.cumsum(marks) > 0, [0]]).astype(np.int8))
                ranges.append(np.stack([np.flatnonzero(inside == 1), np.flatnonzero(inside == -1) - 1], 1).ravel().tolist())
        return pa.table({"anchor": anchors, "covered": table.column("covered"), "ranges": pa.array(ranges, pa.list_(pa.int64()))})

    return run


def _cut(length: int):
    """Delete the given ranges of strings from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                data = (text or "").encode()
                spans, kept, end = [], [], 0
                for a, b in sorted((f["start"] + f["ranges"][i], f["start"] + f["ranges"][i + 1] + length) for f in found or [] for i in range(0, len(f["ranges"]), 2)):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                for a, b in spans:
                    kept.append(data[end:a])
                    end = b
                rows.append({"id": doc_id, "n_bytes": len(data), "n_spans": len(spans), "kept": b"".join([*kept, data[end:]])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return run


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per row its id, ``n_bytes`` of the text in UTF-8, ``n_spans`` removed and the
    bytes ``kept``.

    Repeats are judged on the texts as given, all copies go, and none crosses from
    one text to another. Null and empty texts keep nothing and lose nothing;
    repeated rows are repeats of each other; ids may be null; an empty table gives
    an empty result. Other columns are not read.
    """
    docs = bound_batches(docs).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    docs = docs.withColumns({"r1": F.coalesce("id", F.lit(0)), "r2": F.xxhash64("text")})
    row, key = ["r1", "r2"], ["anchor", "covered"]
    runs = stored(
        docs.select(*row, "text").mapInArrow(_runs(length), "r1 long, r2 long, anchor long, covered long, start long, strings long, lead long"), "runs"
    )
    # Equal segments are one; where it has copies, all its strings repeat.
    first = F.min(F.struct(*row, "start", "strings", "lead")).alias("at")
    segments = runs.groupBy(*key).agg(F.count("*").alias("copies"), first)
    repeated = segments.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all")).where("all > 1")
    chosen = stored(segments.join(repeated, "anchor").select(*key, "copies", "kinds", "at.*"), "segments")
    compared = chosen.where("kinds > 1")
    buckets = compared.count() // BUCKET_SEGMENTS + 1
    wanted = compared.groupBy(*row).agg(F.collect_list(F.struct(*key, "strings", "lead", "start")).alias("runs"))
    partly = (
        docs.join(wanted, row).dropDuplicates(row).select("text", "runs")
        .mapInArrow(_segments(length), "anchor long, covered long, strings long, lead long, bytes binary")
        .groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(_repeats(length), "anchor long, covered long, ranges array<long>")
    )
    whole = chosen.where("copies > 1").select(*key, F.array(F.lit(0).cast("long"), F.col("strings") - 1).alias("ranges"))
    found = whole.unionByName(stored(partly.where(F.size("ranges") > 0), "repeats"))
    per_text = runs.join(found, key).groupBy(*row).agg(F.collect_list(F.struct("start", "ranges")).alias("found"))
    return (
        docs.join(per_text, row, "left").select("id", "text", "found")
        .mapInArrow(_cut(length), "id long, n_bytes long, n_spans long, kept binary").withColumnRenamed("id", id)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that repeat."""
    kept = remove_repeats(load(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
