"""Rank documents for text queries with the Best Position Algorithm.

One pass over the texts keeps, per document, its length and its occurrences of the
queries' terms. Blocks of documents then hold one list per term, ordered by impact.
A query reads its lists from the top and scores every document it meets by direct
accesses to the other lists. Those accesses show further positions of the lists; the
last position before the first gap, the best position, bounds all documents not met
yet, so reading ends as soon as that bound is below the worst score to return.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches, stored
from eddy.llm.words import blocks, mix, prefix_hashes, text_buffer
from eddy.sources.tables import load

#: Occurrence counts that one block of documents holds.
POSTINGS = 2_000_000
#: Positions of each list read at first; doubled each time.
STEP = 32

_byte = np.arange(256)
_LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
#: Letters and digits of ASCII, and all bytes of other characters.
_TERM = (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122))


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of the texts, in order, and each text's offset into them."""
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _TERM[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a term ends with its text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    sums, down = prefix_hashes(_LOWER[data])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


class Lists:
    """Impact lists over a block of documents, with direct access by document."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int):
        self.ids = ids
        falling = np.lexsort((ids[doc], -impact, term))
        self.doc, self.impact = doc[falling], impact[falling]
        self.start = np.searchsorted(term[falling], np.arange(size + 1))
        self.key = term[falling] * len(ids) + self.doc
        self.at = np.argsort(self.key)
        self.key = self.key[self.at]

    def find(self, term: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Position of each document in each term's list, or -1."""
        key = (term[:, None] * len(self.ids) + docs).ravel()
        near = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[near] == key, self.at[near], -1).reshape(len(term), -1)

    def best(self, term: np.ndarray, weight: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the ``top`` best documents, and the positions read.
        ``term`` is ascending; a document's score sums weight times impact."""
        start, end = self.start[term], self.start[term + 1]
        full = end > start
        term, weight, start, end = term[full], weight[full], start[full], end[full]
        seen = [np.zeros(n + 1, bool) for n in end - start]  # one more: always a gap
        met = np.zeros(len(self.ids), bool)
        position = np.zeros(len(term), np.int64)  # the best positions
        docs, scores, step, read = np.zeros(0, np.int64), np.zeros(0, np.int64), STEP, 0
        while len(term):
            new = [self.doc[a + p: min(a + p + step, b)] for a, b, p in zip(start, end, position)]
            read += sum(map(len, new))
            fresh = np.unique(np.concatenate(new))
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            found = self.find(term, fresh)
            score = (np.where(found >= 0, self.impact[found], 0) * weight[:, None]).sum(0)
            for k, here in enumerate(found):
                seen[k][here[here >= 0] - start[k]] = True
                position[k] += seen[k][position[k]:].argmin()
            docs, scores = np.concatenate([docs, fresh]), np.concatenate([scores, score])
            order = np.lexsort((self.ids[docs], -scores))[:top]
            docs, scores = docs[order], scores[order]
            # A document not met lies below the best position, or is not in the list.
            left = start + position < end
            bound = int((self.impact[np.maximum(start + position - 1, start)] * weight)[left].sum())
            if not left.any() or (len(docs) == top and bound < scores[-1]):
                break
            step *= 2
        keep = scores > 0
        return self.ids[docs[keep]], scores[keep], read


def rank_documents(
    docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text",
    top: int = 20, query_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``top`` documents for each query: its id, ``rank`` (from 1), the document's
    id and ``score``, equal scores by ascending id.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z are lower-cased. A term found in few documents weighs more; its
    repeats in a document count less and less, and less in a long document. Scores
    are whole numbers above 0. Null or empty texts have no terms and rank nowhere;
    rows without an id are left out. Repeated documents rank each; a repeated query
    counts once, and an id with several texts gives a ranking for each. Empty tables
    give an empty result. Other columns are not read. The queries are sent to the
    workers, in several passes if they hold more than ``query_bytes``.
    """
    spark = docs.sparkSession
    docs = bound_batches(docs).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    queries = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text")).dropna().distinct()
    passes = math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / query_bytes)
    ranked = None
    for part in range(passes):
        chosen = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == part).orderBy("id", "text").collect()
        hashes, first = terms(pa.array([q.text for q in chosen], pa.string()))
        found = _rank(docs, [q.id for q in chosen], hashes, first, top)
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        return spark.createDataFrame([], f"`{query_id}` long, rank int, `{id}` long, score long")
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id), "score")


def _rank(docs: DataFrame, query_ids: list[int], hashes: np.ndarray, first: np.ndarray, top: int) -> DataFrame:
    known = np.unique(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found, offsets = terms(batch.column("text"))
            near = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[near] == found) if len(known) else np.zeros(0, int)
            doc = np.searchsorted(offsets, hit, "right") - 1
            pair, often = np.unique(doc * len(known) + near[hit], return_counts=True)
            at = np.searchsorted(pair, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.diff(offsets), pa.int64()),
                    pa.ListArray.from_arrays(at, pa.array((pair % max(len(known), 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(at, pa.array(often.astype(np.int32))),
                ],
                ["id", "n", "terms", "often"],
            )

    counted = stored(docs.mapInArrow(count, "id long, n long, terms array<int>, often array<int>"), "term-counts")
    total, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(known))], np.int64)
    asked = []
    for q, a, b in zip(query_ids, first, first[1:]):
        repeats = Counter(np.searchsorted(known, hashes[a:b]).tolist())
        mine = np.array(sorted(t for t in repeats if weight[t] > 0), np.int64)
        asked.append((q, mine, weight[mine] * np.array([repeats[t] for t in mine.tolist()], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
            lists = table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
            often = table.column("often").combine_chunks().flatten().to_numpy().astype(np.int64)
            long = 100 - 25 + 25 * n * total // max(length, 1)
            impact = 1_000_000_000 * often // (1000 * often + 12 * long[doc])
            block = Lists(ids, doc, lists.flatten().to_numpy().astype(np.int64), impact, len(known))
            best = [block.best(mine, w, top) for _, mine, w in asked]
            found, score = (np.concatenate([b[i] for b in best]) for i in (0, 1))
            number = np.repeat(np.arange(len(asked)), [len(b[0]) for b in best])
            query = np.array([q for q, _, _ in asked])[number]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query, number, found, score)], ["query", "number", "doc", "score"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= POSTINGS:
                yield answer(held)
                held, size = [], 0
        if size:
            yield answer(held)

    best = counted.where(F.size("terms") > 0).mapInArrow(search, "query long, number long, doc long, score long")
    order = Window.partitionBy("query", "number").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "benchmark", "item_id", "text"))
