"""Exact highest inner products by dual-tree search in cover trees.

Queries and data lie in the same tree. Its upper nodes come from one nested net of
centres: a few of them gather queries into groups, all of them gather data. Spark
pairs a group with every data node that may hold a better partner than the group's
worst score so far. Each pair grows the lower levels over its queries and data
together and walks them in pairs of nodes, leaving out those that cannot improve
any list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.storage import bound_batches, stored
from eddy.llm.vectors import padded, sound
from eddy.sources.tables import load

#: Bytes of the data, and of the queries, that one task compares.
DATA_BYTES = 4 << 20
QUERY_BYTES = 2 << 20
#: Rows of a node that is not divided, and most children of one that is.
LEAF = 256
CHILDREN = 64
#: Allows for rounding where bounds are compared.
SLACK = 1 + 1e-9


def net(x: np.ndarray, size: int, reach: float = 0.0, first: int = 0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Up to ``size`` rows of ``x``, each the farthest from those before it, until
    all rows lie within ``reach``; any first few of them are a coarser net. Also the
    nearest of them, and its distance, for every row."""
    chosen, nearest = [first], np.zeros(len(x), int)
    away = np.linalg.norm(x - x[first], axis=1)
    while len(chosen) < size and away.max() > reach:
        chosen.append(int(away.argmax()))
        new = np.linalg.norm(x - x[chosen[-1]], axis=1)
        nearest[new < away] = len(chosen) - 1
        away = np.minimum(away, new)
    return chosen, nearest, away


@dataclass
class Node:
    """Queries and data around ``centre``, and how far each kind reaches."""

    centre: np.ndarray
    queries: np.ndarray
    data: np.ndarray
    query_reach: float
    data_reach: float
    children: list[Node] = field(default_factory=list)


def grow(x: np.ndarray, asks: np.ndarray, rows: np.ndarray, first: int = 0) -> Node:
    """A cover tree over ``rows`` of ``x``. Children lie farther than half the
    node's radius from each other and cover its rows within that. A node whose rows
    no ``CHILDREN`` centres cover stays whole."""
    away = np.linalg.norm(x[rows] - x[rows[first]], axis=1)
    mine = asks[rows]
    node = Node(x[rows[first]], rows[mine], rows[~mine], away[mine].max(initial=0), away[~mine].max(initial=0))
    if len(rows) > LEAF and away.max() > 0:
        chosen, nearest, left = net(x[rows], CHILDREN, away.max() / 2, first)
        if left.max() <= away.max() / 2:
            for k, c in enumerate(chosen):
                members = np.flatnonzero(nearest == k)
                node.children.append(grow(x, asks, rows[members], int(np.searchsorted(members, c))))
    return node


class Best:
    """The ``top`` highest scores of each query, ties to the smaller id."""

    def __init__(self, floor: np.ndarray, top: int):
        self.floor, self.top = floor.copy(), top
        self.found = [np.zeros(0, np.int64)] * 3  # query, score, id

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(c) for c in zip(self.found, (query, score, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        start = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(start, np.diff(start, append=len(query)))
        keep = rank < self.top
        last = rank == self.top - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.found = [query[keep], score[keep], ids[keep]]


def search(x: np.ndarray, asks: np.ndarray, ids: np.ndarray, floor: np.ndarray, top: int) -> Best:
    """For the rows of ``x`` that ask, their best partners among the others.

    ``floor`` is a score that ``top`` partners of a row are known to reach; lower
    ones are not returned."""
    exact = x.astype(np.float64)
    # Whole numbers are exact as doubles while no sum of products can pass 2**53.
    whole = exact if len(x) == 0 or float((exact**2).sum(1).max()) < 2**53 else x
    best = Best(floor, top)

    def bound(a: Node, b: Node) -> float:
        p, q = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        return float(a.centre @ b.centre) + a.query_reach * q + b.data_reach * p + a.query_reach * b.data_reach + (SLACK - 1) * (p + a.query_reach) * (q + b.data_reach)

    def compare(a: Node, b: Node) -> None:
        for start in range(0, len(b.data), 2048):
            data = b.data[start: start + 2048]
            for at in range(0, len(a.queries), 512):
                mine = a.queries[at: at + 512]
                scores = whole[mine] @ whole[data].T
                i, j = np.nonzero((scores >= best.floor[mine][:, None]) & (ids[mine][:, None] != ids[data]))
                best.add(mine[i], scores[i, j].astype(np.int64), ids[data[j]])

    root = grow(exact, asks, np.arange(len(x)))
    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        if not len(a.queries) or not len(b.data) or bound(a, b) < best.floor[a.queries].min():
            continue
        if a.children and (not b.children or a.query_reach >= b.data_reach):
            stack += [(c, b) for c in a.children]
        elif b.children:
            stack += sorted(((a, c) for c in b.children), key=lambda pair: bound(*pair))
        else:
            compare(a, b)
    return best


def nearest_products(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", every: int = 50, top: int = 5, scale: int = 256, sample: int = 20_000,
) -> DataFrame:
    """The ``top`` rows with the highest inner product for each row whose id is
    divisible by ``every``: ``query_id``, ``rank`` (from 1), the partner's id and the
    ``score``, ties to the smaller id.

    Every component c enters as floor(scale c), so scores are exact whole numbers.
    All other rows are candidates. Rows without an id, and vectors that are null or
    hold null or non-finite components, take no part. A shorter vector ends in
    zeros. Repeated rows are candidates each but ask once; a row never answers its
    own id. Components too large for a score to fit a long count as the largest that
    fits. Up to ``sample`` rows, chosen by hash, give the tree's upper centres and
    first lower limits of the scores. An empty table gives an empty result; other
    columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & sound("v"))
    size = rows.agg(F.max(F.size("v"))).first()[0] or 1
    most = float(math.isqrt((2**63 - 1) // size) // 2)
    x = F.transform("v", lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(most)), F.lit(-most))))
    rows = stored(bound_batches(rows).select("id", x.alias("x"), (F.pmod("id", F.lit(every)) == 0).alias("asks")), "whole-vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    schema = f"query_id long, rank int, `{id}` long, score long"
    if not queries:
        return spark.createDataFrame([], schema)
    chosen = rows.orderBy(F.xxhash64("id", "x"), "id").select("id", "x").limit(sample).toArrow()
    seen, seen_ids = padded(chosen.column("x"), size).astype(np.float64), chosen.column("id").to_numpy()
    data_rows, query_rows = max(1, DATA_BYTES // (8 * size)), max(1, QUERY_BYTES // (8 * size))
    order, _, _ = net(seen, min(-(-total // data_rows), max(1, len(seen) // 8)))
    centres, coarse = seen[order], min(len(order), -(-queries // query_rows))
    shared = spark.sparkContext.broadcast((seen, seen_ids, centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, seen_ids, centres = shared.value
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                x = padded(batch.column("x"), size).astype(np.float64)
                apart = np.sqrt(np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0))
                asks, ids = np.asarray(batch.column("asks")), batch.column("id").to_numpy()
                near = apart.argmin(1)
                floor = np.full(len(x), -(2.0**62))
                mine = np.flatnonzero(asks)
                if len(mine) and len(seen) > top:
                    scores = np.where(ids[mine][:, None] == seen_ids, -(2.0**62), x[mine] @ seen.T)
                    floor[mine] = np.partition(scores, -top, axis=1)[:, -top]
                group = np.where(asks, apart[:, :coarse].argmin(1), -1)
                columns = [near, apart[np.arange(len(x)), near], group, apart[np.arange(len(x)), np.maximum(group, 0)], floor]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("x"), *map(pa.array, columns)], ["id", "x", "node", "away", "query_node", "query_away", "floor"]
                )

    placed = stored(
        rows.mapInArrow(place, "id long, x array<long>, node long, away double, query_node long, query_away double, floor double"), "placed"
    )
    asking = placed.where("query_node >= 0").select("id", "x", "query_node", "query_away", "floor").distinct()

    def divided(members: DataFrame, node: str, most: int, name: str) -> DataFrame:
        """A node with too many rows becomes several with the same centre."""
        counts = members.groupBy(node).agg(F.ceil(F.count("*") / most).alias("_parts"))
        return members.join(counts, node).withColumn(name, F.struct(node, F.pmod(F.xxhash64("id", "x"), "_parts").alias("part"))).drop("_parts")

    data = divided(placed.select("id", "x", "node", "away"), "node", data_rows, "tree")
    asking = divided(asking, "query_node", query_rows, "group")
    trees = data.groupBy("tree").agg(F.max("away").alias("reach"))
    groups = asking.groupBy("group").agg(F.max("query_away").alias("query_reach"), F.min("floor").alias("worst"))
    groups = groups.withColumn("g", F.row_number().over(Window.orderBy("group")) - 1)
    count = groups.count()

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value[2]
        norm = np.linalg.norm(centres, axis=1)
        for batch in batches:
            a, b = (batch.column(c).field(0).to_numpy() for c in ("group", "tree"))
            p, q, worst = (batch.column(c).to_numpy() for c in ("query_reach", "reach", "worst"))
            bound = np.einsum("ij,ij->i", centres[a], centres[b]) + p * norm[b] + q * norm[a] + p * q
            bound += (SLACK - 1) * (norm[a] + p) * (norm[b] + q)
            yield batch.filter(pa.array(bound >= worst)).select(["group", "tree"])

    part = "struct<{}:long,part:long>"
    pairs = stored(
        trees.withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(groups, "g")
        .select("group", "tree", "query_reach", "reach", "worst")
        .mapInArrow(promising, f"group {part.format('query_node')}, tree {part.format('node')}"),
        "pairs",
    )

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        x = np.concatenate([padded(left.column("q"), size), padded(right.column("x"), size)])
        ids = np.concatenate([left.column("query").to_numpy(), right.column("id").to_numpy()])
        floor = np.concatenate([left.column("floor").to_numpy(), np.zeros(len(right))])
        best = search(x, np.arange(len(x)) < len(left), ids, floor, top)
        query, score, partner = best.found
        key = left.column("key").combine_chunks().take(pa.array(query))
        return pa.table({"query_id": ids[query], "key": key, "partner": partner, "score": score})

    asks = asking.select("group", F.col("id").alias("query"), F.col("x").alias("q"), "floor", F.xxhash64("x").alias("key")).join(pairs, "group").groupBy("group", "tree")
    found = asks.cogroup(data.select("tree", "id", "x").join(pairs, "tree").groupBy("group", "tree")).applyInArrow(
        meet, "query_id long, key long, partner long, score long"
    )
    ranked = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "partner")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select(
        "query_id", "rank", F.col("partner").alias(id), "score"
    )


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth stored embedding."""
    return nearest_products(load(spark, data_dir, "embeddings", "vec_id", "embedding"))
