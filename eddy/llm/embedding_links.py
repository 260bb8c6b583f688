"""Near-duplicate embeddings by an inverted file with product quantisation.

Vectors are compared within their label only. Each is assigned to the nearest
of a set of coarse centroids, its inverted list, and the residual is coded
subspace by subspace. A query looks into every list that can hold a partner,
estimates all similarities there from lookup tables, and compares exactly where
the estimate and the vector's own coding error leave a link possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.storage import stored
from eddy.sources.tables import load

CODEWORDS = 64
SUBSPACE = 8
#: Members, and queries, of a list that meet in one task.
BLOCK = 4096
LIST_SIZE = 512
MOST_LISTS = 4096
#: Standard deviations of a random difference that probing allows for.
DEVIATIONS = 4
#: Equal for equal vectors of a label.
KEY = ["label", "k1", "k2"]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(1) / 2
    return np.concatenate([(x[i: i + 2048] @ centres.T - half).argmax(1) for i in range(0, len(x), 2048)] or [np.zeros(0, int)])


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        at = _nearest(x, centres)
        order = np.argsort(at, kind="stable")
        used, first = np.unique(at[order], return_index=True)
        centres[used] = np.add.reduceat(x[order], first) / np.diff(np.append(first, len(x)))[:, None]
    return centres


@dataclass
class Index:
    lists: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 0) -> Index:
        rng = np.random.default_rng(seed)
        centres = k_means(sample, lists, rng)
        rest = sample - centres[_nearest(sample, centres)]
        starts = range(0, sample.shape[1], SUBSPACE)
        return cls(centres, [k_means(rest[:, s: s + SUBSPACE], CODEWORDS, rng) for s in starts])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, residual codes and coding error of each vector."""
        at = _nearest(x, self.lists)
        rest = x - self.lists[at]
        codes = np.stack([_nearest(rest[:, i * SUBSPACE: (i + 1) * SUBSPACE], b) for i, b in enumerate(self.books)], 1)
        coded = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        return at, codes.astype(np.uint8), np.linalg.norm(rest - coded, axis=1)

    def probes(self, x: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list) such that a partner may lie in the list.

        A partner differs from x by at most r = sqrt(2 - 2 cosine). It is in list j
        rather than in x's own list i only if that difference, along the line
        between the two centroids, outweighs x's lead; along any one line a
        difference without preferred direction has standard deviation r / sqrt(d)."""
        reach = min(1.0, DEVIATIONS / np.sqrt(x.shape[1])) * np.sqrt(2 - 2 * cosine)
        square = (self.lists**2).sum(1)
        score = x @ self.lists.T - square / 2
        own, row = np.unique(score.argmax(1), return_inverse=True)
        apart = np.sqrt(np.maximum(square[own][:, None] + square - 2 * self.lists[own] @ self.lists.T, 0))
        return np.nonzero(score.max(1, keepdims=True) - score <= reach * apart[row])

    def estimate(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Similarity of each x to each coded member of list ``at``."""
        out = np.repeat((x @ self.lists[at])[:, None], len(codes), 1)
        for i, book in enumerate(self.books):
            out += (x[:, i * SUBSPACE: (i + 1) * SUBSPACE] @ book.T)[:, codes[:, i]]
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array(column.flatten()).reshape(len(column), -1).astype(np.float64)


def _join_stars(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each position reaches over the links (a, b)."""
    label = ids.copy()
    while True:
        old = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (label == old).all():
            return label


def _search(index: Index, cosine: float):
    """Compare the queries and members that one task has of a list."""

    def run(table: pa.Table) -> pa.Table:
        at = table.column("list")[0].as_py()
        table = table.sort_by("node")
        ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        asks = table.column("asks").to_numpy()
        x = _unit(_matrix(table.column("vector")))
        queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
        _, codes, error = index.encode(x[members]) if len(members) else (None, np.zeros((0, len(index.books)), np.uint8), np.zeros(0))
        links, pairs = np.zeros(len(ids), np.int64), []
        for start in range(0, len(queries) if len(members) else 0, 256):
            q = queries[start: start + 256]
            i, j = np.nonzero(index.estimate(x[q], at, codes) + error >= cosine - 1e-9)
            exact = np.concatenate([
                np.einsum("ij,ij->i", x[q[i[k: k + 65536]]], x[members[j[k: k + 65536]]]) for k in range(0, len(i), 65536)
            ] or [np.zeros(0)])
            i, j = q[i], members[j]
            linked = (exact >= cosine) & (ids[i] != ids[j])
            i, j = i[linked], j[linked]
            np.add.at(links, i, copies[j])
            pairs.append((i, j))
        a, b = (np.concatenate([p[side] for p in pairs] or [np.zeros(0, int)]) for side in (0, 1))
        reached = _join_stars(a, b, ids)
        keep = (links > 0) | (reached != ids)
        return pa.table({"node": ids[keep], "links": links[keep], "reached": reached[keep]})

    return run


def _linked(nodes: DataFrame, cosine: float, sample: int) -> DataFrame:
    """``n`` and ``c`` (links and component) of distinct vectors of one length."""
    spark = nodes.sparkSession
    total = nodes.count()
    chosen = [r.vector for r in nodes.orderBy("k1", "k2", "label").limit(sample).select("vector").collect()]
    index = Index.fit(
        _unit(np.array(chosen)) if chosen else np.ones((1, 1)), min(max(1, total // LIST_SIZE), MOST_LISTS, max(1, len(chosen) // 8))
    )
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                x = _unit(_matrix(batch.column("vector")))
                at = _nearest(x, shared.value.lists)
                i, lists = shared.value.probes(x, cosine)
                for take, where, asks in ((np.arange(len(x)), at, False), (i, lists, True)):
                    out = batch.take(pa.array(take))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(where, pa.int64()), pa.array(np.full(len(take), asks))], [*out.schema.names, "list", "asks"]
                    )

    kind = nodes.schema["label"].dataType.simpleString()
    placed = stored(
        nodes.select("label", "node", "copies", "vector")
        .mapInArrow(place, f"label {kind}, node long, copies long, vector array<double>, list long, asks boolean"),
        "lists",
    )
    # A long list is divided into blocks; each block of queries meets each block of members.
    sizes = placed.groupBy("label", "list").agg(
        F.ceil(F.sum(F.col("asks").cast("int")) / BLOCK).alias("q"), F.ceil(F.sum((~F.col("asks")).cast("int")) / BLOCK).alias("m")
    ).where("q > 0 and m > 0")
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    mine = lambda n: F.array(F.pmod(F.xxhash64("node"), F.col(n)))
    met = (
        placed.join(sizes, ["label", "list"])
        .withColumn("qb", F.explode(F.when(F.col("asks"), mine("q")).otherwise(upto("q"))))
        .withColumn("mb", F.explode(F.when(F.col("asks"), upto("m")).otherwise(mine("m"))))
        .drop("q", "m")
    )

    def search(table: pa.Table) -> pa.Table:
        return _search(shared.value, cosine)(table)

    found = stored(met.groupBy("label", "list", "qb", "mb").applyInArrow(search, "node long, links long, reached long"), "links")
    joined = components(found.select(F.col("node").alias("u"), F.col("reached").alias("v")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        nodes.select(*KEY, "node", "copies").join(links, "node", "left").join(joined, "node", "left")
        .select(*KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c"), F.lit(True).alias("ok"))
    )


def link_embeddings(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93, sample: int = 20_000,
) -> DataFrame:
    """Per row its id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id it reaches by links) and ``kept`` (it is that id).

    Rows link when their labels are equal and the cosine, in double precision, is
    at least ``cosine``. Rows link with nothing if the label or vector is null, or the
    vector is empty, zero or has null or non-finite components. Only vectors of one
    length are compared. Equal vectors are compared once and counted each. Each length
    has its own index, fitted to at most ``sample`` distinct vectors, chosen by hash;
    every vector is indexed. An empty table gives an empty result; other columns are not read.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    sound = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector"), "ok": F.coalesce(sound, F.lit(False))})
    usable = rows.where("ok and id is not null and label is not null")
    result = None
    for length in sorted(r.d for r in usable.select(F.size("vector").alias("d")).distinct().collect()):
        nodes = stored(
            usable.where(F.size("vector") == length).groupBy(*KEY)
            .agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
            "vectors",
        )
        found = _linked(nodes, cosine, sample)
        result = found if result is None else result.unionByName(found)
    if result is None:
        result = usable.select(*KEY, F.lit(0).alias("n"), F.col("id").alias("c"), "ok")
    return rows.select("id", *KEY, "ok").join(result, [*KEY, "ok"], "left").select(
        F.col("id").alias(id), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("c", "id").cast("long").alias("component_id"), F.coalesce(F.coalesce("c", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate family of every stored embedding."""
    return link_embeddings(load(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
