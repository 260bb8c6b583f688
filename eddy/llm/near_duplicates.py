"""Near-duplicate documents by an n-gram Jaccard join over a token-group matrix.

A document is its set of word shingles. Documents with the same set are one
node. Similar nodes are partitioned into small groups around a leader, and a
matrix of tokens against groups tells which groups a query can match at all:
a partner at similarity t shares at least t of the query's tokens, so a group
whose token union covers fewer is never opened. Opened groups are compared
set by set, so a reported link is always exact.

To keep the matrix small, it holds a consistent sample of tokens: those whose
hash lies below a cut that depends on the set's size only. Sets of up to
``SAMPLE`` tokens are in it whole. The overlap asked of a sampled set is
``DEVIATIONS`` standard deviations below what a partner at the similarity has
on average, so that chance hides none (once in a billion pairs at the very
limit); the union bound and the comparison itself use whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eddy.llm.components import components
from eddy.llm.storage import bound_batches, stored
from eddy.llm.words import BASE, blocks, mix, shingles, text_buffer
from eddy.sources.tables import load

SAMPLE = 64
DEVIATIONS = 6
#: Tokens of the members of a group, and of the queries that one task compares with it.
GROUP_TOKENS = 200_000
TOP = float(1 << 63)


def _cut(n):
    """Sampled tokens lie below this; for Python numbers and arrays."""
    return np.minimum(1.0, SAMPLE / np.maximum(n, 1)) * TOP


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _signed(values))


def _describe(width: int):
    """Per text: size of its set, a 128-bit key of the set, sampled tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            tokens, begin = shingles(*text_buffer(batch.column(1)), width)
            n = np.diff(begin)
            sums = np.zeros((2, len(tokens) + 1), np.uint64)
            np.cumsum(mix(tokens), out=sums[0, 1:])
            np.cumsum(mix(tokens * np.uint64(BASE)), out=sums[1, 1:])
            keys = sums[:, begin[1:]] - sums[:, begin[:-1]]
            tokens = tokens >> np.uint64(1)
            kept = tokens < np.repeat(_cut(n), n)
            inside = np.concatenate([[0], np.cumsum(kept)])[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), _signed(keys[0]), _signed(keys[1]), _lists(tokens[kept], inside)],
                ["id", "n", "k1", "k2", "sample"],
            )

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            tokens, begin = shingles(*text_buffer(batch.column(1)), width)
            sets = [tokens[a:b].tobytes() for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "tokens"])

    return run


def _similar(shared, a, b, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def _check_leaders(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes = [], []
            for mine, other in zip(batch.column("tokens"), batch.column("leader_tokens")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (mine, other))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                sizes.append(len(a))
                linked.append(bool(_similar(shared, len(a), len(b), percent)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("leader"), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64())],
                ["node", "leader", "linked", "n"],
            )

    return run


def _open_groups(percent: int):
    """Compare queries with one group: first with its token union, then, where
    that can suffice, with each member."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tokens")]
        is_query = table.column("is_query").to_numpy()
        connected = table.column("linked")[0].as_py()
        members = np.flatnonzero(~is_query)
        u, v = [], []
        if len(members):
            sizes = np.array([len(sets[i]) for i in members])
            union, cell = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            owner = np.repeat(np.arange(len(members)), sizes)
            for q in np.flatnonzero(is_query):
                at = np.minimum(np.searchsorted(union, sets[q]), len(union) - 1)
                found = at[union[at] == sets[q]]
                if 100 * len(found) < percent * len(sets[q]):
                    continue
                marked = np.zeros(len(union), bool)
                marked[found] = True
                shared = np.bincount(owner[marked[cell]], minlength=len(members))
                hits = members[_similar(shared, sizes, len(sets[q]), percent)]
                hits = hits[nodes[hits] != nodes[q]]
                hits = hits[:1] if connected else hits  # members of a linked group are one component already
                u += [nodes[q]] * len(hits)
                v += nodes[hits].tolist()
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Sampled tokens of the nodes of which enough tokens occur elsewhere.

    A partner can have more tokens than a query, and so a lower cut; ``strict``
    tokens of the query are in the sample of any partner that has them."""
    share = percent / 100
    rate = F.least(F.lit(1.0), SAMPLE * share / F.col("n"))
    limit = rate * TOP
    sampled = F.size(F.filter("sample", lambda t: t < limit))
    enough = share * sampled - DEVIATIONS * F.sqrt(share * (1 - share) * sampled * (1 - rate))
    tokens = classes.select("node", F.explode("sample").alias("token"), limit.alias("_limit")).select(
        "node", "token", (F.col("token") < F.col("_limit")).alias("strict")
    )
    wanted = classes.select(
        "node", F.greatest(F.lit(1), F.ceil(enough - 1e-6)).alias("enough"), F.size("sample").alias("size")
    )
    frequent = tokens.groupBy("token").agg(F.count("*").alias("found")).where("found > 1")
    shared = tokens.join(frequent, "token")
    strong = (
        shared.groupBy("node").agg(F.sum(F.col("strict").cast("int")).alias("own"), F.count("*").alias("all"))
        .join(wanted, "node").where("own >= enough")
        .select("node", "own", "enough", (F.col("all") / F.col("size")).alias("score"))
    )
    return shared.join(strong, "node")


def links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``u``, ``v``) that connect exactly the nodes which pairs at or above
    the similarity connect; pairs already joined through a leader are not listed."""
    tokens = stored(_candidates(classes, percent), "tokens")
    # The document that shares most of its tokens leads: in a family of edited copies, the original.
    best = tokens.groupBy("token").agg(F.max(F.struct("score", (-F.col("node")).alias("lead"))).alias("b"))
    leaders = (
        tokens.select("node", "token").join(best, "token")
        .groupBy("node", (-F.col("b.lead")).alias("leader")).agg(F.count("*").alias("c"))
        .groupBy("node").agg(F.max(F.struct("c", (-F.col("leader")).alias("lead"))).alias("b"))
        .select("node", (-F.col("b.lead")).alias("leader"))
    )
    leaders = stored(leaders, "leaders")
    sets = stored(
        docs.join(leaders.select(F.col("node").alias("id")), "id", "left_semi").select("id", "text")
        .mapInArrow(_whole_sets(width), "node long, tokens binary"),
        "sets",
    )
    stars = stored(
        leaders.join(sets, "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("tokens").alias("leader_tokens")), "leader")
        .mapInArrow(_check_leaders(percent), "node long, leader long, linked boolean, n long"),
        "stars",
    )
    sizes = stars.groupBy("leader", "linked").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    groups = stored(
        stars.join(sizes, ["leader", "linked"])
        .select("node", "leader", "linked", "n", F.xxhash64("leader", "linked", F.pmod(F.xxhash64("node"), "parts")).alias("g")),
        "groups",
    )
    placed = tokens.join(groups, "node")
    matrix = placed.select("token", "g", F.col("leader").alias("g_leader")).distinct()
    # Linked nodes need only look into groups of other leaders.
    mixed = matrix.groupBy("token").agg((F.min("g_leader") < F.max("g_leader")).alias("mixed"))
    rarest = Window.partitionBy("node").orderBy("found", "token")
    probes = (
        placed.where("strict").withColumn("rank", F.row_number().over(rarest))
        .where("rank <= own - enough + 1").join(mixed, "token").where("mixed or not linked")
        .select("node", "n", "token", "leader", "linked")
    )
    chosen = stored(
        probes.join(matrix, "token")
        .where("leader < g_leader or (leader = g_leader and not linked)").select("node", "n", "g").distinct(),
        "opened",
    )
    salts = chosen.groupBy("g").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("salts"))
    kinds = groups.groupBy("g").agg(F.first("linked").alias("linked"))
    queries = (
        chosen.join(salts, "g").join(kinds, "g")
        .select("node", "g", F.pmod(F.xxhash64("node"), "salts").alias("salt"), "linked", F.lit(True).alias("is_query"))
    )
    members = groups.join(salts, "g").select(
        "node", "g", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), "linked", F.lit(False).alias("is_query")
    )
    opened = (
        queries.unionByName(members).join(sets, "node")
        .groupBy("g", "salt").applyInArrow(_open_groups(percent), "u long, v long")
    )
    return stars.where("linked and node <> leader").select(F.col("node").alias("u"), F.col("leader").alias("v")).unionByName(opened)


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Link texts whose sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100 and return, for each row, its id, ``n_shingles``
    and ``component_id``, the smallest id it can reach by links.

    A-Z are lower-cased and words are runs without ASCII white space. A text with
    fewer words than ``width`` has one shingle. Null, empty and blank texts have
    none and link with nothing; repeated rows each stay, and rows that share an id
    count as one document. A row without an id is its own, with a null component.
    An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    docs = bound_batches(docs).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(
        docs.mapInArrow(_describe(width), "id long, n long, k1 long, k2 long, sample array<long>"), "described"
    )
    key = ["n", "k1", "k2"]
    classes = stored(
        described.where("n > 0 and id is not null").groupBy(*key)
        .agg(F.min("id").alias("node"), F.first("sample").alias("sample")),
        "classes",
    )
    found = components(links(docs, classes, width, percent))
    nodes = classes.select(*key, "node").join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    return described.select("id", *key).join(nodes, key, "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate family of every document."""
    return near_duplicates(load(spark, data_dir, "documents", "doc_id", "text"))
