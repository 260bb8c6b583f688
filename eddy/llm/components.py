"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest id among u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("_m"))
    return edges.join(least, "u").select("u", "v", F.least("u", "_m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """Map every id in ``edges`` (columns ``u`` and ``v``) to the smallest id it
    can reach, as ``node`` and ``component``.

    Alternates the large-star and small-star steps: each replaces edges to
    neighbours by edges to the smallest of them, so a component becomes a star
    after a logarithmic number of rounds and no row ever holds a whole
    component. Every round is written to the checkpoint folder. Null ids and
    self-links are ignored.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _smallest(large)
        edges = stored(
            small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).distinct(),
            "edges",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
