"""Totals over trees of any depth, such as everyone below a manager.

Each row names its parent. Pointers double in length every round: after k rounds a row
knows its ancestor 2**k levels up and the totals of everything less than 2**k levels
below it. A tree of depth d takes about log2(d) rounds, each a grouped sum and two
joins, and no row ever holds a list of ancestors or descendants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.sources.tables import materialize


def _climb(rows: DataFrame, n: int) -> DataFrame:
    """``level``, ``size`` and ``total`` (itself included) of every row. Rows whose way
    up never ends keep a non-null ``up``; after more than ``n`` levels it must be a circle."""
    length = 1
    while length <= 2 * n and not rows.where("up is not null").isEmpty():
        above = rows.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("level").alias("_level"))
        below = rows.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_size"), F.sum("total").alias("_total"))
        rows = materialize(rows.join(above, "up", "left").join(below, "id", "left").select(
            "id", F.col("_up").alias("up"), (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level"),
            (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total")))
        length *= 2
    return rows


def roll_up(df: DataFrame, id: str, parent: str, value: str) -> DataFrame:
    """For every row: ``level`` (rows above it), ``size`` (rows below it, over all levels)
    and ``total`` (sum of their ``value``; its own is not part of it).

    Ids are unique. A parent that is null or no row's id is none. Where the way up runs
    into a circle, ``level`` is null; a row on a circle has all others that lead to the
    circle below it. A null value counts as 0.
    """
    rows = df.select(F.col(id).alias("id"), F.col(parent).alias("_parent"), F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"))
    ids = rows.select(F.col("id").alias("_parent"), F.col("id").alias("up"))
    rows = materialize(rows.join(ids, "_parent", "left").select("id", "up", "value"))
    n = rows.count()

    def start(rows: DataFrame) -> DataFrame:
        return rows.select("id", "up", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("level"), F.lit(1).cast("long").alias("size"), F.col("value").alias("total"))

    done = _climb(start(rows), n)
    endless = done.where("up is not null")
    if endless.isEmpty():
        found = done.select("id", F.col("level").cast("int").alias("level"), "size", "total")
    else:
        # After so many steps every endless way is on its circle. Cut the circles open,
        # so that their rows become roots, and add up each circle.
        circle = materialize(endless.select(F.col("up").alias("id")).distinct())
        opened = rows.join(circle.withColumn("_on", F.lit(True)), "id", "left")
        trees = _climb(start(opened.select("id", F.when(F.col("_on").isNull(), F.col("up")).alias("up"), "value")), n)
        ring = materialize(rows.join(circle, "id").select("id", "up", F.col("id").alias("name")))
        length, members = 1, ring.count()
        while length <= members:
            ahead = ring.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("name").alias("_name"))
            ring = materialize(ring.join(ahead, "up").select("id", F.col("_up").alias("up"), F.least("name", "_name").alias("name")))
            length *= 2
        rings = ring.select("id", "name").join(trees.select("id", "size", "total"), "id")
        whole = rings.groupBy("name").agg(F.sum("size").alias("_size"), F.sum("total").alias("_total"))
        found = (
            trees.join(rings.select("id", "name").join(whole, "name"), "id", "left")
            .join(endless.select("id", F.lit(True).alias("_endless")), "id", "left")
            .select("id", F.when(F.col("_endless").isNull(), F.col("level")).cast("int").alias("level"),
                    F.coalesce("_size", "size").alias("size"), F.coalesce("_total", "total").alias("total"))
        )
    return found.join(rows.select("id", "value"), "id").select(
        F.col("id").alias(id), "level", (F.col("size") - 1).alias("size"), F.when(F.col("size") > 1, F.col("total") - F.col("value")).otherwise(0.0).alias("total"))
