"""Relational helpers: global positions, null-aware NOT IN and skew-safe outer joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.sources.tables import materialize


def positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in a total ``order``.

    A window over the whole table would run in one task. Instead the table
    is range-partitioned and sorted by ``order`` (a distributed sort), cut
    from its lineage by writing it once, so that every later pass sees
    the same partitions, and each row's position is the number of rows in
    earlier partitions (one small row per partition, broadcast) plus its
    index within its own partition.
    """
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a window over it is tiny.
    offsets = counts.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    out = ordered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1) \
        .drop("_pid", "_mid", "_first", "_offset")


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` for which ``left_col NOT IN (SELECT right_col FROM right)``
    is true under SQL three-valued logic.

    One null on the right makes the predicate unknown for every row, so the
    result is empty; otherwise it is the anti join on the non-null values.
    The distinct right values are pre-aggregated before the anti join, and
    the null check is a one-row global aggregate.
    """
    values = right.select(F.col(right_col).alias("_v"))
    # One row: whether the list holds a null, and whether it is empty.
    flags = values.agg(F.max(F.col("_v").isNull().cast("int")).alias("_has_null"),
                       F.count(F.lit(1)).alias("_rows"))
    keys = values.where(F.col("_v").isNotNull()).distinct()
    kept = left.join(keys, left[left_col] == keys["_v"], "left_anti")
    # A null left value is unknown against any non-empty list.
    out = kept.crossJoin(F.broadcast(flags)).where(
        (F.coalesce(F.col("_has_null"), F.lit(0)) == 0)
        & (F.col(left_col).isNotNull() | (F.col("_rows") == 0))
    )
    return out.drop("_has_null", "_rows")


def full_outer_via_lookup(big: DataFrame, small: DataFrame, key: str, small_key_alias: str) -> DataFrame:
    """Full outer join of a large table with a small lookup table on ``key``.

    A full outer join cannot broadcast and shuffles the large side by a key
    that may be skewed. The same rows come from a left outer join of the
    large side (the lookup side broadcast by the planner when small) plus
    the lookup rows without any match, found by an anti join against the
    large side's pre-aggregated distinct keys.
    """
    matched = big.join(small, big[key] == small[small_key_alias], "left")
    keys = big.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = small.join(keys, small[small_key_alias] == keys["_k"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
