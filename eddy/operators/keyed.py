"""Primary-key tables as set-based jobs: upserts, deletes, rule checks and snapshots.

A keyed table is a Parquet snapshot with declared key columns. A batch of
changes (``UPSERT`` or ``DELETE`` per key, ordered by ``seq``) produces the
next snapshot: only the last change per key matters, so the snapshot and the
changes are unioned and reduced per key with ``max_by`` over the change
order. This is one shuffle with map-side partial aggregation, so a key that
receives a large share of the changes is combined before the shuffle.

Snapshots are published copy-on-write: each version goes to a new folder and
a small marker naming it is written last, so readers never see a
half-written snapshot and the version being read is never overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import running

UPSERT = "UPSERT"
DELETE = "DELETE"


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: list[str], values: list[str],
                  seq: str = "seq", op: str = "op") -> DataFrame:
    """The snapshot after applying ``changes`` in ``seq`` order.

    An upsert sets the key's values (nulls included) and inserts missing
    keys; a delete removes the key if present. Snapshot rows rank below every
    change of their key.
    """
    base = snapshot.select(*keys, *values, F.lit(None).cast("bigint").alias("_order"),
                           F.lit(UPSERT).alias("_op"))
    delta = changes.select(*keys, *values, F.col(seq).cast("bigint").alias("_order"), F.col(op).alias("_op"))
    order = F.coalesce(F.col("_order"), F.lit(-(2**63)))
    state = F.struct(F.col("_op").alias("_op"), *[F.col(v).alias(v) for v in values])
    last = base.unionByName(delta).groupBy(*keys).agg(F.max_by(state, order).alias("_last"))
    return last.where(F.col("_last._op") == UPSERT).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def history(snapshot: DataFrame, changes: DataFrame, keys: list[str], values: list[str],
            seq: str = "seq", op: str = "op", time: str = "change_ms") -> DataFrame:
    """Every unbroken period in which a key had the same values.

    ``from_<seq>`` and ``from_<time>`` name the change that began it (null: the
    snapshot did), ``to_<seq>`` and ``to_<time>`` the one that ended it (null: it
    lasts). Changes that leave a key as it was are passed over. What a change met
    and what followed it are running aggregates per key, so a busy key's changes
    are divided among tasks.
    """
    start = -(2**63)
    base = snapshot.select(*keys, *values, F.lit(start).alias("_at"), F.lit(None).cast("bigint").alias("_time"), F.lit(True).alias("_there"))
    delta = changes.select(*keys, *[F.when(F.col(op) == UPSERT, F.col(v)).alias(v) for v in values], F.col(seq).alias("_at"),
                           F.col(time).alias("_time"), (F.col(op) == UPSERT).alias("_there"))
    rows = base.unionByName(delta).withColumn("_state", F.struct("_there", *values))
    bucket = running.order_bucket(rows, "_at", source=changes.select(F.col(seq).alias("_at")))
    if bucket is not None:
        bucket = F.when(F.col("_at") == start, -1).otherwise(bucket)
    met = running.running(rows, keys, ["_at"], bucket, [running.highest("_met", F.struct("_at", "_state"), inclusive=False)])
    before = F.coalesce(F.col("_met._state"), F.struct(F.lit(False).alias("_there"), *[F.lit(None).cast(rows.schema[v].dataType).alias(v) for v in values]))
    turns = met.where(~F.col("_state").eqNullSafe(before)).drop("_met", "_state").withColumn("_back", -(F.col("_at") + 1))
    ended = running.running(turns, keys, ["_back"], None if bucket is None else -bucket,
                            [running.lowest("_next", F.struct("_at", "_time"), inclusive=False)])
    began = F.when(F.col("_at") != start, F.col("_at"))
    return ended.where("_there").select(
        *keys, *values, began.alias(f"from_{seq}"), F.col("_time").alias(f"from_{time}"),
        F.col("_next._at").alias(f"to_{seq}"), F.col("_next._time").alias(f"to_{time}"))


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Rows that remain after ``DELETE ... WHERE predicate`` (unknown keeps the row)."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule (in order) whose condition is not true, else null."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is incomplete, or whose key occurs more than once."""
    missing = df.where(F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) == 1) \
        .withColumn("violation", F.lit("null_key"))
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    dupes = df.join(counted.drop("_n"), keys, "left_semi").withColumn("violation", F.lit("duplicate_key"))
    return missing.unionByName(dupes)


def create_table(spark: SparkSession, name: str, schema: str, keys: list[str], location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table with a declared primary key.

    Spark does not enforce keys; the key is recorded as a table property and
    loads are checked with :func:`key_violations` and the table's rules.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION '{location}' "
        f"TBLPROPERTIES ('primary_key' = '{','.join(keys)}')"
    )


class SnapshotStore:
    """Versioned snapshots of a keyed table under one root folder.

    ``publish`` writes a new version folder and only then an empty marker
    ``_published/<time>-<version>``; ``current`` reads the version of the
    newest marker. Nothing is overwritten or removed, so a reader of an older
    version is never disturbed and a failed write leaves no marker. A single
    writer is assumed. Paths go through the session's Hadoop file system, so
    any shared storage works.
    """

    MARKERS = "_published"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        fs, p = self._fs(f"{self.root}/{self.MARKERS}")
        if not fs.exists(p):
            return []
        names = sorted(st.getPath().getName() for st in fs.listStatus(p))
        return [n.split("-", 1)[1] for n in names]

    def current(self) -> DataFrame | None:
        versions = self.versions()
        return self.spark.read.parquet(f"{self.root}/{versions[-1]}") if versions else None

    def publish(self, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version, then mark it published.

        Sorting within files by the key lets Parquet statistics skip row
        groups on key lookups.
        """
        version = f"v{uuid.uuid4().hex[:16]}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        stamp = f"{time.time_ns():020d}"
        fs, marker = self._fs(f"{self.root}/{self.MARKERS}/{stamp}-{version}")
        fs.create(marker, False).close()
        return version
