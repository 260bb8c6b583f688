"""Relational edge cases on small hand-built tables."""

from pyspark.sql import functions as F

from eddy.operators import keyed
from eddy.operators.relational import full_outer_via_lookup, not_in, positions
from eddy.operators.udaf import MEAN, TRUNCATED_MEAN, grouped, register_sql_mean
from eddy.plans import sensors


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    without_null = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert not_in(left, "k", with_null, "k").count() == 0
    assert sorted(r.k for r in not_in(left, "k", without_null, "k").collect()) == [2]
    assert not_in(left, "k", empty, "k").count() == 3
    # The anti join keeps both 2 and the null key.
    assert left.join(with_null.where("k is not null"), "k", "left_anti").count() == 2


def test_full_outer_via_lookup(spark):
    big = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, d int")
    small = spark.createDataFrame([(10, "x"), (40, "y")], "dk int, name string")
    rows = {(r.id, r.dk, r.name) for r in full_outer_via_lookup(big, small, "d", "dk").collect()}
    assert rows == {(1, 10, "x"), (2, None, None), (3, None, None), (None, 40, "y")}


def test_positions_follow_total_order(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5, None if i % 4 == 0 else float(i)) for i in range(40)],
                               "empno bigint, deptno int, sal double").repartition(5)
    order = [F.col("deptno").desc_nulls_last(), F.col("sal").asc_nulls_last(), F.col("empno").asc()]
    got = [r.empno for r in positions(df, order).orderBy("pos").collect()]
    want = [r.empno for r in df.orderBy(*order).collect()]
    assert got == want


def test_user_averages(spark):
    df = spark.createDataFrame([(1, 1.9), (1, 2.2), (1, None), (2, None), (None, 3.5)], "d int, sal double")
    typed = {r.d: r.m for r in grouped(df, ["d"], "sal", MEAN, "m").collect()}
    trunc = {r.d: r.m for r in grouped(df, ["d"], "sal", TRUNCATED_MEAN, "m").collect()}
    assert abs(typed[1] - 2.05) < 1e-12 and typed[2] is None and typed[None] == 3.5
    assert trunc[1] == 1.5 and trunc[2] is None and trunc[None] == 3.0
    register_sql_mean(spark, "trunc_mean_test")
    df.createOrReplaceTempView("avg_input")
    sql = {r.d: r.m for r in spark.sql("SELECT d, trunc_mean_test(sal) AS m FROM avg_input GROUP BY d").collect()}
    assert sql == trunc


def test_keyed_upsert_and_delete(spark):
    snap = spark.createDataFrame([("CA", "LA", 10), ("TX", "Dallas", 5), ("NY", "NYC", 8)],
                                 "state string, city string, population bigint")
    changes = spark.createDataFrame([
        (1, "UPSERT", "CA", "LA", 11), (2, "DELETE", "TX", "Dallas", None), (3, "UPSERT", "TX", "Austin", 3),
        (4, "DELETE", "ZZ", "None", None), (5, "UPSERT", "CA", "LA", None),
    ], "seq bigint, op string, state string, city string, population bigint")
    out = {(r.state, r.city): r.population for r in
           keyed.apply_changes(snap, changes, ["state", "city"], ["population"]).collect()}
    assert out == {("CA", "LA"): None, ("TX", "Austin"): 3, ("NY", "NYC"): 8}
    kept = keyed.delete_where(snap, F.col("city") == "Dallas")
    assert kept.count() == 2


def test_rolling_reduce_closed_form(spark):
    df = spark.createDataFrame([(1, "s", 100, 1.0), (2, "s", 200, 2.0), (3, "s", 300, 3.0)],
                               "seq bigint, sensor_id string, ts_ms bigint, temperature double")
    out = sensors.rolling_reduce(df, "sensor_id", "seq", "ts_ms", F.col("seq"))
    assert sorted((r.ts_ms, r.temperature) for r in out.collect()) == [(100, 1.0), (101, 2.0), (102, 3.0)]


def test_key_violations(spark):
    df = spark.createDataFrame([("CA", "LA"), ("CA", "LA"), (None, "X"), ("TX", "Austin")], "state string, city string")
    got = sorted((r.state or "", r.city, r.violation) for r in keyed.key_violations(df, ["state", "city"]).collect())
    assert got == [("", "X", "null_key"), ("CA", "LA", "duplicate_key"), ("CA", "LA", "duplicate_key")]
