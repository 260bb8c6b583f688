"""The two-level running aggregate equals a brute-force prefix scan."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.operators import running

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60,
)


def brute(data):
    seen: dict[str, list] = {}
    out = []
    for seq, (k, v) in enumerate(data):
        prev = seen.setdefault(k, [])
        vals = [x for x in prev if x is not None]
        incl = vals + ([v] if v is not None else [])
        out.append((seq, len(prev) + 1, sum(incl) if incl else None, min(incl) if incl else None,
                    max(vals) if vals else None))
        prev.append(v)
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 7), st.sampled_from(["1", "5", "1000"]))
def test_running_matches_prefix_scan(spark, data, width, hot_rows):
    # Keys with more than hot_rows rows are sliced; the others are not.
    spark.conf.set(running.ROWS_PER_BUCKET_KEY, hot_rows)
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)], "seq bigint, k string, v int")
    bucket = F.floor(F.col("seq") / width).cast("bigint")
    out = running.running(df, ["k"], ["seq"], bucket, [
        running.count("n"), running.total("s", F.col("v")), running.lowest("lo", F.col("v")),
        running.highest("hi_before", F.col("v"), inclusive=False),
    ])
    got = sorted((r.seq, r.n, r.s, r.lo, r.hi_before) for r in out.collect())
    spark.conf.unset(running.ROWS_PER_BUCKET_KEY)
    assert got == brute(data)


def test_null_key_can_be_hot(spark):
    spark.conf.set(running.ROWS_PER_BUCKET_KEY, "2")
    try:
        df = spark.createDataFrame([(i, None if i % 3 else "a") for i in range(12)], "seq bigint, k string")
        out = running.row_number(df, ["k"], ["seq"], F.floor(F.col("seq") / 4).cast("bigint"))
        got = sorted((r.k or "", r.seq, r.n) for r in out.collect())
    finally:
        spark.conf.unset(running.ROWS_PER_BUCKET_KEY)
    nulls = [s for s in range(12) if s % 3]
    assert [n for k, s, n in got if k == ""] == list(range(1, len(nulls) + 1))


def test_global_running_max_without_keys(spark):
    data = [(i, v) for i, v in enumerate([5, None, 3, 9, 1, 9, 12, None, 0])]
    df = spark.createDataFrame(data, "seq bigint, v int")
    out = running.running(df, [], ["seq"], F.floor(F.col("seq") / 2).cast("bigint"),
                          [running.highest("m", F.col("v"), inclusive=False)])
    got = dict((r.seq, r.m) for r in out.collect())
    expect = pd.Series([v for _, v in data], dtype="float").cummax().ffill().shift(1)
    for seq, m in got.items():
        e = expect.iloc[seq]
        assert (m is None and pd.isna(e)) or m == e


def test_order_bucket_is_monotone(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "seq")
    b = running.order_bucket(df, "seq", per_bucket=100)
    vals = [r[0] for r in df.orderBy("seq").select(b).collect()]
    assert vals == sorted(vals) and len(set(vals)) == 10


def test_slices_follow_the_rows_past_a_far_off_value(spark):
    """One value a million times as far as all others leaves them in slices of about equal size."""
    df = spark.range(5000).selectExpr("id AS seq", "if(id = 77, 10000000000, id) AS ms")
    bucket = running.order_bucket(df, "ms", per_bucket=100)
    sizes = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert max(sizes) <= 400 and len(sizes) >= 25
    ordered = df.orderBy("ms").select(bucket.alias("b")).collect()
    assert all(a.b <= b.b for a, b in zip(ordered, ordered[1:]))


@settings(max_examples=5, deadline=None)
@given(rows, st.sampled_from(["3", "1000"]))
def test_steps_by_key_match_a_prefix_scan_and_see_copies_once(spark, data, hot_rows):
    def job(rows, step):
        rows = step(rows, running.count("n"), running.total("s", F.col("v")), running.lowest("lo", F.col("v")))
        return step(rows, running.highest("hi_before", F.col("v"), inclusive=False))

    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)] * 2, "seq bigint, k string, v int")
    spark.conf.set(running.ROWS_PER_BUCKET_KEY, hot_rows)
    try:
        got = running.by_key(df, "k", ["seq"], job).collect()
    finally:
        spark.conf.unset(running.ROWS_PER_BUCKET_KEY)
    assert sorted((r.seq, r.n, r.s, r.lo, r.hi_before) for r in got) == brute(data)
