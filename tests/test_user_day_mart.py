"""Loading the daily mart in runs over made-up clicks."""

import datetime as dt

from eddy.plans.shop import UserDayMart
from eddy.session import fresh_dir

DAY = 86_400_000
SCHEMA = "seq bigint, user_name string, url string, event_ms bigint, ingest_ms bigint"


def test_runs_can_be_repeated_and_touch_only_their_days(spark):
    mart = UserDayMart(spark, fresh_dir(spark, "mart"))
    first = [(1, "ann ", "a", 0, 5), (2, "ann", "b", 7, 8), (3, "bob", None, 9, 9), (3, "bob", None, 9, 9)]
    late = [(4, "ann", "a", 3, DAY), (5, "ann", "a", DAY, DAY + 1), (6, None, "a", DAY, DAY + 1)]
    load = lambda rows, day: mart.load(spark.createDataFrame(rows, SCHEMA), dt.date(1970, 1, day))
    rows = lambda: sorted((r.day.day, r.user, r.clicks, r.urls, r.first_ms, r.last_ms, r.last_load.day) for r in mart.read().collect())
    load(first, 1)
    assert rows() == [(1, "ann", 2, 2, 0, 7, 1), (1, "bob", 1, 0, 9, 9, 1)]
    for _ in range(2):
        load(late, 2)
        assert rows() == [(1, "ann", 3, 2, 0, 7, 2), (1, "bob", 1, 0, 9, 9, 1), (2, "ann", 1, 1, DAY, DAY, 2)]
    files = lambda: {f for f in mart.read().inputFiles() if "day=1970-01-03" not in f}
    kept = files()
    load([(7, "eve", "a", 2 * DAY, 2 * DAY)], 3)
    assert len(rows()) == 4 and kept == files()
    load([], 4)
    assert len(rows()) == 4


def test_a_busy_day_is_divided_among_tasks(spark):
    mart, size = UserDayMart(spark, fresh_dir(spark, "mart")), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size, None)
    spark.conf.set(size, "64k")
    try:
        clicks = spark.range(40_000).selectExpr("id AS seq", "concat('u', id) AS user_name", "uuid() AS url", "id AS event_ms", "id AS ingest_ms")
        mart.load(clicks, dt.date(1970, 1, 1))
    finally:
        spark.conf.set(size, before) if before else spark.conf.unset(size)
    assert mart.read().count() == 40_000 and len(spark.read.parquet(mart.filed).inputFiles()) > 1
