"""How the click jobs divide their work, over made-up clicks."""

import pytest

from eddy.plans import clicks, shop
from eddy.session import fresh_dir


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "clicks")
    spark.range(3000).selectExpr(
        "id AS seq", "concat('u', id % 50) AS user_name", "element_at(array('./prod?id=1', './cart', './checkout'), int(id % 3) + 1) AS url",
        "id * 60000 AS event_ms", "id * 60000 AS ingest_ms").write.parquet(f"{path}/clickstream.parquet")
    return path


@pytest.mark.parametrize("job, shuffles", [(clicks.last_view_before_checkout, 1), (clicks.user_sessions, 1), (shop.purchase_funnel_daily, 2)])
def test_one_shuffle_by_user_serves_all_steps(spark, folder, job, shuffles):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_large_tables_start_with_more_partitions(spark, folder, monkeypatch):
    before = spark.conf.get(clicks.PARTITIONS, None)
    monkeypatch.setattr(clicks, "STORED_PER_PARTITION", 100)
    try:
        clicks.clicks(spark, folder, "seq")
        assert int(spark.conf.get(clicks.PARTITIONS)) > 100
    finally:
        spark.conf.set(clicks.PARTITIONS, before) if before else spark.conf.unset(clicks.PARTITIONS)


def test_only_cart_clicks_are_repeated_to_meet_views(spark, folder):
    plan = clicks.click_to_cart_interval_join(spark, folder)._jdf.queryExecution().executedPlan().toString()
    (repeated,) = [line for line in plan.splitlines() if "explode(" in line]
    assert "cart_seq" in repeated and "view_seq" not in repeated


@pytest.mark.parametrize("lower, upper", [(0, 10), (-7, 3), (4, 4), (5, 12)])
def test_interval_join_gives_every_pair_once(spark, lower, upper):
    left = [(k, i, t) for i, (k, t) in enumerate([("a", -11), ("a", 0), ("a", 0), ("a", 9), ("a", 10), ("b", 10), ("", 5), (None, 5), ("a", None)])]
    right = [(k, i, t) for i, (k, t) in enumerate([("a", -10), ("a", 0), ("a", 10), ("a", 10), ("a", 20), ("b", 14), ("", 9), (None, 5), ("a", None)])]
    pairs = clicks.interval_join(spark.createDataFrame(left, "k string, l int, l_ms bigint"), spark.createDataFrame(right, "k string, r int, r_ms bigint"),
                                 "k", "l_ms", "r_ms", lower, upper)
    assert sorted(map(tuple, pairs.select("l", "r").collect())) == [
        (i, j) for k, i, t in left for m, j, u in right
        if k is not None and k == m and t is not None and u is not None and t + lower <= u <= t + upper]
