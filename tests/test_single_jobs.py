"""Jobs whose result SQL does not state, over small made-up tables."""

import math

import pytest
from pyspark.sql import functions as F

from eddy.operators.udaf import MEAN, TRUNCATED_MEAN, grouped_many
from eddy.plans import metrics, stations
from eddy.session import fresh_dir, make_folder
from eddy.sources.tables import load


def test_averages_keep_special_values(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", 1.9), ("a", -2.9), ("a", None), ("b", nan), ("b", 1.0), ("c", inf), ("c", 1.0), ("d", None), (None, 2.5), (None, 3.5)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    got = {r.k: (r.m, r.t) for r in grouped_many(df, ["k"], [("v", MEAN, "m"), ("v", TRUNCATED_MEAN, "t")]).collect()}
    assert got["a"] == (pytest.approx(-0.5), -0.5) and got["c"] == (inf, inf) and got["d"] == (None, None) and got[None] == (3.0, 2.5)
    assert all(math.isnan(v) for v in got["b"])
    built_in = {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert str(built_in) == str({k: got[k][0] for k in built_in})


def test_every_task_opens_and_closes_its_journal_once(spark, sf_tiny):
    journal = fresh_dir(spark, "journal")
    rows = stations.rich_flatmap_subtask(spark, sf_tiny, 3, journal).collect()
    assert len(rows) == len({r.seq for r in rows}) == load(spark, sf_tiny, "station_flow", "seq").distinct().count()
    notes = [tuple(r) for r in spark.read.schema("subtask int, rows int, state string").csv(journal).collect()]
    assert sorted(notes) == [(i, sum(r.subtask == i for r in rows), "done") for i in range(3)]


def test_a_failing_task_closes_its_journal(spark):
    journal = fresh_dir(spark, "journal")
    make_folder(spark, journal)
    broken = F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure")).cast("long")).otherwise(F.col("id"))
    df = stations.rich_flatmap(spark.range(10), 1, "id", journal).select(broken.alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        df.collect()
    assert spark.read.text(journal).count() == 1


def _alerts(spark, minutes, for_seconds=120):
    """Alerts of one series with the given values by minute; a rule fires above 5."""
    folder = fresh_dir(spark, "made-up-metrics")
    at = "timestamp'2026-03-05 00:00:00' + make_interval(0, 0, 0, 0, 0, m)"
    samples = spark.createDataFrame(minutes, "m int, value double").selectExpr("'load' as metric", "map('instance', 'x') as labels", f"{at} as ts", "value")
    samples.write.parquet(f"{folder}/metric_samples.parquet")
    spark.sql(f"""SELECT 1L AS rule_id, 'high' AS rule_name, 'load' AS metric, map('instance', 'x') AS match_labels, '>' AS comparator,
      5D AS threshold, {for_seconds} AS for_seconds, 'page' AS severity, timestamp'2026-03-01' AS valid_from, CAST(NULL AS timestamp) AS valid_to
      """).write.parquet(f"{folder}/alert_rules.parquet")
    minute = lambda t: t.hour * 60 + t.minute
    return sorted((minute(r.active_since), minute(r.fired_at), minute(r.last_breach), r.samples) for r in metrics.alert_firing_with_hold(spark, folder).collect())


def test_alerts_hold_and_end_with_silence(spark):
    held = [(0, 9.0), (1, 9.0), (2, 9.0), (3, 1.0), (4, 9.0), (5, 9.0)]
    assert _alerts(spark, held) == [(0, 2, 2, 3)]
    # Silent from minute 21 to 40: the later breach starts anew and has not held yet.
    assert _alerts(spark, [(20, 9.0), (21, 9.0), (40, 9.0), (41, 9.0)]) == []
    assert _alerts(spark, [(20, 9.0), (25, 9.0), (31, 9.0)]) == [(20, 25, 25, 2)]
    assert _alerts(spark, [(20, 9.0), (31, 9.0)], for_seconds=0) == [(20, 20, 20, 1), (31, 31, 31, 1)]


def test_approximate_latency_is_near_the_exact_one(spark, sf_small):
    got = metrics.metric_latency_p95_approx(spark, sf_small).collect()
    exact = {r.i: r for r in metrics.M.distinct_samples(metrics.samples(spark, sf_small, "request_latency_seconds")).where("not isnan(value)").groupBy(
        metrics.M.label("instance").alias("i")).agg(F.count("*").alias("n"), F.sort_array(F.collect_list("value")).alias("v")).collect()}
    assert len(got) == len(exact)
    for r in got:
        values, n = exact[r.instance].v, exact[r.instance].n
        assert r.samples == n and values[max(0, int(0.95 * n) - 2)] <= r.p95_approx <= values[min(n - 1, int(0.95 * n) + 2)]
