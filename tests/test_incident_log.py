"""Incidents from live samples and rules that arrive in any order (made-up series)."""

import random
import time

from eddy.plans.metrics import firing_alerts, incidents, match_rules
from eddy.session import fresh_dir
from eddy.streaming.incident_log import RULE_SCHEMA, SAMPLE_SCHEMA, incident_log, update_incidents
from eddy.streaming.jobs import file_stream


def _tables(spark):
    at = "timestamp'2026-03-05 00:00:00' + make_interval(0, 0, 0, 0, 0, m)"
    rng = random.Random(3)
    values = [(host, m, float(rng.choice([1, 6, 8, 8, 9, 9]))) for host in ("a", "b", "c") for m in range(0, 90) if m % 41 < 30]
    samples = spark.createDataFrame(values, "host string, m int, value double").selectExpr(
        "'load' AS metric", "map('instance', host, 'job', 'x') AS labels", f"{at} AS ts", "value")
    rules = [(1, "high", ">", 5.0, 120, 0, 50), (2, "high", ">", 7.0, 60, 50, None), (3, "top", ">=", 9.0, 0, 0, None), (4, "low", "<", 2.0, 0, 20, None)]
    rules = spark.createDataFrame(rules, "id long, name string, op string, t double, hold int, m int, until int").selectExpr(
        "id AS rule_id", "name AS rule_name", "'load' AS metric", "map('job', 'x') AS match_labels", "op AS comparator", "t AS threshold",
        "hold AS for_seconds", "'page' AS severity", f"{at} AS valid_from", f"{at.replace(' m)', ' until)')} AS valid_to")
    return samples, rules


def test_log_is_the_same_in_any_order_and_across_restarts(spark):
    samples, rules = _tables(spark)
    want = sorted(map(str, incidents(firing_alerts(match_rules(samples, rules))).collect()))
    assert len(want) > 5
    work, folders = fresh_dir(spark, "incidents"), {t: fresh_dir(spark, t) for t in ("samples", "rules")}
    # Rule 3 is known from the start, the others come later; samples come in random order, some twice.
    parts = samples.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, (part, ids) in enumerate(zip([parts[2], parts[0].union(parts[2].limit(20)), parts[1]], [[3], [], [1, 2, 4]])):
        part.coalesce(1).write.parquet(f"{folders['samples']}/{i}")
        if ids:
            rules.where(rules.rule_id.isin(ids)).coalesce(1).write.parquet(f"{folders['rules']}/{i}")
        time.sleep(0.02)
        update_incidents(file_stream(spark, folders["samples"], SAMPLE_SCHEMA), file_stream(spark, folders["rules"], RULE_SCHEMA), work)
    assert sorted(map(str, incident_log(spark, work).collect())) == want


def test_incidents_join_alerts_that_touch(spark):
    rows = [("a", 1, 0, 5), ("a", 2, 5, 6), ("a", 1, 2, 3), ("a", 3, 7, 9), ("b", 1, 6, 6), (None, 1, 1, 1)]
    alerts = spark.createDataFrame(rows, "host string, rule_id long, f long, t long").selectExpr(
        "if(host is null, map('x', 'y'), map('instance', host)) AS labels", "rule_id", "concat('r', rule_id) AS rule_name",
        "timestamp_seconds(f) AS active_since", "timestamp_seconds(f) AS fired_at", "timestamp_seconds(t) AS last_breach")
    got = sorted((r.instance, r.started.second, r.ended.second, r.alerts, r.rules) for r in incidents(alerts).collect())
    assert got == [("", 1, 1, 1, ["r1"]), ("a", 0, 6, 3, ["r1", "r2"]), ("a", 7, 9, 1, ["r3"]), ("b", 6, 6, 1, ["r1"])]
