"""Queries over scraped metric samples and versioned alert rules.

All instant queries evaluate at 2026-03-05 12:00:00 UTC with a 5-minute
look-back unless stated; filters on metric name and time reach the Parquet
scan. Aggregations across series group by label values, with partial
aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators import metrics as M
from eddy.operators import running
from eddy.sources.tables import load

T_EVAL = "2026-03-05 12:00:00"


def samples(spark: SparkSession, data_dir: str, metric: str | None = None) -> DataFrame:
    df = load(spark, data_dir, "metric_samples", "metric", "labels", "ts", "value")
    return df if metric is None else df.where(F.col("metric") == metric)


def _instant(spark: SparkSession, data_dir: str, metric: str, t: str = T_EVAL) -> DataFrame:
    return M.instant_vector(samples(spark, data_dir, metric), t)


# Latest sample per series of one metric in (t - 5 min, t], as DuckDB SQL. NaN
# tests in these statements go through the value's text, which holds for
# every NaN bit pattern.
def _instant_sql(metric: str, extra: str = "") -> str:
    return f"""(SELECT labels, arg_max(ts, ts) AS ts, arg_max(value, ts) AS value FROM
      (SELECT DISTINCT * FROM metric_samples WHERE metric = '{metric}'
        AND ts > TIMESTAMPTZ '2026-03-05 12:00:00+00' - INTERVAL 5 MINUTE
        AND ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00' {extra}) GROUP BY labels)"""


METRIC_INSTANT_VECTOR_SQL = f"""
SELECT * FROM {_instant_sql('node_memory_used_bytes', "AND coalesce(labels['job'], '') <> 'batch'")}
"""


def metric_instant_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest memory sample per series whose job is not ``batch``."""
    df = M.select(samples(spark, data_dir, "node_memory_used_bytes"), job=("!=", "batch"))
    return M.instant_vector(df, T_EVAL).select("labels", "ts", "value")


METRIC_RANGE_VECTOR_SQL = """
SELECT DISTINCT labels, ts, value FROM metric_samples WHERE metric = 'up'
  AND ts > TIMESTAMPTZ '2026-03-05 12:00:00+00' - INTERVAL 1 HOUR AND ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
"""


def metric_range_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``up`` samples of the last hour before the evaluation time."""
    df = M.range_vector(samples(spark, data_dir, "up"), T_EVAL, dt.timedelta(hours=1))
    return M.distinct_samples(df).select("labels", "ts", "value")


METRIC_ERROR_RATIO_SQL = f"""
WITH v AS {_instant_sql('http_requests_total')},
k AS (SELECT map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'status')) AS l,
             coalesce(labels['status'], '') AS status, value FROM v),
n AS (SELECT l, value FROM k WHERE status = '500'),
d AS (SELECT l, sum(value) AS value FROM k WHERE status IN ('200', '500') GROUP BY l)
SELECT n.l AS labels, CASE WHEN d.value <> 0 THEN n.value / d.value
  WHEN n.value::VARCHAR ILIKE '%nan' OR n.value = 0 THEN 'NaN'::DOUBLE WHEN n.value > 0 THEN 'Infinity'::DOUBLE
  ELSE '-Infinity'::DOUBLE END AS ratio
FROM n JOIN d ON n.l = d.l
"""


def metric_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of status-500 requests among 200 and 500 per instance and method."""
    v = _instant(spark, data_dir, "http_requests_total")
    num = v.where(M.label("status") == "500")
    den = v.where(M.label("status").isin("200", "500")) \
        .withColumn("labels", M.without_labels(["status"])).withColumn("_k", M.series_key()) \
        .groupBy("_k").agg(F.sum("value").alias("value")).select(M.labels_of("_k").alias("labels"), "value")
    return M.binary_op(num, den, "/", ["status"]).select("labels", F.col("value").alias("ratio"))


METRIC_THRESHOLD_COMPARE_SQL = f"""
SELECT labels, value, CASE WHEN NOT (value::VARCHAR ILIKE '%nan') AND value > 0.1 THEN 1.0 ELSE 0.0 END AS above
FROM {_instant_sql('request_latency_seconds')}
"""


def metric_threshold_compare(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Latency series with a 0/1 flag for ``value > threshold`` (NaN never above)."""
    v = _instant(spark, data_dir, "request_latency_seconds")
    return v.select("labels", "value", M.compare(v, ">", threshold).cast("double").alias("above"))


METRIC_SET_OPS_SQL = f"""
WITH a AS (SELECT labels, value FROM {_instant_sql('node_cpu_seconds_total')} WHERE labels['mode'] = 'user'),
b AS (SELECT labels, value FROM {_instant_sql('node_cpu_seconds_total')} WHERE labels['cpu'] = '0')
SELECT 'and' AS op, labels, value FROM a SEMI JOIN b USING (labels)
UNION ALL SELECT 'unless', labels, value FROM a ANTI JOIN b USING (labels)
UNION ALL SELECT 'or', labels, value FROM a
UNION ALL SELECT 'or', labels, value FROM b ANTI JOIN a USING (labels)
"""


def metric_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """``and``, ``or`` and ``unless`` of user-mode CPU series and CPU-0 series."""
    v = _instant(spark, data_dir, "node_cpu_seconds_total")
    a = v.where(M.label("mode") == "user").select("labels", "value")
    b = v.where(M.label("cpu") == "0").select("labels", "value")
    parts = [M.set_op(a, b, op).withColumn("op", F.lit(op)) for op in ("and", "or", "unless")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("op", "labels", "value")


METRIC_JOB_AGGREGATE_SQL = f"""
SELECT coalesce(labels['job'], '') AS job, count(*) AS series, sum(value) AS sum, min(value) AS min,
  max(value) AS max, avg(value) AS avg, stddev_pop(value) AS stddev, var_pop(value) AS stdvar
FROM {_instant_sql('node_memory_used_bytes')} WHERE NOT (value::VARCHAR ILIKE '%nan') GROUP BY 1
"""


def metric_job_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min, max, avg, count, stddev and stdvar of memory series per job."""
    v = _instant(spark, data_dir, "node_memory_used_bytes").where(~F.isnan("value"))
    return v.groupBy(M.label("job").alias("job")).agg(
        F.count(F.lit(1)).alias("series"), F.sum("value").alias("sum"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.avg("value").alias("avg"), F.stddev_pop("value").alias("stddev"),
        F.var_pop("value").alias("stdvar"))


METRIC_COUNT_VALUES_SQL = f"""
SELECT CASE WHEN value = floor(value) AND abs(value) < 1e15 THEN (value::BIGINT)::VARCHAR
  ELSE value::VARCHAR END AS value, count(*) AS series
FROM {_instant_sql('up')} GROUP BY 1
"""


def metric_count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ``up`` series holding each value, keyed by the value's text."""
    from eddy.functions.text import plain_number_text

    v = _instant(spark, data_dir, "up")
    return v.groupBy(plain_number_text("value").alias("value")).agg(F.count(F.lit(1)).alias("series"))


METRIC_TOPK_CPU_SQL = f"""
WITH v AS (SELECT labels, value, list_sort(map_entries(labels)) AS k
           FROM {_instant_sql('node_cpu_seconds_total')} WHERE labels['mode'] = 'user' AND NOT (value::VARCHAR ILIKE '%nan'))
SELECT 'top' AS side, row_number() OVER (ORDER BY value DESC, k)::INT AS rank, labels, value FROM v
QUALIFY rank <= 5
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY value, k)::INT AS rank, labels, value FROM v QUALIFY rank <= 5
"""


def metric_topk_cpu(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest and least busy user-mode CPU series.

    Each side is an ordered limit (a per-task top ``k`` before the final
    merge); ties are broken by the sorted label set.
    """
    v = _instant(spark, data_dir, "node_cpu_seconds_total").where(
        (M.label("mode") == "user") & ~F.isnan("value")).withColumn("_k", M.series_key())
    sides = []
    for side, order in (("top", F.col("value").desc()), ("bottom", F.col("value").asc())):
        top = v.orderBy(order, F.col("_k").asc()).limit(k)
        rank = F.row_number().over(Window.orderBy(order, F.col("_k").asc()))
        sides.append(top.select(F.lit(side).alias("side"), rank.alias("rank"), "labels", "value"))
    return sides[0].unionByName(sides[1])


METRIC_LATENCY_QUANTILE_ACROSS_SQL = f"""
SELECT coalesce(labels['job'], '') AS job, count(*) AS series, quantile_cont(value, 0.9) AS q90
FROM {_instant_sql('request_latency_seconds')} WHERE NOT (value::VARCHAR ILIKE '%nan') GROUP BY 1
"""


def metric_latency_quantile_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.9 quantile of latency across series per job (linear interpolation)."""
    v = _instant(spark, data_dir, "request_latency_seconds").where(~F.isnan("value"))
    return v.groupBy(M.label("job").alias("job")).agg(
        F.count(F.lit(1)).alias("series"), F.percentile("value", F.lit(0.9)).alias("q90"))


METRIC_LATENCY_P95_OVER_TIME_SQL = """
SELECT labels, count(*) AS samples, quantile_cont(value, 0.95) AS p95
FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'request_latency_seconds' AND NOT (value::VARCHAR ILIKE '%nan')
      AND ts > TIMESTAMPTZ '2026-03-06 00:00:00+00' - INTERVAL 1 DAY AND ts <= TIMESTAMPTZ '2026-03-06 00:00:00+00')
GROUP BY labels
"""


def metric_latency_p95_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th percentile of each latency series over the day before 2026-03-06."""
    df = M.range_vector(samples(spark, data_dir, "request_latency_seconds"), "2026-03-06 00:00:00",
                        dt.timedelta(days=1)).where(~F.isnan("value"))
    df = M.distinct_samples(df).withColumn("_k", M.series_key())
    return df.groupBy("_k").agg(
        F.count(F.lit(1)).alias("samples"), F.percentile("value", F.lit(0.95)).alias("p95"),
    ).select(M.labels_of("_k").alias("labels"), "samples", "p95")


def metric_latency_p95_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th percentile of latency per instance over all samples.

    ``percentile_approx`` keeps a mergeable quantile sketch per task and
    merges sketches per instance, so no group is gathered in one place; its
    rank error is at most ``samples / accuracy``.
    """
    df = M.distinct_samples(samples(spark, data_dir, "request_latency_seconds").where(~F.isnan("value")))
    return df.groupBy(M.label("instance").alias("instance")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("value", 0.95, accuracy).alias("p95_approx"))


METRIC_DISK_FORECAST_4H_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE metric = 'node_filesystem_avail_bytes' AND NOT (value::VARCHAR ILIKE '%nan')
      AND ts > TIMESTAMPTZ '2026-03-05 12:00:00+00' - INTERVAL 6 HOUR AND ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00'),
x AS (SELECT labels, value, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-05 12:00:00+00')) / 1e6 AS s, ts FROM s)
SELECT labels, count(*) AS samples, regr_slope(value, s) AS slope,
  regr_intercept(value, s) + regr_slope(value, s) * 14400 AS predicted
FROM x GROUP BY labels HAVING count(DISTINCT ts) >= 2
"""


def metric_disk_forecast_4h(spark: SparkSession, data_dir: str, horizon_s: int = 4 * 3600) -> DataFrame:
    """Free disk space predicted ``horizon_s`` ahead by a least-squares line
    over the last six hours, per filesystem series."""
    t = M.at(T_EVAL)
    df = M.range_vector(samples(spark, data_dir, "node_filesystem_avail_bytes"), t, dt.timedelta(hours=6))
    df = M.distinct_samples(df.where(~F.isnan("value")))
    df = df.withColumn("_s", (F.unix_micros("ts") - F.unix_micros(t)) / F.lit(1e6)).withColumn("_k", M.series_key())
    fit = df.groupBy("_k").agg(
        M.labels_of("_k").alias("labels"), F.count(F.lit(1)).alias("samples"),
        F.count_distinct("ts").alias("_times"),
        F.regr_slope("value", "_s").alias("slope"), F.regr_intercept("value", "_s").alias("_a"))
    return fit.where(F.col("_times") >= 2).select(
        "labels", "samples", "slope", (F.col("_a") + F.col("slope") * F.lit(horizon_s)).alias("predicted"))


# ---------------------------------------------------------------- alert rules

METRIC_ALERT_EVAL_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples)
SELECT r.rule_id, r.rule_name, r.severity, s.labels, s.ts, s.value
FROM s JOIN alert_rules r ON s.metric = r.metric
  AND r.valid_from <= s.ts AND (r.valid_to IS NULL OR s.ts < r.valid_to)
  AND len(list_filter(map_entries(r.match_labels), lambda e: s.labels[e.key] IS NULL OR s.labels[e.key] <> e.value)) = 0
WHERE NOT (s.value::VARCHAR ILIKE '%nan') AND CASE r.comparator WHEN '>' THEN s.value > r.threshold WHEN '<' THEN s.value < r.threshold
  WHEN '>=' THEN s.value >= r.threshold WHEN '<=' THEN s.value <= r.threshold WHEN '==' THEN s.value = r.threshold END
"""


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "alert_rules")


def match_rules(s: DataFrame, r: DataFrame) -> DataFrame:
    """Every (sample, rule version) pair where the version applies to the
    sample: same metric, every matcher label present with an equal value,
    and the sample time inside the version's validity range.

    The rule table is joined on the metric name (the planner broadcasts it by
    its size statistics); matchers and validity are checked per pair. Repeated
    samples stay: callers drop them once the rules have left few rows.
    """
    r = r.withColumnRenamed("metric", "_rm")
    valid = (F.col("valid_from") <= s["ts"]) & (F.col("valid_to").isNull() | (s["ts"] < F.col("valid_to")))
    pairs = s.join(r, (s["metric"] == F.col("_rm")) & valid)
    labels_ok = F.forall(
        F.map_entries(F.col("match_labels")),
        lambda e: F.coalesce(F.try_element_at(F.col("labels"), e["key"]) == e["value"], F.lit(False)),
    )
    return pairs.where(labels_ok).withColumn(
        "breach", M.comparator(F.col("value"), F.col("comparator"), F.col("threshold")))


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored samples with the rule versions that apply to them."""
    return match_rules(samples(spark, data_dir), rules(spark, data_dir))


def breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that breach a rule version valid at their time."""
    hits = rule_matches(spark, data_dir).where(F.col("breach")).select(
        "rule_id", "rule_name", "severity", "for_seconds", M.series_key().alias("_sk"), "ts", "value").distinct()
    return hits.select("rule_id", "rule_name", "severity", "for_seconds", M.labels_of().alias("labels"), "ts", "value")


def metric_alert_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample that breaches a valid rule version, with the rule."""
    return breaches(spark, data_dir).drop("for_seconds")


RULE_HITS_PER_INSTANCE_SQL = f"""
SELECT rule_name, coalesce(labels['instance'], '') AS instance, count(*) AS breaches, min(ts) AS first_ts,
  max(ts) AS last_ts
FROM ({METRIC_ALERT_EVAL_SQL}) GROUP BY 1, 2
"""


def rule_hits_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches per rule name and instance with the first and last breach time."""
    b = breaches(spark, data_dir)
    return b.groupBy("rule_name", M.label("instance").alias("instance")).agg(
        F.count(F.lit(1)).alias("breaches"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def firing_alerts(matches: DataFrame) -> DataFrame:
    """Firing alerts: a rule version's breach of one series fires once the
    breach has held for the rule's ``for_seconds``.

    Each (rule version, series) is evaluated at its own samples in time
    order. Consecutive breaching samples form a streak, ended by a sample
    that matches the rule but does not breach, or by a silence longer than the
    look-back time. A streak fires at its first
    sample at least ``for_seconds`` after the streak began (at once when the
    hold is 0). Streaks are found with a running count of non-breaching
    samples, computed in time slices so one busy series is not one task.
    """
    evals = matches.select(
        "rule_id", "rule_name", "severity", "for_seconds", "ts", "value",
        M.series_key().alias("_k"), F.unix_micros("ts").alias("_us"), F.col("breach").alias("_breach")).distinct()
    bucket = running.order_bucket(evals, "_us")
    evals = running.running(evals, ["rule_id", "_k"], ["_us"], bucket, [running.highest("_last", F.col("_us"), inclusive=False)])
    silent = F.coalesce(F.col("_us") - F.col("_last") > int(M.DEFAULT_LOOKBACK.total_seconds() * 1e6), F.lit(False))
    streaks = running.running(evals, ["rule_id", "_k"], ["_us"], bucket,
                              [running.count("_streak", F.when(~F.col("_breach") | silent, F.lit(1)))])
    hits = streaks.where(F.col("_breach"))
    starts = hits.groupBy("rule_id", "_k", "_streak").agg(
        F.min("ts").alias("active_since"), F.max("ts").alias("last_breach"), F.count(F.lit(1)).alias("samples"))
    fired = hits.join(starts, ["rule_id", "_k", "_streak"]).where(
        F.col("ts") >= F.col("active_since") + F.make_dt_interval(secs=F.col("for_seconds").cast("double")))
    return fired.groupBy("rule_id", "rule_name", "severity", "_k", "_streak", "active_since", "last_breach",
                         "samples").agg(F.min("ts").alias("fired_at")).select(
        "rule_id", "rule_name", "severity", M.labels_of("_k").alias("labels"), "active_since", "fired_at",
        "last_breach", "samples")


def alert_firing_with_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts that the stored samples raise."""
    return firing_alerts(rule_matches(spark, data_dir))


def incidents(alerts: DataFrame) -> DataFrame:
    """Alerts of one instance that overlap in time, from ``fired_at`` to
    ``last_breach``, as one incident with the number of its alerts and their rules.

    An incident begins with an alert that fires after all earlier ones have ended:
    a running maximum per instance, in order of firing.
    """
    rows = alerts.select(
        M.label("instance").alias("instance"), "fired_at", "last_breach", "rule_name",
        F.unix_micros("fired_at").alias("_us"), F.struct("rule_id", M.series_key(), "active_since").alias("_tie"))
    order, bucket = ["_us", "_tie"], running.order_bucket(rows, "_us")
    rows = running.running(rows, ["instance"], order, bucket, [running.highest("_ended", F.col("last_breach"), inclusive=False)])
    first = F.col("_ended").isNull() | (F.col("fired_at") > F.col("_ended"))
    rows = running.running(rows, ["instance"], order, bucket, [running.count("_incident", F.when(first, F.lit(1)))])
    return rows.groupBy("instance", "_incident").agg(
        F.min("fired_at").alias("started"), F.max("last_breach").alias("ended"), F.count(F.lit(1)).alias("alerts"),
        F.sort_array(F.collect_set("rule_name")).alias("rules")).drop("_incident")


SERVICE_HEALTH_HOURLY_SQL = """
WITH s AS (SELECT metric, labels, ts, max(value) AS value FROM metric_samples
           WHERE metric IN ('http_requests_total', 'up') AND isfinite(value) GROUP BY ALL),
g AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS old FROM s),
h AS (SELECT *, coalesce(labels['instance'], '') AS instance, date_trunc('hour', ts) AS hour, CASE WHEN value < old THEN value ELSE value - old END AS growth,
        metric = 'up' AS is_up FROM g),
a AS (SELECT instance, hour, coalesce(sum(growth) FILTER (NOT is_up), 0) AS requests,
        coalesce(sum(growth) FILTER (NOT is_up AND labels['status'] = '500'), 0) AS errors,
        avg((value = 1)::INT) FILTER (is_up) AS uptime FROM h GROUP BY ALL)
SELECT instance, hour, requests, errors, CASE WHEN requests <> 0 THEN errors / requests END AS error_ratio, uptime FROM a
"""


def service_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors and uptime of every instance per hour."""
    v = F.col("value")
    df = samples(spark, data_dir).where(F.col("metric").isin("http_requests_total", "up") & ~F.isnan(v) & (F.abs(v) < float("inf")))
    served = F.col("metric") == "http_requests_total"
    hourly = M.counter_growth(df).groupBy(M.label("instance").alias("instance"), F.date_trunc("hour", "ts").alias("hour")).agg(
        F.coalesce(F.sum(F.when(served, F.col("growth"))), F.lit(0.0)).alias("requests"),
        F.coalesce(F.sum(F.when(served & (M.label("status") == "500"), F.col("growth"))), F.lit(0.0)).alias("errors"),
        F.avg(F.when(F.col("metric") == "up", (v == 1).cast("int"))).alias("uptime"),
    )
    ratio = F.when(F.col("requests") != 0, F.col("errors") / F.col("requests"))
    return hourly.select("instance", "hour", "requests", "errors", ratio.alias("error_ratio"), "uptime")
