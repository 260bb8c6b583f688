"""Labelled metric series as DataFrames: selectors, instant and range vectors,
binary operators, set operators and aggregations across series.

A series is a metric name plus its full label set. Maps cannot be grouping
or join keys in Spark, so the series key is the label entries sorted by key
(``array<struct<key, value>>``), which compares and hashes by value. A
missing label equals the empty string. Evaluation time ``t`` and look-back
are parameters; samples in ``(t - lookback, t]`` count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators import running

DEFAULT_LOOKBACK = dt.timedelta(minutes=5)


def at(t: str | dt.datetime) -> Column:
    """An evaluation time as a timestamp literal (text is read as UTC)."""
    if isinstance(t, dt.datetime):
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return F.lit(t.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
    return F.to_timestamp(F.lit(t))


def label(name: str, labels: str = "labels") -> Column:
    """A label's value, the empty string when the series lacks it."""
    return F.coalesce(F.try_element_at(F.col(labels), F.lit(name)), F.lit(""))


def series_key(labels: str = "labels") -> Column:
    """Sortable, hashable key of a label set."""
    return F.array_sort(F.map_entries(F.col(labels)))


def labels_of(key: str = "_sk") -> Column:
    """The label map of a series key."""
    return F.map_from_entries(F.col(key))


def without_labels(names: list[str], labels: str = "labels") -> Column:
    """The label map with ``names`` removed."""
    return F.map_filter(F.col(labels), lambda k, v: ~k.isin(*names))


def select(df: DataFrame, metric: str | None = None, **matchers: tuple[str, str]) -> DataFrame:
    """Filter samples by metric name and label matchers ``name=("=", value)``
    or ``name=("!=", value)``."""
    out = df if metric is None else df.where(F.col("metric") == metric)
    for name, (op, value) in matchers.items():
        cond = label(name) == F.lit(value) if op == "=" else label(name) != F.lit(value)
        out = out.where(cond)
    return out


def distinct_samples(df: DataFrame) -> DataFrame:
    """Exact repeated samples counted once: a hash ``distinct`` on the
    sortable series key, with the label map rebuilt from it."""
    keyed = df.select("metric", series_key().alias("_sk"), "ts", "value").distinct()
    return keyed.select("metric", labels_of("_sk").alias("labels"), "ts", "value")


def range_vector(df: DataFrame, t, window: dt.timedelta) -> DataFrame:
    """Samples with ``t - window < ts <= t`` (pushed down to the scan)."""
    t = at(t) if not isinstance(t, Column) else t
    lo = t - F.make_dt_interval(secs=F.lit(window.total_seconds()))
    return df.where((F.col("ts") > lo) & (F.col("ts") <= t))


def counter_growth(df: DataFrame) -> DataFrame:
    """Add ``growth`` to each sample of counter series: how much the counter rose
    since the series' previous sample. A lower value means that it was reset and
    counts whole; a series' first sample has none. Of several values at one time the
    largest counts. A long series is divided along time.
    """
    rows = df.groupBy("metric", series_key().alias("_sk"), "ts").agg(F.max("value").alias("value"))
    rows = rows.withColumn("_us", F.unix_micros("ts"))
    bucket = running.order_bucket(rows, "_us", source=df.select(F.unix_micros("ts").alias("_us")))
    rows = running.running(rows, ["metric", "_sk"], ["_us"], bucket, [running.highest("_last", F.struct("_us", "value"), inclusive=False)])
    before = F.col("_last.value")
    growth = F.when(F.col("value") < before, F.col("value")).otherwise(F.col("value") - before)
    return rows.select("metric", labels_of("_sk").alias("labels"), "ts", "value", growth.alias("growth"))


def instant_vector(df: DataFrame, t, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The latest sample of each series in ``(t - lookback, t]``.

    A partially aggregated ``max_by`` per series: each task reduces its own
    samples before the shuffle.
    """
    recent = range_vector(df, t, lookback).withColumn("_sk", series_key())
    latest = recent.groupBy("metric", "_sk").agg(F.max_by(F.struct("ts", "value"), F.col("ts")).alias("_s"))
    return latest.select("metric", labels_of("_sk").alias("labels"), F.col("_s.ts").alias("ts"),
                         F.col("_s.value").alias("value"))


def ieee_divide(a, b) -> Column:
    """``a / b`` with floating-point results for a zero divisor (+/-Inf, NaN)
    instead of an error or null."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    inf = F.lit(float("inf"))
    return (
        F.when(b != 0, a / b)
        .when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when(a > 0, inf)
        .otherwise(-inf)
    )


def binary_op(left: DataFrame, right: DataFrame, op: str, ignoring: list[str]) -> DataFrame:
    """One-to-one vector arithmetic: series match on all labels except
    ``ignoring`` (and the metric name); the result keeps the matching labels."""
    lk = left.select(without_labels(ignoring).alias("labels"), F.col("value").alias("_l"))
    rk = right.select(without_labels(ignoring).alias("_rl"), F.col("value").alias("_r"))
    lk = lk.withColumn("_k", series_key())
    rk = rk.withColumn("_k", F.array_sort(F.map_entries(F.col("_rl"))))
    joined = lk.join(rk, "_k")
    a, b = F.col("_l"), F.col("_r")
    value = {
        "+": a + b, "-": a - b, "*": a * b, "/": ieee_divide(a, b),
        "%": F.when(b != 0, F.expr("_l % _r")).otherwise(F.lit(float("nan"))),
        "^": F.pow(a, b),
    }[op]
    return joined.select("labels", value.alias("value"))


def compare(df: DataFrame, op: str, threshold: float) -> Column:
    """``value op threshold``; NaN never compares true."""
    v = F.col("value")
    cond = {">": v > threshold, "<": v < threshold, ">=": v >= threshold, "<=": v <= threshold,
            "==": v == threshold, "!=": v != threshold}[op]
    return cond & ~F.isnan(v)


def comparator(value: Column, op: Column, threshold: Column) -> Column:
    """A comparison whose operator is data (``>``, ``<``, ``>=``, ``<=``, ``==``)."""
    ok = (
        F.when(op == ">", value > threshold).when(op == "<", value < threshold)
        .when(op == ">=", value >= threshold).when(op == "<=", value <= threshold)
        .when(op == "==", value == threshold).when(op == "!=", value != threshold)
    )
    return F.coalesce(ok, F.lit(False)) & ~F.isnan(value)


def set_op(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    """``and``, ``or`` and ``unless`` between two vectors by full label set."""
    ak = a.withColumn("_k", series_key())
    bk = b.withColumn("_k", series_key())
    if op == "and":
        out = ak.join(bk.select("_k"), "_k", "left_semi")
    elif op == "unless":
        out = ak.join(bk.select("_k"), "_k", "left_anti")
    elif op == "or":
        out = ak.unionByName(bk.join(ak.select("_k"), "_k", "left_anti"))
    else:
        raise ValueError(op)
    return out.drop("_k")
