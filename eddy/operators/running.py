"""Running (prefix) aggregates that scale past hot keys.

A running aggregate per key in arrival order is naturally a window function
``F.agg(c).over(Window.partitionBy(key).orderBy(seq))``. That puts every row of a
key into one task, so a key holding a third of the data becomes a third of
the job in one task, and a global running aggregate (no key) runs entirely in
one task.

For associative aggregates (count, sum, min, max, and min/max over structs,
which give "first"/"arg-max" style results) the work splits into two levels:

1. Cut the order into coarse buckets (``bucket`` is any column that never
   decreases along the order, such as ``seq`` divided by a width); only keys
   with more rows than a slice holds are cut, every other key is one slice.
   Aggregate each ``(key, bucket)``: a partial, map-side-combined aggregate.
2. Take the prefix over buckets per key on that small table.
3. Join the prefix back on ``(key, bucket)`` and finish with a window inside
   each ``(key, bucket)``. The join's hash partitioning on ``(key, bucket)`` is
   reused by the window, so the big table shuffles once and no task holds more
   than one bucket of one key.

Without keys the bucket prefix table has one row per bucket; there are at
most ``MAX_BUCKETS`` buckets, so it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.sources.tables import materialize

# Default number of rows per slice aimed for when the bucket width is derived
# from the data; the session setting ``eddy.running.rowsPerBucket`` overrides it.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
ROWS_PER_BUCKET_KEY = "eddy.running.rowsPerBucket"

_BUCKET = "_rb"


@dataclass(frozen=True)
class Measure:
    """One running aggregate: ``kind`` is count, sum, min or max."""

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True


def count(name: str, expr: Column | None = None, inclusive: bool = True) -> Measure:
    return Measure(name, "count", expr, inclusive)


def total(name: str, expr: Column, inclusive: bool = True) -> Measure:
    return Measure(name, "sum", expr, inclusive)


def lowest(name: str, expr: Column, inclusive: bool = True) -> Measure:
    return Measure(name, "min", expr, inclusive)


def highest(name: str, expr: Column, inclusive: bool = True) -> Measure:
    return Measure(name, "max", expr, inclusive)


def _partial(m: Measure, src: str) -> Column:
    c = F.col(src)
    if m.kind == "count":
        return F.count(c) if m.expr is not None else F.count(F.lit(1))
    if m.kind == "sum":
        return F.sum(c)
    if m.kind == "min":
        return F.min(c)
    if m.kind == "max":
        return F.max(c)
    raise ValueError(f"unsupported running aggregate {m.kind}")


def _merge(m: Measure, c: Column) -> Column:
    """Aggregate that combines partial results of ``m``."""
    if m.kind in ("count", "sum"):
        return F.sum(c)
    if m.kind == "min":
        return F.min(c)
    return F.max(c)


def _combine(m: Measure, prior: Column, inner: Column) -> Column:
    if m.kind in ("count", "sum"):
        zero = F.lit(0)
        if m.kind == "sum":
            # A sum of nothing but nulls stays null, as a window sum would.
            return F.when(prior.isNull(), inner).when(inner.isNull(), prior).otherwise(prior + inner)
        return F.coalesce(prior, zero) + F.coalesce(inner, zero)
    if m.kind == "min":
        return F.least(prior, inner)
    return F.greatest(prior, inner)


# Fewest rows per slice when slices are sized from the cluster's parallelism.
MIN_ROWS_PER_BUCKET = 10_000
# Most slices: bounds the prefix table that a running aggregate without keys
# broadcasts (one row per slice) whatever the size of the data.
MAX_BUCKETS = 1_000_000


def rows_per_bucket(df: DataFrame, rows: int | None = None, spread: bool = False) -> int:
    """Rows per slice: the session setting if given; else, for a running
    aggregate without keys (``spread``), enough slices to give every core of
    the cluster a few (between ``MIN_ROWS_PER_BUCKET`` and
    ``DEFAULT_ROWS_PER_BUCKET`` rows each); else ``DEFAULT_ROWS_PER_BUCKET``,
    which caps the slice of even a key holding all rows."""
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_KEY, None)
    if value:
        return int(value)
    if rows is None or not spread:
        return DEFAULT_ROWS_PER_BUCKET
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(MIN_ROWS_PER_BUCKET, min(DEFAULT_ROWS_PER_BUCKET, math.ceil(rows / (4 * cores))))


def column_stats(df: DataFrame, column: str) -> tuple[int | None, int | None, int]:
    """``(min, max, count)`` of a numeric column: one small aggregate."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = row["lo"], row["hi"]
    return (None if lo is None else int(lo)), (None if hi is None else int(hi)), int(row["n"])


def columns_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[int | None, int | None, int]]:
    """``(min, max, count)`` of several numeric columns in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"_lo{i}"], row[f"_hi{i}"]
        out[c] = ((None if lo is None else int(lo)), (None if hi is None else int(hi)), int(row["_n"]))
    return out


def span_bucket(column: str, lo: int | None, hi: int | None, rows: int, per_bucket: int) -> Column | None:
    """``(column - lo) div width`` with the width chosen so that ``rows``
    spread evenly over ``[lo, hi]`` give about ``per_bucket`` rows a slice;
    None when a single slice holds them all."""
    if lo is None or hi is None or rows <= 0:
        return None
    span = hi - lo + 1
    buckets = min(MAX_BUCKETS, max(1, math.ceil(rows / max(1, per_bucket))))
    if buckets == 1:
        return None
    width = max(1, math.ceil(span / buckets))
    return F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("bigint")


# Places at which the order is measured when it needs more than one slice.
PIECES = 32


def _row_bucket(values: DataFrame, column: str, lo: int, hi: int, rows: int, per_bucket: int) -> Column:
    """A slice number that follows where the rows are: the order is cut at
    approximate quantiles, and each piece into slices of equal width. A single
    far-off value then stretches one piece, not all slices."""
    count = min(MAX_BUCKETS, math.ceil(rows / max(1, per_bucket)))
    pieces = min(PIECES, count)
    quantiles = values.select(F.col(column).cast("double").alias(column)).approxQuantile(column, [i / pieces for i in range(1, pieces)], 0.2 / pieces)
    edges = [lo, *sorted({int(q) for q in quantiles if lo < int(q) <= hi}), hi + 1]
    each = math.ceil(count / pieces)

    def piece(first: int, last: int) -> Column:
        if first == last:
            width = max(1, math.ceil((edges[first + 1] - edges[first]) / each))
            return F.floor((F.col(column) - F.lit(edges[first])) / F.lit(width)).cast("bigint") + F.lit(first * each)
        middle = (first + last + 1) // 2
        return F.when(F.col(column) < F.lit(edges[middle]), piece(first, middle - 1)).otherwise(piece(middle, last))

    return piece(0, len(edges) - 2)


def order_bucket(df: DataFrame, order_col: str, per_bucket: int | None = None,
                 source: DataFrame | None = None, spread: bool = False) -> Column | None:
    """A bucket column that never decreases along ``order_col``, or None
    when one slice holds every row.

    The slices hold about equally many rows; their edges are read from
    ``source`` when given (a cheap projection of the raw input holding the
    same values) and otherwise from ``df``. ``spread`` sizes the slices for
    a running aggregate without keys (see :func:`rows_per_bucket`).
    """
    stats_df = source if source is not None else df
    lo, hi, n = column_stats(stats_df, order_col)
    per_bucket = per_bucket or rows_per_bucket(df, n, spread)
    if lo is None or n <= per_bucket:
        return None
    return _row_bucket(stats_df, order_col, lo, hi, n, per_bucket)


def _single_slice(df: DataFrame, keys: list[str], order: list[str], measures: list[Measure]) -> DataFrame:
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(*order)
    out = df
    for m in measures:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
        expr = m.expr if m.expr is not None else F.lit(1)
        agg = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}[m.kind](expr).over(frame)
        if m.kind == "count":
            agg = F.coalesce(agg, F.lit(0))
        out = out.withColumn(m.name, agg)
    return out


def _slice_hot_keys(df: DataFrame, key: str, bucket: Column, hot_rows: int) -> DataFrame:
    """Add the slice column: the order bucket for keys with more than
    ``hot_rows`` rows, a single slice for every other key.

    Hot keys are found by a count per key (combined map-side); there are at
    most ``rows / hot_rows`` of them, so their list is broadcast. Keys that
    fit one slice then cost no more than a plain window per key.
    """
    hot = df.groupBy(key).agg(F.count(F.lit(1)).alias("_kn")).where(F.col("_kn") > hot_rows)
    hot = hot.select(F.col(key).alias("_hk"), F.lit(True).alias("_hot"))
    marked = df.join(F.broadcast(hot), df[key] == hot["_hk"], "left")
    sliced = marked.withColumn(_BUCKET, F.when(F.col("_hot"), bucket).otherwise(F.lit(-1).cast("bigint")))
    return sliced.drop("_hot", "_hk")


_KEY = "_rk"


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column | None,
    measures: list[Measure],
    hot_rows: int | None = None,
) -> DataFrame:
    """Add one column per measure holding its running value along ``order``
    within ``keys``: inclusive measures cover rows up to and including the
    current one, exclusive ones only the rows before it.

    ``order`` must be unique within a key, and ``bucket`` must never decrease
    along ``order``. Without a bucket (all rows fit one slice) this is a
    plain window per key. The keys travel as one struct column, which
    compares nulls as equal, so a null key is a group of its own in the
    joins as in the windows. Keys with more than ``hot_rows`` rows are cut into
    slices (default: see :func:`rows_per_bucket`).
    """
    if bucket is None:
        return _single_slice(df, keys, order, measures)
    srcs = [f"_rs{i}" for i in range(len(measures))]
    if keys:
        keyed = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
        base = _slice_hot_keys(keyed, _KEY, bucket, hot_rows or rows_per_bucket(df))
        part = [_KEY]
    else:
        base = df.withColumn(_BUCKET, bucket)
        part = []
    for m, s in zip(measures, srcs):
        base = base.withColumn(s, m.expr if m.expr is not None else F.lit(1))

    # Level 1: one partial result per (key, bucket).
    per_bucket = base.groupBy(*part, _BUCKET).agg(
        *[_partial(m, s).alias(s) for m, s in zip(measures, srcs)]
    )
    # Level 2: prefix over earlier buckets of the same key.
    wb = Window.partitionBy(*part).orderBy(_BUCKET) if part else Window.orderBy(_BUCKET)
    wb = wb.rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        *part, _BUCKET, *[_merge(m, F.col(s)).over(wb).alias(f"{s}_p") for m, s in zip(measures, srcs)]
    )
    if not part:
        # One row per bucket: there are at most MAX_BUCKETS of them.
        prior = F.broadcast(prior)
    joined = base.join(prior, on=[*part, _BUCKET], how="left")

    # Level 3: finish inside each (key, bucket) slice; the window reuses the
    # join's partitioning on (key, bucket).
    wi = Window.partitionBy(*part, _BUCKET).orderBy(*order)
    out = joined
    for m, s in zip(measures, srcs):
        frame = wi.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
        inner = F.count(F.col(s)).over(frame) if m.kind == "count" else _partial(m, s).over(frame)
        out = out.withColumn(m.name, _combine(m, F.col(f"{s}_p"), inner))
    return out.drop(_BUCKET, _KEY, *srcs, *[f"{s}_p" for s in srcs])


def row_number(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column | None, name: str = "n"
) -> DataFrame:
    """1-based position of each row along ``order`` within ``keys``."""
    return running(df, keys, order, bucket, [count(name)])


# Most rows of one key that a task takes as a whole where several steps follow one another.
KEY_ROWS = 250_000

Step = Callable[..., DataFrame]


def by_key(df: DataFrame, key: str, order: list[str], job: Callable[[DataFrame, Step], DataFrame]) -> DataFrame:
    """A job of several running aggregates along ``order`` within ``key``.

    ``job(rows, step)`` must treat every key apart; ``step(rows, *measures)`` adds
    running values as :func:`running` does. Rows of a key that are equal in ``order``
    are copies, of which the job sees one.

    One shuffle by key serves all steps of the job, and what it groups by the key. Only
    the rows of keys that are too many for one task take the way through slices.
    """
    limit = min(KEY_ROWS, rows_per_bucket(df))
    busy = materialize(df.groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_kn")).where(F.col("_kn") > limit).select("_hk"))
    some = not busy.isEmpty()
    same = F.col(key).eqNullSafe(F.col("_hk"))
    quiet = df.join(F.broadcast(busy), same, "left_anti") if some else df
    place = F.struct(*order)
    before = F.lag(place).over(Window.partitionBy(key).orderBy(*order))
    quiet = quiet.withColumn("_before", before).where(~F.col("_before").eqNullSafe(place)).drop("_before")
    out = job(quiet, lambda rows, *measures: _single_slice(rows, [key], order, list(measures)))
    if not some:
        return out
    # Each step reads its rows several times, so they are written in between.
    hot = materialize(df.join(F.broadcast(busy), same, "left_semi").distinct())
    bucket = order_bucket(hot, order[0], limit)
    return out.unionByName(job(hot, lambda rows, *measures: materialize(running(rows, [key], order, bucket, list(measures), limit))))
