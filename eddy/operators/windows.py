"""Event-time and processing-time windows over epoch-millisecond columns.

Time windows assign each row to the window(s) holding its timestamp and then
aggregate per ``(key, window)``; this is a plain hash aggregate with map-side
partial aggregation, so hot keys are pre-combined before the shuffle.

Count windows number rows per key in arrival order. Numbering uses the
two-level running count of :mod:`eddy.operators.running` so that a hot key is
split over many tasks; the windows themselves are then ordinary group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import sliding_starts, tumble_start
from eddy.operators import running


def assign_tumbling(df: DataFrame, ms_col: str, size_ms: int, start: str = "window_start",
                    end: str | None = "window_end") -> DataFrame:
    """Add the start (and end) of the tumbling window holding ``ms_col``."""
    out = df.withColumn(start, tumble_start(ms_col, size_ms))
    if end:
        out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out


def assign_sliding(df: DataFrame, ms_col: str, size_ms: int, slide_ms: int,
                   start: str = "window_start", end: str | None = "window_end") -> DataFrame:
    """One row per (input row, sliding window holding it)."""
    out = df.withColumn(start, F.explode(sliding_starts(ms_col, size_ms, slide_ms)))
    if end:
        out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out


def valid_number(c) -> Column:
    """The value when it is a real number, else null (drops NaN)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def count_numbered(df: DataFrame, key: str, order: str, name: str = "n",
                   source: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, 3 per ``key`` along the unique column ``order``.

    ``source`` is a cheap projection of the raw input used to size the order
    slices (see :func:`eddy.operators.running.order_bucket`)."""
    bucket = running.order_bucket(df, order, source=source)
    return running.row_number(df, [key], [order], bucket, name)


def count_tumbling(numbered: DataFrame, n_col: str, size: int, group: str = "group_no") -> DataFrame:
    """Group number of a tumbling count window: rows ``size*g - size + 1 .. size*g``."""
    return numbered.withColumn(group, F.floor((F.col(n_col) - 1) / size).cast("bigint") + 1)


def count_sliding_fires(numbered: DataFrame, n_col: str, size: int, slide: int,
                        fire: str = "fire_n") -> DataFrame:
    """Explode each numbered row into the firings that cover it.

    A sliding count window fires after every ``slide``-th row of a key and
    covers the last ``size`` rows (fewer at the start). Row ``n`` is covered by
    the firings ``m`` with ``m % slide == 0`` and ``n <= m <= n + size - 1``;
    there are at most ``ceil(size / slide)`` of them. Grouping by
    ``(key, fire)`` then aggregates every firing in parallel, with no window
    function over the whole key.
    """
    n = F.col(n_col)
    first = ((n + F.lit(slide - 1)) / F.lit(slide)).cast("bigint") * F.lit(slide)
    last_covering = n + F.lit(size - 1)
    fires = F.sequence(first, F.greatest(first, last_covering - F.pmod(last_covering, F.lit(slide))),
                       F.lit(slide).cast("bigint"))
    fires = F.filter(fires, lambda m: m <= last_covering)
    return numbered.withColumn(fire, F.explode(fires))
