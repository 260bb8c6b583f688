"""Exact per-row watermarks, lateness tiers and window firings.

The watermark a row meets on arrival is ``max(event time of earlier rows) -
delay`` over the whole stream (not per key). It is a global prefix maximum,
computed with the two-level running aggregate of
:mod:`eddy.operators.running`: per-slice maxima, a prefix over the slice table
(one row per slice, broadcast), and a window inside each slice.

Rows are tagged from their window end ``e``, the watermark ``wm`` and the
allowed lateness ``L``:

* ``on_time``: ``wm`` is null or ``wm < e``
* ``late_update``: ``e <= wm < e + L``; the window fires again
* ``too_late``: ``wm >= e + L``; the row goes to the side output only
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import tumble_start
from eddy.operators import running

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
TOO_LATE = "too_late"


def with_watermark(df: DataFrame, seq: str, event_ms: str, delay_ms: int,
                   before: str = "wm", after: str | None = None,
                   bucket: Column | None = None) -> DataFrame:
    """Add the watermark each row meets (``before``) and, optionally, the one
    it leaves behind (``after``). Null event times never move the watermark.

    ``bucket`` slices ``seq`` (see :func:`eddy.operators.running.order_bucket`);
    it is derived from ``df`` when not given."""
    if bucket is None:
        bucket = running.order_bucket(df, seq, spread=True)
    out = running.running(
        df, [], [seq], bucket,
        [running.highest("_max_before", F.col(event_ms), inclusive=False),
         running.highest("_max_after", F.col(event_ms), inclusive=True)],
    )
    out = out.withColumn(before, F.col("_max_before") - F.lit(delay_ms))
    if after:
        out = out.withColumn(after, F.col("_max_after") - F.lit(delay_ms))
    return out.drop("_max_before", "_max_after")


def lateness_tag(event_ms, wm, window_ms: int, lateness_ms: int) -> Column:
    """Tag of a row from its event time and the watermark it met."""
    event_ms = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    wm = F.col(wm) if isinstance(wm, str) else wm
    end = tumble_start(event_ms, window_ms) + F.lit(window_ms)
    return (
        F.when(event_ms.isNull(), F.lit(None).cast("string"))
        .when(wm.isNull() | (wm < end), F.lit(ON_TIME))
        .when(wm < end + F.lit(lateness_ms), F.lit(LATE_UPDATE))
        .otherwise(F.lit(TOO_LATE))
    )


def first_lifting_row(tagged: DataFrame, seq: str, wm_after: str, ends: DataFrame,
                      end_col: str = "window_end",
                      value_stats: tuple[int | None, int | None, int] | None = None) -> DataFrame:
    """For each distinct window end in ``ends``, the first ``seq`` whose
    arrival lifts the watermark to the end or beyond (null if none does).

    The watermark never decreases along ``seq``, so the answer is the row with
    the smallest watermark that reaches the end. Ends and watermark steps are
    merged into one list ordered by value descending, and a running minimum
    of ``seq`` over that list gives the answer for every end at once.
    ``value_stats`` (lowest value, highest value, rows) sizes the slices of
    that list without scanning it first.
    """
    steps = (
        tagged.where(F.col(wm_after).isNotNull())
        .groupBy(F.col(wm_after).alias("_v"))
        .agg(F.min(seq).alias("_seq"))
        .withColumn("_is_end", F.lit(0))
    )
    targets = ends.select(F.col(end_col).alias("_v")).distinct() \
        .withColumn("_seq", F.lit(None).cast("bigint")).withColumn("_is_end", F.lit(1))
    merged = steps.unionByName(targets).withColumn("_neg_v", -F.col("_v"))
    # Ties: a step equal to the end lifts it, so steps sort before ends.
    if value_stats is None:
        bucket = running.order_bucket(merged, "_neg_v", spread=True)
    else:
        lo, hi, n = value_stats
        bucket = running.span_bucket("_neg_v", None if hi is None else -hi, None if lo is None else -lo,
                                     n, running.rows_per_bucket(tagged, n, spread=True))
    ranked = running.running(
        merged, [], ["_neg_v", "_is_end"], bucket,
        [running.lowest("_first", F.col("_seq"), inclusive=True)],
    )
    return ranked.where(F.col("_is_end") == 1).select(
        F.col("_v").alias(end_col), F.col("_first").alias("fired_after_seq")
    )
