"""Epoch-millisecond window arithmetic as column expressions.

Windows are half-open ``[start, start + size)`` and aligned to the Unix epoch
in UTC. Working on integer milliseconds keeps the expressions inside
whole-stage code generation and makes the bounds independent of any time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumble_start(ms, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size_ms))


def sliding_starts(ms, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ms``.

    A window of ``size_ms`` starts at every multiple of ``slide_ms``; an
    instant belongs to ``ceil(size / slide)`` windows at most (exactly
    ``size / slide`` when the slide divides the size).
    """
    if size_ms % slide_ms:
        n = size_ms // slide_ms + 1
    else:
        n = size_ms // slide_ms
    last = tumble_start(ms, slide_ms)
    starts = F.array(*[last - F.lit(i * slide_ms) for i in range(n)])
    return F.filter(starts, lambda s: s + F.lit(size_ms) > _col(ms))


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a ``timestamp`` instant."""
    return F.timestamp_millis(_col(ms))


def seconds_to_timestamp(s) -> Column:
    """Epoch seconds to a ``timestamp`` instant."""
    return F.timestamp_seconds(_col(s))


def timestamp_to_ms(ts) -> Column:
    return F.unix_millis(_col(ts))


def time_attributes(event_ms=None, ingest_ms=None) -> dict[str, Column]:
    """Event time, ingestion time and processing time as timestamp columns.

    Event and ingestion times come from epoch-millisecond columns of the
    row; processing time is the query's clock, fixed within a micro-batch
    (``current_timestamp``).
    """
    out = {"proc_time": F.current_timestamp()}
    if event_ms is not None:
        out["event_time"] = ms_to_timestamp(event_ms)
    if ingest_ms is not None:
        out["ingest_time"] = ms_to_timestamp(ingest_ms)
    return out
