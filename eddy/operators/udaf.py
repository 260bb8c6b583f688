"""User-defined, mergeable aggregates.

An aggregate is described by a buffer and four steps, as in a typed
aggregator: ``zero`` (the empty buffer), ``reduce`` (fold a batch of inputs
into a buffer), ``merge`` (combine buffers) and ``finish`` (buffer to
result). :func:`grouped` runs it in two phases so that no task ever holds a
whole group:

1. ``mapInArrow`` folds each batch into one buffer row per group (vectorised
   with numpy) and merges the buffers of its whole partition,
   so each task emits one buffer row per group.
2. The buffers are grouped by key and merged with ``applyInArrow``; a group
   there holds at most one buffer row per input partition, never the raw rows.

:func:`register_sql_mean` registers the same kind of average for SQL as a
grouped-aggregate pandas UDF. Such a UDF receives the whole group at once, so
it suits small groups; large or skewed groups belong in :func:`grouped`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregate over one numeric input column."""

    name: str
    buffer: list[tuple[str, str]]
    zero: Callable[[], dict]
    reduce: Callable[[np.ndarray], dict]
    merge: Callable[[dict[str, np.ndarray]], dict]
    finish: Callable[[dict], float | None]
    result_type: str = "double"


def _mean_reduce(values: np.ndarray) -> dict:
    return {"sum": float(values.sum()), "count": len(values)}


def _truncated_reduce(values: np.ndarray) -> dict:
    return _mean_reduce(np.trunc(values))


def _mean_merge(bufs: dict[str, np.ndarray]) -> dict:
    return {"sum": float(bufs["sum"].sum()), "count": int(bufs["count"].sum())}


def _mean_finish(buf: dict) -> float | None:
    # An empty group has no mean: null rather than 0 / 0.
    return None if buf["count"] == 0 else buf["sum"] / buf["count"]


# Mean of the non-null doubles.
MEAN = Aggregator(
    "mean", [("sum", "double"), ("count", "bigint")],
    lambda: {"sum": 0.0, "count": 0}, _mean_reduce, _mean_merge, _mean_finish,
)

# Mean of the non-null values truncated toward zero to whole numbers, the
# behaviour of an average declared over a whole-number input.
TRUNCATED_MEAN = Aggregator(
    "truncated_mean", [("sum", "double"), ("count", "bigint")],
    lambda: {"sum": 0.0, "count": 0}, _truncated_reduce, _mean_merge, _mean_finish,
)


def grouped(df: DataFrame, keys: list[str], column: str, agg: Aggregator, name: str) -> DataFrame:
    """Apply ``agg`` to ``column`` per ``keys`` in partial and final phases."""
    return grouped_many(df, keys, [(column, agg, name)])


def grouped_many(df: DataFrame, keys: list[str], aggs: list[tuple[str, Aggregator, str]]) -> DataFrame:
    """Apply several aggregators (``(column, aggregator, result name)``) per
    ``keys`` in one partial pass and one merge, so the input is scanned and
    shuffled once however many aggregates are computed."""
    key_fields = [df.schema[k] for k in keys]
    buf_schema = T.StructType(key_fields + [T.StructField(f"{name}__{b}", T._parse_datatype_string(t))
                                            for _, agg, name in aggs for b, t in agg.buffer])
    out_schema = T.StructType(key_fields + [T.StructField(name, T._parse_datatype_string(agg.result_type))
                                            for _, agg, name in aggs])
    src = df.select(*keys, *dict.fromkeys(c for c, _, _ in aggs))

    def groups(table: pa.Table) -> Iterator[tuple[dict, pa.Table]]:
        """The rows of each key; nulls are one key."""
        if not keys:
            yield {}, table
            return
        places = table.select(keys).append_column("_at", pa.array(range(len(table)))).group_by(keys).aggregate([("_at", "list")])
        for row in places.to_pylist():
            yield {k: row[k] for k in keys}, table.take(row["_at_list"])

    def merged(table: pa.Table) -> dict[str, dict]:
        return {name: agg.merge({b: table[f"{name}__{b}"].to_numpy() for b, _ in agg.buffer}) for _, agg, name in aggs}

    def flat(key: dict, bufs: dict[str, dict]) -> dict:
        return key | {f"{name}__{b}": v for name, buf in bufs.items() for b, v in buf.items()}

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fold each Arrow batch per key, then merge the buffers of the whole
        # partition, so a key leaves a task as a single buffer row. Nulls are
        # dropped here, where they still differ from NaN.
        rows, schema = [], to_arrow_schema(buf_schema)
        for batch in batches:
            for key, part in groups(pa.Table.from_batches([batch])):
                rows.append(flat(key, {name: agg.reduce(part[col].drop_null().to_numpy()) for col, agg, name in aggs}))
        if rows:
            bufs = pa.Table.from_pylist(rows, schema)
            yield from pa.Table.from_pylist([flat(key, merged(part)) for key, part in groups(bufs)], schema).to_batches()

    def final(table: pa.Table) -> pa.Table:
        key = {k: table[k][0].as_py() for k in keys}
        bufs = merged(table)
        return pa.Table.from_pylist([key | {name: agg.finish(bufs[name]) for _, agg, name in aggs}], to_arrow_schema(out_schema))

    # A merge group holds one buffer row per input partition, not the raw rows.
    return src.mapInArrow(partial, buf_schema).groupBy(*keys).applyInArrow(final, out_schema)


def register_sql_mean(spark: SparkSession, name: str = "truncated_mean", truncate: bool = True) -> None:
    """Register a mean for SQL (``SELECT dept, truncated_mean(sal) ...``).

    Nulls are skipped; an empty group gives null.
    """

    @F.pandas_udf("double")
    def mean_udf(values: pd.Series) -> float | None:
        v = values.dropna()
        if truncate:
            v = np.trunc(v)
        return None if len(v) == 0 else float(v.sum()) / len(v)

    spark.udf.register(name, mean_udf)
