"""Intermediate tables of multi-pass jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eddy.session import fresh_dir


def bound_batches(df: DataFrame) -> DataFrame:
    """Have Spark send rows to Python workers in batches of a few megabytes, as
    10,000 long texts at once would not fit beside the executor's own memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it
    from there: later passes neither repeat the work nor depend on executors
    that may be lost."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
