"""Load the input tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Loading selects only the requested columns so that the
scan's ``ReadSchema`` stays narrow; filters added later are pushed into the
scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.session import fresh_dir, prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally projecting ``columns``."""
    prepare(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def once_per(df: DataFrame, *key: str) -> DataFrame:
    """Keep one row per key where rows that share the key are exact copies
    (redelivered events, repeated exports).

    Because the copies are identical, this is a ``distinct`` over the
    selected columns: a hash aggregate with map-side pre-aggregation and one
    shuffle, instead of a sort-based first-value aggregate per key.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the session's checkpoint folder and read it
    from there: for inputs that several passes of a job scan, so the shuffles
    behind them run once, and a lost executor does not recompute them.

    Nothing of the plan behind the table is kept. A checkpoint would hand on the
    conditions that Spark derived for its columns, and these multiply where a loop
    joins a table with itself."""
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
