"""Station traffic-flow jobs: window aggregates, early firings, evictors and cells.

``station_flow`` arrives at least once (a repeated ``seq`` is an exact copy).
``ST-HUB-01`` holds a tenth of the rows, so per-station work is either a
partially aggregated group-by or a running aggregate split into slices.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eddy.operators import running
from eddy.operators.windows import assign_tumbling
from eddy.session import fresh_dir, local_path, make_folder
from eddy.sources.tables import load, once_per

FLOW = "station_flow"


def flows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, FLOW, *columns)


def _unique(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return once_per(flows(spark, data_dir, "seq", *columns), "seq")


STATION_WINDOW_MEAN_SQL = """
SELECT station, (obs_ms // 60000) * 60000 AS window_start, (obs_ms // 60000) * 60000 + 60000 AS window_end,
  count(*) AS readings, count(CASE WHEN flow >= 0 THEN 1 END) AS valid,
  avg(CASE WHEN flow >= 0 THEN flow END) AS mean_flow
FROM (SELECT DISTINCT seq, station, flow, obs_ms FROM station_flow) GROUP BY 1, 2, 3
"""


def station_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid flow per station per minute.

    The accumulator is ``(readings, valid, sum of valid flows)``, built from
    mergeable built-in aggregates (so partial accumulators are combined
    before the shuffle); the result is computed from it at the end.
    """
    df = assign_tumbling(_unique(spark, data_dir, "station", "flow", "obs_ms"), "obs_ms", 60_000)
    valid = F.when(F.col("flow") >= 0, F.col("flow"))
    acc = df.groupBy("station", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.count(valid).alias("valid"), F.sum(valid).alias("_sum"))
    return acc.select("station", "window_start", "window_end", "readings", "valid",
                      F.try_divide(F.col("_sum"), F.col("valid")).alias("mean_flow"))


WINDOW_MEDIAN_FLOW_SQL = """
SELECT station, (obs_ms // 300000) * 300000 AS window_start, (obs_ms // 300000) * 300000 + 300000 AS window_end,
  count(*) AS readings, median(flow::DOUBLE) AS median_flow
FROM (SELECT DISTINCT seq, station, flow, obs_ms FROM station_flow) WHERE flow IS NOT NULL GROUP BY 1, 2, 3
"""


def window_median_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median flow per station per 5-minute window.

    The exact percentile aggregate keeps counts per distinct value, merges
    partial results across tasks and interpolates the middle pair.
    """
    df = _unique(spark, data_dir, "station", "flow", "obs_ms").where(F.col("flow").isNotNull())
    return assign_tumbling(df, "obs_ms", 300_000).groupBy("station", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.percentile(F.col("flow"), F.lit(0.5)).alias("median_flow"))


WINDOW_EARLY_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT seq, station, flow, obs_ms FROM station_flow),
n AS (SELECT station, (obs_ms // 3600000) * 3600000 AS ws,
        row_number() OVER (PARTITION BY station, obs_ms // 3600000 ORDER BY seq) AS k,
        sum(coalesce(flow, 0)) OVER (PARTITION BY station, obs_ms // 3600000 ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s
      FROM r)
SELECT station, ws AS window_start, 'early' AS kind, k AS rows_so_far, s AS flow_sum FROM n WHERE k % 100 = 0
UNION ALL
SELECT station, ws, 'final', count(*), sum(coalesce(flow, 0))
FROM (SELECT *, (obs_ms // 3600000) * 3600000 AS ws FROM r) GROUP BY station, ws
"""


def window_early_results(spark: SparkSession, data_dir: str, every: int = 100,
                         size_ms: int = 3_600_000) -> DataFrame:
    """Early partial sums every ``every`` rows of a station's window, then the final sum.

    Rows are numbered per (station, window) in arrival order; blocks of
    ``every`` rows are summed, and a prefix over the (small) block table gives
    the early results. No purge: sums accumulate.
    """
    df = assign_tumbling(_unique(spark, data_dir, "station", "flow", "obs_ms"), "obs_ms", size_ms, end=None)
    df = df.withColumn("_f", F.coalesce(F.col("flow"), F.lit(0)).cast("bigint"))
    bucket = running.order_bucket(flows(spark, data_dir, "seq"), "seq")
    numbered = running.row_number(df, ["station", "window_start"], ["seq"], bucket, "_n")
    blocks = numbered.withColumn("_block", F.ceil(F.col("_n") / F.lit(every))).groupBy(
        "station", "window_start", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_f").alias("_sum"))
    w = Window.partitionBy("station", "window_start").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    prefix = blocks.select("station", "window_start", "_rows",
                           F.sum("_rows").over(w).alias("rows_so_far"), F.sum("_sum").over(w).alias("flow_sum"))
    early = prefix.where(F.col("_rows") == every).select(
        "station", "window_start", F.lit("early").alias("kind"), "rows_so_far", "flow_sum")
    final = df.groupBy("station", "window_start").agg(
        F.count(F.lit(1)).alias("rows_so_far"), F.sum("_f").alias("flow_sum")
    ).select("station", "window_start", F.lit("final").alias("kind"), "rows_so_far", "flow_sum")
    return early.unionByName(final)


WINDOW_KEEP_LAST_ROWS_SQL = """
WITH r AS (SELECT DISTINCT seq, station, flow, obs_ms FROM station_flow),
k AS (SELECT *, (obs_ms // 60000) * 60000 AS ws,
        row_number() OVER (PARTITION BY station, obs_ms // 60000 ORDER BY seq DESC) AS rn FROM r)
SELECT station, ws AS window_start, count(*)::INT AS kept, avg(flow) AS mean_flow, max(seq) AS last_seq
FROM k WHERE rn <= 5 GROUP BY station, ws
"""


def window_keep_last_rows(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Evict all but the last ``keep`` rows of each station window, then average.

    ``row_number() <= keep`` is planned as a group limit, so each task passes
    on at most ``keep`` rows per window.
    """
    df = assign_tumbling(_unique(spark, data_dir, "station", "flow", "obs_ms"), "obs_ms", 60_000, end=None)
    w = Window.partitionBy("station", "window_start").orderBy(F.col("seq").desc())
    kept = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep)
    return kept.groupBy("station", "window_start").agg(
        F.count(F.lit(1)).cast("int").alias("kept"), F.avg("flow").alias("mean_flow"),
        F.max("seq").alias("last_seq"))


STATION_FLOW_WIDE_CELLS_SQL = """
WITH r AS (SELECT DISTINCT seq, station, flow FROM station_flow),
c AS (SELECT station AS row_key, 'cf' AS family, 'station' AS qualifier, station AS value, seq FROM r
      UNION ALL SELECT station, 'cf', 'flow', flow::VARCHAR, seq FROM r WHERE flow IS NOT NULL)
SELECT row_key, family, qualifier, arg_max(value, seq) AS value FROM c GROUP BY 1, 2, 3
"""


def wide_cells(df: DataFrame, row_key: Column, family: str, cells: dict[str, Column], seq: str) -> DataFrame:
    """Unpivot rows into ``(row_key, family, qualifier, value)`` text cells and
    keep the value of the latest write (largest ``seq``) per cell. A null
    value writes no cell."""
    entries = F.array(*[
        F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("value")) for q, v in cells.items()
    ])
    exploded = df.select(row_key.alias("row_key"), F.col(seq).alias("_seq"), F.inline(entries)) \
        .where(F.col("value").isNotNull())
    return exploded.groupBy("row_key", "qualifier").agg(F.max_by("value", "_seq").alias("value")) \
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")


def station_flow_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station readings as ``cf:station`` and ``cf:flow`` cells under the station key."""
    df = _unique(spark, data_dir, "station", "flow")
    return wide_cells(df, F.col("station"), "cf", {"station": F.col("station"), "flow": F.col("flow")}, "seq")


class TaskJournal:
    """Notes in a shared folder how many rows a task handled. The file is opened before
    the task's first row and closed after its last one, also if the task fails."""

    def __init__(self, folder: str):
        self.folder = folder

    def __enter__(self) -> TaskJournal:
        from pyarrow import fs

        context = TaskContext.get()
        self.subtask, self.rows = context.partitionId(), 0
        files, base = fs.FileSystem.from_uri(self.folder)
        self.file = files.open_output_stream(f"{base}/task-{self.subtask}-{context.attemptNumber()}.csv")
        return self

    def __exit__(self, kind, error, trace) -> None:
        self.file.write(f"{self.subtask},{self.rows},{'failed' if kind else 'done'}\n".encode())
        self.file.close()


def rich_flatmap(df: DataFrame, parallelism: int, key: str, journal: str) -> DataFrame:
    """Flat-map with per-task set-up and clean-up that tags rows with their task.

    Rows are hash-partitioned into ``parallelism`` tasks by ``key``. Each task opens
    its :class:`TaskJournal` in the folder ``journal``, emits each row with the task's
    index, and closes the journal.
    """
    schema = StructType(list(df.schema.fields) + [StructField("subtask", IntegerType(), False)])

    def per_task(batches):
        with TaskJournal(journal) as task:
            for pdf in batches:
                task.rows += len(pdf)
                yield pdf.assign(subtask=task.subtask)

    return df.repartition(parallelism, key).mapInPandas(per_task, schema)


def rich_flatmap_subtask(spark: SparkSession, data_dir: str, parallelism: int = 4, journal: str | None = None) -> DataFrame:
    """Each station reading with the index of the parallel task that handled it."""
    df = _unique(spark, data_dir, "station", "flow", "obs_ms")
    journal = local_path(journal or fresh_dir(spark, "task-journal"))
    make_folder(spark, journal)
    return rich_flatmap(df, parallelism, "seq", journal).select("subtask", "seq", "station", "flow", "obs_ms")
