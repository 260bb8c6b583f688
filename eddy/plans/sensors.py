"""Sensor-reading jobs: keyed running folds, count windows and time windows.

``sensor_readings`` arrives at least once (a repeated ``seq`` is an exact
copy), so each job keeps one row per ``seq``. ``sensor_1`` alone holds a
tenth of the rows: per-sensor running folds use the two-level running
aggregate of :mod:`eddy.operators.running`, which spreads one sensor over
many tasks, and count windows become ordinary group keys once rows are
numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import ms_to_timestamp
from eddy.operators import running
from eddy.operators.windows import (
    assign_sliding,
    assign_tumbling,
    count_sliding_fires,
    count_tumbling,
    valid_number,
)
from eddy.sources.tables import load, once_per

READINGS = "sensor_readings"


def readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, READINGS, *columns)


def _seq_bucket(spark: SparkSession, data_dir: str) -> Column:
    return running.order_bucket(readings(spark, data_dir, "seq"), "seq")


def _numbered(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", *columns), "seq")
    return running.row_number(df, ["sensor_id"], ["seq"], _seq_bucket(spark, data_dir), "n")


SENSOR_ROLLING_REDUCE_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, ts_ms, temperature FROM sensor_readings)
SELECT sensor_id, seq,
  first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq) + row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1 AS ts_ms,
  temperature
FROM r
"""


def rolling_reduce(df: DataFrame, key: str, seq: str, ts: str, bucket: Column) -> DataFrame:
    """The keyed reduce ``(a, b) -> (a.ts + 1, b.temperature)`` emitting every step.

    The fold is not associative, but its result has a closed form: the n-th
    output carries the key's first timestamp plus ``n - 1`` and the current
    reading. Both the position and the first timestamp are associative
    running aggregates (a count and a minimum of ``(seq, ts)``).
    """
    out = running.running(
        df, [key], [seq], bucket,
        [running.count("_n"), running.lowest("_first", F.struct(F.col(seq).alias("s"), F.col(ts).alias("t")))],
    )
    return out.withColumn(ts, F.col("_first.t") + F.col("_n") - 1).drop("_n", "_first")


def sensor_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor in arrival order: timestamp advances by one, temperature is the latest."""
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", "ts_ms", "temperature"), "seq")
    out = rolling_reduce(df, "sensor_id", "seq", "ts_ms", _seq_bucket(spark, data_dir))
    return out.select("sensor_id", "seq", "ts_ms", "temperature")


SENSOR_RUNNING_EXTREMES_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, ts_ms, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t
           FROM sensor_readings),
m AS (SELECT *, min(t) OVER w AS min_temp, max(t) OVER w AS max_temp FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT m.seq, m.sensor_id, m.min_temp, m.max_temp,
  (SELECT min(x.seq) FROM r x WHERE x.sensor_id = m.sensor_id AND x.seq <= m.seq AND x.t = m.max_temp) AS max_seq,
  (SELECT arg_min(x.ts_ms, x.seq) FROM r x WHERE x.sensor_id = m.sensor_id AND x.seq <= m.seq AND x.t = m.max_temp) AS max_ts_ms
FROM m
"""


def sensor_running_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum temperature per sensor, and the earliest reading that
    holds the running maximum (a running max of ``(temperature, -seq, ...)``)."""
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", "ts_ms", "temperature"), "seq")
    t = valid_number("temperature")
    best = F.when(t.isNotNull(), F.struct(t.alias("t"), (-F.col("seq")).alias("ns"),
                                          F.col("seq").alias("s"), F.col("ts_ms").alias("ts")))
    out = running.running(
        df, ["sensor_id"], ["seq"], _seq_bucket(spark, data_dir),
        [running.lowest("min_temp", t), running.highest("_max", best)],
    )
    return out.select("seq", "sensor_id", "min_temp", F.col("_max.t").alias("max_temp"),
                      F.col("_max.s").alias("max_seq"), F.col("_max.ts").alias("max_ts_ms"))


SENSOR_COUNT_WINDOW_MAX_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t
           FROM sensor_readings),
n AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) + 4) // 5 AS g FROM r)
SELECT sensor_id, g AS group_no, max(seq) AS last_seq, max(t) AS max_temp FROM n
GROUP BY sensor_id, g HAVING count(*) = 5
"""


def sensor_count_window_max(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Highest temperature of every complete group of ``size`` readings per sensor."""
    grouped = count_tumbling(_numbered(spark, data_dir, "temperature"), "n", size)
    return grouped.groupBy("sensor_id", "group_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("seq").alias("last_seq"),
        F.max(valid_number("temperature")).alias("max_temp"),
    ).where(F.col("_rows") == size).drop("_rows")


SENSOR_COUNT_WINDOW_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t
           FROM sensor_readings),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM r),
a AS (SELECT sensor_id, n, count(*) OVER w AS covered, avg(t) OVER w AS avg_temp FROM n
      WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT sensor_id, n, covered::INT AS covered, avg_temp FROM a WHERE n % 3 = 0
"""


def sensor_count_window_sliding(spark: SparkSession, data_dir: str, size: int = 10,
                                slide: int = 3) -> DataFrame:
    """Every ``slide`` readings of a sensor, the mean of its last ``size``."""
    fires = count_sliding_fires(_numbered(spark, data_dir, "temperature"), "n", size, slide)
    agg = fires.groupBy("sensor_id", "fire_n").agg(
        F.max("n").alias("_last"), F.count(F.lit(1)).cast("int").alias("covered"),
        F.avg(valid_number("temperature")).alias("avg_temp"),
    )
    # A firing exists only once its own row has arrived.
    return agg.where(F.col("_last") == F.col("fire_n")).select(
        "sensor_id", F.col("fire_n").alias("n"), "covered", "avg_temp")


SENSOR_PROC_TIME_MIN_SQL = """
SELECT sensor_id, (ingest_ms // 1000) * 1000 AS window_start, (ingest_ms // 1000) * 1000 + 1000 AS window_end,
  min(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS min_temp, count(*) AS readings
FROM (SELECT DISTINCT seq, sensor_id, ingest_ms, temperature FROM sensor_readings) GROUP BY 1, 2, 3
"""


def sensor_proc_time_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature per sensor in one-second processing-time windows."""
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", "ingest_ms", "temperature"), "seq")
    return assign_tumbling(df, "ingest_ms", 1_000).groupBy("sensor_id", "window_start", "window_end").agg(
        F.min(valid_number("temperature")).alias("min_temp"), F.count(F.lit(1)).alias("readings"))


SENSOR_PROC_TIME_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, ingest_ms, temperature FROM sensor_readings),
w AS (SELECT *, (ingest_ms // 5000) * 5000 - i * 5000 AS ws FROM r, range(3) t(i))
SELECT sensor_id, ws AS window_start, ws + 15000 AS window_end, count(*) AS readings,
  min(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS min_temp
FROM w GROUP BY 1, 2, 3
"""


def sensor_proc_time_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and lowest temperature per sensor, 15 s processing-time windows every 5 s."""
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", "ingest_ms", "temperature"), "seq")
    return assign_sliding(df, "ingest_ms", 15_000, 5_000).groupBy("sensor_id", "window_start", "window_end") \
        .agg(F.count(F.lit(1)).alias("readings"), F.min(valid_number("temperature")).alias("min_temp"))


SENSOR_TUMBLE_COUNT_10S_SQL = """
SELECT sensor_id, count(*) AS readings
FROM (SELECT DISTINCT seq, sensor_id, ts_ms FROM sensor_readings) GROUP BY sensor_id, ts_ms // 10000
"""


def sensor_tumble_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per 10-second window, without the window bounds."""
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", "ts_ms"), "seq")
    return assign_tumbling(df, "ts_ms", 10_000, end=None).groupBy("sensor_id", "window_start") \
        .agg(F.count(F.lit(1)).alias("readings")).drop("window_start")


SENSOR_SQL_TUMBLE_15S_SQL = """
SELECT sensor_id, make_timestamp((ts_ms // 15000) * 15000000) AS window_start,
  make_timestamp((ts_ms // 15000) * 15000000 + 15000000) AS window_end, count(*) AS readings
FROM (SELECT DISTINCT seq, sensor_id, ts_ms FROM sensor_readings) GROUP BY 1, 2, 3
"""

# Tumbling 15-second count per sensor in Spark SQL over a named view.
TUMBLE_15S_STATEMENT = """
SELECT sensor_id, window.start AS window_start, window.end AS window_end, count(*) AS readings
FROM {view}
GROUP BY sensor_id, window(ts, '15 seconds')
"""


def sensor_sql_tumble_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-second tumbling count per sensor, written in Spark SQL."""
    df = once_per(readings(spark, data_dir, "seq", "sensor_id", "ts_ms"), "seq") \
        .select("sensor_id", ms_to_timestamp("ts_ms").alias("ts"))
    view = "sensor_readings_ts"
    df.createOrReplaceTempView(view)
    return spark.sql(TUMBLE_15S_STATEMENT.format(view=view))
