"""How long a live feed must wait for late records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import time_attributes
from eddy.operators import lateness, running
from eddy.session import fresh_dir
from eddy.sources.tables import load, once_per

#: Columns with the event time of each feed.
FEEDS = {"clickstream": "event_ms", "sensor_readings": "ts_ms"}


def record_lateness(rows: DataFrame, seq: str, event_ms: str) -> DataFrame:
    """Add ``lateness_ms``: how far each row's event time lies behind the latest one
    that arrived before it; 0 for rows in order. Rows without an event time are left out."""
    timed = lateness.with_watermark(rows.where(F.col(event_ms).isNotNull()), seq, event_ms, 0, before="_seen")
    behind = F.greatest(F.coalesce(F.col("_seen") - F.col(event_ms), F.lit(0)), F.lit(0))
    return timed.withColumn("lateness_ms", behind).drop("_seen")


def exact_percentiles(values: DataFrame, column: str, percents: list[int]) -> DataFrame:
    """For each percent the smallest value that at least that share of all rows does
    not exceed: ``percent``, ``records`` and ``value``.

    Rows are counted per value, and a running count over the values finds the
    places; no task holds all of them. An empty table gives no row.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    upto = running.running(counts, [], [column], running.order_bucket(counts, column, spread=True), [running.total("_upto", F.col("_n"))])
    records = values.count()
    ranks = [(p, math.ceil(p * records / 100)) for p in percents]
    found = [F.min(F.when(F.col("_upto") >= rank, F.col(column))).alias(str(p)) for p, rank in ranks]
    wide = upto.agg(*found).where(F.lit(records) > 0)
    each = F.array(*[F.struct(F.lit(p).cast("int").alias("percent"), F.col(str(p)).alias("value")) for p in percents])
    return wide.select(F.inline(each)).select("percent", F.lit(records).cast("bigint").alias("records"), "value")


WATERMARK_DELAY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT 'clickstream' AS feed, seq, event_ms AS ms FROM clickstream WHERE event_ms IS NOT NULL
           UNION ALL SELECT DISTINCT 'sensor_readings', seq, ts_ms FROM sensor_readings WHERE ts_ms IS NOT NULL),
l AS (SELECT feed, greatest(coalesce(max(ms) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0), 0) AS late FROM r),
c AS (SELECT feed, late, sum(count(*)) OVER (PARTITION BY feed ORDER BY late) AS upto, sum(count(*)) OVER (PARTITION BY feed) AS n FROM l GROUP BY feed, late)
SELECT feed, percent::INT AS percent, n::BIGINT AS records, min(late) AS delay_ms FROM c, (VALUES (90), (99), (100)) p(percent)
WHERE 100 * upto >= percent * n GROUP BY feed, percent, n
"""


def watermark_delay_profile(spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (90, 99, 100), out: str | None = None) -> DataFrame:
    """The watermark delay with which a given share of each feed's records is not late.

    Writes every record with its event, arrival and processing time and its lateness
    to ``out/feed=<name>`` (a new folder if not given), and profiles what it wrote.
    """
    out = out or fresh_dir(spark, "record-times")
    profiles = None
    for feed, event_ms in FEEDS.items():
        rows = once_per(load(spark, data_dir, feed, "seq", event_ms, "ingest_ms"), "seq")
        path = f"{out}/feed={feed}"
        record_lateness(rows, "seq", event_ms).select(
            "seq", "lateness_ms", *[c.alias(n) for n, c in time_attributes(event_ms, "ingest_ms").items()]
        ).write.parquet(path)
        found = exact_percentiles(spark.read.parquet(path), "lateness_ms", list(percents))
        found = found.select(F.lit(feed).alias("feed"), "percent", "records", F.col("value").alias("delay_ms"))
        profiles = found if profiles is None else profiles.unionByName(found)
    return profiles
