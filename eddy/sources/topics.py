"""Message-log records in the layout of a Kafka source.

Rows carry ``key`` and ``value`` as bytes plus ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType`` and ``headers``. A record
redelivered after a restart repeats its whole row, so a record is identified
by ``(topic, partition, offset)``. The helpers here decode records the way a
consumer would: the same code applies to ``spark.readStream.format("kafka")``
output, to archived records in Parquet and to the custom source of
:mod:`eddy.streaming.archive_source`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import strip_space, utf8
from eddy.sources.tables import load, once_per

RECORD_ID = ["topic", "partition", "offset"]


def records(spark: SparkSession, data_dir: str, topic: str | None = None, *columns: str) -> DataFrame:
    """Archived records, optionally of one topic, with only ``columns`` read."""
    cols = list(columns)
    if cols:
        for c in RECORD_ID:
            if c not in cols:
                cols.append(c)
    df = load(spark, data_dir, "topic_records", *cols)
    return df if topic is None else df.where(F.col("topic") == topic)


def unique_records(df: DataFrame) -> DataFrame:
    """Each record once, however often it was delivered."""
    return once_per(df, *RECORD_ID)


def decoded(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (a null key stays null)."""
    return df.withColumn("key", utf8("key")).withColumn("value", utf8("value"))


def header(name: str, headers: str = "headers") -> Column:
    """Decoded value of the first header called ``name`` (null if absent)."""
    match = F.filter(F.col(headers), lambda h: h["key"] == F.lit(name))
    return utf8(F.try_element_at(match, F.lit(1))["value"])


def subscribe(df: DataFrame, topics: list[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Keep the records of the listed topics or of topics matching ``pattern``
    (a full match, as topic subscription patterns are)."""
    if topics is not None:
        return df.where(F.col("topic").isin(*topics))
    if pattern is not None:
        return df.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return df


def offset_ranges(df: DataFrame, topic: str, ranges: dict[int, tuple[int, int]] | tuple[int, int]) -> DataFrame:
    """Records of ``topic`` with ``start <= offset < end`` per partition.

    ``ranges`` is either one ``(start, end)`` for every partition or a map
    from partition to its range. The bounds are plain filters, pushed to the
    scan of an archive.
    """
    out = df.where(F.col("topic") == topic)
    if isinstance(ranges, tuple):
        start, end = ranges
        return out.where((F.col("offset") >= start) & (F.col("offset") < end))
    cond = F.lit(False)
    for part, (start, end) in ranges.items():
        cond = cond | ((F.col("partition") == part) & (F.col("offset") >= start) & (F.col("offset") < end))
    return out.where(cond)


def log_lines(df: DataFrame) -> DataFrame:
    """Application log records as ``(partition, offset, host, level, line)``.

    The body is decoded as UTF-8 (invalid bytes become U+FFFD) and trimmed of
    surrounding spaces, tabs and line breaks; ``level`` is the second space-separated field.
    """
    line = F.regexp_replace(utf8("value"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return df.select(
        "partition", "offset", "timestamp", header("host").alias("host"), line.alias("line"),
    ).withColumn("level", F.try_element_at(F.split(F.col("line"), " "), F.lit(2)))


# A whole number, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: digits with an optional fraction, optionally signed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_sensor_csv(df: DataFrame, text: str = "line") -> DataFrame:
    """Split ``sensor_id,epoch_seconds,temperature`` lines into typed fields and
    a ``reason`` that is null for good lines."""
    fields = F.split(F.col(text), ",", -1)
    f = [strip_space(F.try_element_at(fields, F.lit(i))) for i in (1, 2, 3)]
    secs = F.when(f[1].rlike(INTEGER_TEXT), f[1].try_cast("bigint"))
    temp = F.when(f[2].rlike(DECIMAL_TEXT), f[2].try_cast("double"))
    reason = (
        F.when(F.col(text).isNull(), F.lit("empty"))
        .when(F.size(fields) != 3, F.lit("field_count"))
        .when(secs.isNull(), F.lit("bad_time"))
        .when(temp.isNull() | F.isnan(temp) | (F.abs(temp) == F.lit(float("inf"))), F.lit("bad_temperature"))
    )
    return df.withColumns({
        "sensor_id": f[0], "ts": F.timestamp_seconds(secs), "temperature": temp, "reason": reason,
    })
