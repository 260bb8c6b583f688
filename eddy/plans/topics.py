"""Jobs over the archived message log: words, log lines and sensor lines.

Each record counts once, identified by ``(topic, partition, offset)``; topic
filters and offset ranges reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import contains_any, utf8, words
from eddy.functions.time import sliding_starts
from eddy.operators import running
from eddy.session import fresh_dir
from eddy.sources import topics as T
from eddy.sources.tables import materialize

WORD_TOPIC = "word-lines"
LOG_TOPIC = "app-logs"
SENSOR_TOPIC = "sensor-csv"

# Words of a decoded text column: maximal runs of characters other than
# space, tab, line feed, carriage return, form feed and vertical tab.
_WORDS_EXPR = "list_filter(regexp_split_to_array(v, '[ \\t\\n\\r\\f\\x0B]+'), lambda w: w <> '')"

_WORD_RECORDS_FROM = """
(SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", timestamp, decode(value) AS v
 FROM topic_records WHERE topic = 'word-lines')
"""


def word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-line records, each once, with the text decoded."""
    df = T.unique_records(T.records(spark, data_dir, WORD_TOPIC, "value", "timestamp"))
    return df.withColumn("text", utf8("value")).drop("value")


def occurrences(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per word occurrence with its position ``pos`` from 0."""
    return df.select("*", F.posexplode(words(text)).alias("pos", "word")).drop(text)


MICRO_BATCH_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(timestamp) // 5000000) * 5000000) AS batch_start, w AS word, count(*) AS count
FROM (SELECT timestamp, unnest({_WORDS_EXPR}) AS w FROM {_WORD_RECORDS_FROM})
GROUP BY 1, 2
"""


def micro_batch_word_count(spark: SparkSession, data_dir: str, batch_s: int = 5) -> DataFrame:
    """Words counted within each ``batch_s``-second arrival batch; no state
    carries over between batches."""
    occ = occurrences(word_records(spark, data_dir))
    batch = F.timestamp_micros(
        F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(batch_s * 1_000_000)))
    return occ.groupBy(batch.alias("batch_start"), "word").agg(F.count(F.lit(1)).alias("count"))


KEYWORD_LINE_FILTER_SQL = """
SELECT partition, "offset", v AS line FROM (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset",
  decode(value) AS v FROM topic_records WHERE topic = 'word-lines') WHERE contains(v, 'lumo')
"""


def keyword_line_filter(spark: SparkSession, data_dir: str, keyword: str = "lumo",
                        more_keywords: list[str] | None = None) -> DataFrame:
    """Word lines containing ``keyword`` (or any of ``more_keywords`` as
    well) as a case-sensitive substring."""
    df = word_records(spark, data_dir)
    return df.where(contains_any("text", [keyword, *(more_keywords or [])])).select(
        "partition", "offset", F.col("text").alias("line"))


WORD_OCCURRENCES_SQL = f"""
SELECT partition, "offset", (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word
FROM (SELECT partition, "offset", {_WORDS_EXPR} AS ws FROM {_WORD_RECORDS_FROM})
"""


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of every word line, with its position."""
    return occurrences(word_records(spark, data_dir)).select("partition", "offset", "pos", "word")


ROLLING_WORD_SUM_SQL = f"""
WITH o AS (SELECT partition, "offset", timestamp, (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word
           FROM (SELECT partition, "offset", timestamp, {_WORDS_EXPR} AS ws FROM {_WORD_RECORDS_FROM}))
SELECT partition, "offset", pos, word,
  row_number() OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", pos) AS running_count
FROM o
"""


def rolling_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word occurrence in arrival order, the running count of its word.

    A running count per word puts a frequent word (a tenth of all words) in
    one task when done as a plain window; here it is a two-level running
    count over time slices of the record timestamp.
    """
    occ = occurrences(word_records(spark, data_dir)).withColumn("_us", F.unix_micros("timestamp"))
    src = T.records(spark, data_dir, WORD_TOPIC, "timestamp").select(F.unix_micros("timestamp").alias("_us"))
    bucket = running.order_bucket(src, "_us")
    out = running.row_number(occ, ["word"], ["_us", "partition", "offset", "pos"], bucket, "running_count")
    return out.select("partition", "offset", "pos", "word", "running_count")


TOPIC_OFFSET_RANGE_READ_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM topic_records WHERE topic = 'sensor-csv' AND "offset" >= 100 AND "offset" < 600
"""


def topic_offset_range_read(spark: SparkSession, data_dir: str, topic: str = SENSOR_TOPIC,
                            start: int = 100, end: int = 600) -> DataFrame:
    """The records of ``topic`` in ``[start, end)`` of every partition, decoded."""
    df = T.offset_ranges(T.records(spark, data_dir), topic, (start, end))
    return T.decoded(T.unique_records(df)).select("partition", "offset", "key", "value", "timestamp")


def log_body_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application log records decoded and trimmed, with host and level."""
    df = T.unique_records(T.records(spark, data_dir, LOG_TOPIC, "value", "headers", "timestamp"))
    return T.log_lines(df).select("partition", "offset", "host", "level", "line")


def error_rate_alert(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Five-minute windows, every minute, whose share of ERROR lines is at
    least ``threshold``."""
    df = T.unique_records(T.records(spark, data_dir, LOG_TOPIC, "value", "headers", "timestamp"))
    lines = T.log_lines(df).withColumn("_ms", F.unix_millis("timestamp"))
    lines = lines.withColumn("_ws", F.explode(sliding_starts("_ms", 300_000, 60_000)))
    agg = lines.groupBy("_ws").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("level") == "ERROR", F.lit(1))).alias("errors"))
    return agg.select(
        F.timestamp_millis("_ws").alias("window_start"), F.timestamp_millis(F.col("_ws") + 300_000).alias("window_end"),
        "lines", "errors", (F.col("errors") / F.col("lines")).alias("error_rate"),
    ).where(F.col("error_rate") >= threshold)


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-csv records, each once, parsed, with a reason for bad lines."""
    df = T.unique_records(T.records(spark, data_dir, SENSOR_TOPIC, "value"))
    return T.parse_sensor_csv(df.withColumn("line", utf8("value")))


SENSOR_LINE_PARSE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", decode(value) AS line
           FROM topic_records WHERE topic = 'sensor-csv'),
f AS (SELECT partition, "offset", string_split(line, ',') AS p FROM r),
t AS (SELECT partition, "offset", len(p) AS n,
        regexp_replace(p[1], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS a,
        regexp_replace(p[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS b,
        regexp_replace(p[3], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS c FROM f)
SELECT partition, "offset", a AS sensor_id, make_timestamp(b::BIGINT * 1000000) AS ts, c::DOUBLE AS temperature
FROM t WHERE n = 3 AND regexp_full_match(b, '[+-]?[0-9]+') AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""


def sensor_line_parse(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Good sensor lines as typed readings; every other line goes to a
    quarantine table with its position, raw text and reason."""
    parsed = materialize(sensor_lines(spark, data_dir))
    bad = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "line", "reason")
    bad.write.mode("errorifexists").parquet(quarantine_dir or fresh_dir(spark, "sensor-line-quarantine"))
    return parsed.where(F.col("reason").isNull()).select("partition", "offset", "sensor_id", "ts", "temperature")


ENDPOINT_LATENCY_REPORT_SQL = r"""
WITH l AS (SELECT DISTINCT ON (topic, partition, "offset") string_split(regexp_replace(decode(value, 'replace'), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ' ') AS f
           FROM topic_records WHERE topic = 'app-logs'),
r AS (SELECT f[3] AS service, f[-2][6:] AS path, f[2] = 'ERROR' AS failed, regexp_extract(f[-1], '^ms=([0-9]{1,9})$', 1)::BIGINT AS ms
      FROM l WHERE len(f) >= 6 AND f[-2] LIKE 'path=_%' AND regexp_full_match(f[-1], 'ms=[0-9]{1,9}'))
SELECT service, path, count(*) AS requests, count(*) FILTER (failed) AS errors, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.95) AS p95_ms
FROM r GROUP BY ALL
"""


def endpoint_latency_report(spark: SparkSession, data_dir: str, aside: str | None = None) -> DataFrame:
    """Requests, errors and exact response times of every service and path.

    Lines that do not end in a path and a time are written to the folder ``aside``
    with their partition and offset. Times are counted per value before the
    percentiles are read off a running count, so a busy path is no single group.
    """
    f = F.split("line", " ", -1)
    path, time = F.try_element_at(f, F.lit(-2)), F.try_element_at(f, F.lit(-1))
    good = (F.size(f) >= 6) & path.startswith("path=") & (F.length(path) > 5) & time.rlike(r"\Ams=[0-9]{1,9}\z")
    lines = materialize(log_body_ingest(spark, data_dir).withColumn("_good", F.coalesce(good, F.lit(False))))
    lines.where(~F.col("_good")).select("partition", "offset", "line").write.parquet(aside or fresh_dir(spark, "odd-log-lines"))
    endpoint = ["service", "path"]
    counts = lines.where("_good").groupBy(
        F.get(f, F.lit(2)).alias("service"), F.substring(path, 6, 2**31 - 1).alias("path"), F.substring(time, 4, 9).cast("bigint").alias("ms"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.get(f, F.lit(1)) == "ERROR").alias("errors"))
    counts = materialize(counts)
    totals = counts.groupBy(*endpoint).agg(F.sum("n").alias("requests"), F.sum("errors").alias("errors"))
    upto = running.running(counts.drop("errors"), endpoint, ["ms"], running.order_bucket(counts, "ms"), [running.total("upto", F.col("n"))])
    least = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("requests"), F.col("ms")))
    return upto.join(totals, endpoint).groupBy(*endpoint, "requests", "errors").agg(least(50).alias("median_ms"), least(95).alias("p95_ms"))
