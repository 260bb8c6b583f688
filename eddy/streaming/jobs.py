"""Structured Streaming jobs over landing folders (or a Kafka source) with
exactly-once results.

Every job reads new files of a landing folder with a declared schema (no
inference) and keeps its offsets and state in a checkpoint, so a stopped job
resumes where it stopped. Outputs are either Spark's transactional file sink
or ``foreachBatch`` writes keyed by batch id, so a retried batch replaces its
own output instead of adding to it. Each job returns nothing; the matching
reader function returns the result table.

Redelivered records are dropped by their id, exactly and in any order of
arrival: in ``foreachBatch`` jobs by bitmaps of the positions seen
(:class:`eddy.streaming.state.SeenGate`), elsewhere by ``dropDuplicates`` in the
state store, which keeps every id. Only sessions, which must end at some time,
drop records later than their watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import double_text, strip_space, utf8, words
from eddy.sources import jdbc
from eddy.sources import topics as T
from eddy.streaming.state import MergedBatches, SeenGate, read_batches, write_batch

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)
CLICK_SCHEMA = "seq bigint, user_name string, url string, event_ms bigint, ingest_ms bigint"
SENSOR_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double, ingest_ms bigint"
FLOW_SCHEMA = "seq bigint, station string, flow int, obs_ms bigint"


def file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                max_files: int = 1) -> DataFrame:
    """New files of ``folder`` (recursively) as a stream, ``max_files`` per batch,
    oldest first."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", True).load(folder))


def kafka_stream(spark: SparkSession, servers: str, pattern: str, starting: str = "earliest") -> DataFrame:
    """Topics matching ``pattern`` from a Kafka cluster (needs the Kafka
    connector on the classpath); same layout as the archived records."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribePattern", pattern).option("startingOffsets", starting).load())


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_to_end(writer, checkpoint: str, state_partitions: int | None = None, idle_batches: bool = True) -> None:
    """Process everything available now, then stop; raise if a batch failed.

    A new query fixes its number of state partitions from the shuffle
    partition setting when it first starts (a restarted query keeps the
    number in its checkpoint). The run uses ``state_partitions``, by default
    the cluster's parallelism, and restores the session setting afterwards.
    Jobs on the processing-time clock always ask for one more batch; without
    ``idle_batches`` they end with the input.
    """
    spark = writer._spark
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(IDLE_BATCHES, str(idle_batches).lower())
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
        spark.conf.unset(IDLE_BATCHES)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# ------------------------------------------------------------------ word counts


def _changed_counts(spark: SparkSession, work: str) -> MergedBatches:
    # Running counts only grow, so a word's largest one is its current one.
    return MergedBatches(spark, _join(work, "updates"), lambda df: df.groupBy("word").agg(F.max("count").alias("count")), "word string, count bigint")


def _added_counts(spark: SparkSession, work: str) -> MergedBatches:
    return MergedBatches(spark, _join(work, "deltas"), lambda df: df.groupBy("word").agg(F.sum("count").alias("count")), "word string, count bigint")


def running_word_count(stream: DataFrame, work: str,
                       topics: list[str] | None = None) -> None:
    """Running count per word across all batches, in Spark's state store.

    Records are de-duplicated by id, split into words and
    counted by a streaming aggregation; each batch writes the counts it
    changed (update mode) under its batch id.
    """
    records = T.subscribe(stream, topics=topics or ["word-lines"])
    records = records.dropDuplicates(T.RECORD_ID)
    counts = records.select(F.explode(words(utf8("value"))).alias("word")).groupBy("word").count()
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(_changed_counts(stream.sparkSession, work).add), _join(work, "checkpoint"))


def latest_counts(spark: SparkSession, work: str) -> DataFrame:
    """The current count of every word."""
    return _changed_counts(spark, work).read()


def word_count_increments(stream: DataFrame, work: str, pattern: str | None = None,
                          topics: list[str] | None = None) -> None:
    """Add each batch's word counts to a counter table as a delta stored under
    the batch id; offsets admitted per log partition are committed beside it.

    A batch delivered again with the same id replaces its own delta, so it
    adds nothing twice; a failed write raises and stops the query.
    """
    spark = stream.sparkSession
    records = T.subscribe(stream, topics=topics, pattern=pattern)
    gate = SeenGate(spark, _join(work, "offsets"), ["topic", "partition"], "offset")
    deltas = _added_counts(spark, work)

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = gate.admit(batch, batch_id)
        try:
            delta = fresh.select(F.explode(words(utf8("value"))).alias("word")).groupBy("word").count()
            deltas.add(delta, batch_id)
        finally:
            fresh.unpersist()

    run_to_end(records.writeStream.foreachBatch(add), _join(work, "checkpoint"))


def counters(spark: SparkSession, work: str) -> DataFrame:
    """The counter table: the sum of every batch's delta per word."""
    return _added_counts(spark, work).read()


def committed_offsets(spark: SparkSession, work: str) -> DataFrame:
    """Number of offsets admitted per topic partition up to the last batch."""
    seen = SeenGate(spark, _join(work, "offsets"), ["topic", "partition"], "offset").seen()
    if seen is None:
        return spark.createDataFrame([], "topic string, partition int, records bigint")
    return seen.groupBy("topic", "partition").agg(F.sum(F.bitmap_count("seen")).alias("records"))


# ------------------------------------------------------------------ click ingest


def clickstream_ingest(stream: DataFrame, clean: str, quarantine: str, work: str) -> None:
    """Land raw clicks into a clean table partitioned by event date.

    Redeliveries (a repeated ``seq``, always later than the original) are
    dropped by the bitmaps of ``seq`` seen. Rows missing the user, URL or
    event time go to the quarantine table with their ``seq``. Both outputs are
    partitioned by batch id as well and replaced per batch on retry, so the
    result does not depend on batch sizes or restarts.
    """
    spark = stream.sparkSession
    gate = SeenGate(spark, _join(work, "seq"), [], "seq")

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = gate.admit(batch, batch_id)
        try:
            bad = F.col("user_name").isNull() | F.col("url").isNull() | F.col("event_ms").isNull()
            good = fresh.where(~bad).select(
                "seq", strip_space("user_name").alias("user"), "url",
                F.timestamp_millis("event_ms").alias("event_time"), "ingest_ms",
            ).withColumn("event_date", F.to_date("event_time")).withColumn("batch_id", F.lit(batch_id))
            (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "batch_id").parquet(clean))
            write_batch(fresh.where(bad), quarantine, batch_id)
        finally:
            fresh.unpersist()

    run_to_end(stream.writeStream.foreachBatch(land), _join(work, "checkpoint"))


def clean_clicks(spark: SparkSession, clean: str) -> DataFrame:
    return spark.read.parquet(clean).select("seq", "user", "url", "event_time", "ingest_ms")


# ------------------------------------------------------------------ archives


def archive_batches(stream: DataFrame, root: str, work: str, formats: list[str],
                    prefix: str = "clicks", suffixes: dict[str, str] | None = None) -> None:
    """Write every micro-batch, as delivered, to ``<root>/<format>/<prefix>-<batch>[.<suffix>]``
    for each format (text as JSON lines, Parquet, ORC). A retried batch
    overwrites its own folder."""
    suffixes = suffixes or {"text": "txt", "parquet": "parquet", "orc": "orc"}

    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for fmt in formats:
                name = f"{prefix}-{batch_id}" + (f".{suffixes[fmt]}" if suffixes.get(fmt) else "")
                path = _join(_join(root, fmt), name)
                if fmt == "text":
                    batch.select(F.to_json(F.struct(*batch.columns)).alias("value")).write.mode("overwrite").text(path)
                else:
                    batch.write.mode("overwrite").format(fmt).save(path)
        finally:
            batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(save), _join(work, "checkpoint"))


def read_archive(spark: SparkSession, root: str, fmt: str, schema: str) -> DataFrame:
    """All archived batches of one format, with their original columns."""
    folder = _join(root, fmt)
    reader = spark.read.option("recursiveFileLookup", True)
    if fmt == "text":
        return reader.text(folder).select(F.from_json("value", schema).alias("r")).select("r.*")
    return reader.schema(schema).format(fmt).load(folder)


# ------------------------------------------------------------------ sensor streams


def unique_readings(stream: DataFrame) -> DataFrame:
    """Readings with redelivered copies dropped."""
    return stream.dropDuplicates(["seq"])


SENSOR_FILTER_STATEMENT = "SELECT seq, id, ts, temperature FROM {view} WHERE id = '{sensor}'"


def sensor_sql_filter(stream: DataFrame, out: str, work: str, sensor: str = "sensor_1",
                      view: str = "sensor_stream") -> None:
    """Expose the reading stream as a view with renamed fields and run an
    append-only SQL filter into a Parquet file sink."""
    spark = stream.sparkSession
    unique_readings(stream).select(
        "seq", F.col("sensor_id").alias("id"), F.timestamp_millis("ts_ms").alias("ts"), "temperature",
    ).createOrReplaceTempView(view)
    result = spark.sql(SENSOR_FILTER_STATEMENT.format(view=view, sensor=sensor))
    run_to_end(result.writeStream.outputMode("append").format("parquet").option("path", out),
               _join(work, "checkpoint"))


def _last_writes(spark: SparkSession, store: str) -> MergedBatches:
    last = lambda df: df.groupBy("key").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
    return MergedBatches(spark, store, last, "key string, value string, seq bigint")


def key_value_writes(stream: DataFrame, store: str, work: str, key: Callable[[], F.Column],
                     value: Callable[[], F.Column], skip_null: str | None = None) -> None:
    """Set ``key`` to ``value`` for every row; the row with the largest
    ``seq`` wins. Each batch stores its last write per key under its batch id;
    reads resolve the latest write (a log-structured key-value table)."""
    rows = unique_readings(stream)
    if skip_null:
        rows = rows.where(F.col(skip_null).isNotNull())
    writes = rows.select(key().alias("key"), value().alias("value"), "seq")

    table = _last_writes(stream.sparkSession, store)

    def save(batch: DataFrame, batch_id: int) -> None:
        table.add(table.merge(batch), batch_id)

    run_to_end(writes.writeStream.foreachBatch(save), _join(work, "checkpoint"))


def key_value_store(spark: SparkSession, store: str) -> DataFrame:
    return _last_writes(spark, store).read().select("key", "value")


def temperature_key_value(stream: DataFrame, store: str, work: str) -> None:
    """The key-value mapping of the sensor sink: the temperature's text is the
    key and the sensor id the value; null temperatures are skipped."""
    key_value_writes(stream, store, work, lambda: double_text("temperature"), lambda: F.col("sensor_id"),
                     skip_null="temperature")


# Columns of the latest-temperature table. Databases without IEEE special
# values store NaN and infinities by name beside a null temperature.
TEMPERATURE_COLUMNS = [("sensor", "VARCHAR(128)"), ("temp", "DOUBLE"), ("temp_special", "VARCHAR(9)"),
                       ("seq", "BIGINT")]


def latest_temperature_upsert(stream: DataFrame, url: str, work: str, table: str = "temperatures") -> None:
    """Keep a database table of the latest temperature per sensor.

    Each batch reduces to one row per sensor (its largest ``seq``), replaces
    a staging table with it, and merges it into the target: an existing
    sensor is updated only by a larger ``seq``, a new one is inserted. A
    replayed batch therefore changes nothing.
    """
    spark = stream.sparkSession
    staging = f"{table}_batch"
    jdbc.create_table_if_absent(spark, url, table, TEMPERATURE_COLUMNS, primary_key=["sensor"])
    jdbc.create_table_if_absent(spark, url, staging, TEMPERATURE_COLUMNS)
    t = F.col("temperature")
    finite = ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    rows = unique_readings(stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy("sensor_id").agg(F.max_by(F.struct("temperature", "seq"), "seq").alias("r"))
        last = last.select(F.col("sensor_id").alias("sensor"), F.col("r.temperature").alias("temperature"),
                           F.col("r.seq").alias("seq"))
        out = last.select("sensor", F.when(finite, t).alias("temp"),
                          F.when(t.isNotNull() & ~finite, t.cast("string")).alias("temp_special"), "seq")
        jdbc.execute(spark, url, f"DELETE FROM {jdbc.q(staging)}")
        jdbc.append(out, url, staging)
        q = jdbc.q
        jdbc.execute(spark, url, (
            f"MERGE INTO {q(table)} t USING {q(staging)} s ON t.{q('sensor')} = s.{q('sensor')} "
            f"WHEN MATCHED AND s.{q('seq')} > t.{q('seq')} THEN UPDATE SET "
            f"{q('temp')} = s.{q('temp')}, {q('temp_special')} = s.{q('temp_special')}, {q('seq')} = s.{q('seq')} "
            f"WHEN NOT MATCHED THEN INSERT ({q('sensor')}, {q('temp')}, {q('temp_special')}, {q('seq')}) "
            f"VALUES (s.{q('sensor')}, s.{q('temp')}, s.{q('temp_special')}, s.{q('seq')})"
        ))

    run_to_end(rows.writeStream.foreachBatch(upsert), _join(work, "checkpoint"))


def latest_temperatures(spark: SparkSession, url: str, table: str = "temperatures") -> DataFrame:
    df = jdbc.read_table(spark, url, table)
    return df.select(F.col("sensor"), F.coalesce(F.col("temp"), F.col("temp_special").cast("double")).alias("temp"))


def topic_records_out(rows: DataFrame, topic: str, key: F.Column, value: F.Column) -> DataFrame:
    """Rows as message records: UTF-8 key and value, the topic name, and the
    row's ``seq`` carried as a header."""
    return rows.select(
        F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic"),
        F.array(F.struct(F.lit("seq").alias("key"), F.encode(F.col("seq").cast("string"), "UTF-8").alias("value")))
        .alias("headers"),
    )


def publish_readings(stream: DataFrame, out: str, work: str, topic: str = "sensor-out",
                     kafka_servers: str | None = None) -> None:
    """Publish each reading as a comma-separated record keyed by sensor: to a
    Kafka topic when servers are given, else to a Parquet topic archive."""
    rows = unique_readings(stream)
    temp = F.coalesce(double_text("temperature"), F.lit(""))
    value = F.concat_ws(",", F.col("sensor_id"), F.col("ts_ms").cast("string"), temp)
    records = topic_records_out(rows, topic, F.col("sensor_id"), value)
    if kafka_servers:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers) \
            .option("topic", topic)
    else:
        writer = records.writeStream.format("parquet").option("path", out)
    run_to_end(writer, _join(work, "checkpoint"))


def published(spark: SparkSession, out: str) -> DataFrame:
    """Records of a topic archive as ``seq, key, value`` text."""
    df = spark.read.parquet(out)
    seq = F.filter("headers", lambda h: h["key"] == "seq")[0]["value"]
    return df.select(utf8(seq).cast("bigint").alias("seq"), utf8("key").alias("key"), utf8("value").alias("value"))


# ------------------------------------------------------------------ station flow


FLOW_COLUMNS = [("seq", "BIGINT"), ("station", "VARCHAR(128)"), ("flow", "INTEGER"), ("batch_id", "BIGINT")]


def station_flow_append(stream: DataFrame, url: str, work: str, table: str = "station_flow") -> None:
    """Append every reading (with its batch id) to a database table.

    Redeliveries are dropped by the bitmaps of ``seq`` seen. Before a batch
    is appended, rows of the same batch id are deleted, so a batch written
    again leaves the table unchanged.
    """
    spark = stream.sparkSession
    jdbc.create_table_if_absent(spark, url, table, FLOW_COLUMNS)
    gate = SeenGate(spark, _join(work, "seq"), [], "seq")

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = gate.admit(batch, batch_id)
        try:
            jdbc.execute(spark, url, f"DELETE FROM {jdbc.q(table)} WHERE {jdbc.q('batch_id')} = {int(batch_id)}")
            jdbc.append(fresh.select("seq", "station", "flow", F.lit(batch_id).cast("bigint").alias("batch_id")),
                        url, table)
        finally:
            fresh.unpersist()

    run_to_end(stream.writeStream.foreachBatch(append), _join(work, "checkpoint"))


# ------------------------------------------------------------------ logs


def log_ingest(stream: DataFrame, out: str, work: str) -> None:
    """Decode and trim application log records as they land, each record once,
    into a Parquet table of ``partition, offset, host, level, line``."""
    records = T.subscribe(stream, topics=["app-logs"])
    records = records.dropDuplicates(T.RECORD_ID)
    lines = T.log_lines(records).select("partition", "offset", "host", "level", "line")
    run_to_end(lines.writeStream.outputMode("append").format("parquet").option("path", out),
               _join(work, "checkpoint"))


# ------------------------------------------------------------------ sessions


def click_sessions(stream: DataFrame, out: str, work: str, gap: str = "30 minutes",
                   delay: str = "12 hours") -> None:
    """Per-user click sessions from a stream, each emitted once it has closed.

    Events are watermarked on their event time; a session closes when the
    watermark passes its last event plus the gap (events exactly one gap
    apart share a session). Redeliveries are dropped within the watermark;
    clicks later than the watermark delay are dropped, as in any append-mode
    window. A row without a user only moves the clock (the end of a bounded
    replay).
    """
    clicks = (
        stream.withColumn("event_time", F.timestamp_millis("event_ms"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["seq"])
        .where(F.col("user_name").isNotNull())
        .withColumn("user", strip_space("user_name"))
    )
    sessions = clicks.groupBy("user", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("clicks"), F.size(F.collect_set("url")).cast("bigint").alias("distinct_urls"))
    result = sessions.select(
        "user", F.unix_millis("s.start").alias("session_start"), F.unix_millis("s.end").alias("session_end"),
        "clicks", "distinct_urls")
    run_to_end(result.writeStream.outputMode("append").format("parquet").option("path", out),
               _join(work, "checkpoint"))


# ------------------------------------------------------------------ replay


def _record_counts(spark: SparkSession, work: str) -> MergedBatches:
    total = lambda df: df.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    return MergedBatches(spark, _join(work, "deltas"), total,
                         "topic string, partition int, records bigint, first_offset bigint, last_offset bigint")


def partition_record_counts(stream: DataFrame, work: str) -> None:
    """Count the records of each topic partition as they are replayed, each
    record once (redeliveries dropped by the offsets seen), with
    the first and last offset seen; each batch stores its delta by batch id."""
    spark = stream.sparkSession
    gate = SeenGate(spark, _join(work, "offsets"), ["topic", "partition"], "offset")
    deltas = _record_counts(spark, work)

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = gate.admit(batch.select("topic", "partition", "offset"), batch_id)
        try:
            delta = fresh.groupBy("topic", "partition").agg(
                F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"))
            deltas.add(delta, batch_id)
        finally:
            fresh.unpersist()

    run_to_end(stream.writeStream.foreachBatch(count), _join(work, "checkpoint"))


def partition_record_totals(spark: SparkSession, work: str) -> DataFrame:
    return _record_counts(spark, work).read()


# ------------------------------------------------------------------ text files


def text_word_counts(spark: SparkSession, folder: str, work: str, max_files: int = 1) -> None:
    """Running word counts over text files as they land in ``folder`` (a
    path or glob): every
    line of every new file, words as maximal non-white-space runs, counted in
    the state store; each batch writes the counts it changed under its id."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files).text(folder)
    counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").count()
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(_changed_counts(spark, work).add), _join(work, "checkpoint"))


# ------------------------------------------------------------------ preview


def preview_batches(stream: DataFrame, out: str, work: str, rows: int = 10, order: str = "seq") -> None:
    """Keep the first ``rows`` rows (by ``order``) of every micro-batch for
    inspection, stored under the batch id; a per-batch ordered limit, so each
    task passes on at most ``rows`` rows."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.orderBy(order).limit(rows).withColumn("batch_id", F.lit(batch_id)), out, batch_id)

    run_to_end(stream.writeStream.foreachBatch(keep), _join(work, "checkpoint"))
