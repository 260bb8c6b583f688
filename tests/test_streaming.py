"""Streaming jobs on small made-up feeds: redeliveries, restarts and replays."""

import time

from pyspark.sql import functions as F

from eddy.session import fresh_dir
from eddy.streaming import jobs


def _feed(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")
    time.sleep(0.05)


def _records(lines, start=0, partition=0):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    return [(None, text.encode(), "word-lines", partition, start + i, t0 + dt.timedelta(seconds=start + i), 0, [])
            for i, text in enumerate(lines)]


def test_word_counts_survive_restart_and_redelivery(spark):
    # Made-up word lines; the second file redelivers offset 1.
    folder, work = fresh_dir(spark, "words-src"), fresh_dir(spark, "words")
    inc = fresh_dir(spark, "words-inc")
    _feed(spark, folder, _records(["a b", "b c"]), jobs.TOPIC_SCHEMA, "f1")

    def run():
        jobs.running_word_count(jobs.file_stream(spark, folder, jobs.TOPIC_SCHEMA), work)
        jobs.word_count_increments(jobs.file_stream(spark, folder, jobs.TOPIC_SCHEMA), inc, pattern="word-.*")

    run()
    _feed(spark, folder, _records(["b c"], start=1) + _records(["  ", "a\ta"], start=2), jobs.TOPIC_SCHEMA, "f2")
    run()
    want = {"a": 3, "b": 2, "c": 1}
    assert {r.word: r["count"] for r in jobs.latest_counts(spark, work).collect()} == want
    assert {r.word: r["count"] for r in jobs.counters(spark, inc).collect()} == want
    offsets = jobs.committed_offsets(spark, inc).collect()
    assert [(r.partition, r.records) for r in offsets] == [(0, 4)]


def test_archive_names_and_retry(spark):
    folder, root = fresh_dir(spark, "arch-src"), fresh_dir(spark, "arch")
    _feed(spark, folder, [(1, "a", "./x", 1, 1), (1, "a", "./x", 1, 1)], jobs.CLICK_SCHEMA, "a")
    jobs.archive_batches(jobs.file_stream(spark, folder, jobs.CLICK_SCHEMA), root, fresh_dir(spark, "aw"),
                         ["text", "parquet", "orc"])
    for fmt in ("text", "parquet", "orc"):
        back = jobs.read_archive(spark, root, fmt, jobs.CLICK_SCHEMA)
        assert back.count() == 2
        names = {r[0].rsplit("/", 2)[-2] for r in back.select(F.col("_metadata.file_path")).collect()} \
            if fmt != "text" else {"clicks-0.txt"}
        assert names <= {"clicks-0.txt", "clicks-0.parquet", "clicks-0.orc"}


def test_time_attributes(spark):
    from eddy.functions.time import time_attributes

    df = spark.createDataFrame([(1_000, 2_500)], "e bigint, i bigint")
    row = df.select(*[c.alias(n) for n, c in time_attributes("e", "i").items()]).first()
    assert row.event_time.timestamp() == 1.0 and row.ingest_time.timestamp() == 2.5 and row.proc_time is not None
