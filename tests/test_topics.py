"""Message-log decoding checked against plain Python on the small tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
from eddy.functions.text import utf8, words
from eddy.plans import topics
from eddy.sources import topics as T


def _records(sf_small, topic):
    table = pq.read_table(os.path.join(sf_small, "topic_records.parquet")).to_pylist()
    seen = {}
    for r in table:
        if r["topic"] == topic:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _line(value: bytes) -> str:
    return value.decode("utf-8", errors="replace").strip(" \t\r\n\f\x0b")


def test_log_body_ingest_matches_python(spark, sf_small):
    want = set()
    for r in _records(sf_small, "app-logs"):
        line = _line(r["value"])
        hosts = [h["value"].decode("utf-8", errors="replace") for h in r["headers"] if h["key"] == "host"]
        parts = line.split(" ")
        want.add((r["partition"], r["offset"], hosts[0] if hosts else None, parts[1] if len(parts) > 1 else None,
                  line))
    got = {tuple(x) for x in topics.log_body_ingest(spark, sf_small).collect()}
    assert got == want


def test_error_rate_alert_matches_python(spark, sf_small):
    counts: dict[int, list[int]] = {}
    for r in _records(sf_small, "app-logs"):
        ms = int(r["timestamp"].timestamp() * 1000)
        parts = _line(r["value"]).split(" ")
        err = int(len(parts) > 1 and parts[1] == "ERROR")
        first = ms - ms % 60_000
        for ws in (first - i * 60_000 for i in range(5)):
            c = counts.setdefault(ws, [0, 0])
            c[0] += 1
            c[1] += err
    want = {ws: (n, e) for ws, (n, e) in counts.items() if e / n >= 0.2}
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000):
           (r.lines, r.errors) for r in topics.error_rate_alert(spark, sf_small).collect()}
    assert got == want


def test_words_drop_empty_tokens(spark):
    # Made-up lines with mixed white space.
    df = spark.createDataFrame([("  a\tb  c\r\n",), ("   ",), ("",)], "t string")
    assert [r[0] for r in df.select(words("t")).collect()] == [["a", "b", "c"], [], []]


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xff end"),)], "v binary")
    assert df.select(utf8("v")).first()[0] == "ok � end"


def test_sensor_line_rules(spark):
    # Made-up sensor lines, good and malformed.
    lines = ["s1,100,20.5", "s2, 101 , 7", "s3,abc,1.0", "s4,102,NaN", "s5,103", "s6,104,1.0,extra", "", "s7,105,1e5"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = {r.line: r.reason for r in T.parse_sensor_csv(df).collect()}
    assert out["s1,100,20.5"] is None and out["s2, 101 , 7"] is None
    assert out["s3,abc,1.0"] == "bad_time"
    assert out["s4,102,NaN"] == "bad_temperature" and out["s7,105,1e5"] == "bad_temperature"
    assert out["s5,103"] == "field_count" and out["s6,104,1.0,extra"] == "field_count"
    assert out[""] == "field_count"


def test_subscribe_pattern_is_full_match(spark):
    df = spark.createDataFrame([("word-lines",), ("app-logs",), ("xword-lines",)], "topic string")
    assert [r.topic for r in T.subscribe(df, pattern="word-.*").collect()] == ["word-lines"]


def test_offset_ranges_per_partition(spark):
    df = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(10)], "topic string, partition int, offset bigint")
    got = T.offset_ranges(df, "t", {0: (2, 4), 1: (8, 20)})
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 2), (0, 3), (1, 8), (1, 9)]


def test_contains_any_keyword(spark):
    from eddy.functions.text import contains_any

    # Made-up lines.
    df = spark.createDataFrame([("a lumo b",), ("LUMO",), ("xlumox",), (None,), ("tide pool",), ("",)], "t string")
    one = [r[0] for r in df.select(contains_any("t", ["lumo"])).collect()]
    many = [r[0] for r in df.select(contains_any("t", ["lumo", "tide", "lumo"])).collect()]
    assert one == [True, False, True, None, False, False]
    assert many == [True, False, True, None, True, False]
