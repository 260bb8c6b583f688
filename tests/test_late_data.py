"""Late-data handling on a hand-made trace: one URL, 10 s windows, a 2 s
delay and 60 s of allowed lateness (times in seconds, scaled to ms)."""

from pyspark.sql import functions as F

from eddy.operators import lateness
from eddy.plans import clicks

TRACE = [(1, 1), (2, 10), (3, 9), (4, 12), (5, 8), (6, 70), (7, 7), (8, 72), (9, 6)]


def _tagged(spark):
    df = spark.createDataFrame([(s, "/a", t * 1000) for s, t in TRACE], "seq bigint, url string, event_ms bigint")
    return clicks._tagged(df, F.floor(F.col("seq") / 3).cast("bigint"))


def test_watermarks_and_tags(spark):
    got = {r.seq: (r.wm, r.tag) for r in _tagged(spark).collect()}
    assert got[1] == (None, "on_time")
    assert got[2] == (-1000, "on_time")
    assert got[4] == (8000, "on_time")
    assert got[5] == (10000, "late_update")
    assert got[7] == (68000, "late_update")
    assert got[9] == (70000, "too_late")


def test_every_firing(spark):
    tagged = _tagged(spark)
    firings = {(r.window_start, r.fired_after_seq): r["count"] for r in clicks.late_firings(tagged).collect()}
    assert firings == {(0, 4): 2, (0, 5): 3, (10000, 6): 2, (0, 7): 4, (70000, -1): 2}


def test_side_output_and_reconcile(spark):
    tagged = _tagged(spark)
    side = clicks.too_late_rows(tagged)
    assert [r.seq for r in side.collect()] == [9]
    merged = {r.window_start: r["count"] for r in clicks.reconcile(clicks.late_firings(tagged), side).collect()}
    assert merged == {0: 5, 10000: 2, 70000: 2}


def test_first_event_has_no_watermark(spark):
    df = spark.createDataFrame([(1, 5000)], "seq bigint, event_ms bigint")
    row = lateness.with_watermark(df, "seq", "event_ms", 2000).first()
    assert row.wm is None


def test_inactivity_timers(spark):
    # Made-up clicks for two users; times in minutes.
    rows = [(1, "u", 0), (2, "v", 5), (3, "u", 10), (4, "v", 50), (5, "u", 100)]
    df = spark.createDataFrame([(s, u, m * 60_000) for s, u, m in rows], "seq bigint, user string, event_ms bigint")
    got = sorted((r.user, r.fire_ms // 60_000) for r in clicks.inactivity_timers(
        df, "user", "seq", "event_ms", 2000, 30 * 60_000).collect())
    assert got == [("u", 40), ("u", 130), ("v", 80)]
