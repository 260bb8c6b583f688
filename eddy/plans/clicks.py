"""Click-stream jobs: windowed counts, sessions, changelogs, joins and late data.

The input is the ``clickstream`` table of an at-least-once log: a
redelivered event repeats its whole row with the same ``seq``, so every job
keeps one row per ``seq``. Event times are epoch milliseconds; windows are
half-open and aligned to the epoch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import strip_space
from eddy.operators import lateness, running
from eddy.operators.windows import assign_sliding, assign_tumbling
from eddy.session import stored_bytes
from eddy.sources.tables import load, materialize, once_per, table_path

CLICKS = "clickstream"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_PER_PARTITION = 4_000_000


def clicks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The click table with only ``columns`` read.

    Clicks shrink to some 15 bytes in a shuffle and grow again in sorts and windows,
    so tasks get 8 MB of them at a time unless the session sets another size. Spark
    only joins small partitions, so a large table starts with more of them."""
    if spark.conf.get(PARTITION_SIZE, None) is None:
        spark.conf.set(PARTITION_SIZE, "8m")
    needed = math.ceil(stored_bytes(spark, table_path(data_dir, CLICKS)) / STORED_PER_PARTITION)
    if needed > max(int(spark.conf.get(key, None) or 0) for key in (PARTITIONS, "spark.sql.shuffle.partitions")):
        spark.conf.set(PARTITIONS, needed)
    return load(spark, data_dir, CLICKS, *columns)


def _seq_bucket(spark: SparkSession, data_dir: str, spread: bool = False) -> Column:
    """Slices of the arrival order, sized from a scan of ``seq`` alone;
    ``spread`` sizes them for a running aggregate without keys."""
    return running.order_bucket(clicks(spark, data_dir, "seq"), "seq", spread=spread)


def _users(df: DataFrame) -> DataFrame:
    return df.withColumn("user", strip_space("user_name"))


# ---------------------------------------------------------------- windows

URL_VIEW_COUNT_SLIDING_SQL = """
SELECT url, count(*) AS count, w AS window_start, w + 60000 AS window_end
FROM (SELECT DISTINCT seq, url, event_ms FROM clickstream
      WHERE url IS NOT NULL AND event_ms IS NOT NULL) c,
     (SELECT (c2.event_ms // 20000) * 20000 - i * 20000 AS w, c2.seq AS s
      FROM (SELECT DISTINCT seq, event_ms FROM clickstream WHERE event_ms IS NOT NULL) c2,
           range(3) r(i)) x
WHERE x.s = c.seq
GROUP BY url, w
"""


def url_view_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL in 1-minute windows sliding every 20 seconds."""
    df = clicks(spark, data_dir, "seq", "url", "event_ms").where(
        F.col("url").isNotNull() & F.col("event_ms").isNotNull()
    )
    df = assign_sliding(once_per(df, "seq"), "event_ms", 60_000, 20_000, end=None)
    return (
        df.groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("count"))
        .select("url", "count", "window_start", (F.col("window_start") + 60_000).alias("window_end"))
    )


USER_CLICKS_TUMBLING_SQL = """
SELECT trim(user_name, ' \t\n\r\f' || chr(11)) AS "user", (event_ms // 5000) * 5000 AS window_start,
       (event_ms // 5000) * 5000 + 5000 AS window_end, count(*) AS clicks
FROM (SELECT DISTINCT seq, user_name, event_ms FROM clickstream
      WHERE user_name IS NOT NULL AND event_ms IS NOT NULL)
GROUP BY 1, 2, 3
"""


def user_clicks_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 5-second event-time windows."""
    df = clicks(spark, data_dir, "seq", "user_name", "event_ms").where(
        F.col("user_name").isNotNull() & F.col("event_ms").isNotNull()
    )
    df = assign_tumbling(_users(once_per(df, "seq")), "event_ms", 5_000, end=None)
    return (
        df.groupBy("user", "window_start").agg(F.count(F.lit(1)).alias("clicks"))
        .select("user", "window_start", (F.col("window_start") + 5_000).alias("window_end"), "clicks")
    )


PV_PER_UV_SLIDING_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u, event_ms FROM clickstream
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
w AS (SELECT (event_ms // 2000) * 2000 - i * 2000 AS ws, u FROM c, range(5) r(i))
SELECT ws AS window_start, ws + 10000 AS window_end, count(*) AS pv, count(DISTINCT u) AS uv,
       count(*) / count(DISTINCT u) AS pv_per_uv
FROM w GROUP BY ws
"""


def pv_per_uv_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per distinct user in 10-second windows sliding every 2 s.

    Distinct users are counted in two levels (per window and user, then per
    window), so no single task sees all traffic and no set of users is kept.
    """
    df = clicks(spark, data_dir, "seq", "user_name", "event_ms").where(
        F.col("user_name").isNotNull() & F.col("event_ms").isNotNull()
    )
    df = assign_sliding(_users(once_per(df, "seq")), "event_ms", 10_000, 2_000, end=None)
    per_user = df.groupBy("window_start", "user").agg(F.count(F.lit(1)).alias("pv"))
    return (
        per_user.groupBy("window_start")
        .agg(F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv"))
        .select("window_start", (F.col("window_start") + 10_000).alias("window_end"), "pv", "uv",
                (F.col("pv") / F.col("uv")).alias("pv_per_uv"))
    )


UV_PER_WINDOW_SQL = """
SELECT (event_ms // 10000) * 10000 AS window_start, (event_ms // 10000) * 10000 + 10000 AS window_end,
       count(DISTINCT trim(user_name, ' \t\n\r\f' || chr(11))) AS uv
FROM clickstream WHERE user_name IS NOT NULL AND event_ms IS NOT NULL
GROUP BY 1, 2
"""


def uv_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per 10-second tumbling window, in two levels."""
    df = clicks(spark, data_dir, "user_name", "event_ms").where(
        F.col("user_name").isNotNull() & F.col("event_ms").isNotNull()
    )
    # Copies of an event carry the same user and window, so distinct
    # (window, user) pairs need no separate de-duplication by seq.
    df = assign_tumbling(_users(df), "event_ms", 10_000, end=None)
    return (
        df.select("window_start", "user").distinct()
        .groupBy("window_start").agg(F.count(F.lit(1)).alias("uv"))
        .select("window_start", (F.col("window_start") + 10_000).alias("window_end"), "uv")
    )


# ---------------------------------------------------------------- per user

DAILY_USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT trim(user_name, ' \t\n\r\f' || chr(11)) AS u, make_timestamp(event_ms * 1000)::DATE AS day
           FROM clickstream WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT u, min(day) AS first_day FROM d GROUP BY u),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, new_users, count(*) AS users, count(*) / new_users AS retention
FROM d JOIN f USING (u) JOIN n USING (first_day) GROUP BY 1, 2, 3
"""


def daily_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new users click again a number of days later.

    Clicks shrink to one row per user and day before the shuffle, so a busy
    user costs no more than the days it was active on."""
    active = _users(clicks(spark, data_dir, "user_name", "event_ms")).select(
        "user", F.to_date(F.timestamp_millis("event_ms")).alias("day")
    ).dropna().distinct()
    since = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    cohorts = since.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    # On the first day all of its new users are active, later at most as many.
    new_users = F.max("users").over(Window.partitionBy("first_day"))
    return cohorts.withColumn("new_users", new_users).select(
        "first_day", "days_later", "new_users", "users", (F.col("users") / F.col("new_users")).alias("retention"))


USER_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u, url, event_ms FROM clickstream
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY u ORDER BY event_ms, seq) IS NULL
                       OR event_ms - lag(event_ms) OVER (PARTITION BY u ORDER BY event_ms, seq) > 1800000
                     THEN 1 ELSE 0 END AS st FROM c),
s AS (SELECT *, sum(st) OVER (PARTITION BY u ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT u AS "user", min(event_ms) AS session_start, max(event_ms) + 1800000 AS session_end,
       count(*) AS clicks, count(DISTINCT url) AS distinct_urls
FROM s GROUP BY u, sid
"""


def sessions(df: DataFrame, ms: str, gap_ms: int, step: running.Step) -> DataFrame:
    """Add ``session_start`` to each row: a session starts at a user's first
    event and at every event more than ``gap_ms`` after the previous one.

    ``step`` adds running values along the event time ``ms`` of each user (see
    :func:`eddy.operators.running.by_key`): the previous event time, then the
    latest session start.
    """
    prev = step(df, running.highest("_prev_ms", F.col(ms), inclusive=False))
    starts = prev.withColumn(
        "_start",
        F.when(F.col("_prev_ms").isNull() | (F.col(ms) - F.col("_prev_ms") > F.lit(gap_ms)), F.col(ms)),
    )
    return step(starts, running.highest("session_start", F.col("_start"))).drop("_prev_ms", "_start")


def user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Per-user sessions that close after ``gap_ms`` without a click."""
    df = clicks(spark, data_dir, "seq", "user_name", "url", "event_ms").where(
        F.col("user_name").isNotNull() & F.col("event_ms").isNotNull()
    )

    def closed(rows: DataFrame, step: running.Step) -> DataFrame:
        return sessions(rows, "event_ms", gap_ms, step).groupBy("user", "session_start").agg(
            (F.max("event_ms") + F.lit(gap_ms)).alias("session_end"),
            F.count(F.lit(1)).alias("clicks"),
            F.count_distinct("url").alias("distinct_urls"),
        )

    return running.by_key(_users(df).select("seq", "user", "url", "event_ms"), "user", ["event_ms", "seq"], closed)


USER_FIRST_LAST_URL_SQL = """
SELECT trim(user_name, ' \t\n\r\f' || chr(11)) AS "user", arg_min(url, seq) AS first_url,
       arg_max(url, seq) AS last_url, count(*) AS clicks
FROM (SELECT DISTINCT seq, user_name, url FROM clickstream WHERE user_name IS NOT NULL AND url IS NOT NULL)
GROUP BY 1
"""


def user_first_last_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last page per user in arrival order; partial aggregation
    combines a hot user's rows before the shuffle."""
    df = clicks(spark, data_dir, "seq", "user_name", "url").where(
        F.col("user_name").isNotNull() & F.col("url").isNotNull()
    )
    return _users(once_per(df, "seq")).groupBy("user").agg(
        F.min_by("url", "seq").alias("first_url"),
        F.max_by("url", "seq").alias("last_url"),
        F.count(F.lit(1)).alias("clicks"),
    )


def _user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clicks(spark, data_dir, "seq", "user_name").where(F.col("user_name").isNotNull())
    df = _users(once_per(df, "seq")).select("seq", "user")
    return running.row_number(df, ["user"], ["seq"], _seq_bucket(spark, data_dir), "k")


def changelog(counted: DataFrame, key: str, n: str) -> DataFrame:
    """Changelog of an updating count: ``+I`` for a key's first row, then a
    ``-U`` (old value) and ``+U`` (new value) pair for each later row."""
    k = F.col(n)
    changes = F.when(
        k == 1, F.array(F.struct(F.lit(0).cast("bigint").alias("step"), F.lit("+I").alias("op"),
                                 k.alias("value")))
    ).otherwise(F.array(
        F.struct((2 * k - 3).alias("step"), F.lit("-U").alias("op"), (k - 1).alias("value")),
        F.struct((2 * k - 2).alias("step"), F.lit("+U").alias("op"), k.alias("value")),
    ))
    return counted.select(key, F.inline(changes))


USER_CLICK_CHANGELOG_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u FROM clickstream
           WHERE user_name IS NOT NULL),
k AS (SELECT u, row_number() OVER (PARTITION BY u ORDER BY seq) AS k FROM c)
SELECT u AS "user", 0::BIGINT AS step, '+I' AS op, k::BIGINT AS clicks FROM k WHERE k = 1
UNION ALL SELECT u, 2 * k - 3, '-U', k - 1 FROM k WHERE k > 1
UNION ALL SELECT u, 2 * k - 2, '+U', k FROM k WHERE k > 1
"""


def user_click_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running click count per user as ``+I`` / ``-U`` / ``+U`` changes."""
    return changelog(_user_counts(spark, data_dir), "user", "k").select(
        "user", "step", "op", F.col("value").alias("clicks")
    )


USER_CLICK_RETRACT_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u FROM clickstream
           WHERE user_name IS NOT NULL),
k AS (SELECT u, row_number() OVER (PARTITION BY u ORDER BY seq) AS k FROM c)
SELECT u AS "user", 0::BIGINT AS step, true AS flag, k::BIGINT AS clicks FROM k WHERE k = 1
UNION ALL SELECT u, 2 * k - 3, false, k - 1 FROM k WHERE k > 1
UNION ALL SELECT u, 2 * k - 2, true, k FROM k WHERE k > 1
"""


def user_click_retract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same changes as an add (true) or retract (false) stream."""
    return changelog(_user_counts(spark, data_dir), "user", "k").select(
        "user", "step", (F.col("op") != "-U").alias("flag"), F.col("value").alias("clicks")
    )


# ---------------------------------------------------------------- joins

CLICK_TO_CART_INTERVAL_JOIN_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u, url, event_ms FROM clickstream
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND event_ms IS NOT NULL)
SELECT v.u AS "user", v.seq AS view_seq, k.seq AS cart_seq, v.url AS view_url,
       k.event_ms - v.event_ms AS gap_ms
FROM c v JOIN c k ON v.u = k.u AND k.event_ms BETWEEN v.event_ms AND v.event_ms + 600000
WHERE starts_with(v.url, './prod?id=') AND k.url = './cart'
"""


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ms + lower <= right_ms <= left_ms + upper``.

    Both sides are cut into time buckets as wide as the interval, and the right
    side is repeated into every bucket that its partners can be in, so the join key
    is ``(key, bucket)``: a busy key is spread over its buckets instead of
    forming one giant join partition, and each pair is produced exactly once.
    Give the side with fewer or narrower rows as ``right``.
    """
    width = max(1, upper_ms - lower_ms)
    bucket = lambda ms: F.floor(ms / F.lit(width)).cast("bigint")
    l2 = left.withColumn("_b", bucket(F.col(left_ms)))
    first, last = bucket(F.col(right_ms) - F.lit(upper_ms)), bucket(F.col(right_ms) - F.lit(lower_ms))
    r2 = right.withColumn("_b", F.explode(F.sequence(first, last)))
    cond = (
        (l2[key] == r2[key]) & (l2["_b"] == r2["_b"])
        & (r2[right_ms] >= l2[left_ms] + F.lit(lower_ms))
        & (r2[right_ms] <= l2[left_ms] + F.lit(upper_ms))
    )
    return l2.join(r2, cond, "inner")


def click_to_cart_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product view paired with the same user's cart clicks in the
    following ten minutes (both bounds inclusive)."""
    df = clicks(spark, data_dir, "seq", "user_name", "url", "event_ms").where(
        F.col("user_name").isNotNull() & F.col("url").isNotNull() & F.col("event_ms").isNotNull()
        & (F.col("url").startswith("./prod?id=") | (F.col("url") == "./cart"))
    )
    df = _users(once_per(df, "seq"))
    views = df.where(F.col("url").startswith("./prod?id=")).select(
        F.col("user").alias("v_user"), F.col("seq").alias("view_seq"),
        F.col("url").alias("view_url"), F.col("event_ms").alias("view_ms"))
    carts = df.where(F.col("url") == "./cart").select(
        F.col("user").alias("v_user"), F.col("seq").alias("cart_seq"), F.col("event_ms").alias("cart_ms"))
    pairs = interval_join(views, carts, "v_user", "view_ms", "cart_ms", 0, 600_000)
    return pairs.select(
        views["v_user"].alias("user"), "view_seq", "cart_seq", "view_url",
        (F.col("cart_ms") - F.col("view_ms")).alias("gap_ms"),
    )


LAST_VIEW_BEFORE_CHECKOUT_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u, url FROM clickstream
           WHERE user_name IS NOT NULL AND url IS NOT NULL),
v AS (SELECT * FROM c WHERE starts_with(url, './prod?id=')),
k AS (SELECT * FROM c WHERE url = './checkout')
SELECT k.seq AS checkout_seq, k.u AS "user", max(v.seq) AS last_view_seq, arg_max(v.url, v.seq) AS last_view_url
FROM k LEFT JOIN v ON v.u = k.u AND v.seq < k.seq
GROUP BY k.seq, k.u
"""


def last_view_before_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every checkout, the same user's latest earlier product view.

    Views and checkouts form one tagged stream per user; the latest view so
    far is a running maximum of ``(seq, url)`` over view rows, computed in
    ``seq`` slices so a very active user is not one task.
    """
    df = clicks(spark, data_dir, "seq", "user_name", "url").where(
        F.col("user_name").isNotNull() & F.col("url").isNotNull()
        & (F.col("url").startswith("./prod?id=") | (F.col("url") == "./checkout"))
    )
    is_view = F.col("url").startswith("./prod?id=")

    def viewed(rows: DataFrame, step: running.Step) -> DataFrame:
        view = F.when(is_view, F.struct(F.col("seq").alias("s"), F.col("url").alias("u")))
        return step(rows, running.highest("_last", view)).where(F.col("url") == "./checkout").select(
            F.col("seq").alias("checkout_seq"), "user",
            F.col("_last.s").alias("last_view_seq"), F.col("_last.u").alias("last_view_url"),
        )

    return running.by_key(_users(df).select("seq", "user", "url"), "user", ["seq"], viewed)


# ---------------------------------------------------------------- late data

WINDOW_MS = 10_000
DELAY_MS = 2_000
LATENESS_MS = 60_000

CLICK_LATENESS_TAGS_SQL = """
WITH c AS (SELECT DISTINCT seq, event_ms FROM clickstream),
w AS (SELECT seq, event_ms, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM c)
SELECT seq, event_ms, wm,
  CASE WHEN event_ms IS NULL THEN NULL
       WHEN wm IS NULL OR wm < (event_ms // 10000) * 10000 + 10000 THEN 'on_time'
       WHEN wm < (event_ms // 10000) * 10000 + 70000 THEN 'late_update'
       ELSE 'too_late' END AS tag
FROM w
"""


def _tagged(df: DataFrame, bucket: Column) -> DataFrame:
    out = lateness.with_watermark(df, "seq", "event_ms", DELAY_MS, before="wm", after="wm_after",
                                  bucket=bucket)
    return out.withColumn("tag", lateness.lateness_tag("event_ms", "wm", WINDOW_MS, LATENESS_MS))


def click_lateness_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the global watermark it met and its lateness tier."""
    df = materialize(once_per(clicks(spark, data_dir, "seq", "event_ms"), "seq"))
    return _tagged(df, _seq_bucket(spark, data_dir, spread=True)).select("seq", "event_ms", "wm", "tag")


CLICK_SIDE_OUTPUTS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, event_ms FROM clickstream),
w AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM c)
SELECT seq,
  CASE WHEN user_name IS NULL OR url IS NULL OR event_ms IS NULL THEN 'bad_record'
       WHEN wm IS NOT NULL AND wm >= (event_ms // 10000) * 10000 + 70000 THEN 'too_late'
       ELSE 'main' END AS branch,
  user_name, url, event_ms
FROM w
"""


def side_output_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its branch: bad_record, too_late or main."""
    df = materialize(once_per(clicks(spark, data_dir, "seq", "user_name", "url", "event_ms"), "seq"))
    tagged = _tagged(df, _seq_bucket(spark, data_dir, spread=True))
    branch = (
        F.when(F.col("user_name").isNull() | F.col("url").isNull() | F.col("event_ms").isNull(),
               F.lit("bad_record"))
        .when(F.col("tag") == lateness.TOO_LATE, F.lit("too_late"))
        .otherwise(F.lit("main"))
    )
    return tagged.select("seq", branch.alias("branch"), "user_name", "url", "event_ms")


def write_branches(branches: DataFrame, out_dir: str) -> None:
    """One output folder per branch (``branch=main`` and so on), in one write."""
    branches.write.mode("overwrite").partitionBy("branch").parquet(out_dir)


def click_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route clicks into per-branch folders and return what was written."""
    from eddy.session import fresh_dir

    out = fresh_dir(spark, "click-branches")
    write_branches(side_output_branches(spark, data_dir), out)
    return spark.read.parquet(out).select("seq", "branch", "user_name", "url", "event_ms")


def late_firings(tagged: DataFrame, ms_stats: tuple[int | None, int | None, int] | None = None) -> DataFrame:
    """Every firing of per-URL windows under the allowed-lateness policy.

    ``tagged`` holds ``seq, url, event_ms, wm, wm_after, tag``. A window fires
    once right after the row that first lifts the watermark to its end, again
    after each of its late-update rows, and at the end of input
    (``fired_after_seq = -1``) if it never fired. The count is the window's
    rows that are not too late, seen by then. ``ms_stats`` is ``(min, max,
    rows)`` of the event times, used to size the slices of the firing search.
    """
    kept = tagged.where(F.col("tag") != lateness.TOO_LATE).withColumn(
        "window_start", F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(WINDOW_MS))
    ).withColumn("window_end", F.col("window_start") + F.lit(WINDOW_MS))
    on_time = kept.where(F.col("tag") == lateness.ON_TIME).groupBy("url", "window_start", "window_end") \
        .agg(F.count(F.lit(1)).alias("on_time_rows"))
    value_stats = None
    if ms_stats is not None and ms_stats[0] is not None:
        value_stats = (ms_stats[0] - DELAY_MS, ms_stats[1] + WINDOW_MS, ms_stats[2])
    lifted = lateness.first_lifting_row(tagged, "seq", "wm_after", on_time.select("window_end"),
                                        value_stats=value_stats)
    first = on_time.join(lifted, "window_end", "left").select(
        "url", "window_start", "window_end", F.col("on_time_rows").alias("count"),
        F.coalesce(F.col("fired_after_seq"), F.lit(-1).cast("bigint")).alias("fired_after_seq"),
    )
    late = kept.where(F.col("tag") == lateness.LATE_UPDATE)
    bucket = running.order_bucket(late, "seq") if ms_stats is None else None
    late = running.row_number(late, ["url", "window_start"], ["seq"], bucket, "_late_n")
    late = late.join(on_time.drop("window_end"), ["url", "window_start"], "left").select(
        "url", "window_start", "window_end",
        (F.coalesce(F.col("on_time_rows"), F.lit(0)) + F.col("_late_n")).alias("count"),
        F.col("seq").alias("fired_after_seq"),
    )
    return first.unionByName(late)


def _late_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, tuple[int | None, int | None, int]]:
    """Tagged clicks, written to the checkpoint folder once (the firings read
    them three times), and the event-time statistics, from one scan of the
    order and time columns."""
    df = clicks(spark, data_dir, "seq", "url", "event_ms").where(
        F.col("url").isNotNull() & F.col("event_ms").isNotNull()
    )
    stats = running.columns_stats(clicks(spark, data_dir, "seq", "event_ms"), ["seq", "event_ms"])
    lo, hi, n = stats["seq"]
    bucket = running.span_bucket("seq", lo, hi, n, running.rows_per_bucket(df, n, spread=True))
    return materialize(_tagged(once_per(df, "seq"), bucket)), stats["event_ms"]


URL_COUNT_LATE_DATA_SQL = """
WITH c AS (SELECT DISTINCT seq, url, event_ms FROM clickstream WHERE url IS NOT NULL AND event_ms IS NOT NULL),
w AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
             max(event_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 2000 AS wma,
             (event_ms // 10000) * 10000 AS ws FROM c),
t AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 10000 THEN 'on_time'
                     WHEN wm < ws + 70000 THEN 'late_update' ELSE 'too_late' END AS tag FROM w),
o AS (SELECT url, ws, count(*) AS n FROM t WHERE tag = 'on_time' GROUP BY url, ws),
f AS (SELECT o.url, o.ws, o.n, (SELECT min(seq) FROM t WHERE t.wma >= o.ws + 10000) AS fs FROM o),
l AS (SELECT url, ws, seq, row_number() OVER (PARTITION BY url, ws ORDER BY seq) AS k FROM t WHERE tag = 'late_update')
SELECT url, ws AS window_start, ws + 10000 AS window_end, n AS count, coalesce(fs, -1) AS fired_after_seq FROM f
UNION ALL
SELECT l.url, l.ws, l.ws + 10000, coalesce(o.n, 0) + l.k, l.seq FROM l LEFT JOIN o ON o.url = l.url AND o.ws = l.ws
"""


def url_count_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All firings of 10-second URL counts with a 2 s watermark delay and
    one minute of allowed lateness."""
    return late_firings(*_late_input(spark, data_dir))


def too_late_rows(tagged: DataFrame) -> DataFrame:
    """The side output: rows that arrived after their window was purged."""
    return tagged.where(F.col("tag") == lateness.TOO_LATE).select("seq", "url", "event_ms")


def reconcile(firings: DataFrame, side: DataFrame) -> DataFrame:
    """Merge the side output into the last firing per window."""
    last = firings.groupBy("url", "window_start", "window_end").agg(
        F.max_by("count", F.when(F.col("fired_after_seq") == -1, F.lit(2**62)).otherwise(F.col("fired_after_seq")))
        .alias("count")
    )
    late = assign_tumbling(side, "event_ms", WINDOW_MS).groupBy("url", "window_start", "window_end") \
        .agg(F.count(F.lit(1)).alias("late"))
    merged = last.join(late, ["url", "window_start", "window_end"], "full")
    return merged.select(
        "url", "window_start", "window_end",
        (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("late"), F.lit(0))).alias("count"),
    )


LATE_DATA_RECONCILE_SQL = """
SELECT url, (event_ms // 10000) * 10000 AS window_start, (event_ms // 10000) * 10000 + 10000 AS window_end,
       count(*) AS count
FROM (SELECT DISTINCT seq, url, event_ms FROM clickstream WHERE url IS NOT NULL AND event_ms IS NOT NULL)
GROUP BY 1, 2, 3
"""


def late_data_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete counts: saved window results plus the diverted late rows."""
    tagged, ms_stats = _late_input(spark, data_dir)
    return reconcile(late_firings(tagged, ms_stats), too_late_rows(tagged))


USER_INACTIVITY_ALERT_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u, event_ms FROM clickstream
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
w AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM c),
a AS (SELECT *, max(event_ms) OVER (PARTITION BY u ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m,
             lead(wm) OVER (PARTITION BY u ORDER BY seq) AS next_wm
      FROM w WHERE wm IS NULL OR event_ms > wm)
SELECT u AS "user", m + 1800000 AS fire_ms, m AS last_event_ms FROM a
WHERE next_wm IS NULL OR next_wm >= m + 1800000
"""


def inactivity_timers(rows: DataFrame, user: str, seq: str, ms: str, delay_ms: int,
                      timeout_ms: int, bucket: Column | None = None) -> DataFrame:
    """Event-time inactivity timers per user under a global watermark.

    A row is accepted when its event time is above the watermark it meets.
    Each accepted row moves its user's timer to ``latest event + timeout``.
    The timer fires (and is cleared) once the watermark reaches it, which is
    the case when the user's next accepted row meets a watermark at or past
    it, or at the end of input. The latest event time per user and the next
    row's watermark are running aggregates computed in ``seq`` slices.
    """
    if bucket is None:
        bucket = running.order_bucket(rows, seq)
    wm = lateness.with_watermark(rows, seq, ms, delay_ms, before="_wm", bucket=bucket)
    accepted = wm.where(F.col("_wm").isNull() | (F.col(ms) > F.col("_wm")))
    latest = running.running(accepted, [user], [seq], bucket, [running.highest("_m", F.col(ms))])
    # The watermark never decreases along seq, so the next accepted row's
    # watermark is the smallest one among the user's later rows.
    rev = latest.withColumn("_neg_seq", -F.col(seq))
    nxt = running.running(rev, [user], ["_neg_seq"], None if bucket is None else -bucket,
                          [running.lowest("_next_wm", F.col("_wm"), inclusive=False),
                           running.count("_later", inclusive=False)])
    fire = F.col("_m") + F.lit(timeout_ms)
    return nxt.where((F.col("_later") == 0) | (F.col("_next_wm") >= fire)).select(
        F.col(user), fire.alias("fire_ms"), F.col("_m").alias("last_event_ms")
    )


def user_inactivity_alert(spark: SparkSession, data_dir: str, timeout_ms: int = 30 * 60_000) -> DataFrame:
    """Flag users once no click of theirs arrived for ``timeout_ms`` of event time."""
    df = clicks(spark, data_dir, "seq", "user_name", "event_ms").where(
        F.col("user_name").isNotNull() & F.col("event_ms").isNotNull()
    )
    df = materialize(_users(once_per(df, "seq")).select("seq", "user", "event_ms"))
    return inactivity_timers(df, "user", "seq", "event_ms", DELAY_MS, timeout_ms, _seq_bucket(spark, data_dir))


# ---------------------------------------------------------------- misc

BATCH_PREVIEW_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, event_ms, ingest_ms FROM clickstream),
r AS (SELECT *, (ingest_ms // 60000) * 60000 AS batch_start,
             row_number() OVER (PARTITION BY ingest_ms // 60000 ORDER BY seq) AS rn FROM c)
SELECT batch_start, seq, user_name, url, event_ms FROM r WHERE rn <= 10
"""


def batch_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` clicks (by seq) of every one-minute arrival batch.

    ``row_number() <= rows`` per batch is planned as a group limit: each task
    keeps at most ``rows`` candidates per batch before the shuffle.
    """
    df = once_per(clicks(spark, data_dir, "seq", "user_name", "url", "event_ms", "ingest_ms"), "seq")
    df = df.withColumn("batch_start", F.col("ingest_ms") - F.pmod(F.col("ingest_ms"), F.lit(60_000)))
    w = Window.partitionBy("batch_start").orderBy("seq")
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= rows) \
        .select("batch_start", "seq", "user_name", "url", "event_ms")


MERGED_DEVICE_FEED_SQL = """
SELECT 'click' AS source, seq, 'user: ' || user_name AS text FROM (SELECT DISTINCT seq, user_name FROM clickstream)
UNION ALL
SELECT 'station', seq, 'station: ' || station FROM (SELECT DISTINCT seq, station FROM station_flow)
"""


def merged_device_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and station readings mapped to one text record type and unioned."""
    c = once_per(clicks(spark, data_dir, "seq", "user_name"), "seq").select(
        F.lit("click").alias("source"), "seq", F.concat(F.lit("user: "), F.col("user_name")).alias("text"))
    s = once_per(load(spark, data_dir, "station_flow", "seq", "station"), "seq").select(
        F.lit("station").alias("source"), "seq", F.concat(F.lit("station: "), F.col("station")).alias("text"))
    return c.unionByName(s)
