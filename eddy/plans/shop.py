"""Reports of the shop's click warehouse: the purchase funnel, the daily mart and the 'also viewed' list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import strip_space
from eddy.operators import running
from eddy.operators.sharing import most_shared
from eddy.plans.clicks import clicks, sessions
from eddy.session import fresh_dir
from eddy.sources.tables import once_per

STEPS = ("visit", "product", "cart", "checkout")

PURCHASE_FUNNEL_DAILY_SQL = """
WITH c AS (SELECT DISTINCT seq, trim(user_name, ' \t\n\r\f' || chr(11)) AS u, split_part(url, '?', 1) AS page, event_ms FROM clickstream
           WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT *, coalesce(event_ms - lag(event_ms) OVER w > 1800000, true)::INT AS st FROM c WINDOW w AS (PARTITION BY u ORDER BY event_ms, seq)),
s AS (SELECT *, sum(st) OVER (PARTITION BY u ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f),
l AS (SELECT u, sid, min(event_ms) AS t, string_agg(CASE page WHEN './prod' THEN 'p' WHEN './cart' THEN 'c' WHEN './checkout' THEN 'k' END, '' ORDER BY event_ms, seq) AS path
      FROM s GROUP BY u, sid),
v AS (SELECT make_timestamp(t * 1000)::DATE AS day, unnest([('visit', true), ('product', coalesce(path LIKE '%p%', false)),
        ('cart', coalesce(path LIKE '%p%c%', false)), ('checkout', coalesce(path LIKE '%p%c%k%', false))]) AS r FROM l)
SELECT day, r[1] AS step, sum(r[2]::INT)::BIGINT AS visits, avg(r[2]::INT) AS share FROM v GROUP BY ALL
"""


def purchase_funnel_daily(spark: SparkSession, data_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """How many visits of each day reach a product page, then the cart, then the checkout.

    A cart click follows a product page of its visit if the user's latest product page
    before it isn't older than the visit; checkouts follow carts in the same way.
    """
    df = clicks(spark, data_dir, "seq", "user_name", "url", "event_ms").where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())
    df = df.select("seq", strip_space("user_name").alias("user"), F.substring_index("url", "?", 1).alias("page"), "event_ms")

    def reached(rows: DataFrame, step: running.Step) -> DataFrame:
        rows = sessions(rows, "event_ms", gap_ms, step)
        hit = F.col("page") == "./prod"
        hits = [F.max(hit)]
        for i, page in enumerate(("./cart", "./checkout")):
            rows = step(rows, running.highest(f"_latest{i}", F.when(hit, F.col("event_ms")), inclusive=False))
            hit = (F.col("page") == page) & (F.col(f"_latest{i}") >= F.col("session_start"))
            hits.append(F.max(hit))
        return rows.groupBy("user", "session_start").agg(*[F.coalesce(h, F.lit(False)).alias(f"_{s}") for s, h in zip(STEPS[1:], hits)])

    visits = running.by_key(df, "user", ["event_ms", "seq"], reached)
    steps = F.array(*[F.struct(F.lit(s).alias("step"), (F.lit(1) if s == "visit" else F.col(f"_{s}").cast("int")).alias("hit")) for s in STEPS])
    day = F.to_date(F.timestamp_millis("session_start"))
    return visits.select(day.alias("day"), F.inline(steps)).groupBy("day", "step").agg(
        F.sum("hit").alias("visits"), F.avg("hit").alias("share"))


USER_DAY_MART_SQL = """
SELECT make_timestamp(event_ms * 1000)::DATE AS day, trim(user_name, ' \t\n\r\f' || chr(11)) AS "user", count(*) AS clicks, count(DISTINCT url) AS urls,
  min(event_ms) AS first_ms, max(event_ms) AS last_ms, max(make_timestamp(ingest_ms * 1000)::DATE) AS last_load
FROM (SELECT DISTINCT * FROM clickstream WHERE user_name IS NOT NULL AND event_ms IS NOT NULL) GROUP BY 1, 2
"""


class UserDayMart:
    """Clicks, pages and times per user and day, loaded one day of arrivals at a time.

    ``load`` first files the day's arrivals under the days the clicks belong to, then
    computes those days again from all clicks filed for them. Both steps replace whole
    partitions, so a run that failed, or ran already, can simply be repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.filed, self.mart = spark, f"{root}/clicks", f"{root}/mart"

    def _replace(self, df: DataFrame, path: str, *partition: str) -> None:
        # Keeps files few, yet a busy day is divided among tasks.
        df.hint("rebalance", *[F.col(c) for c in partition]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)

    def load(self, arrivals: DataFrame, load: dt.date) -> None:
        """Take in the clicks that arrived on the date ``load``."""
        rows = once_per(arrivals.where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull()), "seq").select(
            "seq", strip_space("user_name").alias("user"), "url", "event_ms",
            F.to_date(F.timestamp_millis("event_ms")).alias("day"), F.lit(load).alias("load"))
        self._replace(rows, self.filed, "load", "day")
        schema = "seq bigint, user string, url string, event_ms bigint, load date, day date"
        filed = self.spark.read.schema(schema).parquet(self.filed).where(F.col("load") <= load)
        touched = [r.day for r in filed.where(F.col("load") == load).select("day").distinct().collect()]
        if not touched:
            return
        self._replace(filed.where(F.col("day").isin(touched)).groupBy("day", "user").agg(
            F.count(F.lit(1)).alias("clicks"), F.count_distinct("url").alias("urls"), F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"), F.max("load").alias("last_load")), self.mart, "day")

    def read(self) -> DataFrame:
        schema = "user string, clicks bigint, urls bigint, first_ms bigint, last_ms bigint, last_load date, day date"
        return self.spark.read.schema(schema).parquet(self.mart).select("day", "user", "clicks", "urls", "first_ms", "last_ms", "last_load")


def user_day_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the mart with every date of arrival in turn; returns the whole mart."""
    mart = UserDayMart(spark, root or fresh_dir(spark, "user-day-mart"))
    df = clicks(spark, data_dir, "seq", "user_name", "url", "event_ms", "ingest_ms")
    arrival = F.to_date(F.timestamp_millis("ingest_ms"))
    for (load,) in sorted(df.select(arrival).distinct().collect()):
        start = int(dt.datetime.combine(load, dt.time(), dt.timezone.utc).timestamp() * 1000)
        # Bounds on the column itself reach the scan.
        mart.load(df.where((F.col("ingest_ms") >= start) & (F.col("ingest_ms") < start + 86_400_000)), load)
    return mart.read()


PRODUCT_ALSO_VIEWED_SQL = """
WITH v AS (SELECT DISTINCT trim(user_name, ' \t\n\r') AS u, split_part(substr(url, 11), '&', 1) AS p FROM clickstream
           WHERE user_name IS NOT NULL AND starts_with(url, './prod?id=')),
n AS (SELECT p, count(*) AS n FROM v WHERE p <> '' GROUP BY p),
b AS (SELECT x.p AS p, y.p AS q, count(*) AS both_ FROM v x JOIN v y ON x.u = y.u AND x.p <> y.p WHERE x.p <> '' AND y.p <> '' GROUP BY ALL),
s AS (SELECT b.p, q, both_, both_ / (n.n + o.n - both_) AS score FROM b JOIN n ON n.p = b.p JOIN n o ON o.p = b.q)
SELECT p AS product, row_number() OVER (PARTITION BY p ORDER BY score DESC, q)::INT AS rank, q AS other, both_ AS "both", score
FROM s QUALIFY rank <= 5
"""


def product_also_viewed(spark: SparkSession, data_dir: str, wide: int = 500) -> DataFrame:
    """The five products that share most of their visitors with each product page."""
    start = "./prod?id="
    df = clicks(spark, data_dir, "user_name", "url").where(F.col("user_name").isNotNull() & F.col("url").startswith(start))
    product = F.substring_index(F.expr(f"substring(url, {len(start) + 1})"), "&", 1)
    views = df.select(F.btrim("user_name", F.lit(" \t\n\r")).alias("user"), product.alias("product")).where(F.col("product") != "")
    return most_shared(views, "user", "product", 5, wide)
