"""Keyed city-population table: apply changes, report, validate and audit.

``city_population`` is a snapshot keyed by ``(state, city)``;
``population_changes`` is its change log (a repeated ``seq`` is a replayed
copy). The busiest key receives a tenth of the changes, so per-key work is
partially aggregated before any shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.keyed import SnapshotStore, apply_changes, create_table, first_broken_rule, history
from eddy.session import fresh_dir
from eddy.sources.tables import load, materialize, once_per

KEY = ["state", "city"]


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per(load(spark, data_dir, "city_population", "state", "city", "population"), *KEY)


def changes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cols = columns or ("seq", "op", "state", "city", "population", "change_ms")
    return once_per(load(spark, data_dir, "population_changes", *cols), "seq")


POPULATION_APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM population_changes),
l AS (SELECT state, city, arg_max({'op': op, 'p': population}, seq) AS x FROM c GROUP BY 1, 2),
s AS (SELECT DISTINCT state, city, population FROM city_population)
SELECT state, city, x.p AS population FROM l WHERE x.op = 'UPSERT'
UNION ALL
SELECT s.state, s.city, s.population FROM s ANTI JOIN l ON s.state = l.state AND s.city = l.city
"""


def next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after every change, as a DataFrame."""
    return apply_changes(snapshot(spark, data_dir), changes(spark, data_dir, "seq", "op", "state", "city",
                                                            "population"), KEY, ["population"])


def population_apply_changes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the change log and publish the next snapshot to a fresh version
    folder of ``store_root`` (a new folder under the checkpoint root if not
    given); returns the published snapshot. Replaying the same changes
    yields the same rows."""
    store = SnapshotStore(spark, store_root or fresh_dir(spark, "city-population"))
    store.publish(next_snapshot(spark, data_dir), sort_by=KEY)
    return store.current()


POPULATION_STATE_REPORT_SQL = f"""
WITH n AS ({POPULATION_APPLY_CHANGES_SQL}),
g AS (SELECT state, count(*) AS cities, sum(population) AS total_population FROM n GROUP BY state)
SELECT row_number() OVER (ORDER BY total_population DESC NULLS LAST, state)::INT AS rank, state, cities,
  total_population::BIGINT AS total_population
FROM g
"""


def population_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities and total population per state after the changes, ranked."""
    per_state = next_snapshot(spark, data_dir).groupBy("state").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("population").alias("total_population"))
    # One row per state: the ranking window runs over a small table.
    w = Window.orderBy(F.col("total_population").desc_nulls_last(), F.col("state").asc())
    return per_state.select(F.row_number().over(w).alias("rank"), "state", "cities", "total_population")


POPULATION_CHANGE_VALIDATION_SQL = """
WITH c AS (SELECT DISTINCT * FROM population_changes)
SELECT seq, CASE
  WHEN state IS NULL OR length(state) <> 2 THEN 'state'
  WHEN city IS NULL OR length(city) = 0 OR length(city) > 100 THEN 'city'
  WHEN op IS NULL OR op NOT IN ('UPSERT', 'DELETE') THEN 'op'
  WHEN op = 'UPSERT' AND (population IS NULL OR population < 0) THEN 'population' END AS rule
FROM c WHERE rule IS NOT NULL
"""


def change_rules() -> list[tuple[str, F.Column]]:
    """The keyed table's load rules, in the order they are reported."""
    return [
        ("state", F.col("state").isNotNull() & (F.length("state") == 2)),
        ("city", F.col("city").isNotNull() & (F.length("city") > 0) & (F.length("city") <= 100)),
        ("op", F.col("op").isin("UPSERT", "DELETE")),
        ("population", (F.col("op") != "UPSERT") | (F.col("population").isNotNull() & (F.col("population") >= 0))),
    ]


def population_change_validation(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Changes that break a rule, with the first broken rule.

    Creates a keyed table for this load, at ``table_root`` if given, and writes
    the changes that pass to it; returns the rejected ones.
    """
    checked = changes(spark, data_dir).withColumn("rule", first_broken_rule(change_rules()))
    checked = materialize(checked)
    root = table_root or fresh_dir(spark, "population-changes-table")
    name = f"population_changes_{uuid.uuid4().hex[:12]}"
    create_table(spark, name, "seq BIGINT, op STRING, state STRING, city STRING, population BIGINT, "
                 "change_ms BIGINT", KEY, root)
    checked.where(F.col("rule").isNull()).drop("rule").write.insertInto(name)
    return checked.where(F.col("rule").isNotNull()).select("seq", "rule")


POPULATION_CHANGE_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM population_changes), s AS (SELECT DISTINCT * FROM city_population)
SELECT c.seq, c.state, c.city, c.op, s.state IS NOT NULL AS existed, s.population AS old_population,
  c.population AS new_population
FROM c LEFT JOIN s ON c.state = s.state AND c.city = s.city
"""


def population_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change beside the snapshot row it touches.

    A many-to-one join of two large tables on ``(state, city)``; adaptive
    execution splits the partition of the busiest key on the change side.
    """
    c = changes(spark, data_dir, "seq", "op", "state", "city", "population")
    s = snapshot(spark, data_dir).select(
        F.col("state").alias("_s"), F.col("city").alias("_c"), F.col("population").alias("old_population"),
        F.lit(True).alias("_hit"))
    joined = c.join(s, (c["state"] == s["_s"]) & (c["city"] == s["_c"]), "left")
    return joined.select("seq", "state", "city", "op", F.coalesce(F.col("_hit"), F.lit(False)).alias("existed"),
                         "old_population", F.col("population").alias("new_population"))


POPULATION_HISTORY_SQL = """
WITH e AS (SELECT state, city, population, -1 AS seq, NULL::BIGINT AS ms, true AS there FROM (SELECT DISTINCT * FROM city_population)
           UNION ALL SELECT state, city, CASE WHEN op = 'UPSERT' THEN population END, seq, change_ms, op = 'UPSERT'
           FROM (SELECT DISTINCT * FROM population_changes)),
p AS (SELECT *, coalesce(lag(there) OVER k, false) AS was, lag(population) OVER k AS old FROM e WINDOW k AS (PARTITION BY state, city ORDER BY seq)),
t AS (SELECT *, lead(seq) OVER k AS to_seq, lead(ms) OVER k AS to_ms FROM p
      WHERE there <> was OR (there AND population IS DISTINCT FROM old) WINDOW k AS (PARTITION BY state, city ORDER BY seq))
SELECT state, city, population, nullif(seq, -1) AS from_seq, ms AS from_ms, to_seq, to_ms FROM t WHERE there
"""


def population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of validity of every city's population, from the snapshot through all changes."""
    periods = history(snapshot(spark, data_dir), changes(spark, data_dir), KEY, ["population"])
    return periods.withColumnsRenamed({"from_change_ms": "from_ms", "to_change_ms": "to_ms"})
