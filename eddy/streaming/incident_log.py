"""An incident log kept up to date from live samples and live alert rules.

Two streams feed one job: metric samples, and versions of alert rules that are added
while it runs. Each batch checks its new samples against every rule known so far and,
if it brings new rules, the earlier samples against those. Instances that the new
checks concern get their incidents computed again, so that late samples and late
rules correct the log. All tables are written per batch; a batch that is run again
replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import metrics as M
from eddy.plans.metrics import firing_alerts, incidents, match_rules
from eddy.streaming.jobs import run_to_end
from eddy.streaming.state import read_batches, write_batch

SAMPLE_SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"
RULE_SCHEMA = (
    "rule_id bigint, rule_name string, metric string, match_labels map<string,string>, comparator string, threshold double, "
    "for_seconds int, severity string, valid_from timestamp, valid_to timestamp"
)
CHECK_SCHEMA = (
    "rule_id bigint, rule_name string, severity string, for_seconds int, labels map<string,string>, instance string, "
    "ts timestamp, value double, breach boolean"
)
LOG_SCHEMA = "instance string, started timestamp, ended timestamp, alerts bigint, rules array<string>"


def _checks(samples: DataFrame, rules: DataFrame) -> DataFrame:
    return match_rules(samples, rules).withColumn("instance", M.label("instance")).select(*[c.split()[0] for c in CHECK_SCHEMA.split(", ")])


def update_incidents(samples: DataFrame, rules: DataFrame, work: str) -> None:
    """Take up everything that has arrived on the two streams; see :func:`incident_log`."""
    spark = samples.sparkSession
    kinds = {"sample": SAMPLE_SCHEMA, "rule": RULE_SCHEMA}

    def tagged(stream: DataFrame, kind: str) -> DataFrame:
        other = next(k for k in kinds if k != kind)
        return stream.select(F.struct(*stream.columns).alias(kind), F.lit(None).cast(f"struct<{_fields(kinds[other])}>").alias(other))

    def update(batch: DataFrame, batch_id: int) -> None:
        for kind in kinds:
            write_batch(batch.where(F.col(kind).isNotNull()).select(f"{kind}.*"), f"{work}/{kind}", batch_id)
        table = lambda kind: read_batches(spark, f"{work}/{kind}", kinds[kind], before=batch_id + 1)
        now, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        found = _checks(table("sample").where(now), table("rule").drop("batch_id"))
        if not table("rule").where(now).isEmpty():
            found = found.unionByName(_checks(table("sample").where(before), table("rule").where(now).drop("batch_id")))
        write_batch(found, f"{work}/checks", batch_id)
        checks = read_batches(spark, f"{work}/checks", CHECK_SCHEMA, before=batch_id + 1)
        touched = checks.where(now).select("instance").distinct()
        current = incidents(firing_alerts(checks.join(touched, "instance", "left_semi")))
        # An instance whose alerts a late sample has undone keeps a row without a start.
        write_batch(touched.join(current, "instance", "left"), f"{work}/log", batch_id)

    both = tagged(samples, "sample").unionByName(tagged(rules, "rule"))
    run_to_end(both.writeStream.foreachBatch(update), f"{work}/checkpoint")


def _fields(schema: str) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in (c.split() for c in schema.split(", ")))


def incident_log(spark: SparkSession, work: str) -> DataFrame:
    """The incidents of every instance as of its latest batch."""
    log = read_batches(spark, f"{work}/log", LOG_SCHEMA)
    latest = log.groupBy("instance").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["instance", "batch_id"]).where("started is not null").drop("batch_id")
