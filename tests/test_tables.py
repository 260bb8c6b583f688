from eddy.plans.clicks import PARTITION_SIZE, clicks
from eddy.sources.tables import materialize


def test_stored_tables_keep_no_conditions_of_their_plan(spark):
    """Conditions handed from round to round multiply until planning a small loop takes minutes."""
    rows = spark.range(20).selectExpr("id", "nullif(id - 1, -1) AS up")
    for _ in range(3):
        above = rows.selectExpr("id AS up", "up AS next")
        rows = materialize(rows.where("up is not null").join(above, "up").selectExpr("id", "next AS up"))
        assert rows._jdf.queryExecution().analyzed().constraints().isEmpty()
    assert sorted(map(tuple, rows.collect())) == [(i, i - 8 if i > 7 else None) for i in range(7, 20)]


def test_click_jobs_take_small_partitions_unless_the_session_sets_a_size(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "seq").write.parquet(f"{tmp_path}/clickstream.parquet")
    previous = spark.conf.get(PARTITION_SIZE, None)
    try:
        for given, used in ((None, "8m"), ("32m", "32m")):
            spark.conf.unset(PARTITION_SIZE) if given is None else spark.conf.set(PARTITION_SIZE, given)
            assert clicks(spark, str(tmp_path), "seq").count() == 3
            assert spark.conf.get(PARTITION_SIZE) == used
    finally:
        spark.conf.unset(PARTITION_SIZE) if previous is None else spark.conf.set(PARTITION_SIZE, previous)
