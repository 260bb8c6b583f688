"""Physical plan checks: pushdown, pruning, broadcasts and partitioned windows."""

from eddy.plans import clicks, metrics, sensors, staff


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, sf_small):
    plan = _plan(staff.high_salary_filter(spark, sf_small))
    assert "PushedFilters" in plan and "GreaterThan(sal,2000.0)" in plan
    assert "ReadSchema: struct<empno:bigint,ename:string,sal:double,deptno:bigint>" in plan


def test_metric_scan_is_pruned_by_name_and_time(spark, sf_small):
    plan = _plan(metrics.metric_range_vector(spark, sf_small))
    assert "EqualTo(metric,up)" in plan and "GreaterThan(ts" in plan


def test_running_windows_are_partitioned(spark, sf_small):
    spark.conf.set("eddy.running.rowsPerBucket", "1000")
    try:
        for df in (sensors.sensor_running_extremes(spark, sf_small), clicks.click_lateness_tags(spark, sf_small)):
            plan = _plan(df)
            assert "Window" in plan
            assert "SinglePartition" not in plan.split("Window")[1][:400] or "_rb" in plan
            assert "_rb" in plan
    finally:
        spark.conf.unset("eddy.running.rowsPerBucket")


def test_top_k_is_take_ordered(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(staff.top_salaries(spark, sf_small)) or \
        "TopK" in _plan(staff.top_salaries(spark, sf_small))
