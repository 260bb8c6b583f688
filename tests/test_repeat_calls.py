"""Jobs that write give the same result when they are called again."""

import os
from eddy.plans.staff import dept_name_approx_distinct
from eddy.plans.population import population_change_validation


def test_change_load_twice(spark, sf_tiny):
    assert len({population_change_validation(spark, sf_tiny).count() for _ in range(2)}) == 1


def test_small_groups_of_names_are_exact(spark, tmp_path):
    rows = [(d, f"name {d} {i}") for d in range(1500) for i in range(1 + d % 10)]
    spark.createDataFrame(rows, "deptno long, ename string").write.parquet(str(tmp_path / "staff.parquet"))
    got = dept_name_approx_distinct(spark, str(tmp_path)).where("approx_names <> 1 + deptno % 10")
    assert got.count() == 0
