"""Staff and department reports: joins, aggregates, sorts, cubes and user averages.

``staff`` is an employee export in which a repeated ``empno`` is an exact
copy of a row, so reports that count employees keep one row per ``empno``.
``departments`` is a small lookup table; the planner broadcasts it by its
size statistics, and aggregates run before the lookup join so only the
aggregated rows meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.hierarchy import roll_up
from eddy.operators.relational import full_outer_via_lookup, not_in, positions
from eddy.operators.udaf import MEAN, TRUNCATED_MEAN, grouped_many
from eddy.sources.tables import load, once_per


def staff(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "staff", *columns)


def employees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Staff with repeated exports of an employee counted once."""
    cols = list(columns)
    if cols and "empno" not in cols:
        cols.append("empno")
    return once_per(staff(spark, data_dir, *cols), "empno")


def departments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "departments", *columns)


EMP_DEPT_SUMMARY_SQL = """
SELECT s.deptno, s.job, d.dname, count(*) AS headcount, sum(s.sal) AS sal_total, avg(s.sal) AS sal_avg
FROM (SELECT DISTINCT * FROM staff) s LEFT JOIN departments d ON s.deptno = d.deptno
GROUP BY s.deptno, s.job, d.dname
"""


def emp_dept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary total and mean per department and job."""
    agg = employees(spark, data_dir, "deptno", "job", "sal").groupBy("deptno", "job").agg(
        F.count(F.lit(1)).alias("headcount"), F.sum("sal").alias("sal_total"), F.avg("sal").alias("sal_avg")
    )
    d = departments(spark, data_dir, "deptno", "dname")
    return agg.join(d, "deptno", "left").select("deptno", "job", "dname", "headcount", "sal_total", "sal_avg")


EMP_DEPT_LOOKUP_JOIN_SQL = """
SELECT s.empno, s.ename, s.deptno, d.dname, d.loc
FROM (SELECT DISTINCT * FROM staff) s LEFT JOIN departments d ON s.deptno = d.deptno
"""


def emp_dept_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with the name and location of its department, if any."""
    s = employees(spark, data_dir, "ename", "deptno")
    d = departments(spark, data_dir)
    return s.join(d, "deptno", "left").select("empno", "ename", "deptno", "dname", "loc")


EMP_DEPT_FULL_JOIN_SQL = """
SELECT s.empno, s.ename, s.deptno AS emp_deptno, d.deptno AS dept_deptno, d.dname
FROM (SELECT DISTINCT * FROM staff) s FULL JOIN departments d ON s.deptno = d.deptno
"""


def emp_dept_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees and departments, matched where possible, unmatched on either side kept."""
    s = employees(spark, data_dir, "ename", "deptno")
    d = departments(spark, data_dir, "deptno", "dname").withColumnRenamed("deptno", "dept_deptno")
    joined = full_outer_via_lookup(s, d, "deptno", "dept_deptno")
    return joined.select("empno", "ename", F.col("deptno").alias("emp_deptno"), "dept_deptno", "dname")


DEPT_SEMI_ANTI_SQL = """
SELECT deptno, dname, EXISTS (SELECT 1 FROM staff s WHERE s.deptno = d.deptno) AS has_staff
FROM departments d
"""


def dept_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments with staff (semi join) and without (anti join), flagged."""
    d = departments(spark, data_dir, "deptno", "dname")
    # Distinct department numbers are pre-aggregated map-side, so the joins
    # see one row per department rather than every employee.
    used = staff(spark, data_dir, "deptno").where(F.col("deptno").isNotNull()).distinct()
    with_staff = d.join(used, "deptno", "left_semi").withColumn("has_staff", F.lit(True))
    without = d.join(used, "deptno", "left_anti").withColumn("has_staff", F.lit(False))
    return with_staff.unionByName(without)


DEPT_NOT_IN_SUBQUERY_SQL = """
SELECT deptno, dname FROM departments WHERE deptno NOT IN (SELECT deptno FROM staff)
"""


def dept_not_in_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose number is NOT IN the staff department list (null-aware)."""
    d = departments(spark, data_dir, "deptno", "dname")
    return not_in(d, "deptno", staff(spark, data_dir, "deptno"), "deptno")


DEPT_JOB_CROSS_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff),
j AS (SELECT DISTINCT job FROM s WHERE job IS NOT NULL)
SELECT d.deptno, j.job, (SELECT count(*) FROM s WHERE s.deptno = d.deptno AND s.job = j.job) AS headcount
FROM departments d, j
"""


def dept_job_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (department, job title) pair with its headcount, zero included.

    The pairs are the product of the department lookup table and the
    distinct job titles; both are small, and the headcounts are aggregated
    before they are joined to the pairs.
    """
    s = employees(spark, data_dir, "deptno", "job")
    jobs = s.select("job").where(F.col("job").isNotNull()).distinct()
    pairs = departments(spark, data_dir, "deptno").crossJoin(jobs)
    counts = s.groupBy("deptno", "job").agg(F.count(F.lit(1)).alias("headcount"))
    return pairs.join(counts, ["deptno", "job"], "left").select(
        "deptno", "job", F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount")
    )


EMP_DEPT_NATURAL_JOIN_SQL = """
SELECT s.deptno, empno, ename, job, mgr, hiredate, sal, comm, dname, loc
FROM staff s JOIN departments d ON s.deptno = d.deptno
"""


def emp_dept_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural join on the shared column ``deptno``, which appears once."""
    s = staff(spark, data_dir)
    d = departments(spark, data_dir)
    shared = [c for c in s.columns if c in d.columns]
    return s.join(d, shared, "inner").select(
        *shared, *[c for c in s.columns if c not in shared], *[c for c in d.columns if c not in shared]
    )


SALARY_STATISTICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff), n AS (SELECT count(sal) AS n FROM s)
SELECT count(*) AS n_rows, count(comm) AS n_comm, count(DISTINCT deptno) AS n_depts,
  min(sal) AS sal_min, max(sal) AS sal_max, sum(sal) AS sal_sum, sum(DISTINCT sal) AS sal_sum_distinct,
  avg(sal) AS sal_avg, var_pop(sal) AS var_pop, var_samp(sal) AS var_samp,
  stddev_pop(sal) AS stddev_pop, stddev_samp(sal) AS stddev_samp,
  skewness(sal) * (max(n.n) - 2) / sqrt(max(n.n) * (max(n.n) - 1)) AS skewness, kurtosis_pop(sal) AS kurtosis,
  corr(CASE WHEN comm IS NOT NULL THEN sal END, CASE WHEN sal IS NOT NULL THEN comm END) AS corr_sal_comm,
  covar_pop(CASE WHEN comm IS NOT NULL THEN sal END, CASE WHEN sal IS NOT NULL THEN comm END) AS covar_pop_sal_comm
FROM s, n
"""


def salary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of salary statistics over all employees.

    Pearson correlation is the population covariance over the population
    deviations of the paired rows, divided safely: a constant column gives
    null instead of a division error.
    """
    s = employees(spark, data_dir, "sal", "comm", "deptno")
    both = F.col("sal").isNotNull() & F.col("comm").isNotNull()
    ps, pc = F.when(both, F.col("sal")), F.when(both, F.col("comm"))
    return s.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("comm").alias("n_comm"),
        F.count_distinct("deptno").alias("n_depts"),
        F.min("sal").alias("sal_min"),
        F.max("sal").alias("sal_max"),
        F.sum("sal").alias("sal_sum"),
        F.sum_distinct("sal").alias("sal_sum_distinct"),
        F.avg("sal").alias("sal_avg"),
        F.var_pop("sal").alias("var_pop"),
        F.var_samp("sal").alias("var_samp"),
        F.stddev_pop("sal").alias("stddev_pop"),
        F.stddev_samp("sal").alias("stddev_samp"),
        F.skewness("sal").alias("skewness"),
        F.kurtosis("sal").alias("kurtosis"),
        F.try_divide(F.covar_pop(ps, pc), F.stddev_pop(ps) * F.stddev_pop(pc)).alias("corr_sal_comm"),
        F.covar_pop(ps, pc).alias("covar_pop_sal_comm"),
    )


def dept_name_approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.1) -> DataFrame:
    """Approximate distinct employee names per department.

    Uses mergeable HLL sketches (partial sketches per task, merged per
    department), one size above what the relative standard deviation asks for:
    groups of up to ten names then fit in the part that keeps exact entries.
    """
    import math

    lg_k = max(8, min(21, 1 + math.ceil(math.log2((1.04 / rsd) ** 2))))
    s = staff(spark, data_dir, "deptno", "ename")
    return s.groupBy("deptno").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("ename", lg_k))).cast("bigint").alias("approx_names")
    )


DEPT_COLLECT_JOBS_SQL = """
SELECT deptno, list_sort(list_distinct(list(job) FILTER (WHERE job IS NOT NULL))) AS jobs,
       list_sort(list(ename) FILTER (WHERE ename IS NOT NULL)) AS names
FROM (SELECT DISTINCT * FROM staff) GROUP BY deptno
"""


def dept_collect_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the sorted set of job titles and sorted list of names."""
    s = employees(spark, data_dir, "deptno", "job", "ename")
    return s.groupBy("deptno").agg(
        F.array_sort(F.collect_set("job")).alias("jobs"),
        F.array_sort(F.collect_list("ename")).alias("names"),
    )


TOP_SALARIES_SQL = """
SELECT row_number() OVER (ORDER BY sal DESC, empno)::INT AS rank, empno, ename, sal
FROM (SELECT DISTINCT * FROM staff WHERE sal IS NOT NULL) ORDER BY sal DESC, empno LIMIT 3
"""


def top_salaries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest salaries, ties broken by employee number.

    ``orderBy(...).limit(k)`` is planned as a take-ordered: each task keeps
    its own top ``k`` and only those rows reach the final step.
    """
    from pyspark.sql import Window

    s = employees(spark, data_dir, "ename", "sal").where(F.col("sal").isNotNull())
    top = s.orderBy(F.col("sal").desc(), F.col("empno").asc()).limit(k)
    # At most k rows remain, so a window over them is trivial.
    rank = F.row_number().over(Window.orderBy(F.col("sal").desc(), F.col("empno").asc()))
    return top.select(rank.alias("rank"), "empno", "ename", "sal")


STAFF_SORTED_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY deptno DESC NULLS LAST, sal ASC NULLS LAST, empno) AS pos, empno, deptno, sal
FROM (SELECT DISTINCT * FROM staff)
"""


def staff_sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees by department descending, then salary ascending (nulls last)."""
    s = employees(spark, data_dir, "deptno", "sal")
    order = [F.col("deptno").desc_nulls_last(), F.col("sal").asc_nulls_last(), F.col("empno").asc()]
    return positions(s, order, "pos").select("pos", "empno", "deptno", "sal")


STAFF_COLUMN_OPS_SQL = """
SELECT empno, ename AS emp_name, sal + 1000 AS up_sal, 1000 AS bonus, lower(ename) AS name_lower,
  contains(job, 'MAN') AS job_has_man, coalesce(comm, 0) AS comm_or_zero,
  year(try_strptime(hiredate, '%Y-%-m-%-d'))::INT AS hire_year,
  CASE WHEN comm = 0 THEN NULL ELSE sal / comm END AS pay_ratio
FROM staff
"""


def staff_column_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column selection, added, dropped and renamed columns and scalar functions."""
    s = staff(spark, data_dir, "empno", "ename", "job", "sal", "comm", "hiredate")
    out = (
        s.withColumnRenamed("ename", "emp_name")
        .withColumns({
            "up_sal": F.col("sal") + F.lit(1000),
            "bonus": F.lit(1000),
            "name_lower": F.lower("emp_name"),
            "job_has_man": F.contains(F.col("job"), F.lit("MAN")),
            "comm_or_zero": F.coalesce(F.col("comm"), F.lit(0.0)),
            "hire_year": F.year(F.try_to_date(F.col("hiredate"), "yyyy-M-d")),
            "pay_ratio": F.try_divide(F.col("sal"), F.col("comm")),
        })
        .drop("comm", "job")
    )
    return out.select("empno", "emp_name", "up_sal", "bonus", "name_lower", "job_has_man",
                      "comm_or_zero", "hire_year", "pay_ratio")


HIGH_SALARY_FILTER_SQL = """
SELECT empno, ename, sal, deptno FROM staff WHERE sal > 2000 OR deptno = 10
"""


def high_salary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees earning more than 2000 or in department 10 (pushed to the scan)."""
    s = staff(spark, data_dir, "empno", "ename", "sal", "deptno")
    return s.where((F.col("sal") > 2000) | (F.col("deptno") == 10))


STAFF_CUBE_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff)
SELECT CASE g.gid WHEN 0 THEN 'dept_job' WHEN 1 THEN 'dept' WHEN 2 THEN 'job' ELSE 'all' END AS level,
  g.deptno, d.dname, g.job, g.headcount, g.sal_total
FROM (SELECT deptno, job, grouping(deptno, job) AS gid, count(*) AS headcount, sum(sal) AS sal_total
      FROM s GROUP BY CUBE (deptno, job)) g
LEFT JOIN departments d ON g.deptno = d.deptno AND g.gid IN (0, 1)
"""


def staff_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary total for every grouping set of (deptno, job)."""
    s = employees(spark, data_dir, "deptno", "job", "sal")
    cube = s.cube("deptno", "job").agg(
        F.grouping_id("deptno", "job").alias("_gid"),
        F.count(F.lit(1)).alias("headcount"),
        F.sum("sal").alias("sal_total"),
    )
    level = (
        F.when(F.col("_gid") == 0, "dept_job").when(F.col("_gid") == 1, "dept")
        .when(F.col("_gid") == 2, "job").otherwise("all")
    )
    d = departments(spark, data_dir, "deptno", "dname").withColumnRenamed("deptno", "_d")
    joined = cube.join(d, (cube["deptno"] == d["_d"]) & (cube["_gid"] <= 1), "left")
    return joined.select(level.alias("level"), "deptno", "dname", "job", "headcount", "sal_total")


CUSTOM_AVERAGE_SALARY_SQL = """
SELECT deptno, avg(sal) AS avg_typed, avg(trunc(sal)) AS avg_truncated
FROM (SELECT DISTINCT * FROM staff) GROUP BY deptno
"""


def custom_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per department by two user-defined, mergeable averages:
    one over the doubles and one over salaries truncated to whole numbers."""
    s = employees(spark, data_dir, "deptno", "sal")
    return grouped_many(s, ["deptno"], [("sal", MEAN, "avg_typed"), ("sal", TRUNCATED_MEAN, "avg_truncated")])


TEAM_PAYROLL_ROLLUP_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT empno, mgr, CASE WHEN isfinite(sal) THEN sal ELSE 0 END AS sal FROM staff),
e AS (SELECT a.empno, b.empno AS boss FROM s a JOIN s b ON a.mgr = b.empno),
chain AS (SELECT empno, boss FROM e UNION SELECT c.empno, e.boss FROM chain c JOIN e ON c.boss = e.empno),
circle AS (SELECT empno FROM chain WHERE empno = boss),
level AS (SELECT empno, count(*) AS n, bool_or(boss IN (FROM circle)) AS endless FROM chain GROUP BY empno),
team AS (SELECT c.boss, count(*) AS n, sum(s.sal) AS pay FROM chain c JOIN s ON s.empno = c.empno WHERE c.boss <> c.empno GROUP BY c.boss)
SELECT s.empno, CASE WHEN NOT coalesce(l.endless, false) THEN coalesce(l.n, 0) END::INT AS level, coalesce(t.n, 0) AS team_staff, coalesce(t.pay, 0) AS team_payroll
FROM s LEFT JOIN level l ON l.empno = s.empno LEFT JOIN team t ON t.boss = s.empno
"""


def team_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's team over all levels below them: its size and its salaries."""
    s = employees(spark, data_dir, "empno", "mgr", "sal")
    finite = F.when(~F.isnan("sal") & (F.abs("sal") < float("inf")), F.col("sal"))
    return roll_up(s.withColumn("sal", finite), "empno", "mgr", "sal").select(
        "empno", "level", F.col("size").alias("team_staff"), F.col("total").alias("team_payroll"))
