"""Staff reports over the roster: hierarchy, pay and tenure.

The roster references itself through manager_id. Reports on direct managers are
self joins on the employee key; ``staff_reporting_lines`` follows whole hierarchies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import parse_date, years_crossed
from rowsmith.operators.hierarchy import reporting_lines
from rowsmith.operators.relational import count_matches, rows_at_max
from rowsmith.sources.tables import read_table


def _roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "staff_roster")


def _managers(roster: DataFrame) -> DataFrame:
    return roster.select(
        F.col("employee_id").alias("manager_id"),
        F.col("emp_name").alias("manager_name"),
        F.col("salary").alias("manager_salary"),
    )


STAFF_WITH_MANAGERS_SQL = """
    SELECT e.employee_id, e.emp_name, e.manager_id, m.emp_name AS manager_name
    FROM staff_roster e JOIN staff_roster m ON e.manager_id = m.employee_id
"""


def staff_with_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee whose manager exists, with the manager's id and name."""
    roster = _roster(spark, source_dir)
    return roster.join(_managers(roster), "manager_id").select(
        "employee_id", "emp_name", "manager_id", "manager_name"
    )


STAFF_HIERARCHY_ROOTS_SQL = """
    SELECT employee_id, emp_name FROM staff_roster WHERE manager_id IS NULL
"""


def staff_hierarchy_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with no manager: the top of each hierarchy."""
    return _roster(spark, source_dir).where(F.col("manager_id").isNull()).select("employee_id", "emp_name")


STAFF_PAID_ABOVE_MANAGER_SQL = """
    SELECT e.employee_id, e.emp_name, e.salary, e.manager_id, m.salary AS manager_salary
    FROM staff_roster e JOIN staff_roster m ON e.manager_id = m.employee_id
    WHERE e.salary > m.salary
"""


def staff_paid_above_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees paid strictly more than their manager; NULL salaries never qualify."""
    roster = _roster(spark, source_dir)
    return (
        roster.join(_managers(roster), "manager_id")
        .where(F.col("salary") > F.col("manager_salary"))
        .select("employee_id", "emp_name", "salary", "manager_id", "manager_salary")
    )


STAFF_TOTAL_PAY_SQL = """
    SELECT employee_id, emp_name, CAST(salary + bonus AS DECIMAL(11,2)) AS total_pay FROM staff_roster
"""


def staff_total_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary plus bonus per employee; NULL when either is missing."""
    return _roster(spark, source_dir).select(
        "employee_id", "emp_name", (F.col("salary") + F.col("bonus")).cast("decimal(11,2)").alias("total_pay")
    )


TOP_PAID_STAFF_SQL = """
    SELECT employee_id, emp_name, salary FROM staff_roster
    WHERE salary = (SELECT max(salary) FROM staff_roster)
"""


def top_paid_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee on the highest salary, ties kept."""
    roster = _roster(spark, source_dir).select("employee_id", "emp_name", "salary")
    return rows_at_max(roster, "salary")


STAFF_TENURE_SQL = """
    WITH t AS (
        SELECT employee_id, emp_name,
               coalesce(try_strptime(trim(hire_date), '%Y-%m-%d'),
                        try_strptime(trim(hire_date), '%m-%d-%Y'))::DATE AS hire_date
        FROM staff_roster
    )
    SELECT employee_id, emp_name, hire_date,
           CAST(year(DATE '2025-02-21') - year(hire_date) AS INTEGER) AS years
    FROM t WHERE year(DATE '2025-02-21') - year(hire_date) > 3
"""


def staff_tenure_over(
    spark: SparkSession, source_dir: str, as_of: dt.date, min_years: int = 3
) -> DataFrame:
    """Employees hired more than ``min_years`` calendar years before ``as_of``.

    Years count year boundaries crossed. Hire dates are parsed from text; text
    that is no date in an accepted form never qualifies.
    """
    roster = _roster(spark, source_dir).withColumn("hire_date", parse_date("hire_date"))
    years = years_crossed(F.col("hire_date"), F.lit(as_of))
    return (
        roster.withColumn("years", years.cast("int"))
        .where(F.col("years") > min_years)
        .select("employee_id", "emp_name", "hire_date", "years")
    )


def staff_tenure_over_three_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with more than three calendar years of service on 2025-02-21."""
    return staff_tenure_over(spark, source_dir, dt.date(2025, 2, 21), 3)


# ------------------------------------------------------------------ departments

def department_key(name: Column | str) -> Column:
    """A department name without its spelling variants: case, white space, '&' for 'and'."""
    spelled = F.lower(F.replace(F.col(name) if isinstance(name, str) else name, F.lit("&"), F.lit(" and ")))
    return F.trim(F.regexp_replace(spelled, r"[ \t\r\n]+", " "))


def staff_headcount_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees per listed department, 0 included; spelling variants are one department."""
    departments = read_table(spark, source_dir, "departments").select(department_key("department_name").alias("department_name"))
    staff = read_table(spark, source_dir, "staff_roster").select(department_key("department").alias("department"))
    return count_matches(departments.distinct(), "department_name", staff, "department", "headcount")


_DEPARTMENT_KEY_SQL = r"trim(regexp_replace(lower(replace({}, '&', ' and ')), '[ \t\r\n]+', ' ', 'g'))"

STAFF_HEADCOUNT_SQL = f"""
    WITH d AS (SELECT DISTINCT {_DEPARTMENT_KEY_SQL.format('department_name')} AS department_name FROM departments),
    s AS (SELECT {_DEPARTMENT_KEY_SQL.format('department')} AS department FROM staff_roster)
    SELECT department_name, count(department) AS headcount
    FROM d LEFT JOIN s ON s.department = d.department_name GROUP BY department_name
"""


def staff_reporting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's level, the head of their hierarchy and the number of people below them."""
    return reporting_lines(read_table(spark, source_dir, "staff_roster"), "employee_id", "manager_id")


STAFF_REPORTING_LINES_SQL = """
    WITH RECURSIVE step AS (
        SELECT s.employee_id AS e, m.employee_id AS a FROM staff_roster s JOIN staff_roster m ON m.employee_id = s.manager_id
    ), up AS (
        SELECT e, a FROM step UNION SELECT up.e, step.a FROM up JOIN step ON step.e = up.a
    ), reach AS (
        SELECT e, a FROM up UNION SELECT employee_id, employee_id FROM staff_roster
    ), head AS (
        SELECT e, a AS head_id FROM reach JOIN staff_roster ON employee_id = a WHERE manager_id IS NULL
    ), above AS (SELECT e, count(*) AS n FROM up GROUP BY e),
    below AS (SELECT a, count(*) AS n FROM up WHERE a <> e GROUP BY a)
    SELECT employee_id, CASE WHEN head_id IS NOT NULL THEN coalesce(above.n, 0) END AS level, head_id,
           coalesce(below.n, 0) AS reports
    FROM staff_roster LEFT JOIN head ON head.e = employee_id LEFT JOIN above ON above.e = employee_id
    LEFT JOIN below ON below.a = employee_id
"""
