"""A filled staff table rebuilt step by step, then published at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.schema_ops import assign_identity, change_column_type, drop_column
from rowsmith.plans.publishing import job_store
from rowsmith.plans.staff_reports import department_key
from rowsmith.plans.stored_rules import judge_keys
from rowsmith.sources.store import TableStore
from rowsmith.sources.tables import read_table

PRIMARY = {"staff_roster": "employee_id", "departments": "department_id"}
FOREIGN = (
    ("staff_roster", "manager_id", "staff_roster", "employee_id"),
    ("staff_roster", "department_id", "departments", "department_id"),
)
COLUMNS = ["employee_id", "emp_name", "position", "department_id", "manager_id", "hire_date", "salary", "bonus"]


def renumber(table: DataFrame, key: str, references: list[str]) -> DataFrame:
    """Replace ``key`` by 1, 2, 3 and so on in its order, and the columns that refer to it by the new numbers.

    References to no row become null. Of rows that share an old key, references
    follow the first.
    """
    numbered, _ = assign_identity(table, [key], "_new")
    new_of = numbered.groupBy(F.col(key).alias("_old")).agg(F.min("_new").alias("_number"))
    for column in references:
        numbered = numbered.join(new_of, F.col(column) == F.col("_old"), "left").withColumn(column, F.col("_number")).drop("_old", "_number")
    return numbered.withColumn(key, F.col("_new")).drop("_new")


def refer_to_departments(roster: DataFrame, departments: DataFrame) -> DataFrame:
    """Replace the department's name by the lowest id listed under one of its spellings, null if there is none."""
    listed = departments.groupBy(department_key("department_name").alias("_name")).agg(F.min("department_id").cast("bigint").alias("department_id"))
    joined = roster.join(listed, department_key("department") == F.col("_name"), "left")
    return drop_column(joined, "department").drop("_name")


def migrate_staff(store: TableStore, roster: DataFrame, departments: DataFrame) -> DataFrame:
    """Give the roster new ids, department references, whole salaries and keys, and publish it.

    Nothing is published before every step has succeeded, so the old table stays
    current if one fails, a broken key included. The keys are stored with the table,
    and ``stored_rules.insert_checked`` refuses rows that break them.
    """
    changed = change_column_type(refer_to_departments(renumber(roster, "employee_id", ["manager_id"]), departments), "salary", "int")
    commit = store.begin()
    migrated = store.spark.read.parquet(commit.write("staff_roster", changed.select(COLUMNS)))
    commit.write("departments", departments)
    keys = judge_keys(commit, {"staff_roster": migrated, "departments": departments}, PRIMARY, FOREIGN)
    refused = [f"{k.table_name}.{k.column_name}" for k in keys.where("NOT added").collect()]
    if refused:
        raise ValueError(f"stored rows break the keys on {', '.join(refused)}")
    commit.publish()
    return migrated


def migrate_staff_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staff roster with new ids, department references, whole-number salaries and keys."""
    store = job_store(spark, "migrate_staff_table", source_dir)
    return migrate_staff(store, read_table(spark, source_dir, "staff_roster"), read_table(spark, source_dir, "departments"))


MIGRATE_STAFF_SQL = r"""
    WITH n AS (SELECT *, row_number() OVER (ORDER BY employee_id) AS new_id FROM staff_roster),
    d AS (
        SELECT trim(regexp_replace(lower(replace(department_name, '&', ' and ')), '[ \t\r\n]+', ' ', 'g')) AS name,
               min(department_id)::BIGINT AS department_id
        FROM departments GROUP BY 1
    )
    SELECT n.new_id AS employee_id, n.emp_name, n.position, d.department_id, m.new_id AS manager_id, n.hire_date,
           trunc(n.salary)::INTEGER AS salary, n.bonus
    FROM n LEFT JOIN n m ON m.employee_id = n.manager_id
    LEFT JOIN d ON d.name = trim(regexp_replace(lower(replace(n.department, '&', ' and ')), '[ \t\r\n]+', ' ', 'g'))
"""
