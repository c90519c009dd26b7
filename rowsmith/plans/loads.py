"""Loading the raw hotel, bank and staff feeds into clean tables plus a quarantine.

Tables load parents first. Each clean table is written and read back before
its children are checked against it, so a refused parent row also refuses the
rows that reference it. Clean tables and the quarantine are published in one
commit; a rerun after a stop publishes the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import parse_date
from rowsmith.operators.quarantine import LoadRules, Reference, clean_of, judge_rows, refusals_of
from rowsmith.plans.publishing import job_store
from rowsmith.sources.store import TableStore
from rowsmith.sources.tables import LENGTH_LIMITS, read_table

HOTEL_RULES = (
    LoadRules("hotel_services", "service_id", "service_id", LENGTH_LIMITS["hotel_services"]),
    LoadRules("rooms", "room_id", "room_id", LENGTH_LIMITS["rooms"]),
    LoadRules("guests", "customer_id", "customer_id", LENGTH_LIMITS["guests"]),
    LoadRules(
        "bookings", "booking_id", "booking_id", {},
        (Reference("customer_id", "guests", "customer_id"), Reference("room_id", "rooms", "room_id")),
    ),
    LoadRules(
        "payments", "payment_id", "payment_id", LENGTH_LIMITS["payments"],
        (Reference("booking_id", "bookings", "booking_id"),),
    ),
    LoadRules(
        "booking_services", None, "booking_id", {},
        (Reference("booking_id", "bookings", "booking_id"), Reference("service_id", "hotel_services", "service_id")),
    ),
)

BANK_RULES = (
    LoadRules("bank_accounts", "account_id", "account_id", LENGTH_LIMITS["bank_accounts"]),
    LoadRules(
        "ledger_entries", "transaction_id", "transaction_id", LENGTH_LIMITS["ledger_entries"],
        (Reference("account_id", "bank_accounts", "account_id"),),
    ),
    LoadRules(
        "transfer_requests", "request_id", "request_id", {},
        (
            Reference("from_account_id", "bank_accounts", "account_id"),
            Reference("to_account_id", "bank_accounts", "account_id"),
        ),
    ),
)


def load_tables(spark: SparkSession, source_dir: str, rules: tuple[LoadRules, ...], store: TableStore) -> DataFrame:
    """Load tables under ``rules``; publish clean tables and the quarantine.

    Tables whose parents are all loaded form a level; the tables of a level are
    independent, so they run as concurrent Spark jobs.
    """
    commit = store.begin()
    clean: dict[str, DataFrame] = {}
    refusals: dict[str, DataFrame] = {}

    def load(r: LoadRules) -> tuple[str, DataFrame, DataFrame]:
        # Rules are evaluated once; clean rows and refusals both come from the
        # judged rows written to storage.
        raw = read_table(spark, source_dir, r.table)
        judged_path = f"{commit.path_for(r.table)}-judged"
        judge_rows(raw, r, clean).write.mode("errorifexists").parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        written = spark.read.parquet(commit.write(r.table, clean_of(judged, raw.columns)))
        return r.table, written, refusals_of(judged, r)

    pending = list(rules)
    while pending:
        level = [r for r in pending if all(ref.parent in clean for ref in r.references)]
        if not level:
            raise ValueError("load rules reference a table that is never loaded")
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for name, written, refused in pool.map(load, level):
                clean[name] = written
                refusals[name] = refused
        pending = [r for r in pending if r.table not in clean]
    quarantine = reduce(DataFrame.unionByName, [refusals[r.table] for r in rules])
    path = commit.write("quarantine", quarantine)
    commit.publish()
    return spark.read.parquet(path)


def load_hotel_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six hotel feeds; return the quarantine of refused rows."""
    return load_tables(spark, source_dir, HOTEL_RULES, job_store(spark, "load_hotel_tables", source_dir))


def load_bank_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load accounts, ledger and transfer requests; return the quarantine."""
    return load_tables(spark, source_dir, BANK_RULES, job_store(spark, "load_bank_tables", source_dir))


def load_staff_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the roster with hire dates parsed; refuse over-long names and unknown managers.

    A manager may be any roster row, refused or not. Returns the clean roster.
    """
    roster = read_table(spark, source_dir, "staff_roster")
    ids = roster.select(F.col("employee_id").alias("_mgr")).where(F.col("_mgr").isNotNull()).distinct()
    judged = roster.join(ids, F.col("manager_id") == F.col("_mgr"), "left").withColumn(
        "_rules",
        F.filter(
            F.array(
                F.when(F.coalesce(F.length("emp_name") > 70, F.lit(False)), F.lit("length")),
                F.when(F.col("manager_id").isNotNull() & F.col("_mgr").isNull(), F.lit("foreign_key")),
            ),
            lambda r: r.isNotNull(),
        ),
    )
    clean = judged.where(F.size("_rules") == 0).select(
        *[parse_date("hire_date").alias("hire_date") if c == "hire_date" else F.col(c) for c in roster.columns]
    )
    refused = judged.select("employee_id", F.explode("_rules").alias("rule"))
    store = job_store(spark, "load_staff_roster", source_dir)
    commit = store.begin()
    path = commit.write("staff_roster", clean)
    commit.write("quarantine", refused)
    commit.publish()
    return spark.read.parquet(path)


def _quarantine_sql(rules: tuple[LoadRules, ...]) -> str:
    """Reference SQL for the quarantine of a load, written per rule."""
    ctes, selects = [], []
    for r in rules:
        t = r.table
        ctes.append(f"{t}_d AS (SELECT DISTINCT * FROM {t})")
        pk = "false"
        if r.key:
            ctes.append(
                f"{t}_dup AS (SELECT {r.key} FROM {t}_d WHERE {r.key} IS NOT NULL GROUP BY {r.key} HAVING count(*) > 1)"
            )
            pk = f"({r.key} IS NULL OR {r.key} IN (SELECT {r.key} FROM {t}_dup))"
        fk = " OR ".join(
            f"({ref.column} IS NOT NULL AND {ref.column} NOT IN "
            f"(SELECT {ref.parent_column} FROM {ref.parent}_clean WHERE {ref.parent_column} IS NOT NULL))"
            for ref in r.references
        ) or "false"
        ln = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in r.lengths.items()) or "false"
        ctes.append(f"{t}_j AS (SELECT *, {pk} AS pk_b, {fk} AS fk_b, {ln} AS len_b FROM {t}_d)")
        ctes.append(f"{t}_clean AS (SELECT * FROM {t}_j WHERE NOT (pk_b OR fk_b OR len_b))")
        for flag, rule in (("pk_b", "primary_key"), ("fk_b", "foreign_key"), ("len_b", "length")):
            selects.append(
                f"SELECT '{t}' AS table_name, CAST({r.row_key} AS VARCHAR) AS row_key, '{rule}' AS rule "
                f"FROM {t}_j WHERE {flag}"
            )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


LOAD_HOTEL_TABLES_SQL = _quarantine_sql(HOTEL_RULES)
LOAD_BANK_TABLES_SQL = _quarantine_sql(BANK_RULES)

LOAD_STAFF_ROSTER_SQL = """
    SELECT employee_id, emp_name, position, department, manager_id,
           coalesce(try_strptime(trim(hire_date), '%Y-%m-%d'), try_strptime(trim(hire_date), '%m-%d-%Y'))::DATE
               AS hire_date,
           salary, bonus
    FROM staff_roster
    WHERE NOT coalesce(length(emp_name) > 70, false)
      AND (manager_id IS NULL OR manager_id IN (SELECT employee_id FROM staff_roster WHERE employee_id IS NOT NULL))
"""
