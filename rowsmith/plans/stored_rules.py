"""Keys and column sizes declared on tables that already hold rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.operators.changes import conform, insert_select
from rowsmith.operators.constraints import check_breaches, key_breaches, orphan_counts
from rowsmith.plans.publishing import job_store
from rowsmith.sources.store import Commit, TableStore
from rowsmith.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, read_table

# ------------------------------------------------------------------ keys

KEYED_TABLES = (
    "rooms", "guests", "hotel_services", "bookings", "payments", "staff_roster", "bank_accounts", "ledger_entries",
)
DECLARED_PRIMARY_KEYS = {table: PRIMARY_KEYS[table] for table in KEYED_TABLES}
DECLARED_FOREIGN_KEYS = tuple(key for key in FOREIGN_KEYS if key[0] != "transfer_requests")


def _rows(breaches: DataFrame) -> DataFrame:
    return breaches.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("breaking_rows"))


def judge_keys(
    commit: Commit, tables: dict[str, DataFrame], primary: dict[str, str], foreign: tuple[tuple[str, str, str, str], ...]
) -> DataFrame:
    """Count the rows that break primary and foreign keys, and store with the commit which keys can be added.

    ``foreign`` holds (table, column, parent table, parent column). A key is added
    if no row breaks it; a foreign key also needs its parent's primary key.
    """
    checks = [
        _rows(key_breaches(tables[table].select(column), column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("primary_key").alias("kind"),
            F.lit(None).cast("string").alias("parent_table"), F.lit(None).cast("string").alias("parent_column"), "breaking_rows",
        )
        for table, column in primary.items()
    ] + [
        _rows(orphan_counts(tables[table], column, tables[parent], parent_key)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("foreign_key").alias("kind"),
            F.lit(parent).alias("parent_table"), F.lit(parent_key).alias("parent_column"), "breaking_rows",
        )
        for table, column, parent, parent_key in foreign
    ]
    spark = commit.store.spark
    judged = spark.read.parquet(commit.write("judged_keys", reduce(DataFrame.unionByName, checks)))
    sound = judged.where("kind = 'primary_key' AND breaking_rows = 0").select(
        F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"), F.lit(True).alias("sound")
    )
    added = (F.col("breaking_rows") == 0) & ((F.col("kind") == "primary_key") | F.col("sound").isNotNull())
    keys = judged.join(sound, ["parent_table", "parent_column"], "left").withColumn("added", added).drop("sound")
    return spark.read.parquet(commit.write("table_keys", keys))


def add_keys(
    store: TableStore, tables: dict[str, DataFrame], primary: dict[str, str], foreign: tuple[tuple[str, str, str, str], ...]
) -> DataFrame:
    """Try to add primary and foreign keys to filled tables; store those that no row breaks.

    Returns one row per key with the number of rows that break it and whether it
    was added; inserts read them.
    """
    commit = store.begin()
    keys = judge_keys(commit, tables, primary, foreign)
    commit.publish()
    return keys


def check_insert(store: TableStore, table: str, batch: DataFrame) -> None:
    """Raise if a row of ``batch`` would break a check rule or key stored for ``table``.

    A rule that is NULL for a row lets it pass. Of the stored table only ids that
    occur in the batch are looked at.
    """
    current, of_table = store.read(table), F.col("table_name") == table
    for rule in store.read("table_rules").where(of_table).collect() if store.has("table_rules") else []:
        if not check_breaches(batch, F.expr(rule["rule"])).isEmpty():
            raise ValueError(f"rows for {table} break the rule {rule['rule_name']}")
    for key in store.read("table_keys").where(F.col("added") & of_table).collect() if store.has("table_keys") else []:
        column = key["column_name"]
        if key["kind"] == "primary_key":
            stored = current.join(batch.select(column).distinct(), column, "left_semi").select(column)
            broken = key_breaches(batch.select(column).unionByName(stored), column)
        else:
            parent = store.read(key["parent_table"]).select(key["parent_column"])
            if key["parent_table"] == table:
                parent = parent.unionByName(batch.select(key["parent_column"]))
            broken = orphan_counts(batch, column, parent, key["parent_column"])
        if not broken.isEmpty():
            raise ValueError(f"rows for {table} break the {key['kind']} on {column}")


def insert_checked(store: TableStore, table: str, batch: DataFrame) -> None:
    """Append ``batch`` to a stored table, or raise if a row breaks one of its stored rules or keys."""
    batch = conform(batch, store.read(table).schema)
    check_insert(store, table, batch)
    commit = store.begin()
    commit.append(table, batch, onto_source=not store.has(table))
    commit.publish()


def insert_query(commit: Commit, table: str, query: DataFrame, columns: list[str], schema: StructType | None = None) -> DataFrame:
    """Append a query's rows to a stored table as part of ``commit``; return them as stored.

    The query's columns are matched with ``columns`` by position; the table's other
    columns become null. The whole insert is refused if their numbers differ or if a
    row breaks a stored rule or key. ``schema`` may widen the table's column types.
    """
    store = commit.store
    # Written before it is checked, so that what is checked is what is appended.
    rows = insert_select(store.spark.createDataFrame([], schema or store.read(table).schema), query, columns).inserted
    rows = store.spark.read.parquet(commit.append(table, rows, onto_source=not store.has(table)))
    check_insert(store, table, rows)
    return rows


def add_key_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Try to add every declared key to the filled hotel, staff and bank tables."""
    names = {*DECLARED_PRIMARY_KEYS, *(key[0] for key in DECLARED_FOREIGN_KEYS)}
    tables = {name: read_table(spark, source_dir, name) for name in names}
    store = job_store(spark, "add_key_constraints", source_dir)
    keys = add_keys(store, tables, DECLARED_PRIMARY_KEYS, DECLARED_FOREIGN_KEYS)
    return keys.select("table_name", "column_name", "kind", "breaking_rows", "added")


ADD_KEY_CONSTRAINTS_SQL = "WITH pk AS ({}), fk AS ({}) {}".format(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, (SELECT count(*) FROM {t} WHERE {k} IS NULL OR {k} IN "
        f"(SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS breaking_rows"
        for t, k in DECLARED_PRIMARY_KEYS.items()
    ),
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS parent, (SELECT count(*) FROM {t} c WHERE c.{c} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{k} = c.{c})) AS breaking_rows"
        for t, c, p, k in DECLARED_FOREIGN_KEYS
    ),
    """SELECT table_name, column_name, 'primary_key' AS kind, breaking_rows, breaking_rows = 0 AS added FROM pk
    UNION ALL
    SELECT fk.table_name, fk.column_name, 'foreign_key', fk.breaking_rows, fk.breaking_rows = 0 AND pk.breaking_rows = 0
    FROM fk JOIN pk ON pk.table_name = fk.parent""",
)


# ------------------------------------------------------------------ money columns

MONEY_COLUMNS = {
    "rooms": ["price_per_night"],
    "hotel_services": ["price"],
    "bookings": ["total_amount"],
    "payments": ["amount"],
    "booking_services": ["total_price"],
    "staff_roster": ["salary", "bonus"],
    "bank_accounts": ["balance"],
    "ledger_entries": ["amount"],
    "transfer_requests": ["amount"],
}
LARGEST_NARROW = "999999.99"


def narrow_money_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change money columns to decimal(8,2) where every stored amount fits.

    One scan per table counts the amounts that are too large. Tables with a
    changed column are published together. Returns one row per column.
    """
    commit = job_store(spark, "narrow_money_columns", source_dir).begin()
    report = []
    for name, columns in MONEY_COLUMNS.items():
        table = read_table(spark, source_dir, name)
        over = [F.count_if(F.abs(c) > F.lit(LARGEST_NARROW).cast("decimal(8,2)")).alias(c) for c in columns]
        oversize = table.agg(*over).first().asDict()
        fitting = [c for c in columns if oversize[c] == 0]
        if fitting:
            commit.write(name, table.withColumns({c: F.col(c).cast("decimal(8,2)") for c in fitting}))
        report += [(name, c, oversize[c], c in fitting) for c in columns]
    columns = spark.createDataFrame(report, "table_name string, column_name string, oversize_rows bigint, changed boolean")
    path = commit.write("narrowed_columns", columns)
    commit.publish()
    return spark.read.parquet(path)


NARROW_MONEY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (abs({c}) > {LARGEST_NARROW}) AS oversize_rows, "
    f"count(*) FILTER (abs({c}) > {LARGEST_NARROW}) = 0 AS changed FROM {t}"
    for t, columns in MONEY_COLUMNS.items()
    for c in columns
)
