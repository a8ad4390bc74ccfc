"""Audit logging of inserts into users, catalogs and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import dates
from relata.operators.audit import LOG_COLUMNS, append_log, log_rows
from relata.session import parallelism
from relata.sources.specs import SPECS
from relata.sources.store import TableStore
from relata.sources.tables import read_table, table_path

# Audited tables and the column whose value each log row records as its name.
AUDITED = (("users", "firstname"), ("catalogs", "name"), ("products", "name"))


def audit_inserts(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00", store: TableStore | None = None
) -> DataFrame:
    """Log every row of users, catalogs and products as one inserted batch each.

    Log ids run from 1 in the order users, catalogs, products, each by
    source id, or from the log's largest id on.  Returns the new log rows.
    """
    store = store or TableStore.for_job(spark, "audit_inserts")
    clock = dates.stamp(as_of)
    batches = [log_rows(t, read_table(spark, data_dir, t), "id", col, clock) for t, col in AUDITED]
    return append_log(store, batches)


AUDIT_INSERTS_SQL = """
WITH l AS (
  SELECT id AS index_number, firstname AS name, 'users' AS table_name, 1 AS b FROM users
  UNION ALL SELECT id, name, 'catalogs', 2 FROM catalogs
  UNION ALL SELECT id, name, 'products', 3 FROM products)
SELECT row_number() OVER (ORDER BY b, index_number) AS id, index_number, name, table_name,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at FROM l
"""

# The name given to every generated account.
TEMPLATE_FIRSTNAME = "Константин"


def template_rows(spark: SparkSession, schema, n: int, values: dict) -> DataFrame:
    """``n`` rows with ids 1 to n, the given column values and NULL elsewhere.

    Spread over enough partitions that each holds about two million rows.
    """
    partitions = max(parallelism(spark), -(-n // 2_000_000))
    ids = spark.range(1, n + 1, 1, partitions)
    return ids.select(
        *[
            (F.col("id") if f.name == "id" else F.lit(values.get(f.name))).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def generate_audited_users(
    spark: SparkSession,
    data_dir: str,
    n: int = 1_000_000,
    firstname: str = TEMPLATE_FIRSTNAME,
    as_of: str = "2025-01-01 00:00:00",
    store: TableStore | None = None,
) -> DataFrame:
    """Empty the users table, create ``n`` template users and log each insert.

    The given files become the table's first version as they are, so that
    emptying it copies nothing.  Returns the log rows of this insert.
    """
    store = store or TableStore.for_job(spark, "generate_audited_users")
    store.adopt("users", SPECS["users"].schema, table_path(data_dir, "users"))
    store.truncate("users")
    users = store.append("users", template_rows(spark, SPECS["users"].schema, n, {"firstname": firstname}))
    log = log_rows("users", users, "id", "firstname", dates.stamp(as_of))
    return append_log(store, [log]).select(*LOG_COLUMNS)


GENERATE_AUDITED_USERS_SQL = """
SELECT CAST(i AS BIGINT) AS index_number, 'Константин' AS name, 'users' AS table_name,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at FROM range(1, 1000001) t(i)
"""
