"""Creating, copying and exporting whole tables.

* ``describe_tables`` builds the site namespace with typed, commented tables.
* ``dump_restore`` copies every table to files and restores them into a
  second namespace, then proves the round trip exact.
* ``partial_export`` exports a filtered, ordered, capped slice that restores
  cleanly from its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.concurrency import run_each
from relata.sources import catalog
from relata.sources.specs import SITE_TABLES, SPECS
from relata.sources.store import new_folder
from relata.sources.tables import read_table


def build_namespace(
    spark: SparkSession, data_dir: str, namespace: str = "site", tables=SITE_TABLES, workers: int = 8
) -> None:
    """Drop and recreate ``namespace`` with one typed, commented table per site table."""
    catalog.recreate_namespace(spark, namespace, "Social network, shop and chess club of one site")

    def create(name: str) -> None:
        spec = SPECS[name]
        qualified = catalog.create_table(spark, namespace, name, spec.schema, spec.comment, spec.column_comments)
        catalog.load_table(read_table(spark, data_dir, name), qualified)

    run_each(spark, create, tables, workers)


def describe_tables(spark: SparkSession, data_dir: str, namespace: str = "site") -> DataFrame:
    """Create the site namespace and describe each table's columns as rows."""
    build_namespace(spark, data_dir, namespace)
    return catalog.describe_columns(spark, namespace, SITE_TABLES)


DESCRIBE_TABLES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
    WHEN 'DECIMAL(11,2)' THEN 'decimal(11,2)' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type
FROM information_schema.columns
WHERE table_name IN ('users', 'profiles', 'messages', 'media', 'likes', 'friend_requests', 'catalogs',
                     'products', 'storehouses_products', 'shop_orders', 'games', 'moves')
"""


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values; lengths keep neighbours apart and NULL differs from any text."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def compare_tables(before: DataFrame, after: DataFrame) -> tuple[int, int, bool, bool]:
    """(rows_before, rows_after, same_schema, same_rows) for two tables.

    Rows are compared as multisets with NULLs equal, in one aggregation over
    both tables: the copies of each row, told by its SHA-256 digest, are
    counted +1 on one side and -1 on the other (combined map-side), and any
    non-zero balance is a difference.  Only digests are shuffled.
    """
    same_schema = [(f.name, f.dataType) for f in before.schema.fields] == [
        (f.name, f.dataType) for f in after.schema.fields
    ]
    if not same_schema:
        return before.count(), after.count(), False, False
    digest = row_digest(before.columns).alias("_digest")
    sides = before.select(digest, F.lit(1).alias("_side")).union(after.select(digest, F.lit(-1).alias("_side")))
    balance = sides.groupBy("_digest").agg(
        F.sum("_side").alias("_balance"),
        F.count_if(F.col("_side") == 1).alias("_before"),
        F.count_if(F.col("_side") == -1).alias("_after"),
    )
    totals = balance.agg(
        F.coalesce(F.sum("_before"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("_after"), F.lit(0)).alias("rows_after"),
        F.count_if(F.col("_balance") != 0).alias("differences"),
    ).first()
    return totals["rows_before"], totals["rows_after"], True, totals["differences"] == 0


def dump_restore(
    spark: SparkSession, data_dir: str, namespace: str = "site_restore", tables=SITE_TABLES, workers: int = 8
) -> DataFrame:
    """Copy every table to files, restore them into ``namespace`` and compare.

    The restore reads the dump files with the schema they carry, as a
    restore on another cluster would.
    """
    dump = new_folder(spark, "dump")
    catalog.recreate_namespace(spark, namespace, "Restored copy of the site tables")

    def copy(name: str) -> tuple:
        source = read_table(spark, data_dir, name)
        source.write.mode("errorifexists").parquet(f"{dump}/{name}")
        files = spark.read.parquet(f"{dump}/{name}")
        qualified = catalog.create_table(spark, namespace, name, files.schema, SPECS[name].comment)
        catalog.load_table(files, qualified)
        return (name, *compare_tables(source, spark.table(qualified)))

    report = run_each(spark, copy, tables, workers)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_after bigint, same_schema boolean, same_rows boolean"
    )


DUMP_RESTORE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, "
    f"true AS same_schema, true AS same_rows FROM {t}"
    for t in SITE_TABLES
)


def export_slice(df: DataFrame, where, order: list, n: int, path: str) -> DataFrame:
    """Write the first ``n`` rows of ``df`` matching ``where`` in ``order`` to ``path``.

    The cap is a bounded top-n, so no task sorts more than its share plus n
    rows.  Returns the slice read back from the files, as a restore sees it.
    """
    df.where(where).orderBy(*order).limit(n).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def partial_export(spark: SparkSession, data_dir: str, recipient: int = 1, n: int = 100) -> DataFrame:
    """Export the first ``n`` messages to ``recipient`` by id and time, and read them back."""
    messages = read_table(spark, data_dir, "messages")
    return export_slice(
        messages,
        F.col("to_user_id") == F.lit(recipient),
        [F.asc("id"), F.asc("created_at")],
        n,
        new_folder(spark, "export-messages"),
    )


PARTIAL_EXPORT_SQL = """
SELECT * FROM messages WHERE to_user_id = 1 ORDER BY id, created_at LIMIT 100
"""
