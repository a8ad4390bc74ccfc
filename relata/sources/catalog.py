"""Namespaces and typed, commented tables in the session catalog.

Tables are created with explicit column types and a comment, inside a
namespace whose location is a fresh folder under the shared folder.  Such
namespaces carry a property, and only those are ever dropped, by any later
session too: dropping a namespace removes its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relata.sources.store import new_folder


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


MADE_HERE = "made_by_relata"


def is_ours(spark: SparkSession, namespace: str) -> bool:
    """Whether :func:`recreate_namespace` made the namespace, in this session or an earlier one."""
    rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {_quote(namespace)}").collect()
    return any(r[0].lower() == "properties" and f"({MADE_HERE},true)" in r[1].replace(" ", "") for r in rows)


def recreate_namespace(spark: SparkSession, namespace: str, comment: str = "") -> str:
    """Drop ``namespace`` if this function made it, then create it afresh.

    Returns the new namespace's folder.  A namespace made elsewhere is never
    dropped: that raises instead, since dropping it would delete its files.
    """
    if spark.catalog.databaseExists(namespace):
        if not is_ours(spark, namespace):
            raise RuntimeError(f"namespace {namespace} exists and was made elsewhere")
        spark.sql(f"DROP NAMESPACE {_quote(namespace)} CASCADE")
    location = new_folder(spark, f"ns-{namespace}")
    spark.sql(
        f"CREATE NAMESPACE {_quote(namespace)} COMMENT {_text(comment)} LOCATION {_text(location)} "
        f"WITH DBPROPERTIES ({_text(MADE_HERE)} = 'true')"
    )
    return location


def column_ddl(schema: T.StructType, comments: dict[str, str] | None = None) -> str:
    parts = []
    for f in schema.fields:
        piece = f"{_quote(f.name)} {f.dataType.simpleString()}"
        if comments and f.name in comments:
            piece += f" COMMENT {_text(comments[f.name])}"
        parts.append(piece)
    return ", ".join(parts)


def create_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    schema: T.StructType,
    comment: str,
    column_comments: dict[str, str] | None = None,
) -> str:
    """Create an empty Parquet table with declared column types and a comment."""
    qualified = f"{_quote(namespace)}.{_quote(name)}"
    spark.sql(
        f"CREATE TABLE {qualified} ({column_ddl(schema, column_comments)}) USING parquet COMMENT {_text(comment)}"
    )
    return qualified


def load_table(df: DataFrame, qualified: str) -> None:
    """Append ``df`` to a catalog table by column position."""
    df.write.insertInto(qualified)


def describe_columns(spark: SparkSession, namespace: str, tables) -> DataFrame:
    """One row per column of each table: table_name, position, column_name, data_type.

    Built from the tables' schemas in the catalog; no table data is read and
    no job runs.
    """
    rows = []
    for table in tables:
        schema = spark.table(f"{_quote(namespace)}.{_quote(table)}").schema
        for i, field in enumerate(schema.fields, start=1):
            rows.append((table, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
