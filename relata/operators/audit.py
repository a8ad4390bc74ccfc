"""Insert audit log rows, as an after-insert trigger would write them.

A trigger fires once per inserted row; here a whole inserted batch becomes
its log rows in one projection.  Log ids are consecutive across the batches,
numbered by the range-partitioned operator in :mod:`relata.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.operators.integrity import union_all
from relata.operators.ordering import current_max, number_rows
from relata.sources.store import TableStore

# Log rows: the source row's id, its name column, the table and the time.
LOG_COLUMNS = ("index_number", "name", "table_name", "created_at")


def log_rows(table: str, inserted: DataFrame, id_col: str, name_col: str, created_at: Column) -> DataFrame:
    """One log row per inserted row of ``table``."""
    return inserted.select(
        F.col(id_col).cast("bigint").alias("index_number"),
        F.col(name_col).cast("string").alias("name"),
        F.lit(table).alias("table_name"),
        created_at.cast("timestamp_ntz").alias("created_at"),
    )


def numbered_log(batches: list[DataFrame], start: int | Column = 0) -> DataFrame:
    """Log rows of several batches with ids ``start + 1, ...``.

    Numbering follows the order of ``batches``, then ``index_number``.
    """
    ranked = union_all([b.withColumn("_batch", F.lit(i)) for i, b in enumerate(batches)])
    numbered = number_rows(ranked, [F.asc("_batch"), F.asc("index_number")], "id", start)
    return numbered.select("id", *LOG_COLUMNS)


def append_log(store: TableStore, batches: list[DataFrame], table: str = "logs") -> DataFrame:
    """Append the batches' log rows to the store's log, with ids after its largest; returns the new rows."""
    start = current_max(store.read(table)) if store.versions(table) else 0
    new = numbered_log(batches, start)
    store.append(table, new)
    return new
