"""Applying batches of changes to stored tables.

These jobs take the change itself as DataFrames (a batch of new rows, a key
map, an update's assignments) and do all the work of applying it: numbering,
guards, merges, cascades, audit rows, and the writes, in the order that
keeps readers safe.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions import dates
from relata.operators import rewrites
from relata.operators.audit import LOG_COLUMNS, append_log, log_rows
from relata.operators.integrity import cascade_keys, named_keys, reference_values, union_all, unique_keys
from relata.operators.ordering import current_max, number_rows
from relata.sources.specs import SPECS
from relata.sources.store import TableStore, materialize


def append_with_ids(
    store: TableStore, table: str, batch: DataFrame, order: list[Column], id_col: str = "id"
) -> DataFrame:
    """Give batch rows consecutive ids after the table's largest id and append them.

    0 is a real id, never a missing one.  Returns the batch with its ids;
    the table receives only its own columns.
    """
    start = current_max(store.read(table), id_col)
    numbered = number_rows(batch.drop(id_col) if id_col in batch.columns else batch, order, id_col, start)
    store.append(table, numbered)
    return numbered


def insert_values(store: TableStore, table: str, rows: list[tuple], columns: list[str] | None = None) -> DataFrame:
    """``INSERT INTO t [(cols)] VALUES ...`` on a stored table.

    Without ``columns`` the values are positional.  With them, omitted
    columns take their declared default, and an omitted ``id`` is numbered
    after the table's largest id.
    """
    schema = store.schema(table)
    spark = store.spark
    if columns is None:
        return store.append(table, spark.createDataFrame(rows, schema))
    ddl = ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns)
    literal = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "_order bigint, " + ddl)
    defaults = SPECS[table].defaults if table in SPECS else {}
    with_order = T.StructType(list(schema.fields) + [T.StructField("_order", T.LongType())])
    filled = rewrites.with_defaults(literal, with_order, defaults)
    if "id" in schema.fieldNames() and "id" not in columns:
        filled = filled.withColumn("id", F.lit(current_max(store.read(table)) + 1) + F.col("_order"))
    return store.append(table, filled.select(*schema.fieldNames()))


def change_keys(
    store: TableStore, parent: str, parent_df: DataFrame, children: dict[str, DataFrame], key_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Change parent keys and carry them into the children declared to cascade.

    ``key_map`` has columns ``old_id`` and ``new_id``.  The parent and every
    cascading child are written with the new keys.  Returns the written
    cascading children (a union when several) and a report of the rows of
    non-cascading children that still name a changed key:
    (table_name, column_name, rows).
    """
    store.write(parent, cascade_keys(parent_df, "id", key_map))
    cascaded, left, counts = [], [], []
    for name, df in children.items():
        own = [r for r in SPECS[name].references if r.parent == parent]
        for ref in own:
            if ref.cascade:
                cascaded.append(store.write(name, cascade_keys(df, ref.column, key_map)))
        kept = [r for r in own if not r.cascade]
        if kept:
            left += [(name, r.column) for r in kept]
            counts.append(reference_values(df, name, dataclasses.replace(SPECS[name], references=tuple(kept))))
    # One scan per child; values are counted before they meet the changed keys.
    columns = ["table_name", "column_name"]
    counted = union_all(counts).groupBy(*columns, "value").agg(F.count(F.lit(1)).alias("_rows"))
    found = named_keys(counted, "value", key_map, "old_id", "_rows").groupBy(*columns).agg(F.sum("_rows").alias("rows"))
    listing = store.spark.createDataFrame(left, "table_name string, column_name string")
    report = listing.join(found, columns, "left").select(*columns, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    return union_all(cascaded), report


def merge_newest(
    store: TableStore, table: str, current: DataFrame, batch: DataFrame, key: list[str], stamp: Column, then: list[Column]
) -> DataFrame:
    """Upsert ``batch`` into ``current`` (newest state per key wins) as the next version."""
    return store.write(table, rewrites.upsert_newest(current, batch, key, stamp, then))


def move_and_renumber(
    store: TableStore,
    source_name: str,
    target_name: str,
    source: DataFrame,
    target: DataFrame,
    predicate: Column,
    key: str = "id",
    target_offset: int = 1,
    source_offset: int = -1,
) -> tuple[DataFrame, DataFrame]:
    """Move matching rows between tables and renumber both, checked before writing.

    Both results must have unique keys or nothing is written.  Parquet gives
    no transaction over two tables, so the target is published first: a
    failure in between leaves the row in both tables, never in neither.
    """
    new_source, new_target = rewrites.move_rows(source, target, predicate, key, target_offset, source_offset)
    rewrites.assert_unique(new_target, key, target_name)
    rewrites.assert_unique(new_source, key, source_name)
    written_target = store.write(target_name, new_target)
    written_source = store.write(source_name, new_source)
    return written_source, written_target


def guarded_update(
    store: TableStore, table: str, df: DataFrame, assignments: dict, guarded: list[str], where: Column | None = None
) -> DataFrame:
    """Apply an update that may not leave all ``guarded`` columns NULL.

    Writes the updated table and a report of the error rows; returns the
    rows with their ``status``.
    """
    updated = rewrites.update_guarding_all_null(df, assignments, guarded, where)
    store.write(f"{table}_errors", updated.where(F.col("status") == "error"))
    store.write(table, updated.drop("status"))
    return updated


def stamp_update(store: TableStore, table: str, df: DataFrame, column: str, proposed: Column, as_of) -> DataFrame:
    """Set ``column`` to ``proposed`` except where that lies after ``as_of``."""
    return store.write(table, rewrites.revert_future(df, column, proposed, dates.stamp(as_of)))


def touching_update(
    store: TableStore, table: str, df: DataFrame, assignments: dict, where: Column | None, as_of, stamp_col: str = "updated_at"
) -> DataFrame:
    """An update that stamps ``stamp_col`` only on rows whose values really changed."""
    return store.write(table, rewrites.update_touching(df, assignments, where, stamp_col, dates.stamp(as_of)))


def audited_load(
    store: TableStore,
    table: str,
    batch: DataFrame,
    parents: dict[str, DataFrame],
    order: list[Column],
    as_of,
    name_col: str = "name",
    strict: bool = False,
) -> DataFrame:
    """Load a batch: defaults, guards, ids, checks, write, then audit each accepted row.

    NULL stamps take ``as_of``; rows whose text columns are all NULL, or
    whose non-NULL references match no parent row, are rejected and
    reported.  In strict mode any rejection raises before anything is
    written.  Accepted rows get consecutive ids after the table's largest
    id, in ``order``; one log row per accepted row is appended to ``logs``.
    Returns the log rows of this load.
    """
    spec = SPECS[table]
    clock = dates.stamp(as_of)
    filled = rewrites.fill_omitted(batch, {c: clock for c in ("created_at", "updated_at") if c in batch.columns})
    rejected = rewrites.all_null(["name", "description"])
    for ref in spec.references:
        if ref.parent in parents and ref.column in filled.columns:
            keys = unique_keys(parents[ref.parent], ref.parent_column, f"{ref.parent}-keys").withColumn(
                f"_ok_{ref.column}", F.lit(True)
            )
            filled = filled.join(keys, filled[ref.column] == keys["_key"], "left").drop("_key")
            rejected = rejected | (F.col(ref.column).isNotNull() & F.col(f"_ok_{ref.column}").isNull())
    checked = filled.withColumn("_rejected", rejected)
    checked = checked.drop(*[c for c in checked.columns if c.startswith("_ok_")])
    # Written once, so the strict check, the rejected rows and the accepted
    # rows all see the same verdicts without repeating the joins.
    checked = materialize(store.spark, checked, f"{table}-batch")
    if strict and checked.where(F.col("_rejected")).limit(1).count() > 0:
        raise ValueError(f"{table}: rows of the batch were rejected")
    store.write(f"{table}_rejected", checked.where(F.col("_rejected")).drop("_rejected"))
    accepted = checked.where(~F.col("_rejected")).drop("_rejected")
    numbered = append_with_ids(store, table, accepted, order)
    return append_log(store, [log_rows(table, numbered, "id", name_col, clock)]).select(*LOG_COLUMNS)
