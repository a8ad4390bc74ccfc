"""Table rewrites: each returns a table's new contents as a DataFrame.

``UPDATE``, ``DELETE`` and ``ALTER`` become single projections or filters,
with no join, so a rewrite costs one scan and one write.  Trigger-style rules
that compare a row's old and new values (stamping, restoring, reverting) are
evaluated inside that same projection, because both values are in the row.
Saving the result is a separate step (:class:`relata.sources.store.TableStore`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_where(df: DataFrame, assignments: dict, where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e, ... [WHERE p]``.

    Every assignment reads the old row.  Rows where ``where`` is false or
    NULL keep their values.  Assigned values take the column's type.
    """
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            new = _value(assignments[name]).cast(types[name])
            cols.append((new if where is None else F.when(where, new).otherwise(F.col(name))).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``; a row whose predicate is NULL stays."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def shift_keys(df: DataFrame, column: str, offset: int) -> DataFrame:
    """Add ``offset`` to every key; uniqueness is preserved, so no ordering is needed."""
    return df.withColumn(column, F.col(column) + F.lit(offset))


def fill_omitted(df: DataFrame, defaults: dict) -> DataFrame:
    """Columns whose NULL means "omitted by the loader" take their declared default."""
    types = dict(df.dtypes)
    return df.select(
        *[
            F.coalesce(F.col(c), _value(defaults[c]).cast(types[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def with_defaults(df: DataFrame, schema, defaults: dict) -> DataFrame:
    """Rows inserted by column list: add each omitted column of ``schema``.

    An omitted column takes its default, or NULL without one; a column given
    explicitly keeps its value, NULL included.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else _value(defaults.get(f.name)))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def alter_columns(df: DataFrame, rename: dict | None = None, drop=(), add: dict | None = None) -> DataFrame:
    """``ALTER TABLE``: rename, drop, then add columns (at the end) with a default."""
    out = df.withColumnsRenamed(rename or {}).drop(*drop)
    for name, value in (add or {}).items():
        out = out.withColumn(name, _value(value))
    return out


def update_touching(
    df: DataFrame, assignments: dict, where: Column | None, stamp_col: str, as_of: Column
) -> DataFrame:
    """An update with ``ON UPDATE CURRENT_TIMESTAMP`` on ``stamp_col``.

    A row is stamped only if an assigned value really changed (compared
    NULL-safely), and only when the update does not assign the stamp itself.
    """
    types = dict(df.dtypes)
    matched = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    new = {c: _value(v).cast(types[c]) for c, v in assignments.items()}
    changed = F.lit(False)
    for c, v in new.items():
        if c != stamp_col:
            changed = changed | ~v.eqNullSafe(F.col(c))
    cols = []
    for name in df.columns:
        if name in new:
            cols.append(F.when(matched, new[name]).otherwise(F.col(name)).alias(name))
        elif name == stamp_col:
            cols.append(F.when(matched & changed, as_of.cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def update_guarding_all_null(
    df: DataFrame, assignments: dict, guarded: list[str], where: Column | None = None, status: str = "status"
) -> DataFrame:
    """An update that may not leave every ``guarded`` column NULL.

    Where the update would leave them all NULL, the old values come back
    (``restored``); if the old values were all NULL too the row is an
    ``error`` and keeps them.  Other matched rows are ``updated``; rows the
    update does not touch are ``unchanged``.
    """
    types = dict(df.dtypes)
    matched = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    new = {c: _value(v).cast(types[c]) for c, v in assignments.items()}

    def after(c: str) -> Column:
        return new.get(c, F.col(c))

    all_null_after = F.lit(True)
    all_null_before = F.lit(True)
    for c in guarded:
        all_null_after = all_null_after & after(c).isNull()
        all_null_before = all_null_before & F.col(c).isNull()
    keep_old = ~matched | all_null_after
    cols = [F.when(keep_old, F.col(n)).otherwise(after(n)).alias(n) if n in new else F.col(n) for n in df.columns]
    state = (
        F.when(~matched, "unchanged")
        .when(all_null_after & all_null_before, "error")
        .when(all_null_after, "restored")
        .otherwise("updated")
    )
    return df.select(*cols, state.alias(status))


def revert_future(df: DataFrame, column: str, proposed: Column, as_of: Column) -> DataFrame:
    """Set ``column`` to ``proposed`` unless that lies after ``as_of``.

    A proposed value later than ``as_of`` leaves the old value; anything
    else, NULL included, is taken.
    """
    future = F.coalesce(proposed > as_of, F.lit(False))
    return df.withColumn(column, F.when(future, F.col(column)).otherwise(proposed.cast(dict(df.dtypes)[column])))


def newest_per_key(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    A ``max(struct(order..., row))`` aggregate is combined map-side, so a
    key with very many rows never gathers in one task.  Struct comparison
    puts NULL lowest.  The remaining columns break any tie, so the choice
    never depends on row arrival.
    """
    rest = [c for c in rows.columns if c not in key]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    best = rows.groupBy(*key).agg(F.max(ranked).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def upsert_newest(current: DataFrame, batch: DataFrame, key: list[str], stamp: Column, then: list[Column]) -> DataFrame:
    """Merge ``batch`` into ``current``: per key the newest row survives.

    Rows rank by ``stamp``; ties go to the batch, then to the ``then`` keys.
    Exact copies collapse.  Merging the same batch again changes nothing.
    """
    sides = current.withColumn("_from_batch", F.lit(0)).unionByName(batch.withColumn("_from_batch", F.lit(1)))
    merged = newest_per_key(sides, key, [stamp, F.col("_from_batch"), *then])
    return merged.select(*current.columns)


def move_rows(
    source: DataFrame, target: DataFrame, predicate: Column, key: str, target_offset: int, source_offset: int
) -> tuple[DataFrame, DataFrame]:
    """Move rows matching ``predicate`` from ``source`` to ``target``.

    Target keys shift by ``target_offset`` to make room, the moved rows keep
    their keys, and the remaining source keys shift by ``source_offset`` to
    close the gap.  Returns ``(new_source, new_target)``; check both with
    :func:`assert_unique` before publishing.
    """
    moving = F.coalesce(predicate, F.lit(False))
    moved = source.where(moving)
    new_target = shift_keys(target, key, target_offset).unionByName(moved)
    new_source = shift_keys(source.where(~moving), key, source_offset)
    return new_source, new_target


def duplicate_count(df: DataFrame, key: list[str] | str) -> int:
    """How many key values occur more than once (one small aggregate job)."""
    key = [key] if isinstance(key, str) else key
    return df.groupBy(*key).count().where(F.col("count") > 1).count()


def assert_unique(df: DataFrame, key: list[str] | str, what: str = "table") -> None:
    dupes = duplicate_count(df, key)
    if dupes:
        raise ValueError(f"{what}: {dupes} key values are not unique")


def split_by(df: DataFrame, rejected: Column) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a guard; a NULL verdict accepts."""
    bad = F.coalesce(rejected, F.lit(False))
    return df.where(~bad), df.where(bad)


def all_null(columns) -> Column:
    """True where every listed column is NULL (empty text is not NULL)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond
