"""Grouped counts, arg-max and totals that hold up under skewed keys.

Every aggregate here is algebraic, so Spark combines rows on the map side
before the shuffle: a key holding a third of all rows still sends one partial
row per map task.  The arg-max per group is a ``row_number() = 1`` filter,
which Spark plans with a partial group limit before the shuffle, so it too
sends at most one row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows with equal ``key`` are exact copies.

    Hashing the key alone is cheaper than comparing whole rows, and gives the
    same result when equal keys mean equal rows.
    """
    return df.dropDuplicates([key])


def count_by(df: DataFrame, keys: list[str] | str, name: str = "count") -> DataFrame:
    """Rows per key (``GROUP BY k`` with ``COUNT(*)``)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_member_per_group(
    pairs: DataFrame, group: str, member: str, count_name: str = "count"
) -> DataFrame:
    """For each ``group``, the ``member`` with the most rows and that count.

    Ties go to the smallest member.  Pair counts are combined map-side; the
    pick of the best pair is a ``row_number() = 1`` window, which Spark runs
    as a partial group limit before the shuffle (each map task keeps one row
    per group) and a final one after it, so a hot group never gathers in one
    task.
    """
    counts = count_by(pairs, [group, member], count_name)
    rank = Window.partitionBy(group).orderBy(F.desc(count_name), F.asc(member))
    return counts.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1).select(
        group, member, count_name
    )


def top_member(rows: DataFrame, member: str, count_name: str = "count") -> DataFrame:
    """The ``member`` with the most rows and that count; ties to the smallest.

    No row for empty input.  The ordering step is a bounded top-1.
    """
    counts = count_by(rows, member, count_name)
    return counts.orderBy(F.desc(count_name), F.asc(member)).limit(1)


def distinct_members_per_group(df: DataFrame, group: str, member: str, name: str) -> DataFrame:
    """How many distinct ``member`` values each ``group`` has.

    De-duplicating the pairs first and then counting keeps a hot group's work
    spread: the second shuffle carries one partial count per task and group.
    A NULL member counts as one value.
    """
    return count_by(df.select(group, member).distinct(), group, name)


def values_of_columns(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """All values of several columns as one column, repeats kept (``UNION ALL``).

    One scan with ``explode`` instead of one scan per column.
    """
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))


def union_distinct_values(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Distinct values found in any of ``columns`` (``UNION``)."""
    return values_of_columns(df, columns, name).distinct()


def child_totals(
    parents: DataFrame, parent_key: str, children: DataFrame, child_key: str, value: Column, name: str
) -> DataFrame:
    """Sum of ``value`` per parent over its children; parents without children drop.

    Children are summed per key first, so only one row per key meets the
    parent table, and orphan children fall away in that smaller join.
    """
    totals = children.groupBy(F.col(child_key).alias(parent_key)).agg(F.sum(value).alias(name))
    return totals.join(parents.select(parent_key), parent_key, "left_semi")


def product_by(df: DataFrame, group: str, value: Column, name: str = "product") -> DataFrame:
    """The true product of the non-NULL ``value`` per group, as a double.

    Zeros and negative factors are kept; groups with only NULL values drop.
    """
    v = value.cast("double")
    return df.where(v.isNotNull()).groupBy(group).agg(F.product(v).alias(name))
