"""Integrity rules evaluated as DataFrame jobs.

Spark stores declared keys, references and checks but enforces none of them.
These operators find the rows that break a rule.  Row-local rules of a table
are all evaluated in one scan; rules that compare rows aggregate by key first
(combined map-side), so a hot key costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import is_json
from relata.sources.specs import DomainRule, TableSpec
from relata.sources.store import materialize


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    """NULLs per listed column in one scan: rows of (table_name, column_name, nulls)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "nulls").select(
        F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("bigint")
    )


def duplicate_keys(df: DataFrame, key: Column, id_col: str, key_name: str, count_name: str) -> DataFrame:
    """Keys held by two or more rows, with the row count and smallest id.

    NULL keys never clash.
    """
    keyed = df.select(key.alias(key_name), F.col(id_col)).where(F.col(key_name).isNotNull())
    return (
        keyed.groupBy(key_name)
        .agg(F.count(F.lit(1)).alias(count_name), F.min(id_col).alias("first_id"))
        .where(F.col(count_name) >= 2)
    )


def unique_keys(df: DataFrame, column: str, label: str = "keys") -> DataFrame:
    """The distinct values of ``column`` as one column ``_key``, written once.

    Joining against a written key set (a plain scan) rather than the
    aggregate that de-duplicates it lets adaptive execution split a child's
    skewed join partition, such as a hot parent or many NULL references;
    an aggregate between the shuffle and the join would prevent that.
    """
    return materialize(df.sparkSession, df.select(F.col(column).alias("_key")).distinct(), label)


def without_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` names none of ``keys`` (see :func:`unique_keys`); NULL names none."""
    return df.join(keys, df[column] == keys["_key"], "left_anti")


def later_duplicates(df: DataFrame, key: Column, id_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true where a smaller ``id_col`` has the same non-NULL key.

    The smallest id per key is found by aggregation, written once, and joined
    back; the join partner being a plain scan lets adaptive execution split
    a hot key's partition.
    """
    keyed = df.withColumn("_k", key)
    first = keyed.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.min(id_col).alias("_first"))
    first = materialize(df.sparkSession, first, "first-ids")
    joined = keyed.join(first, "_k", "left")
    return joined.withColumn(flag, F.coalesce(F.col(id_col) > F.col("_first"), F.lit(False))).drop("_k", "_first")


def violation(rule: DomainRule) -> Column:
    """True where the column's value breaks ``rule``; NULL values pass."""
    c = F.col(rule.column)
    if rule.kind == "enum":
        broken = ~c.isin(list(rule.allowed))
    elif rule.kind == "max_length":
        broken = F.length(c) > rule.limit
    elif rule.kind == "json":
        broken = ~is_json(c)
    elif rule.kind == "non_negative":
        broken = c < 0
    else:
        raise ValueError(f"unknown rule kind {rule.kind}")
    return c.isNotNull() & broken


def domain_violation_counts(df: DataFrame, rules) -> DataFrame:
    """Rows breaking each rule, all rules of one table in one scan: (rule, violations)."""
    rules = list(rules)
    counts = df.agg(*[F.count_if(violation(r)).alias(r.name) for r in rules])
    return counts.unpivot([], [r.name for r in rules], "rule", "violations").select(
        "rule", F.col("violations").cast("bigint")
    )


def predicate_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a CHECK predicate is false; NULL passes."""
    return df.where(~predicate)


def reference_values(df: DataFrame, table: str, spec: TableSpec) -> DataFrame:
    """Non-NULL referencing values of ``table``, one row per reference and row.

    Every reference of the table is read in the same scan:
    (parent, table_name, column_name, value).
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.parent).alias("parent"),
                    F.lit(table).alias("table_name"),
                    F.lit(r.column).alias("column_name"),
                    F.col(r.column).alias("value"),
                )
                for r in spec.references
            ]
        )
    )
    return df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())


def orphan_counts(spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Rows per declared reference whose non-NULL value matches no parent row.

    One scan per child table for all its references; the values of all
    children are counted per (parent, table, column, value) in one
    aggregation (combined map-side), and one anti-join against all parent
    keys, keyed by (parent, value), keeps the orphans.  One row per
    reference, zeros included: (table_name, column_name, orphans).
    """
    declared = [(name, r) for name, spec in specs.items() for r in spec.references if name in tables]
    values = union_all(
        [reference_values(tables[name], name, specs[name]) for name in specs if name in tables and specs[name].references]
    ).groupBy("parent", "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    parents = sorted({(r.parent, r.parent_column) for _, r in declared})
    keys = union_all(
        [tables[p].select(F.lit(p).alias("parent"), F.col(c).alias("value")) for p, c in parents]
    )
    # The condition names the count, so the anti-join stays above the
    # aggregation and meets one row per distinct value, not every reference.
    matched = (
        (values["parent"] == keys["parent"]) & (values["value"] == keys["value"]) & (values["_rows"] > 0)
    )
    found = (
        values.join(keys, matched, "left_anti")
        .groupBy("table_name", "column_name")
        .agg(F.sum("_rows").alias("orphans"))
    )
    listing = spark.createDataFrame([(n, r.column) for n, r in declared], "table_name string, column_name string")
    return listing.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans")
    )


def referring_rows(children: list[tuple[DataFrame, list[str]]], keys: DataFrame, key: str, name: str) -> DataFrame:
    """Rows of child tables naming each key, for keys with at least one.

    A row naming the same key in two columns counts once; repeated rows each
    count.  References are counted per value first (combined map-side), so
    the join meets one row for a value that very many rows name.
    """
    refs = union_all(
        [df.select(F.explode(F.array_distinct(F.array(*[F.col(c) for c in cols]))).alias(key)) for df, cols in children]
    )
    return named_keys(refs.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, keys, key, name)


def named_keys(counted: DataFrame, value: str, keys: DataFrame, key: str, count: str) -> DataFrame:
    """The rows of ``counted`` whose ``value`` is among ``keys``.

    The condition names the count, so that the join stays above the
    aggregation that makes it.
    """
    wanted = keys.select(F.col(key).alias("_wanted"))
    return counted.join(wanted, (counted[value] == wanted["_wanted"]) & (counted[count] > 0), "left_semi")


def cascade_keys(child: DataFrame, column: str, key_map: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Carry key changes into a child column declared ``ON UPDATE CASCADE``.

    ``key_map`` holds one row per changed key; unmapped values stay.
    """
    mapping = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = child.join(mapping, child[column] == mapping["_old"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_old", "_new")
