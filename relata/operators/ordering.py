"""Ordering, numbering and top-k without funnelling a table through one task.

A global ``row_number()`` window moves every row into a single partition.  The
numbering here range-partitions the rows instead, counts each partition, and
adds each partition's offset, the way ``zipWithIndex`` does, while staying in
the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.sources.store import materialize

_TAG = "_row_tag"
_PART = "_row_part"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its low 33 bits


def number_rows(
    df: DataFrame,
    order: list[Column],
    id_col: str = "position",
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1, start + 2, ...`` in ``order``.

    ``order`` must be total (end with a unique key) for the numbering to be
    reproducible.  Rows are range-partitioned on the order and sorted inside
    each partition; each row is tagged with its partition and place, the
    tagged rows are written once (so a retried task cannot renumber them),
    and a table of per-partition counts, one row per partition, turns places
    into global numbers.  No step holds more than one partition's rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(spark, ordered.withColumn(_TAG, F.monotonically_increasing_id()), "numbered")
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_TAG), _LOCAL_BITS))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so this small window and broadcast are bounded
    # by the partition count, not by the data.
    offsets = sizes.select(
        _PART, (F.sum("_rows").over(Window.orderBy(_PART)) - F.col("_rows")).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    local = F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (start_col + F.col("_offset") + local + 1).cast("bigint"))
        .drop(_TAG, _PART, "_offset")
    )


def current_max(df: DataFrame, column: str = "id") -> int:
    """The largest value of ``column`` (0 for an empty table): one scalar aggregate."""
    value = df.agg(F.max(column)).first()[0]
    return 0 if value is None else int(value)


def top_k_distinct(df: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` after rows with equal ``key`` collapse.

    Rows sharing ``key`` must be copies of each other, and ``order`` must end
    with ``key``.  Only the columns of ``order`` are shuffled to collapse the
    copies, evenly by key; Spark then keeps the top k of every partition and
    merges them.  The full rows are looked up by key at the end.
    """
    top = df.dropDuplicates([key]).orderBy(*order).limit(k).select(key)
    return df.join(top, key, "left_semi").dropDuplicates([key]).select(df.columns)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number a result already bounded to a few rows (such as a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def zero_last(value: Column) -> list[Column]:
    """Sort keys: NULL first, then non-zero values ascending, then zeros."""
    return [F.asc_nulls_first(value == 0), F.asc_nulls_first(value)]


def list_position(col: Column, values) -> Column:
    """1-based place of the first occurrence of ``col`` in ``values``; 0 if absent."""
    if all(isinstance(v, int) for v in values):
        items = [F.lit(v).cast("bigint") for v in values]
    else:
        items = [F.lit(v) for v in values]
    return F.array_position(F.array(*items), col).cast("int")
