"""Columns that a step hands on without reading them, kept apart from those it adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, *read: str) -> DataFrame:
    """The columns ``read``, and all others in one struct ``others``, so that no name can clash."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in read]
    return docs.select(*read, F.struct(F.lit(True).alias("row"), *others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str], *read: str) -> DataFrame:
    """Rows made by :func:`packed` with their former ``columns``; what was added since is left out."""
    return rows.select(*[(F.col(c) if c in read else F.col("others")[f"c{i}"]).alias(c) for i, c in enumerate(columns)])
