"""Reading the site's raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.sources.specs import SPECS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema.

    Giving the schema skips inference and pins the types the jobs rely on;
    Catalyst still prunes columns and pushes filters into the Parquet scan.
    """
    return spark.read.schema(SPECS[name].schema).parquet(table_path(data_dir, name))
