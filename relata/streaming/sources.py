"""Streaming reads of the site's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relata.sources.specs import SPECS


# Files taken per micro-batch, so a large backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``folder``.

    By default the table is ``<name>.parquet``, one file or a folder of part
    files.  ``pattern`` selects other file names in a shared folder; pass
    ``"*"`` for a folder that holds only this table's files.  Streams need a
    schema: the table's declared one, unless another is given.
    """
    reader = spark.readStream.schema(schema or SPECS[name].schema)
    if pattern is None:
        # A path with a pattern in it is read alike whether it is a file or a folder.
        folder = f"{folder.rstrip('/')}/{name}[.]parquet"
    elif pattern != "*":
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
