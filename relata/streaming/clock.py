"""Dropping future-dated messages as they arrive.

Clients with wrong clocks send messages stamped in the future.  The stream
keeps every arriving message whose ``created_at`` is not after ``as_of``
(NULL stamps stay, as in the batch purge) and appends it to a Parquet sink
with a checkpoint, so restarts neither lose nor repeat rows.  With the same
``as_of`` the stream's result equals the batch purge of the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import dates
from relata.sources.store import new_folder
from relata.streaming.audit import start_log_sink
from relata.streaming.sources import table_stream


def not_future(stream: DataFrame, as_of=None, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` is NULL or not after ``as_of``.

    Without ``as_of`` each micro-batch compares with its own processing time.
    """
    clock = F.localtimestamp() if as_of is None else dates.stamp(as_of)
    return stream.where(~F.coalesce(F.col(column) > clock, F.lit(False)))


def remove_future_stream(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Stream the messages, drop future-dated ones, and read the kept rows back."""
    root = new_folder(spark, "future-stream")
    kept = not_future(table_stream(spark, data_dir, "messages"), as_of)
    start_log_sink(kept, f"{root}/messages", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/messages")


REMOVE_FUTURE_STREAM_SQL = """
SELECT * FROM messages WHERE created_at IS NULL OR created_at <= TIMESTAMP '2025-01-01 00:00:00'
"""
