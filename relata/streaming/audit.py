"""The insert audit log kept current by Structured Streaming.

Rows of users, catalogs and products are logged as their files arrive.  The
log goes to a Parquet sink with a checkpoint: Spark records which source
files each micro-batch consumed and commits the sink's files in the same
step, so a job stopped at any point and restarted from its checkpoint
neither loses nor repeats a row.  No state is kept beyond the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.operators.audit import log_rows
from relata.plans.audit import AUDITED
from relata.sources.store import new_folder
from relata.streaming.sources import MAX_FILES_PER_TRIGGER, table_stream


def audit_log_stream(streams: dict[str, DataFrame], audited=AUDITED) -> DataFrame:
    """Log rows for every arriving row of the audited table streams.

    ``created_at`` is the micro-batch's processing time.
    """
    logs = [log_rows(t, streams[t], "id", col, F.localtimestamp()) for t, col in audited if t in streams]
    return reduce(lambda a, b: a.unionByName(b), logs)


def start_log_sink(log: DataFrame, sink: str, checkpoint: str, available_now: bool = True, **trigger) -> StreamingQuery:
    """Append the stream to a Parquet sink, recovering from ``checkpoint``."""
    writer = log.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.outputMode("append").start()


def run_audit_stream(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    pattern: dict[str, str] | None = None,
) -> DataFrame:
    """Log all files available now (resuming from ``checkpoint``) and read the log."""
    streams = {
        t: table_stream(spark, folder, t, (pattern or {}).get(t), max_files_per_trigger) for t, _ in AUDITED
    }
    start_log_sink(audit_log_stream(streams), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed insert log of users, catalogs and products: one row per source row."""
    root = new_folder(spark, "audit-stream")
    log = run_audit_stream(spark, data_dir, f"{root}/log", f"{root}/checkpoint")
    return log.select("index_number", "name", "table_name")


AUDIT_STREAM_SQL = """
SELECT id AS index_number, firstname AS name, 'users' AS table_name FROM users
UNION ALL SELECT id, name, 'catalogs' FROM catalogs
UNION ALL SELECT id, name, 'products' FROM products
"""
