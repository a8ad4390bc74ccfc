"""Visits of the site's users, kept current while their events arrive.

A visit is a run of one user's events without a longer break.  Events may
come late by any time, so no visit is ever closed: a late event can extend a
visit or join two.  Two tables hold what is known: the events, and a list of
changes to visits, of which the newest per user and start counts.  Both are
sets in effect.  So a batch that is processed again after a failure changes
nothing, and no event is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.sources.store import TableStore, new_folder
from relata.streaming.sources import MAX_FILES_PER_TRIGGER, table_stream

EVENTS = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("user_id", T.LongType())]
)


def _runs(spans: DataFrame, gap: Column) -> DataFrame:
    """Number each user's spans so that those with breaks of at most ``gap`` share a ``run``."""
    order = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    broken = F.coalesce(F.col("started_at") > reached + gap, F.lit(True)).cast("int")
    return spans.withColumn("broken", broken).withColumn("run", F.sum("broken").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def current_visits(changes: DataFrame) -> DataFrame:
    """The visits that stand after all changes; a change without events takes a visit back."""
    newest = changes.groupBy("user_id", "started_at").agg(F.max(F.struct("change", "ended_at", "events")).alias("last"))
    return newest.where("last.events > 0").select("user_id", "started_at", "last.ended_at", "last.events")


def add_events(store: TableStore, batch: DataFrame, gap_minutes: float) -> None:
    """Store a batch of events and the visits that they begin, extend or join.

    Only visits and stored events from the time that the batch touches are
    read.  Files hold what arrived together, so most are skipped by their
    smallest and largest times, unless very late events are in the batch.
    """
    gap = F.make_dt_interval(secs=F.lit(60.0 * gap_minutes))
    parts = store.versions("events")
    known = batch.where("user_id is not null and ts is not null").select(*EVENTS.fieldNames())
    log = store.append("events", known.distinct())
    new = store.spark.read.schema(EVENTS).parquet(store.segments("events")[parts])
    first, last = new.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return
    spans = new.select("user_id", F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"), F.lit(True).alias("new")).distinct()
    if store.versions("visits"):
        near = (F.col("ended_at") + gap >= F.lit(first)) & (F.col("started_at") <= F.lit(last) + gap)
        old = current_visits(store.read("visits").where(near))
        spans = spans.union(old.select("user_id", "started_at", "ended_at", F.lit(False)))
    visit = Window.partitionBy("user_id", "run")
    joined = _runs(spans, gap).select(
        "user_id",
        "new",
        "started_at",
        "ended_at",
        F.min("started_at").over(visit).alias("start"),
        F.max("ended_at").over(visit).alias("end"),
        F.max("new").over(visit).alias("touched"),
    )
    joined = joined.where("touched").groupBy("user_id", "started_at", "start", "end").agg(
        F.max("ended_at").alias("ended_at"), F.min("new").alias("new")
    )
    joined = store.write("joined_visits", joined)
    changed = joined.select("user_id", "start", "end").distinct()
    earliest, latest = changed.agg(F.min("start"), F.max("end")).first()
    within = log.where(F.col("ts").between(F.lit(earliest), F.lit(latest))).join(changed, "user_id")
    counted = within.where("ts between start and end").groupBy("user_id", "start", "end").agg(F.count_distinct("event_id").alias("events"))
    taken_back = joined.where("not new and started_at <> start").select("user_id", "started_at", "ended_at", F.lit(0))
    changes = counted.union(taken_back).toDF("user_id", "started_at", "ended_at", "events")
    store.append("visits", changes.withColumn("change", F.lit(store.versions("visits") + 1)))


def run_visit_stream(
    spark: SparkSession,
    folder: str,
    root: str,
    gap_minutes: float = 30.0,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    pattern: str | None = None,
) -> DataFrame:
    """Take in all events available now, going on where the last run at ``root`` stopped, and read the visits."""
    store = TableStore.open(spark, f"{root}/tables")
    stream = table_stream(spark, folder, "events", pattern, max_files_per_trigger, EVENTS)
    writer = stream.writeStream.foreachBatch(lambda batch, _: add_events(store, batch, gap_minutes))
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    if not store.versions("visits"):
        return spark.createDataFrame([], "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint")
    return current_visits(store.read("visits"))


def visit_stream(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Every user's visits: when they began and ended, and how many events they hold."""
    return run_visit_stream(spark, data_dir, new_folder(spark, "visits"), gap_minutes)


VISIT_STREAM_SQL = """
WITH e AS (SELECT user_id, ts, event_id,
                  coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS broken
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, sum(CAST(broken AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events FROM v GROUP BY user_id, visit
"""
