"""How many users are active, from small daily summaries instead of all activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import dates
from relata.plans.club import ACTIVITIES
from relata.sources.store import TableStore
from relata.sources.tables import table_path

# 2**14 counters per summary: estimates are off by 0.8% as a rule, and practically never by 5%.
SKETCH_BITS = 14
SUMMARIES = "daily_active_users"


def activity(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """``(day, user_id)`` for everything users did up to ``as_of``."""
    seen = []
    for table, columns in ACTIVITIES.items():
        rows = spark.read.parquet(table_path(data_dir, table)).where(F.col("created_at") <= dates.stamp(as_of))
        seen.append(rows.select(F.to_date("created_at").alias("day"), F.explode(F.array(*columns)).alias("user_id")))
    return reduce(DataFrame.union, seen).where("user_id is not null")


def summarise(rows: DataFrame) -> DataFrame:
    """One sketch of the different users per day: a few kilobytes, however many they are."""
    return rows.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def add_activity(store: TableStore, rows: DataFrame) -> None:
    """Add the summaries of new ``(day, user_id)`` rows to the stored ones.

    A day may have several summaries, which are merged when they are read.
    Adding the same rows again changes no count.
    """
    store.append(SUMMARIES, summarise(rows))


def rolling_count(summaries: DataFrame, days: int) -> DataFrame:
    """How many different users were active in the ``days`` days up to each day, from summaries alone."""
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return summaries.select("day", F.lit(0.0).alias("active_users"))
    daily = summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    covered = F.sequence("day", F.least(F.date_add("day", days - 1), dates.day(last)))
    counts = daily.select(F.explode(covered).alias("day"), "users").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users")
    )
    calendar = summaries.sparkSession.range(1).select(F.explode(F.sequence(dates.day(first), dates.day(last))).alias("day"))
    return calendar.join(counts, "day", "left").select("day", F.coalesce("active_users", F.lit(0)).cast("double").alias("active_users"))


def rolling_active_users(
    spark: SparkSession, data_dir: str, days: int = 28, as_of: str = "2025-01-01 00:00:00", store: TableStore | None = None
) -> DataFrame:
    """Day by day, how many users were active in the last ``days`` days.

    Starts the lasting summaries anew from all activity.  Later activity is
    added with :func:`add_activity` and counted with :func:`rolling_count`.
    """
    store = store or TableStore.site(spark)
    return rolling_count(store.write(SUMMARIES, summarise(activity(spark, data_dir, as_of))), days)


ROLLING_ACTIVE_USERS_EXACT_SQL = """
WITH a AS (
  SELECT from_user_id AS u, created_at AS t FROM messages UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM media UNION ALL SELECT user_id, created_at FROM shop_orders
  UNION ALL SELECT user1_id, created_at FROM games UNION ALL SELECT user2_id, created_at FROM games
  UNION ALL SELECT user_id, created_at FROM forum_messages),
d AS (SELECT DISTINCT u, CAST(t AS DATE) AS day FROM a WHERE u IS NOT NULL AND t <= TIMESTAMP '2025-01-01 00:00:00'),
c AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT c.day, CAST(count(DISTINCT d.u) AS DOUBLE) AS active_users
FROM c LEFT JOIN d ON d.day BETWEEN c.day - 27 AND c.day GROUP BY c.day
"""
