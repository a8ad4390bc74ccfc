"""Reports over the private messages table.

``messages`` is the largest table.  Reloads leave exact copies of some rows
(copies share their ``id``), so counts collapse copies by ``id`` first, which
spreads evenly whatever the senders and recipients.  User 1 receives a large
share of all messages; the per-recipient aggregates below combine rows
map-side, so that recipient never lands in one task as raw rows.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions import dates
from relata.operators import aggregates as agg
from relata.operators.ordering import top_k_distinct, with_position
from relata.sources.tables import read_table


def top_senders(messages: DataFrame) -> DataFrame:
    """For every recipient, the sender of most of its messages (ties: smallest id)."""
    unique = agg.collapse_copies(messages.select("id", "from_user_id", "to_user_id"), "id")
    return agg.top_member_per_group(unique, "to_user_id", "from_user_id", "messages")


def top_sender_per_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipient's most frequent sender and the number of messages."""
    return top_senders(read_table(spark, data_dir, "messages"))


TOP_SENDER_PER_RECIPIENT_SQL = """
WITH m AS (SELECT DISTINCT id, from_user_id, to_user_id FROM messages),
c AS (SELECT to_user_id, from_user_id, count(*) AS n FROM m GROUP BY to_user_id, from_user_id)
SELECT to_user_id, from_user_id, CAST(n AS BIGINT) AS messages FROM c
QUALIFY row_number() OVER (PARTITION BY to_user_id ORDER BY n DESC, from_user_id) = 1
"""


def top_sender_to_user(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """The user who sent the most messages to ``user_id``; no row if none arrived.

    The recipient filter is pushed into the Parquet scan.
    """
    messages = read_table(spark, data_dir, "messages").where(F.col("to_user_id") == F.lit(user_id))
    unique = agg.collapse_copies(messages.select("id", "from_user_id"), "id")
    return agg.top_member(unique, "from_user_id", "messages")


TOP_SENDER_TO_USER_SQL = """
WITH m AS (SELECT DISTINCT id, from_user_id FROM messages WHERE to_user_id = 1)
SELECT from_user_id, CAST(count(*) AS BIGINT) AS messages FROM m
GROUP BY from_user_id ORDER BY messages DESC, from_user_id LIMIT 1
"""


def message_counts_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent per user, each message id once."""
    messages = read_table(spark, data_dir, "messages").select("id", "from_user_id")
    return agg.count_by(agg.collapse_copies(messages, "id"), "from_user_id", "messages")


MESSAGE_COUNTS_BY_SENDER_SQL = """
SELECT from_user_id, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT DISTINCT id, from_user_id FROM messages) GROUP BY from_user_id
"""


def distinct_senders_per_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different users wrote to each recipient."""
    messages = read_table(spark, data_dir, "messages")
    return agg.distinct_members_per_group(messages, "to_user_id", "from_user_id", "senders")


DISTINCT_SENDERS_PER_RECIPIENT_SQL = """
SELECT to_user_id, CAST(count(DISTINCT from_user_id) AS BIGINT) AS senders
FROM messages GROUP BY to_user_id
"""


def contacts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id that sent or received a message, once."""
    messages = read_table(spark, data_dir, "messages")
    return agg.union_distinct_values(messages, ["from_user_id", "to_user_id"], "user_id")


CONTACTS_UNION_SQL = """
SELECT from_user_id AS user_id FROM messages UNION SELECT to_user_id FROM messages
"""


def _newest_order():
    return [F.desc_nulls_last("created_at"), F.asc("id")]


def newest(messages: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest distinct messages: created_at descending, NULL last, then id."""
    return top_k_distinct(messages, "id", _newest_order(), k)


def newest_messages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k newest messages with their rank."""
    top = newest(read_table(spark, data_dir, "messages").select("id", "created_at"), k)
    return with_position(top, _newest_order()).select("id", "created_at", "position")


NEWEST_MESSAGES_SQL = """
SELECT id, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position
FROM (SELECT DISTINCT id, created_at FROM messages)
QUALIFY position <= 100
"""


def daypart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message labelled by the part of day it was sent in."""
    messages = agg.collapse_copies(read_table(spark, data_dir, "messages").select("id", "created_at"), "id")
    return messages.select("id", dates.daypart(F.col("created_at")).alias("daypart"))


DAYPART_LABELS_SQL = """
SELECT DISTINCT id,
  CASE WHEN hour(created_at) < 6 THEN 'Доброй ночи'
       WHEN hour(created_at) < 12 THEN 'Доброе утро'
       WHEN hour(created_at) < 18 THEN 'Добрый день'
       WHEN created_at IS NOT NULL THEN 'Добрый вечер' END AS daypart
FROM messages
"""


def format_message_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message creation times as dd.MM.yyyy HH:mm text with month and weekday names."""
    messages = agg.collapse_copies(read_table(spark, data_dir, "messages").select("id", "created_at"), "id")
    ts = F.col("created_at")
    return messages.select(
        "id",
        dates.format_stamp(ts).alias("created_text"),
        dates.month_name(ts).alias("month_name"),
        dates.weekday_name(ts).alias("weekday_name"),
    )


FORMAT_MESSAGE_DATES_SQL = """
SELECT DISTINCT id, strftime(created_at, '%d.%m.%Y %H:%M') AS created_text,
       monthname(created_at) AS month_name, dayname(created_at) AS weekday_name
FROM messages
"""


def calendar_presence_of(messages: DataFrame, user_id: int, year: int, month: int) -> DataFrame:
    """Every day of a month with 1 if ``user_id`` sent a message that day, else 0.

    Days are compared as full dates.  The month's bounds are pushed into the
    scan, and the sender's active days are de-duplicated before they meet
    the (at most 31-row) calendar.
    """
    first = dt.date(year, month, 1)
    last = dt.date(year, month, calendar.monthrange(year, month)[1])
    after = last + dt.timedelta(days=1)
    spark = messages.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(dates.day(first), dates.day(last))).alias("day"))
    active = (
        messages.where(
            (F.col("from_user_id") == F.lit(user_id))
            & (F.col("created_at") >= dates.stamp(first))
            & (F.col("created_at") < dates.stamp(after))
        )
        .select(F.to_date("created_at").alias("day"))
        .distinct()
        .withColumn("_seen", F.lit(1))
    )
    return days.join(active, "day", "left").select(
        "day", F.coalesce(F.col("_seen"), F.lit(0)).cast("int").alias("has_record")
    )


def calendar_presence(
    spark: SparkSession, data_dir: str, user_id: int = 2, year: int = 2024, month: int = 8
) -> DataFrame:
    """Days of a month flagged 1 where the user sent at least one message."""
    return calendar_presence_of(read_table(spark, data_dir, "messages"), user_id, year, month)


CALENDAR_PRESENCE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2024-08-31', INTERVAL 1 DAY) t(d)),
sent AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM messages WHERE from_user_id = 2)
SELECT days.day, CAST(CASE WHEN sent.day IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_record
FROM days LEFT JOIN sent ON days.day = sent.day
"""


def with_names(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages with the sender's and the recipient's names (one dimension, two roles).

    Messages whose sender or recipient is unknown drop; copies stay.
    """
    sender = users.select(
        F.col("id").alias("from_user_id"),
        F.col("firstname").alias("from_firstname"),
        F.col("lastname").alias("from_lastname"),
    )
    recipient = users.select(
        F.col("id").alias("to_user_id"),
        F.col("firstname").alias("to_firstname"),
        F.col("lastname").alias("to_lastname"),
    )
    return messages.join(sender, "from_user_id").join(recipient, "to_user_id").select(
        "id", "from_firstname", "from_lastname", "to_firstname", "to_lastname", "body", "created_at", "updated_at"
    )


def message_names_view(spark: SparkSession, data_dir: str, view: str = "message_names") -> DataFrame:
    """Register and read a view of messages with both parties' names."""
    users = read_table(spark, data_dir, "users")
    with_names(read_table(spark, data_dir, "messages"), users).createOrReplaceTempView(view)
    return spark.table(view)


MESSAGE_NAMES_VIEW_SQL = """
SELECT m.id, s.firstname AS from_firstname, s.lastname AS from_lastname,
       r.firstname AS to_firstname, r.lastname AS to_lastname, m.body, m.created_at, m.updated_at
FROM messages m JOIN users s ON m.from_user_id = s.id JOIN users r ON m.to_user_id = r.id
"""


def reply_times(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """How many of the messages they receive each user answers, and the median time until the answer.

    The answer to a message is the next later one in the other direction.
    Going through the messages of two users from the last to the first, it
    is the earliest one seen so far, so one sorted pass finds all answers.
    """
    sent = read_table(spark, data_dir, "messages").select("id", "from_user_id", "to_user_id", "created_at")
    counting = sent.where((F.col("created_at") <= dates.stamp(as_of)) & (F.col("from_user_id") != F.col("to_user_id")))
    micros = F.timestamp_diff("MICROSECOND", dates.stamp("1970-01-01 00:00:00"), F.col("created_at"))
    up = F.col("from_user_id") < F.col("to_user_id")
    messages = agg.collapse_copies(counting, "id").select(
        F.col("to_user_id").alias("user_id"),
        F.least("from_user_id", "to_user_id").alias("one"),
        F.greatest("from_user_id", "to_user_id").alias("other"),
        up.alias("up"),
        micros.alias("at"),
    )
    later = Window.partitionBy("one", "other").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(F.col("up"), F.min(F.when(~F.col("up"), F.col("at"))).over(later)).otherwise(
        F.min(F.when(F.col("up"), F.col("at"))).over(later)
    )
    waits = messages.withColumn("wait", answer - F.col("at")).groupBy("user_id", "wait").agg(F.count("*").alias("n"))
    # Equal times are counted before they are ranked, so the support desk's many answers stay few rows.
    ranked = Window.partitionBy("user_id")
    answered = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    upto = F.sum(answered).over(ranked.orderBy(F.asc_nulls_last("wait")))
    places = waits.select("user_id", "wait", "n", answered.alias("answered"), upto.alias("upto"), F.sum(answered).over(ranked).alias("all"))
    middle = [F.expr(x).between(F.col("upto") - F.col("answered") + 1, F.col("upto")) for x in ("(all + 1) div 2", "all div 2 + 1")]
    share = F.col("wait") * (middle[0].cast("int") + middle[1].cast("int"))
    return places.groupBy("user_id").agg(
        F.sum("n").alias("received"), F.sum("answered").alias("answered"), (F.sum(share) / F.lit(2e6)).alias("median_seconds")
    )


REPLY_TIMES_SQL = """
WITH m AS (SELECT DISTINCT id, from_user_id AS f, to_user_id AS t, created_at AS c FROM messages
           WHERE created_at <= TIMESTAMP '2025-01-01 00:00:00' AND from_user_id <> to_user_id),
a AS (SELECT q.id, q.t AS user_id, min(r.c) - q.c AS wait FROM m q LEFT JOIN m r ON r.f = q.t AND r.t = q.f AND r.c > q.c
      GROUP BY q.id, q.t, q.c)
SELECT user_id, count(*) AS received, count(wait) AS answered,
       CAST(median(epoch(wait)) AS DOUBLE) AS median_seconds
FROM a GROUP BY user_id
"""
