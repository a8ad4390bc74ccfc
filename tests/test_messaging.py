import pytest

from relata.plans import messaging as m
from tests.oracle import assert_matches

CASES = [
    (m.top_sender_per_recipient, m.TOP_SENDER_PER_RECIPIENT_SQL,
     [("to_user_id", "bigint"), ("from_user_id", "bigint"), ("messages", "bigint")]),
    (m.top_sender_to_user, m.TOP_SENDER_TO_USER_SQL, [("from_user_id", "bigint"), ("messages", "bigint")]),
    (m.message_counts_by_sender, m.MESSAGE_COUNTS_BY_SENDER_SQL,
     [("from_user_id", "bigint"), ("messages", "bigint")]),
    (m.distinct_senders_per_recipient, m.DISTINCT_SENDERS_PER_RECIPIENT_SQL,
     [("to_user_id", "bigint"), ("senders", "bigint")]),
    (m.contacts_union, m.CONTACTS_UNION_SQL, [("user_id", "bigint")]),
    (m.newest_messages, m.NEWEST_MESSAGES_SQL,
     [("id", "bigint"), ("created_at", "timestamp_ntz"), ("position", "int")]),
    (m.daypart_labels, m.DAYPART_LABELS_SQL, [("id", "bigint"), ("daypart", "string")]),
    (m.format_message_dates, m.FORMAT_MESSAGE_DATES_SQL,
     [("id", "bigint"), ("created_text", "string"), ("month_name", "string"), ("weekday_name", "string")]),
    (m.calendar_presence, m.CALENDAR_PRESENCE_SQL, [("day", "date"), ("has_record", "int")]),
    (m.message_names_view, m.MESSAGE_NAMES_VIEW_SQL,
     [("id", "bigint"), ("from_firstname", "string"), ("from_lastname", "string"),
      ("to_firstname", "string"), ("to_lastname", "string"), ("body", "string"),
      ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
]


@pytest.mark.parametrize("job,sql,dtypes", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, dtypes):
    df = job(spark, data_dir)
    assert df.dtypes == dtypes
    assert_matches(df, data_dir, sql)


def test_top_sender_tie_goes_to_smallest_id(spark):
    # Made-up messages: senders 7 and 3 both wrote twice to user 1, sender 3
    # once more as an exact copy that must not count.
    rows = [(1, 7, 1), (2, 7, 1), (3, 3, 1), (4, 3, 1), (4, 3, 1), (5, 9, 2)]
    df = spark.createDataFrame(rows, "id long, from_user_id long, to_user_id long")
    got = sorted(tuple(r) for r in m.top_senders(df).collect())
    assert got == [(1, 3, 2), (2, 9, 1)]


@pytest.mark.parametrize("k", [1, 5, 29, 1000])
def test_newest_with_many_copies(spark, k):
    # Made-up rows: the newest message is copied 40 times, the others twice, one has no stamp.
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(days=100))] * 40 + [(i, base + dt.timedelta(days=i)) for i in range(2, 30)] * 2 + [(50, None)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    assert sorted(r["id"] for r in m.newest(df, k).collect()) == sorted([1, *range(29, 1, -1), 50][:k])


def test_calendar_has_every_day(spark, small_dir):
    feb = m.calendar_presence(spark, small_dir, user_id=2, year=2024, month=2)
    assert feb.count() == 29
