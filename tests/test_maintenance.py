import pytest
from pyspark.sql import functions as F

from relata.plans import maintenance as mt
from relata.sources.store import TableStore
from tests.oracle import assert_matches

MESSAGE_TYPES = [("id", "bigint"), ("from_user_id", "bigint"), ("to_user_id", "bigint"), ("body", "string"),
                 ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]

CASES = [
    (mt.delete_messages_after, mt.DELETE_MESSAGES_AFTER_SQL, MESSAGE_TYPES),
    (mt.purge_future_rows, mt.PURGE_FUTURE_ROWS_SQL,
     [("table_name", "string"), ("rows_before", "bigint"), ("rows_removed", "bigint"), ("rows_after", "bigint")]),
    (mt.retain_newest_messages, mt.RETAIN_NEWEST_MESSAGES_SQL, MESSAGE_TYPES),
    (mt.flag_minor_profiles, mt.FLAG_MINOR_PROFILES_SQL, [("user_id", "bigint"), ("is_active", "boolean")]),
    (mt.backfill_stamps, mt.BACKFILL_STAMPS_SQL,
     [("id", "bigint"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
    (mt.apply_column_defaults, mt.APPLY_COLUMN_DEFAULTS_SQL, [("user_id", "bigint"), ("is_active", "boolean")]),
    (mt.shift_keys, mt.SHIFT_KEYS_SQL, [("id", "bigint"), ("old_id", "bigint")]),
    (mt.alter_product_columns, mt.ALTER_PRODUCT_COLUMNS_SQL,
     [("id", "bigint"), ("name", "string"), ("details", "string"), ("price", "decimal(11,2)"),
      ("catalog_id", "bigint"), ("created_at", "timestamp_ntz"), ("is_listed", "boolean")]),
    (mt.expire_stale_requests, mt.EXPIRE_STALE_REQUESTS_SQL,
     [("initiator_user_id", "bigint"), ("target_user_id", "bigint"), ("status", "string"),
      ("requested_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
    (mt.legacy_stamp_retype, mt.LEGACY_STAMP_RETYPE_SQL,
     [("id", "bigint"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
    (mt.reject_all_null_products, mt.REJECT_ALL_NULL_PRODUCTS_SQL, [("id", "bigint"), ("outcome", "string")]),
    (mt.truncate_reload, mt.TRUNCATE_RELOAD_SQL, [("id", "bigint"), ("name", "string")]),
    (mt.append_query_result, mt.APPEND_QUERY_RESULT_SQL,
     [("id", "bigint"), ("user_id", "bigint"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
]


@pytest.mark.parametrize("job,sql,dtypes", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, dtypes):
    df = job(spark, data_dir)
    assert df.dtypes == dtypes
    assert_matches(df, data_dir, sql)


def test_purge_twice_removes_nothing(spark, data_dir):
    store = TableStore.for_job(spark, "purge_test")
    first = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("messages", "likes")}
    mt.purge_future(store, first, "2025-01-01 00:00:00")
    again = mt.purge_future(store, {n: store.read(n) for n in first}, "2025-01-01 00:00:00")
    assert all(removed == 0 for _, _, removed, _ in again)


def test_retain_newest_is_idempotent(spark, data_dir):
    kept = mt.retain_newest_messages(spark, data_dir, n=50)
    store = TableStore.for_job(spark, "retain_again")
    store.write("src", kept)
    from relata.operators.ordering import top_k_distinct

    again = top_k_distinct(store.read("src"), "id", [F.desc_nulls_last("created_at"), F.asc("id")], 50)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kept.collect()))


def test_strict_guard_fails_before_writing(spark):
    # Made-up batch: product 2 has neither name nor description; empty text is not NULL.
    batch = spark.createDataFrame(
        [(1, "Lamp", None), (2, None, None), (3, "", None)], "id long, name string, description string"
    )
    accepted, rejected = mt.guard_all_null(batch)
    assert sorted(r["id"] for r in accepted.collect()) == [1, 3]
    assert [r["id"] for r in rejected.collect()] == [2]
    with pytest.raises(ValueError):
        mt.guard_all_null(batch, strict=True)


def test_legacy_stamps_parse_and_report(spark):
    # Made-up legacy stamps, including impossible dates and padded text.
    rows = [(1, " 7.3.2023 9:05 ", "20.10.2023 18:10"), (2, "31.02.2023 10:00", ""), (3, "n/a", None),
            (4, "2023-05-01 10:00:00", "1.1.2024 24:00")]
    users = spark.createDataFrame(rows, "id long, created_at string, updated_at string")
    converted, unreadable = mt.retype_stamps(users)
    got = {r["id"]: (r["created_at"], r["updated_at"]) for r in converted.collect()}
    import datetime as dt

    assert got[1] == (dt.datetime(2023, 3, 7, 9, 5), dt.datetime(2023, 10, 20, 18, 10))
    assert got[2] == (None, None) and got[3] == (None, None) and got[4] == (None, None)
    bad = sorted((r["id"], r["column_name"]) for r in unreadable.collect())
    assert bad == [(2, "created_at"), (3, "created_at"), (4, "created_at"), (4, "updated_at")]


def test_truncate_keeps_schema(spark, small_dir):
    store = TableStore.for_job(spark, "truncate_test")
    store.write("t", spark.read.parquet(f"{small_dir}/catalogs.parquet"))
    empty = store.truncate("t")
    assert empty.count() == 0 and empty.dtypes == [("id", "bigint"), ("name", "string")]


def test_two_stores_on_one_root_do_not_collide(spark, small_dir):
    from relata.sources.store import new_folder

    root = new_folder(spark, "shared-root")
    catalogs = spark.read.parquet(f"{small_dir}/catalogs.parquet")
    first, second = TableStore(spark, root), TableStore(spark, root)
    first.write("catalogs", catalogs)
    again = second.write("catalogs", catalogs.limit(3))
    assert again.count() == 3 and first.read("catalogs").count() == catalogs.count()
    appended = second.append("catalogs", catalogs.limit(2))
    assert appended.count() == 5 and len(second.segments("catalogs")) == 2


def test_legacy_stamps_ignore_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from relata.functions.dates import parse_legacy_stamp

    # Made-up stamp that falls in a daylight-saving gap of New York time.
    df = spark.createDataFrame([("10.3.2024 2:30",), ("29.2.2023 1:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_legacy_stamp(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), None]


def test_stamps_round_trip_through_text_to_the_minute(spark, data_dir):
    from pyspark.sql import functions as F

    from relata.functions.dates import format_stamp, parse_legacy_stamp

    messages = spark.read.parquet(f"{data_dir}/messages.parquet").where(F.col("created_at").isNotNull())
    back = messages.select(
        F.date_trunc("minute", "created_at").cast("timestamp_ntz").alias("want"),
        parse_legacy_stamp(format_stamp(F.col("created_at"))).alias("got"),
    )
    assert back.where(~F.col("want").eqNullSafe(F.col("got"))).count() == 0
