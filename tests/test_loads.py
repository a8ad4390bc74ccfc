import pytest
from pyspark.sql import functions as F

from relata.plans import audit, loads, transfer
from relata.sources.store import TableStore
from tests.oracle import assert_matches

REPORT4 = [("table_name", "string"), ("rows_read", "bigint"), ("rows_written", "bigint"),
           ("rows_quarantined", "bigint")]

CASES = [
    (loads.social_load, loads.SOCIAL_LOAD_SQL, REPORT4 + [("rows_collapsed", "bigint")]),
    (loads.shop_load, loads.SHOP_LOAD_SQL, REPORT4),
    (loads.chess_load, loads.CHESS_LOAD_SQL, REPORT4),
    (transfer.partial_export, transfer.PARTIAL_EXPORT_SQL,
     [("id", "bigint"), ("from_user_id", "bigint"), ("to_user_id", "bigint"), ("body", "string"),
      ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]),
    (audit.audit_inserts, audit.AUDIT_INSERTS_SQL,
     [("id", "bigint"), ("index_number", "bigint"), ("name", "string"), ("table_name", "string"),
      ("created_at", "timestamp_ntz")]),
]


@pytest.mark.parametrize("job,sql,dtypes", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, dtypes):
    df = job(spark, data_dir)
    assert df.dtypes == dtypes
    assert_matches(df, data_dir, sql)


def test_describe_tables(spark, data_dir):
    df = transfer.describe_tables(spark, data_dir)
    assert df.dtypes == [("table_name", "string"), ("position", "int"), ("column_name", "string"),
                         ("data_type", "string")]
    assert_matches(df, data_dir, transfer.DESCRIBE_TABLES_SQL)
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED site.games").collect() if r[0] == "Comment"]
    assert comment and "Chess" in comment[0][1]
    outcome = [c for c in spark.catalog.listColumns("site.games") if c.name == "outcome"][0]
    assert outcome.description.startswith("1 first seat won")
    # Rebuilding drops the namespace this session made and creates it again.
    transfer.describe_tables(spark, data_dir)


def test_dump_restore_round_trip(spark, data_dir):
    df = transfer.dump_restore(spark, data_dir)
    assert_matches(df, data_dir, transfer.DUMP_RESTORE_SQL)


def test_compare_tables_finds_a_changed_copy(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id long, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "id long, v string")
    assert transfer.compare_tables(a, a) == (3, 3, True, True)
    assert transfer.compare_tables(a, b) == (3, 3, True, False)


def test_loads_quarantine_with_rule(spark, data_dir):
    store = TableStore.for_job(spark, "load_test")
    report = loads.chess_tables(spark, data_dir, store)
    for table, read, written, quarantined, collapsed in report:
        assert written + quarantined + collapsed == read
        assert store.read(table).count() == written
        q = store.quarantine(table)
        assert q.count() == quarantined
        assert q.where(F.col("check").isNull()).count() == 0


def test_generate_audited_users(spark, small_dir):
    store = TableStore.for_job(spark, "generate_test")
    log = audit.generate_audited_users(spark, small_dir, n=1000, store=store)
    assert log.count() == 1000
    assert log.agg(F.min("index_number"), F.max("index_number")).first() == (1, 1000)
    users = store.read("users")
    assert users.count() == 1000 and users.where(F.col("lastname").isNotNull()).count() == 0
    assert users.schema == store.schema("users")


def test_rerun_into_one_root_publishes_the_next_version(spark, small_dir):
    from relata.sources.store import new_folder

    root = new_folder(spark, "load-root")
    first = loads.chess_load(spark, small_dir, out_root=root).collect()
    second = loads.chess_load(spark, small_dir, out_root=root).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    reopened = TableStore.open(spark, root)
    assert reopened.versions("games") == 2 and reopened.versions("moves") == 2
    written = {r["table_name"]: r["rows_written"] for r in second}
    assert reopened.read("games").count() == written["games"]
    assert reopened.quarantine("moves").count() == [r for r in second if r["table_name"] == "moves"][0]["rows_quarantined"]
    assert TableStore.open(spark, new_folder(spark, "empty-root")).versions("games") == 0


def test_concurrent_load_publishes_every_table(spark, small_dir):
    from relata.sources.store import new_folder

    root = new_folder(spark, "social-root")
    report = {r["table_name"]: r["rows_written"] for r in loads.social_load(spark, small_dir, out_root=root).collect()}
    reopened = TableStore.open(spark, root)
    for table, written in report.items():
        assert reopened.versions(table) == 1
        assert reopened.read(table).count() == written
