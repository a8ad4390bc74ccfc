"""Invariants across jobs, and every job on empty tables."""

import pytest

from relata.plans import audit, chess, checks, loads, maintenance, messaging, people, shop, transfer
from relata.sources.specs import SITE_TABLES, SPECS
from relata.streaming import audit as audit_streaming


def test_stream_log_equals_batch_log(spark, data_dir):
    streamed = audit_streaming.audit_stream(spark, data_dir)
    batch = audit.audit_inserts(spark, data_dir).select("index_number", "name", "table_name")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SITE_TABLES:
        spark.createDataFrame([], SPECS[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


EMPTY_JOBS = [
    messaging.top_sender_per_recipient, messaging.top_sender_to_user, messaging.newest_messages,
    messaging.contacts_union, messaging.message_names_view, people.distinct_first_names, people.sorted_user_listing,
    people.like_details, shop.stock_zero_last, shop.first_products, chess.game_lengths, chess.column_product,
    checks.duplicate_emails, checks.restrict_user_delete, maintenance.retain_newest_messages,
    maintenance.legacy_stamp_retype, maintenance.delete_messages_after, transfer.partial_export,
]


@pytest.mark.parametrize("job", EMPTY_JOBS, ids=[j.__name__ for j in EMPTY_JOBS])
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_empty_tables_give_zero_counts(spark, empty_dir):
    assert {r["nulls"] for r in checks.missing_required(spark, empty_dir).collect()} == {0}
    assert {r["orphans"] for r in checks.orphan_references(spark, empty_dir).collect()} == {0}
    assert {r["violations"] for r in checks.domain_violations(spark, empty_dir).collect()} == {0}
    assert tuple(people.top_liking_gender(spark, empty_dir).first()) == ("Man", 0)
    assert people.average_user_age(spark, empty_dir).first()["avg_age"] is None
    assert people.likes_received_by_young(spark, empty_dir).first()["likes"] == 0
    cal = messaging.calendar_presence(spark, empty_dir).collect()
    assert len(cal) == 31 and {r["has_record"] for r in cal} == {0}
    report = loads.social_load(spark, empty_dir).collect()
    assert {tuple(r)[1:] for r in report} == {(0, 0, 0, 0)}
    assert {tuple(r)[1:] for r in loads.chess_load(spark, empty_dir).collect()} == {(0, 0, 0)}
    purge = maintenance.purge_future_rows(spark, empty_dir).collect()
    assert {tuple(r)[1:] for r in purge} == {(0, 0, 0)}
    assert audit.audit_inserts(spark, empty_dir).count() == 0
