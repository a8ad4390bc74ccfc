import datetime as dt
import time

import pyarrow.parquet as pq
import pytest

from relata.sources.store import TableStore, new_folder
from relata.streaming import audit, clock, visits
from relata.streaming.sources import table_stream
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [(audit.audit_stream, audit.AUDIT_STREAM_SQL),
                                     (clock.remove_future_stream, clock.REMOVE_FUTURE_STREAM_SQL),
                                     (visits.visit_stream, visits.VISIT_STREAM_SQL)])
def test_matches_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def _split_tables(data_dir, folder, parts=3):
    for name in ("users", "catalogs", "products"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), f"{folder}/{name}-{i}.parquet")


def test_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    _split_tables(small_dir, tmp_path)
    root = new_folder(spark, "audit-restart")
    sink, checkpoint = f"{root}/log", f"{root}/checkpoint"
    patterns = {t: f"{t}-*.parquet" for t in ("users", "catalogs", "products")}
    streams = {t: table_stream(spark, str(tmp_path), t, patterns[t], 1) for t in patterns}
    first = audit.start_log_sink(audit.audit_log_stream(streams), sink, checkpoint, available_now=False,
                                 processingTime="1 hour")
    deadline = time.time() + 120
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    partial = spark.read.parquet(sink).count()
    log = audit.run_audit_stream(spark, str(tmp_path), sink, checkpoint, 1, patterns)
    assert partial < log.count()
    assert_matches(log.select("index_number", "name", "table_name"), small_dir, audit.AUDIT_STREAM_SQL)
    again = audit.run_audit_stream(spark, str(tmp_path), sink, checkpoint, 1, patterns)
    assert again.count() == log.count()


def test_stream_equals_batch_purge(spark, small_dir):
    from relata.plans.maintenance import delete_messages_after

    streamed = clock.remove_future_stream(spark, small_dir, "2024-06-30 00:00:00")
    batch = delete_messages_after(spark, small_dir, "2024-06-30 00:00:00")
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_table_folders_stream_like_single_files(spark, small_dir, tmp_path):
    for name in ("users", "catalogs", "products", "messages"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_matches(audit.audit_stream(spark, str(tmp_path)), small_dir, audit.AUDIT_STREAM_SQL)
    assert_matches(clock.remove_future_stream(spark, str(tmp_path)), small_dir, clock.REMOVE_FUTURE_STREAM_SQL)


def test_late_events_find_their_visit_after_restarts(spark, small_dir, tmp_path):
    """Events arrive in random order, in parts, with a restart after each and one part twice."""
    events = pq.read_table(f"{small_dir}/events.parquet")
    order = sorted(range(events.num_rows), key=lambda i: hash((i, "order")) if i % 3 else i)
    root, step = new_folder(spark, "late-visits"), -(-len(order) // 4)
    for part in (0, 1, 2, 1, 3):
        name = f"{tmp_path}/events-{time.time_ns()}.parquet"
        pq.write_table(events.take(order[part * step : (part + 1) * step]), name)
        found = visits.run_visit_stream(spark, str(tmp_path), root, max_files_per_trigger=1, pattern="events-*.parquet")
    assert_matches(found, small_dir, visits.VISIT_STREAM_SQL)


def test_a_batch_processed_again_changes_nothing(spark):
    at = [dt.datetime(2024, 1, 1, h, m) for h in (0, 1, 2) for m in (0, 30, 45)]
    rows = [(1, at[0], 7), (2, at[1], 7), (3, at[4], 7), (4, None, 7), (5, at[0], None), (6, at[8], 7)]
    store = TableStore.for_job(spark, "visits-test")
    first = spark.createDataFrame(rows, visits.EVENTS)
    bridge = spark.createDataFrame([(9, at[3], 7), (1, at[3], 7)], visits.EVENTS)
    for batch in (first, first, bridge, bridge, first.limit(0)):
        visits.add_events(store, batch, 30)
    found = sorted(tuple(r) for r in visits.current_visits(store.read("visits")).collect())
    assert found == [(7, at[0], at[4], 4), (7, at[8], at[8], 1)]
