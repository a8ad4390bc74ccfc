"""Operators on small made-up DataFrames: invariants and edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relata.functions.dates import stamp
from relata.operators import rewrites
from relata.operators.ordering import number_rows
from relata.plans import changes
from relata.sources.specs import SPECS
from relata.sources.store import TableStore

TS = dt.datetime
REQ = "initiator_user_id long, target_user_id long, status string, requested_at timestamp_ntz, updated_at timestamp_ntz"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_number_rows_is_consecutive_and_follows_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"), F.lit("x").alias("v"))
    numbered = number_rows(df, [F.desc("k")], "pos", start=10, partitions=7)
    got = rows(numbered, "pos", "k")
    assert [p for p, _ in got] == list(range(11, 511))
    assert [k for _, k in got] == list(range(499, -1, -1))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, [F.asc("k")], "pos").count() == 0


def test_upsert_is_idempotent_and_batch_wins_ties(spark):
    t = TS(2024, 1, 1)
    current = spark.createDataFrame([(1, 2, "requested", t, None), (3, 4, "approved", t, t), (5, 6, None, None, None)], REQ)
    batch = spark.createDataFrame([(1, 2, "approved", t, None), (3, 4, "declined", TS(2023, 1, 1), None),
                                   (7, 8, "requested", t, None), (7, 8, "requested", t, None)], REQ)
    key = ["initiator_user_id", "target_user_id"]
    newest = F.coalesce(F.col("updated_at"), F.col("requested_at"))
    once = rewrites.upsert_newest(current, batch, key, newest, [F.col("status")])
    assert rows(once, "initiator_user_id", "status") == [(1, "approved"), (3, "approved"), (5, None), (7, "requested")]
    twice = rewrites.upsert_newest(once, batch, key, newest, [F.col("status")])
    assert rows(twice, *once.columns) == rows(once, *once.columns)


def test_move_rows_conserves_rows_and_checks_keys(spark):
    source = spark.createDataFrame([(i, f"s{i}") for i in range(1, 7)], "id long, name string")
    target = spark.createDataFrame([(i, f"t{i}") for i in range(1, 7)], "id long, name string")
    new_source, new_target = rewrites.move_rows(source, target, F.col("id") == 1, "id", 1, -1)
    assert rows(new_source, "id") == [(i,) for i in range(1, 6)]
    assert rows(new_target, "id", "name")[0] == (1, "s1") and new_target.count() == 7
    rewrites.assert_unique(new_target, "id")
    _, clashing = rewrites.move_rows(source, target, F.col("id") == 1, "id", 0, -1)
    with pytest.raises(ValueError):
        rewrites.assert_unique(clashing, "id")


def test_move_publishes_nothing_when_keys_clash(spark):
    store = TableStore.for_job(spark, "move_clash")
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    target = spark.createDataFrame([(1, "c")], "id long, name string")
    with pytest.raises(ValueError):
        changes.move_and_renumber(store, "s", "t", source, target, F.col("id") == 1, target_offset=0)
    assert store.versions("s") == 0 and store.versions("t") == 0


def test_touching_update_stamps_only_real_changes(spark):
    old = TS(2020, 1, 1)
    df = spark.createDataFrame([(10, None, old), (20, 1, old), (30, 5, old), (31, 5, old)],
                               "id long, user_id long, updated_at timestamp_ntz")
    out = rewrites.update_touching(df, {"user_id": 1}, F.col("id") % 10 == 0, "updated_at", stamp("2025-01-01 00:00:00"))
    got = {r["id"]: (r["user_id"], r["updated_at"]) for r in out.collect()}
    assert got == {10: (1, TS(2025, 1, 1)), 20: (1, old), 30: (1, TS(2025, 1, 1)), 31: (5, old)}
    assigned = rewrites.update_touching(df, {"user_id": 2, "updated_at": TS(2000, 1, 1)}, None, "updated_at",
                                        stamp("2025-01-01 00:00:00"))
    assert {r["updated_at"] for r in assigned.collect()} == {TS(2000, 1, 1)}


def test_guarded_update_statuses(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "c", "d"), (4, "e", "f")],
                               "id long, name string, description string")
    nulled = rewrites.update_guarding_all_null(df, {"name": None, "description": None}, ["name", "description"],
                                               F.col("id") < 3)
    got = {r["id"]: (r["name"], r["description"], r["status"]) for r in nulled.collect()}
    assert got == {1: ("a", None, "restored"), 2: (None, None, "error"), 3: ("c", "d", "unchanged"),
                   4: ("e", "f", "unchanged")}
    partial = rewrites.update_guarding_all_null(df, {"name": None}, ["name", "description"])
    assert {r["id"]: r["status"] for r in partial.collect()} == {1: "restored", 2: "error", 3: "updated", 4: "updated"}


def test_revert_future_keeps_old_stamps(spark):
    df = spark.createDataFrame([(1, TS(2024, 12, 1), TS(2020, 1, 1)), (2, TS(2030, 1, 1), TS(2020, 1, 1)),
                                (3, None, TS(2020, 1, 1))], "id long, proposed timestamp_ntz, updated_at timestamp_ntz")
    out = rewrites.revert_future(df, "updated_at", F.col("proposed"), stamp("2025-01-01 00:00:00"))
    assert {r["id"]: r["updated_at"] for r in out.collect()} == {1: TS(2024, 12, 1), 2: TS(2020, 1, 1), 3: None}


def test_delete_and_update_treat_null_predicates_apart(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "id long, v long")
    assert rows(rewrites.delete_where(df, F.col("v") > 2), "id") == [(2,), (3,)]
    updated = rewrites.update_where(df, {"v": 0}, F.col("v") > 2)
    assert rows(updated, "id", "v") == [(1, 0), (2, None), (3, 1)]


def test_insert_values_by_position_and_by_column_list(spark):
    store = TableStore.for_job(spark, "insert_test")
    store.write("profiles", spark.createDataFrame([(7, "M", None, None, None, None, False)], SPECS["profiles"].schema))
    changes.insert_values(store, "profiles", [(8, "W", None, None, None, None, None)])
    out = changes.insert_values(store, "profiles", [(9, "M")], ["user_id", "gender"])
    got = {r["user_id"]: r["is_active"] for r in out.collect()}
    assert got == {7: False, 8: None, 9: True}
    store.write("catalogs", spark.createDataFrame([(0, "zero"), (41, "x")], "id long, name string"))
    out = changes.insert_values(store, "catalogs", [("a",), ("b",)], ["name"])
    assert rows(out, "id", "name") == [(0, "zero"), (41, "x"), (42, "a"), (43, "b")]


def test_change_keys_cascades_only_where_declared(spark):
    store = TableStore.for_job(spark, "cascade_test")
    users = spark.createDataFrame([(1000, "a"), (5, "b")], "id long, firstname string")
    profiles = spark.createDataFrame([(1000, "M", None, None, None, None, True), (5, "W", None, None, None, None, True)],
                                     SPECS["profiles"].schema)
    messages = spark.createDataFrame([(1, 1000, 1000, "", None, None), (2, 5, 1000, "", None, None)],
                                     SPECS["messages"].schema)
    key_map = spark.createDataFrame([(1000, 2000)], "old_id long, new_id long")
    cascaded, report = changes.change_keys(store, "users", users, {"profiles": profiles, "messages": messages}, key_map)
    assert rows(cascaded, "user_id") == [(5,), (2000,)]
    assert rows(report, "column_name", "rows") == [("from_user_id", 1), ("to_user_id", 2)]
    assert rows(store.read("users"), "id") == [(5,), (2000,)]


def test_strict_load_fails_before_any_write(spark):
    store = TableStore.for_job(spark, "strict_test")
    products = spark.createDataFrame([(1, "Fan", None, None, 1, None, None)], SPECS["products"].schema)
    store.write("products", products)
    # Made-up batch: one row without any text, one naming an unknown catalog.
    batch = spark.createDataFrame([(10, None, None, None, None, None, None), (11, "Lamp", None, None, 99, None, None),
                                   (12, "Desk", "", None, 1, None, None)], SPECS["products"].schema)
    batch = batch.withColumnRenamed("id", "source_id")
    catalogs = spark.createDataFrame([(1, "Fans")], "id long, name string")
    with pytest.raises(ValueError):
        changes.audited_load(store, "products", batch, {"catalogs": catalogs}, [F.asc("source_id")], "2025-01-01", strict=True)
    assert store.versions("products") == 1 and store.versions("logs") == 0
    log = changes.audited_load(store, "products", batch, {"catalogs": catalogs}, [F.asc("source_id")], "2025-01-01")
    assert rows(log, "index_number", "name") == [(2, "Desk")]
    assert rows(store.read("products_rejected"), "source_id") == [(10,), (11,)]
    assert store.read("products").where(F.col("id") == 2).first()["created_at"] == TS(2025, 1, 1)


def test_assignments_read_the_old_row(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5)], "id long, a long, b long")
    swapped = rewrites.update_where(df, {"a": F.col("b"), "b": F.col("a")})
    assert rows(swapped, "id", "a", "b") == [(1, 20, 10), (2, 5, None)]
