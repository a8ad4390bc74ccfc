"""Quarantine rules of the loads on made-up raw rows."""

import datetime as dt
from decimal import Decimal

import pytest

from relata.plans import loads
from relata.sources.specs import SPECS
from relata.sources.store import TableStore

TS = dt.datetime


@pytest.fixture
def site(spark, tmp_path):
    def make(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make


def checks_of(store, table):
    return sorted((r["check"], r["id"] if "id" in r else None) for r in store.quarantine(table).collect())


def test_social_rules(spark, site):
    # Made-up accounts: addresses differ only by case and spaces, phones repeat.
    users = [(1, "A", "B", "a@x.org", None, 100, None, None), (2, "C", "D", " A@X.org ", None, 200, None, None),
             (3, "E", "F", None, None, 100, None, None), (4, "G", "H", None, None, None, None, None)]
    profiles = [(1, " m", None, None, None, None, True), (2, "X", None, None, None, None, True),
                (3, None, None, 77, None, None, True), (9, "W", None, None, None, None, True),
                (4, "W", None, 5, None, None, None)]
    media = [(5, 1, 1, None, "a.png", 1, '{"w": 1}', None, None), (6, 1, 9, None, "b.png", 1, None, None, None),
             (7, 1, 2, None, "c.png", 1, '{"w": ', None, None)]
    messages = [(1, 1, 2, "hi", None, None), (1, 1, 2, "hi", None, None), (2, 9, 1, "x", None, None)]
    likes = [(1, 1, 5, None), (2, 1, 99, None), (3, 9, 5, None)]
    t = TS(2024, 1, 1)
    requests = [(1, 2, "requested", t, None), (1, 2, "Approved ", t, TS(2024, 2, 1)), (1, 2, "Approved ", t, TS(2024, 2, 1)),
                (2, 2, "approved", t, None), (3, 4, "pending", t, None), (4, 3, None, None, None)]
    d = site(users=users, profiles=profiles, media=media, messages=messages, likes=likes, friend_requests=requests)
    store = TableStore.for_job(spark, "social_rules")
    report = {r[0]: r[1:] for r in loads.social_tables(spark, d, store)}
    assert report["users"] == (4, 2, 2, 0)
    assert checks_of(store, "users") == [("duplicate_email", 2), ("duplicate_phone", 3)]
    assert sorted(r["check"] for r in store.quarantine("profiles").collect()) == [
        "gender_domain", "unknown_photo", "unknown_user"]
    assert report["messages"] == (3, 1, 1, 1)
    assert checks_of(store, "media") == [("metadata_json", 7), ("unknown_owner", 6)]
    assert checks_of(store, "likes") == [("unknown_media", 2), ("unknown_user", 3)]
    assert report["friend_requests"] == (6, 2, 2, 2)
    assert sorted(r["check"] for r in store.quarantine("friend_requests").collect()) == ["self_request", "status_domain"]
    kept = store.read("friend_requests").collect()
    assert sorted((r["initiator_user_id"], r["status"]) for r in kept) == [(1, "Approved "), (4, None)]


def test_shop_rules(spark, site):
    catalogs = [(1, "Storage drives"), (2, "storage drives"), (3, "Board games"), (4, "Board games "),
                (5, "  Desk lamps"), (6, "Desk lamps"), (7, None), (8, None)]
    products = [(1, None, None, None, 1, None, None), (2, "", None, None, None, None, None),
                (3, "Fan", None, Decimal("-1.00"), 1, None, None), (4, "Lamp", "x", Decimal("10.00"), -2, None, None)]
    stock = [(1, 1, 1, 0, None, None), (2, -1, 1, 1, None, None), (3, 1, 1, None, None, None)]
    orders = [(1, -5, None, None), (2, None, None, None)]
    d = site(catalogs=catalogs, products=products, storehouses_products=stock, shop_orders=orders)
    store = TableStore.for_job(spark, "shop_rules")
    report = {r[0]: r[1:4] for r in loads.shop_tables(spark, d, store)}
    assert checks_of(store, "catalogs") == [("name_prefix_duplicate", 2), ("name_prefix_duplicate", 4)]
    assert checks_of(store, "products") == [("all_null_text", 1), ("catalog_id_unsigned", 4), ("price_unsigned", 3)]
    assert report["storehouses_products"] == (3, 2, 1) and report["shop_orders"] == (2, 1, 1)


def test_chess_rules(spark, site):
    users = [(i, "A", "B", None, None, None, None, None) for i in (1, 2, 3)]
    games = [(1, 1, 2, "1", None), (2, 1, 1, "0", None), (3, 1, 9, "2", None), (4, 2, 3, "3", None),
             (5, 3, 1, None, None)]
    moves = [(1, "e4", 1, 1, True, 1.5, None), (2, "e5", 2, 3, False, 2.0, None), (3, "d4", 1, 2, True, -1.0, None),
             (4, "c4", 1, 5, True, None, None)]
    d = site(users=users, games=games, moves=moves)
    store = TableStore.for_job(spark, "chess_rules")
    report = {r[0]: r[1:4] for r in loads.chess_tables(spark, d, store)}
    assert checks_of(store, "games") == [("outcome_domain", 4), ("unknown_player2", 3)]
    assert checks_of(store, "moves") == [("seconds_unsigned", 3), ("unknown_game", 2)]
    assert report == {"games": (5, 3, 2), "moves": (4, 2, 2)}


def test_quarantined_rows_carry_table_and_rule(spark, site):
    users = [(i, "A", "B", None, None, None, None, None) for i in (1, 2)]
    games = [(1, 1, 2, "1", None), (2, 1, 9, "3", None)]
    d = site(users=users, games=games, moves=[(1, "e4", 1, 2, True, 1.0, None)])
    store = TableStore.for_job(spark, "quarantine_columns")
    loads.chess_tables(spark, d, store)
    rows = store.quarantine("games").collect()
    assert [(r["id"], r["table_name"], r["check"]) for r in rows] == [(2, "games", "unknown_player2")]
    assert store.read("games").columns == SPECS["games"].column_names
