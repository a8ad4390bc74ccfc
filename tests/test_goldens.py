"""Small made-up site tables with hand-worked results, including edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relata.functions.numbers import fibonacci
from relata.plans import audit, chess, maintenance, messaging, people, shop
from relata.sources.specs import SPECS
from relata.sources.store import TableStore

D = dt.date
TS = dt.datetime


def user(i, first="Ann", last="Lee", email=None):
    return (i, first, last, email, None, None, None, None)


@pytest.fixture
def site(spark, tmp_path):
    """Write made-up tables into a fresh data folder and return its path."""

    def make(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make


BIRTHDAYS = [D(1971, 3, 31), D(2001, 7, 1), D(1966, 11, 30), D(1979, 7, 15), D(2003, 1, 2)]


def profiles_of(birthdays, genders=None):
    genders = genders or ["M"] * len(birthdays)
    return [(i + 1, genders[i], b, None, None, None, True) for i, b in enumerate(birthdays)]


def test_ages_and_their_mean(spark, site):
    d = site(profiles=profiles_of(BIRTHDAYS + [None]))
    ages = {r["user_id"]: r["age"] for r in people.age_years_column(spark, d, as_of="2021-06-30").collect()}
    assert ages == {1: 50, 2: 19, 3: 54, 4: 41, 5: 18, 6: None}
    avg = people.average_user_age(spark, d, as_of="2021-06-30").first()["avg_age"]
    assert str(avg) == "36.4000"


def test_29_february_is_reached_on_1_march(spark, site):
    d = site(profiles=profiles_of([D(2000, 2, 29), D(2000, 2, 29)]))
    before = people.age_years_column(spark, d, as_of="2021-02-28").first()["age"]
    after = people.age_years_column(spark, d, as_of="2021-03-01").first()["age"]
    assert (before, after) == (20, 21)
    weekdays = people.birthday_weekdays(spark, d, year=2021).collect()
    assert [(r["weekday"], r["birthdays"]) for r in weekdays] == [("Sunday", 2)]


def test_birthday_weekdays_in_2022(spark, site):
    d = site(profiles=profiles_of(BIRTHDAYS))
    got = {r["weekday"]: r["birthdays"] for r in people.birthday_weekdays(spark, d, year=2022).collect()}
    assert got == {"Thursday": 1, "Friday": 2, "Wednesday": 1, "Sunday": 1}


def test_months_match_ignoring_case_and_spaces(spark, site):
    d = site(profiles=profiles_of(BIRTHDAYS + [None]))
    got = sorted(r["user_id"] for r in people.birthdays_in_months(spark, d, months=[" July", "NOVEMBER "]).collect())
    assert got == [2, 3, 4]


def test_top_sender_with_a_tie_and_a_copy(spark, site):
    # Made-up messages: user 8 writes most to user 12; to user 7 there is a tie between 9 and 4.
    rows = [(i, s, 12, "hi", TS(2020, 1, i), None) for i, s in enumerate([30, 8, 8, 30, 19, 8, 12], start=1)]
    rows += [(10, 9, 7, "x", None, None), (11, 4, 7, "y", None, None), (11, 4, 7, "y", None, None)]
    d = site(messages=rows)
    assert tuple(messaging.top_sender_to_user(spark, d, user_id=12).first()) == (8, 3)
    per = {r["to_user_id"]: (r["from_user_id"], r["messages"]) for r in messaging.top_sender_per_recipient(spark, d).collect()}
    assert per == {12: (8, 3), 7: (4, 1)}
    assert messaging.top_sender_to_user(spark, d, user_id=99).count() == 0


def test_daypart_boundaries(spark, site):
    rows = [(h, 1, 2, "", TS(2024, 1, 1, h, 59), None) for h in (0, 5, 6, 11, 12, 17, 18, 23)]
    rows.append((99, 1, 2, "", None, None))
    d = site(messages=rows)
    got = {r["id"]: r["daypart"] for r in messaging.daypart_labels(spark, d).collect()}
    assert got[5] == "Доброй ночи" and got[6] == "Доброе утро" and got[17] == "Добрый день"
    assert got[18] == "Добрый вечер" and got[23] == "Добрый вечер" and got[99] is None


def test_calendar_ignores_other_months_and_repeats(spark, site):
    days = [D(2021, 1, 31), D(2021, 2, 3), D(2021, 2, 3), D(2021, 2, 28), D(2021, 3, 1)]
    rows = [(i, 6, 1, "", TS(x.year, x.month, x.day, 10), None) for i, x in enumerate(days)]
    d = site(messages=rows)
    cal = messaging.calendar_presence(spark, d, user_id=6, year=2021, month=2).collect()
    assert len(cal) == 28
    assert sorted(r["day"].day for r in cal if r["has_record"] == 1) == [3, 28]


def test_wins_from_either_seat(spark, site):
    # Made-up games: user 20 wins once from each seat; a draw, an open game and a wrong outcome count for nobody.
    games = [(1, 20, 21, "1"), (2, 21, 20, "1"), (3, 22, 20, "2"), (4, 20, 22, "2"), (5, 23, 24, "0"), (6, 24, 23, None), (7, 21, 23, "3")]
    d = site(games=[(i, a, b, o, None) for i, a, b, o in games])
    got = {r["user_id"]: r["wins"] for r in chess.wins_per_player(spark, d).collect()}
    assert got == {20: 2, 21: 1, 22: 1}


def test_game_lengths_and_products(spark, site):
    times = {1: [0.5, 2.25, 4.0], 2: [8.0], 7: [1.5, 3.0], 12: [0.0, -2.0, None]}
    moves = [(g * 100 + i, "e4", i + 1, g, True, s, None) for g, ss in times.items() for i, s in enumerate(ss)]
    games = [(i, 1, 2, "1", None) for i in range(1, 11)]
    d = site(games=games, moves=moves)
    lengths = {r["game_id"]: r["seconds"] for r in chess.game_lengths(spark, d).collect()}
    assert lengths == {1: 6.75, 2: 8.0, 7: 4.5}
    products = {r["game_id"]: r["product"] for r in chess.column_product(spark, d).collect()}
    assert {g: round(p, 9) for g, p in products.items()} == {1: 4.5, 2: 8.0, 7: 4.5, 12: 0.0}


def test_products_skip_null_and_keep_signs(spark):
    from relata.operators.aggregates import product_by

    df = spark.createDataFrame([(1, 2.0), (1, 7.0), (1, 0.5), (1, None), (2, -3.0), (2, 2.0)], "g long, v double")
    got = {r["g"]: r["product"] for r in product_by(df, "g", F.col("v")).collect()}
    assert {g: round(p, 9) for g, p in got.items()} == {1: 7.0, 2: -6.0}


def test_zero_last_and_list_order(spark, site):
    stock = [(i + 1, 1, 1, v, None, None) for i, v in enumerate([31, 0, 4, 18, 0, 4, 90])] + [(8, 1, 1, None, None, None)]
    d = site(storehouses_products=stock, users=[user(i) for i in range(1, 6)])
    order = [r["value"] for r in sorted(shop.stock_zero_last(spark, d).collect(), key=lambda r: r["position"])]
    assert order == [None, 4, 4, 18, 31, 90, 0, 0]
    listed = sorted(people.users_by_id_list(spark, d, ids=[4, 2, 5, 4]).collect(), key=lambda r: r["position"])
    assert [(r["id"], r["position"]) for r in listed] == [(4, 1), (2, 2), (5, 3)]


def test_distinct_first_names_fold_case(spark, site):
    names = ["Ann", "ann", "ANN", "Bob", None, None, "Ёлка", "ёлка", " Ann"]
    d = site(users=[user(i, n) for i, n in enumerate(names, start=1)])
    got = sorted(people.distinct_first_names(spark, d).collect(), key=lambda r: r["position"])
    assert [(r["firstname"], r["position"]) for r in got] == [(None, 1), (" Ann", 2), ("ANN", 3), ("Bob", 4), ("Ёлка", 5)]


def test_likes_by_gender_tie_goes_to_man(spark, site):
    profiles = profiles_of([None] * 4, ["M", " m", "W", "w "])
    likes = [(i, u, 1, None) for i, u in enumerate([1, 2, 3, 4, 9], start=1)]
    d = site(profiles=profiles, likes=likes)
    assert tuple(people.top_liking_gender(spark, d).first()) == ("Man", 2)


def test_flag_minors_keeps_others(spark, site):
    profiles = [(1, "M", D(2010, 1, 1), None, None, None, True), (2, "W", D(1990, 1, 1), None, None, None, None),
                (3, "W", None, None, None, None, False), (4, "M", D(2002, 12, 24), None, None, None, True)]
    d = site(profiles=profiles)
    got = {r["user_id"]: r["is_active"] for r in maintenance.flag_minor_profiles(spark, d, as_of="2020-12-23").collect()}
    assert got == {1: False, 2: None, 3: False, 4: False}


def test_retain_newest_with_ties_and_nulls(spark, site):
    stamps = [TS(2018, 1, d) for d in (3, 9, 9, 1)] + [None]
    rows = [(i + 1, 1, 2, "", s, None) for i, s in enumerate(stamps)]
    d = site(messages=rows + rows[:2])
    kept = maintenance.retain_newest_messages(spark, d, n=3)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3]
    top = messaging.newest_messages(spark, d, k=5).collect()
    assert [r["id"] for r in sorted(top, key=lambda r: r["position"])] == [2, 3, 1, 4, 5]


def test_fibonacci_values_and_overflow(spark):
    df = spark.createDataFrame([(n,) for n in (None, -1, 0, 1, 2, 10, 92)], "n long")
    got = [r["f"] for r in df.select(fibonacci(F.col("n")).alias("f")).collect()]
    assert got == [0, 0, 0, 1, 1, 55, 7540113804746346429]
    with pytest.raises(Exception):
        spark.createDataFrame([(93,)], "n long").select(fibonacci(F.col("n"))).collect()


def test_audit_log_numbers_tables_in_order(spark, site):
    users = [user(i, f"u{i}") for i in (3, 7)]
    d = site(users=users, catalogs=[(6, "Lamps")], products=[(8, "Fan", None, None, 6, None, None)])
    log = sorted(audit.audit_inserts(spark, d, as_of="2020-12-31 00:00:00").collect(), key=lambda r: r["id"])
    assert [(r["id"], r["table_name"], r["index_number"]) for r in log] == [
        (1, "users", 3), (2, "users", 7), (3, "catalogs", 6), (4, "products", 8)]


def test_generated_users_start_after_truncate(spark, site):
    d = site(users=[user(i) for i in range(1, 7)])
    store = TableStore.for_job(spark, "generate_golden")
    log = audit.generate_audited_users(spark, d, n=100, store=store)
    assert sorted(r["index_number"] for r in log.collect()) == list(range(1, 101))
    assert sorted(r["id"] for r in store.read("users").collect()) == list(range(1, 101))


def test_collation_folds_accents_when_asked(spark, site):
    # Made-up names and addresses that differ only by case, accents and spaces.
    names = ["José", "jose", "JOSE", "Ёлка", "Елка", None]
    d = site(users=[user(i, n, email=e) for i, (n, e) in enumerate(
        zip(names, ["Ana@x.org", "ana@x.org ", "Ána@x.org", None, None, None]), start=1)])
    default = sorted(people.distinct_first_names(spark, d).collect(), key=lambda r: r["position"])
    assert [r["firstname"] for r in default] == [None, "JOSE", "José", "Елка", "Ёлка"]
    folded = sorted(people.distinct_first_names(spark, d, collation="UNICODE_CI_AI").collect(),
                    key=lambda r: r["position"])
    assert [r["firstname"] for r in folded] == [None, "JOSE", "Ёлка"]
    from relata.plans import checks

    assert [tuple(r) for r in checks.duplicate_emails(spark, d).collect()] == [("ana@x.org", 2, 1)]
    accents = checks.duplicate_emails(spark, d, collation="UNICODE_CI_AI").collect()
    assert [(r["users"], r["first_id"]) for r in accents] == [(3, 1)]
    assert dict(checks.duplicate_emails(spark, d, collation="UNICODE_CI_AI").dtypes)["email_key"] == "string"


def test_distinct_members_per_group(spark):
    from relata.operators.aggregates import distinct_members_per_group

    pairs = [(4, 11), (4, 12), (4, 11), (5, 11), (9, 13), (9, 14), (9, 15), (9, 13)]
    df = spark.createDataFrame(pairs, "forum_id long, user_id long")
    got = {r["forum_id"]: r["n"] for r in distinct_members_per_group(df, "forum_id", "user_id", "n").collect()}
    assert got == {4: 2, 5: 1, 9: 3}


def test_cohort_counts_and_semi_joins(spark, site):
    # Made-up people: 1 to 3 are men; 2, 5 and 7 are children. 7 owns no media, 8 is an adult who does.
    born = [D(2013, 2, 1) if i in (2, 5, 7) else D(1980, 6, 6) for i in range(1, 9)]
    media = [(100 + u, 1, u, None, f"f{u}.png", 1, None, None, None) for u in (2, 5, 8)]
    given = [(1, 102), (4, 102), (6, 105), (3, 108), (2, 108), (1, 108)]
    likes = [(i, u, m, None) for i, (u, m) in enumerate(given, start=1)]
    orders = [(i, u, None, None) for i, u in enumerate([7, 3, 3, 7, 8, 99], start=1)]
    users = [user(i) for i in range(1, 9)]
    d = site(profiles=profiles_of(born, ["M"] * 3 + ["W"] * 5), media=media, likes=likes, users=users, shop_orders=orders)
    assert people.likes_received_by_young(spark, d, as_of="2020-12-31").first()["likes"] == 3
    assert sorted(r["id"] for r in people.users_with_orders(spark, d).collect()) == [3, 7, 8]
    assert tuple(people.top_liking_gender(spark, d).first()) == ("Man", 4)


def test_integrity_reports(spark, site):
    """Made-up tables with one fault of each kind; the tables without rows must not disturb."""
    from relata.plans import checks

    stamp = TS(2024, 1, 1)
    tables = {name: [] for name in SPECS} | {
        "users": [user(1, "x" * 51, email="a@x.org"), user(2), user(3)],
        "profiles": [(1, "M", None, 77, None, None, None), (9, "m", None, None, None, "y" * 101, True)],
        "messages": [(1, 2, 2, "", stamp, None), (2, 2, 8, "", stamp, None), (3, 1, 2, "", stamp, None)],
        "media": [(5, None, 1, None, "f", 1, m, None, None) for m in ('{"a":1,"a":2}', '{"a":1} x', "1 2", "", None)],
        "friend_requests": [(1, 2, "pending", stamp, None)],
    }
    d = site(**tables)
    missing = {(r[0], r[1]): r[2] for r in checks.missing_required(spark, d).collect() if r[2]}
    assert missing == {("profiles", "is_active"): 1, ("media", "media_type_id"): 5}
    orphans = {(r[0], r[1]): r[2] for r in checks.orphan_references(spark, d).collect() if r[2]}
    assert orphans == {("profiles", "user_id"): 1, ("profiles", "photo_id"): 1, ("messages", "to_user_id"): 1}
    broken = {r[0]: r[1] for r in checks.domain_violations(spark, d).collect() if r[1]}
    assert broken == {"gender_enum": 1, "hometown_len": 1, "status_enum": 1, "metadata_json": 3, "firstname_len": 1}
    # User 2 is named by three messages, one of them twice, and by a request; nobody names user 3.
    assert [tuple(r) for r in checks.restrict_user_delete(spark, d).collect()] == [(2, 4)]


def test_listings_and_lookups(spark, site):
    users = [user(1, "Bo", "Ray"), user(2, "Al", "Ray"), user(3, None, "Ray"), user(4, "Cy", None), user(5, "Al", "Ray"), user(6, "Di", "Orr")]
    media = [(50, 1, 6, None, "cat.png", 1, None, None, None), (51, 1, 99, None, "lost.png", 1, None, None, None)]
    likes = [(1, 4, 50, None), (2, 4, 51, None), (3, 98, 50, None), (4, 6, 50, None), (5, 6, 52, None)]
    products = [(1, "Lamp", None, None, 7, None, None), (2, None, "x", None, 8, None, None), (3, "Rug", None, None, None, None, None)]
    d = site(users=users, media=media, likes=likes, products=products, catalogs=[(7, None), (9, "Unused")])
    listed = sorted(people.sorted_user_listing(spark, d).collect(), key=lambda r: r["position"])
    assert [r["id"] for r in listed] == [4, 6, 3, 1, 2, 5]
    found = sorted(tuple(r) for r in people.like_details(spark, d).collect())
    assert found == [(1, "Cy", None, "cat.png", "Di", "Orr"), (4, "Di", "Orr", "cat.png", "Di", "Orr")]
    assert [tuple(r) for r in shop.product_catalog_view(spark, d).collect()] == [(1, "Lamp", None)]


def test_stale_requests_expire_after_the_wait(spark, site):
    now, old, edge = TS(2024, 4, 10), TS(2024, 3, 30), TS(2024, 3, 31)
    rows = [(1, 2, " Requested", old, None), (1, 3, "requested", edge, None), (1, 4, "approved", old, old), (1, 5, None, old, None), (1, 6, "requested", None, None)]
    found = maintenance.expire_stale_requests(spark, site(friend_requests=rows), as_of="2024-04-10 00:00:00", wait_days=10)
    got = {r["target_user_id"]: (r["status"], r["updated_at"]) for r in found.collect()}
    assert got == {2: ("declined", now), 3: ("requested", None), 4: ("approved", old), 5: (None, None), 6: ("requested", None)}


def test_logging_jobs_share_one_log(spark, site):
    d = site(users=[user(4, "a")], catalogs=[(6, "Lamps")], products=[])
    store = TableStore.for_job(spark, "shared_log")
    assert audit.generate_audited_users(spark, d, n=3, store=store).count() == 3
    assert sorted(r["id"] for r in audit.audit_inserts(spark, d, store=store).collect()) == [4, 5]
    assert audit.generate_audited_users(spark, d, n=2, store=store).count() == 2
    assert sorted(r["id"] for r in store.read("logs").collect()) == list(range(1, 8))
