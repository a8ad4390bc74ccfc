"""Operators against brute-force Python on small random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relata.operators import aggregates, rewrites
from relata.operators.ordering import number_rows, top_k_distinct

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
STAMPS = st.one_of(st.none(), st.integers(0, 20).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 5)), max_size=40),
       st.integers(1, 5))
def test_number_rows_matches_sorting(spark, rows, partitions):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, a long, b long")
    order = [F.desc_nulls_last("a"), F.asc("b"), F.asc("id")]
    got = {r["id"]: r["pos"] for r in number_rows(df, order, "pos", start=100, partitions=partitions).collect()}
    expected = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    assert got == {r[0]: 101 + i for i, r in enumerate(expected)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 25), STAMPS), max_size=40), st.integers(1, 12))
def test_top_k_distinct_matches_brute_force(spark, rows, k):
    # Copies share their id, so every id keeps the stamp it first appears with.
    first = {}
    for i, s in rows:
        first.setdefault(i, s)
    data = [(i, first[i]) for i, _ in rows]
    df = spark.createDataFrame(data, "id long, created_at timestamp_ntz")
    order = [F.desc_nulls_last("created_at"), F.asc("id")]
    got = [r["id"] for r in top_k_distinct(df, "id", order, k).orderBy(*order).collect()]
    distinct = sorted(set(data), key=lambda r: (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[0]))
    assert got == [r[0] for r in distinct[:k]]


REQUEST = st.tuples(st.integers(1, 3), st.integers(1, 3), st.sampled_from([None, "a", "b"]), STAMPS, STAMPS)


@SETTINGS
@given(st.lists(REQUEST, max_size=15), st.lists(REQUEST, max_size=15))
def test_upsert_matches_brute_force(spark, current, batch):
    schema = "i long, t long, status string, requested_at timestamp_ntz, updated_at timestamp_ntz"
    stamp = F.coalesce(F.col("updated_at"), F.col("requested_at"))
    merged = rewrites.upsert_newest(
        spark.createDataFrame(current, schema), spark.createDataFrame(batch, schema), ["i", "t"], stamp, [F.col("status")]
    )
    got = {(r["i"], r["t"]): tuple(r) for r in merged.collect()}

    def rank(row, side):
        low = dt.datetime.min
        s = row[4] or row[3]
        return (s is not None, s or low, side, row[2] is not None, row[2] or "", row[3] is not None, row[3] or low,
                row[4] is not None, row[4] or low)

    best = {}
    for side, rows in ((0, current), (1, batch)):
        for row in rows:
            key = row[:2]
            if key not in best or rank(row, side) > best[key][0]:
                best[key] = (rank(row, side), row)
    assert got == {k: v[1] for k, v in best.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6)), max_size=50))
def test_top_member_per_group_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "g long, m long") if pairs else spark.createDataFrame([], "g long, m long")
    got = {r["g"]: (r["m"], r["n"]) for r in aggregates.top_member_per_group(df, "g", "m", "n").collect()}
    counts = {}
    for g, m in pairs:
        counts[(g, m)] = counts.get((g, m), 0) + 1
    expected = {}
    for (g, m), n in counts.items():
        if g not in expected or (n, -m) > (expected[g][1], -expected[g][0]):
            expected[g] = (m, n)
    assert got == expected


DATES = st.dates(min_value=dt.date(1930, 1, 1), max_value=dt.date(2031, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=30), st.integers(1990, 2030))
def test_dates_match_python(spark, pairs, year):
    from relata.functions.dates import completed_years, same_day_in_year

    df = spark.createDataFrame(pairs, "birth date, as_of date")
    got = df.select(
        completed_years(F.col("birth"), F.col("as_of")).alias("age"), same_day_in_year(F.col("birth"), year).alias("moved")
    ).collect()
    import calendar

    for (birth, as_of), row in zip(pairs, got):
        assert row["age"] == as_of.year - birth.year - ((as_of.month, as_of.day) < (birth.month, birth.day))
        day = min(birth.day, calendar.monthrange(year, birth.month)[1])
        assert row["moved"] == dt.date(year, birth.month, day)


STAMP_TEXT = st.one_of(
    st.builds(lambda d, m, y, h, mi, pad: f"{pad}{d}.{m}.{y} {h}:{mi:02d}{pad}",
              st.integers(0, 32), st.integers(0, 13), st.integers(1999, 2031), st.integers(0, 25), st.integers(0, 61),
              st.sampled_from(["", " ", "  "])),
    st.text(alphabet="0123456789.: -", max_size=18),
    st.none(),
)


@SETTINGS
@given(st.lists(STAMP_TEXT, min_size=1, max_size=30))
def test_legacy_stamps_match_python(spark, texts):
    import re

    from relata.functions.dates import parse_legacy_stamp

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_legacy_stamp(F.col("s"))).collect()]
    for text, value in zip(texts, got):
        match = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})", text.strip()) if text else None
        try:
            want = dt.datetime(*(int(match.group(i)) for i in (3, 2, 1, 4, 5))) if match else None
        except ValueError:
            want = None
        assert value == want, text


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.text("ab", max_size=2))), max_size=20),
       st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.text("ab", max_size=2))), max_size=20))
def test_compare_tables_matches_counter(spark, left, right):
    from collections import Counter

    from relata.plans.transfer import compare_tables

    schema = "k long, v string"
    got = compare_tables(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema))
    assert got == (len(left), len(right), True, Counter(left) == Counter(right))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "A ", " a", "b", "B"])), max_size=25))
def test_later_duplicates_match_brute_force(spark, keys):
    from relata.functions.text import email_key
    from relata.operators.integrity import later_duplicates

    rows = [(i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id long, email string")
    got = {r["id"]: r["dup"] for r in later_duplicates(df, email_key(F.col("email")), "id", "dup").collect()}
    folded = {i: (k.strip().lower() if k is not None else None) for i, k in rows}
    want = {i: k is not None and any(j < i and folded[j] == k for j in folded) for i, k in folded.items()}
    assert got == want


SMALL = st.one_of(st.none(), st.integers(0, 2))


@SETTINGS
@given(st.lists(st.tuples(SMALL, SMALL, st.booleans()), min_size=1, max_size=20), SMALL)
def test_trigger_updates_match_brute_force(spark, rows, new_value):
    from relata.functions.dates import stamp

    old = dt.datetime(2020, 1, 1)
    now = dt.datetime(2025, 1, 1)
    data = [(i, a, b, hit, old) for i, (a, b, hit) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, a long, b long, hit boolean, updated_at timestamp_ntz")
    touched = rewrites.update_touching(df, {"a": new_value}, F.col("hit"), "updated_at", stamp(now))
    got = {r["id"]: (r["a"], r["updated_at"]) for r in touched.collect()}
    assert got == {i: ((new_value, now if a != new_value else old) if hit else (a, old)) for i, a, _, hit, _ in data}

    guarded = rewrites.update_guarding_all_null(df, {"a": new_value}, ["a", "b"], F.col("hit"))
    got = {r["id"]: (r["a"], r["status"]) for r in guarded.collect()}
    for i, a, b, hit, _ in data:
        if not hit:
            assert got[i] == (a, "unchanged")
        elif new_value is None and b is None:
            assert got[i] == (a, "error" if a is None else "restored")
        else:
            assert got[i] == (new_value, "updated")

    proposed = F.when(F.col("a").isNotNull(), F.lit(dt.datetime(2024, 1, 1)) + F.expr("make_interval(a, 0, 0, 0, 0, 0, 0)"))
    reverted = rewrites.revert_future(df, "updated_at", proposed.cast("timestamp_ntz"), stamp(now))
    got = {r["id"]: r["updated_at"] for r in reverted.collect()}
    for i, a, _, _, _ in data:
        want = None if a is None else dt.datetime(2024 + a, 1, 1)
        assert got[i] == (old if want is not None and want > now else want)


@SETTINGS
@given(st.integers(1, 8), st.integers(1, 8), st.sets(st.integers(1, 8), max_size=3))
def test_moves_conserve_rows_and_keys(spark, n_source, n_target, moving):
    source = spark.createDataFrame([(i, f"s{i}") for i in range(1, n_source + 1)], "id long, name string")
    target = spark.createDataFrame([(i, f"t{i}") for i in range(1, n_target + 1)], "id long, name string")
    moved = {i for i in moving if i <= n_source}
    new_source, new_target = rewrites.move_rows(
        source, target, F.col("id").isin(sorted(moved)) if moved else F.lit(False), "id", n_source, -n_source
    )
    src, tgt = [r["name"] for r in new_source.collect()], [r["name"] for r in new_target.collect()]
    assert sorted(src + tgt) == sorted([f"s{i}" for i in range(1, n_source + 1)] + [f"t{i}" for i in range(1, n_target + 1)])
    assert sorted(tgt) == sorted([f"t{i}" for i in range(1, n_target + 1)] + [f"s{i}" for i in moved])
    rewrites.assert_unique(new_target, "id")
    rewrites.assert_unique(new_source, "id")
