import datetime as dt

import pytest

from relata.plans import club as c
from tests.oracle import assert_matches

CASES = [
    (c.forum_participants, c.FORUM_PARTICIPANTS_SQL),
    (c.forum_posts_view, c.FORUM_POSTS_VIEW_SQL),
    (c.flight_city_names, c.FLIGHT_CITY_NAMES_SQL),
    (c.stock_worth, c.STOCK_WORTH_SQL),
    (c.activity_retention, c.ACTIVITY_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_city_labels_ignore_case(spark, tmp_path):
    spark.createDataFrame([("oslo", "Осло"), ("OSLO", None), ("rome", "Рим")], "label string, name string").write.parquet(
        f"{tmp_path}/cities.parquet"
    )
    flights = [(7, "Rome", "ROME"), (3, "oslo", "rome"), (5, None, "rome"), (6, "rome", "rome ")]
    spark.createDataFrame(flights, "id long, from string, to string").write.parquet(f"{tmp_path}/flights.parquet")
    found = sorted(tuple(r) for r in c.flight_city_names(spark, str(tmp_path)).collect())
    assert found == [(3, None, "Рим", 1), (7, "Рим", "Рим", 2)]


def test_months_since_the_first(spark, tmp_path):
    day = dt.datetime
    for table, columns in c.ACTIVITIES.items():
        schema = ", ".join(f"{name} long" for name in columns) + ", created_at timestamp_ntz"
        rows = {
            "likes": [(1, day(2023, 11, 30)), (1, day(2024, 2, 1)), (1, day(2024, 2, 9)), (2, None), (None, day(2024, 1, 1))],
            "games": [(1, 2, day(2024, 2, 3)), (3, 3, day(2026, 1, 1))],
        }.get(table, [])
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    found = sorted(tuple(r) for r in c.activity_retention(spark, str(tmp_path)).collect())
    assert found == [(dt.date(2023, 11, 1), 0, 1), (dt.date(2023, 11, 1), 3, 1), (dt.date(2024, 2, 1), 0, 1)]
