import pytest

from relata.plans import chess, people, shop
from tests.oracle import assert_matches

CASES = [
    (people.age_years_column, people.AGE_YEARS_COLUMN_SQL, [("user_id", "bigint"), ("age", "int")]),
    (people.average_user_age, people.AVERAGE_USER_AGE_SQL, [("avg_age", "decimal(14,4)")]),
    (people.birthday_weekdays, people.BIRTHDAY_WEEKDAYS_SQL, [("weekday", "string"), ("birthdays", "bigint")]),
    (people.birthdays_in_months, people.BIRTHDAYS_IN_MONTHS_SQL, [("user_id", "bigint"), ("birthday", "date")]),
    (people.distinct_first_names, people.DISTINCT_FIRST_NAMES_SQL, [("firstname", "string"), ("position", "int")]),
    (people.sorted_user_listing, people.SORTED_USER_LISTING_SQL, [("id", "bigint"), ("position", "bigint")]),
    (people.users_by_id_list, people.USERS_BY_ID_LIST_SQL,
     [("id", "bigint"), ("firstname", "string"), ("position", "int")]),
    (people.masked_users_view, people.MASKED_USERS_VIEW_SQL,
     [("id", "bigint"), ("firstname", "string"), ("lastname", "string"), ("email", "string")]),
    (people.top_liking_gender, people.TOP_LIKING_GENDER_SQL, [("gender", "string"), ("likes", "bigint")]),
    (people.likes_received_by_young, people.LIKES_RECEIVED_BY_YOUNG_SQL, [("likes", "bigint")]),
    (people.like_details, people.LIKE_DETAILS_SQL,
     [("like_id", "bigint"), ("liker_firstname", "string"), ("liker_lastname", "string"), ("filename", "string"),
      ("owner_firstname", "string"), ("owner_lastname", "string")]),
    (people.users_with_orders, people.USERS_WITH_ORDERS_SQL,
     [("id", "bigint"), ("firstname", "string"), ("lastname", "string")]),
    (shop.stock_zero_last, shop.STOCK_ZERO_LAST_SQL,
     [("id", "bigint"), ("storehouse_id", "bigint"), ("product_id", "bigint"), ("value", "bigint"),
      ("position", "bigint")]),
    (shop.stock_flags, shop.STOCK_FLAGS_SQL, [("id", "bigint"), ("in_stock", "int")]),
    (shop.log_prices, shop.LOG_PRICES_SQL, [("id", "bigint"), ("ln_price", "double")]),
    (shop.first_products, shop.FIRST_PRODUCTS_SQL, [("id", "bigint"), ("name", "string")]),
    (shop.product_catalog_view, shop.PRODUCT_CATALOG_VIEW_SQL,
     [("product_id", "bigint"), ("products_name", "string"), ("catalogs_name", "string")]),
    (chess.wins_per_player, chess.WINS_PER_PLAYER_SQL, [("user_id", "bigint"), ("wins", "bigint")]),
    (chess.game_seats, chess.GAME_SEATS_SQL, [("user_id", "bigint"), ("seats", "bigint")]),
    (chess.game_lengths, chess.GAME_LENGTHS_SQL, [("game_id", "bigint"), ("seconds", "double")]),
    (chess.column_product, chess.COLUMN_PRODUCT_SQL, [("game_id", "bigint"), ("product", "double")]),
    (chess.fibonacci_column, chess.FIBONACCI_COLUMN_SQL,
     [("id", "bigint"), ("number_move", "bigint"), ("fib", "bigint")]),
    (chess.snapshot_table_as, chess.SNAPSHOT_TABLE_AS_SQL,
     [("id", "bigint"), ("user1_id", "bigint"), ("user2_id", "bigint"), ("outcome", "string"),
      ("created_at", "timestamp_ntz")]),
]


@pytest.mark.parametrize("job,sql,dtypes", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, dtypes):
    df = job(spark, data_dir)
    assert df.dtypes == dtypes
    assert_matches(df, data_dir, sql)
