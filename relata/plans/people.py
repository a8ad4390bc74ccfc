"""Reports about the site's accounts: ages, birthdays, names, likes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import dates
from relata.functions.text import casefold_key, plain_text
from relata.operators import aggregates as agg
from relata.operators.ordering import list_position, number_rows
from relata.sources.tables import read_table


def ages(profiles: DataFrame, as_of) -> DataFrame:
    """user_id and completed years at ``as_of``; NULL birthday gives NULL."""
    return profiles.select(
        "user_id", dates.completed_years(F.col("birthday"), dates.day(as_of)).alias("age")
    )


def age_years_column(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Each profile's age in completed years."""
    return ages(read_table(spark, data_dir, "profiles"), as_of)


def _age_sql(as_of: str = "2025-01-01") -> str:
    d = f"DATE '{as_of}'"
    return (
        f"CAST(year({d}) - year(birthday) - CASE WHEN month({d}) < month(birthday) OR "
        f"(month({d}) = month(birthday) AND day({d}) < day(birthday)) THEN 1 ELSE 0 END AS INTEGER)"
    )


AGE_YEARS_COLUMN_SQL = f"SELECT user_id, {_age_sql()} AS age FROM profiles"


def mean_rounded(values: DataFrame, column: str, places: int = 4) -> DataFrame:
    """The mean of an integer column rounded half up (away from zero) to ``places``.

    Computed exactly from the integer sum and count, so no binary fraction
    can tip a half the wrong way.  Returns one row; NULL when there are no
    values.
    """
    scale = 10**places
    total, count = F.col("_sum"), F.col("_count")
    scaled = F.expr(f"(abs(_sum) * {2 * scale} + _count) div (_count * 2)")
    quotient = F.when(count > 0, F.signum(total).cast("bigint") * scaled)
    out_type = f"decimal({10 + places},{places})"
    return values.agg(
        F.sum(F.col(column).cast("bigint")).alias("_sum"), F.count(F.col(column)).alias("_count")
    ).select((quotient.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(out_type).alias("avg_" + column))


def average_user_age(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Mean completed years of profiles with a known birthday, to 4 places."""
    return mean_rounded(age_years_column(spark, data_dir, as_of), "age")


AVERAGE_USER_AGE_SQL = f"""
WITH a AS (SELECT CAST(sum({_age_sql()}) AS BIGINT) AS s, count(birthday) AS c FROM profiles)
SELECT CAST(CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) * 10000 + c) // (2 * c)) END / 10000.0
            AS DECIMAL(14,4)) AS avg_age FROM a
"""


def birthday_weekdays(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Birthdays per weekday once moved into ``year`` (29 February to the 28th)."""
    profiles = read_table(spark, data_dir, "profiles").where(F.col("birthday").isNotNull())
    moved = dates.same_day_in_year(F.col("birthday"), year)
    return agg.count_by(profiles.select(dates.weekday_name(moved).alias("weekday")), "weekday", "birthdays")


BIRTHDAY_WEEKDAYS_SQL = """
SELECT dayname(make_date(2025, month(birthday),
         CASE WHEN month(birthday) = 2 AND day(birthday) = 29 THEN 28 ELSE day(birthday) END)) AS weekday,
       CAST(count(*) AS BIGINT) AS birthdays
FROM profiles WHERE birthday IS NOT NULL GROUP BY 1
"""


def birthdays_in_months(spark: SparkSession, data_dir: str, months=("may", "august")) -> DataFrame:
    """Profiles whose birthday falls in one of the named months.

    Names become month numbers up front, so the filter is a plain ``IN``.
    """
    wanted = dates.month_numbers(months)
    profiles = read_table(spark, data_dir, "profiles")
    return profiles.where(F.month("birthday").isin(wanted)).select("user_id", "birthday")


BIRTHDAYS_IN_MONTHS_SQL = """
SELECT user_id, birthday FROM profiles WHERE month(birthday) IN (5, 8)
"""


def distinct_first_names(spark: SparkSession, data_dir: str, collation: str | None = None) -> DataFrame:
    """Distinct first names ignoring case, spelled by their smallest stored form.

    NULL forms one group and comes first; then groups follow in code-point
    order of the lower-cased name, or in the order of ``collation`` when one
    is given (``UNICODE_CI_AI`` also folds accents).
    """
    users = read_table(spark, data_dir, "users")
    stored = plain_text(F.col("firstname"), collation)
    groups = users.groupBy(casefold_key(F.col("firstname"), collation).alias("_key")).agg(
        F.min(stored).alias("firstname")
    )
    numbered = number_rows(groups, [F.asc_nulls_first("_key")], "position")
    return numbered.select("firstname", F.col("position").cast("int"))


DISTINCT_FIRST_NAMES_SQL = """
SELECT min(firstname) AS firstname,
       CAST(row_number() OVER (ORDER BY lower(firstname) NULLS FIRST) AS INTEGER) AS position
FROM users GROUP BY lower(firstname)
"""


def sorted_user_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by last name, then first name descending, then id; NULL first."""
    users = read_table(spark, data_dir, "users").select("id", "lastname", "firstname")
    order = [F.asc_nulls_first("lastname"), F.desc_nulls_first("firstname"), F.asc_nulls_first("id")]
    return number_rows(users, order, "position").select("id", "position")


SORTED_USER_LISTING_SQL = """
SELECT id, row_number() OVER (ORDER BY lastname ASC NULLS FIRST, firstname DESC NULLS FIRST, id) AS position
FROM users
"""


def users_by_id_list(spark: SparkSession, data_dir: str, ids=(5, 1, 2)) -> DataFrame:
    """Users with listed ids and the place of each id in the list."""
    users = read_table(spark, data_dir, "users").where(F.col("id").isin(list(ids)))
    return users.select("id", "firstname", list_position(F.col("id"), list(ids)).alias("position"))


USERS_BY_ID_LIST_SQL = """
SELECT id, firstname, CAST(list_position([5, 1, 2], id) AS INTEGER) AS position
FROM users WHERE id IN (5, 1, 2)
"""

# Columns of users that a restricted view may expose.
PUBLIC_USER_COLUMNS = ("id", "firstname", "lastname", "email")


def masked_users_view(spark: SparkSession, data_dir: str, view: str = "users_public") -> DataFrame:
    """Register and read a view of users without password hashes, phones or stamps."""
    read_table(spark, data_dir, "users").select(*PUBLIC_USER_COLUMNS).createOrReplaceTempView(view)
    return spark.table(view)


MASKED_USERS_VIEW_SQL = "SELECT id, firstname, lastname, email FROM users"


def likes_by_gender(likes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Likes given per gender label (Man, Woman), zero included, as one row.

    Likes are counted per user before meeting the profiles, so the join sees
    one row per liking user instead of one per like.
    """
    per_user = agg.count_by(likes, "user_id", "_likes")
    gender = F.upper(dates.strip_space(F.col("gender")))
    labelled = per_user.join(profiles.select("user_id", gender.alias("_g")), "user_id")
    return labelled.agg(
        F.coalesce(F.sum(F.when(F.col("_g") == "M", F.col("_likes"))), F.lit(0)).alias("Man"),
        F.coalesce(F.sum(F.when(F.col("_g") == "W", F.col("_likes"))), F.lit(0)).alias("Woman"),
    )


def top_liking_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender label that gave more likes and its count; a tie goes to Man."""
    counts = likes_by_gender(read_table(spark, data_dir, "likes"), read_table(spark, data_dir, "profiles"))
    woman_wins = F.col("Woman") > F.col("Man")
    return counts.select(
        F.when(woman_wins, F.lit("Woman")).otherwise(F.lit("Man")).alias("gender"),
        F.when(woman_wins, F.col("Woman")).otherwise(F.col("Man")).cast("bigint").alias("likes"),
    )


TOP_LIKING_GENDER_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE upper(trim(p.gender)) = 'M') AS man,
         count(*) FILTER (WHERE upper(trim(p.gender)) = 'W') AS woman
  FROM likes l JOIN profiles p ON l.user_id = p.user_id)
SELECT CASE WHEN woman > man THEN 'Woman' ELSE 'Man' END AS gender,
       CAST(CASE WHEN woman > man THEN woman ELSE man END AS BIGINT) AS likes FROM c
"""


def likes_received_by_young(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01", under: int = 10) -> DataFrame:
    """How many likes went to media owned by users under ``under`` years old.

    Likes are counted per media first; the young owners and their media are
    small sets that meet those counts through semi-joins.
    """
    profiles = read_table(spark, data_dir, "profiles")
    young = profiles.where(dates.completed_years(F.col("birthday"), dates.day(as_of)) < under).select("user_id")
    media = read_table(spark, data_dir, "media").select(F.col("id").alias("media_id"), "user_id")
    young_media = media.join(young, "user_id", "left_semi").select("media_id")
    per_media = agg.count_by(read_table(spark, data_dir, "likes"), "media_id", "_likes")
    received = per_media.join(young_media, "media_id", "left_semi")
    return received.agg(F.coalesce(F.sum("_likes"), F.lit(0)).cast("bigint").alias("likes"))


LIKES_RECEIVED_BY_YOUNG_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS likes FROM likes
WHERE media_id IN (SELECT id FROM media WHERE user_id IN (
  SELECT user_id FROM profiles WHERE birthday IS NOT NULL AND {_age_sql()} < 10))
"""


def like_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes with the liker's name, the liked file and its owner's name."""
    users = read_table(spark, data_dir, "users")
    liker = users.select(
        F.col("id").alias("user_id"), F.col("firstname").alias("liker_firstname"), F.col("lastname").alias("liker_lastname")
    )
    owner = users.select(
        F.col("id").alias("owner_id"), F.col("firstname").alias("owner_firstname"), F.col("lastname").alias("owner_lastname")
    )
    media = read_table(spark, data_dir, "media").select(
        F.col("id").alias("media_id"), F.col("user_id").alias("owner_id"), "filename"
    )
    likes = read_table(spark, data_dir, "likes").select(F.col("id").alias("like_id"), "user_id", "media_id")
    return (
        likes.join(liker, "user_id")
        .join(media, "media_id")
        .join(owner, "owner_id")
        .select("like_id", "liker_firstname", "liker_lastname", "filename", "owner_firstname", "owner_lastname")
    )


LIKE_DETAILS_SQL = """
SELECT l.id AS like_id, u.firstname AS liker_firstname, u.lastname AS liker_lastname, m.filename,
       o.firstname AS owner_firstname, o.lastname AS owner_lastname
FROM likes l JOIN users u ON l.user_id = u.id JOIN media m ON l.media_id = m.id JOIN users o ON m.user_id = o.id
"""


def users_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who placed at least one shop order, once each (a semi-join).

    The ordering users are de-duplicated first (combined map-side), so a
    user with very many orders is one row on the join's probe side.
    """
    users = read_table(spark, data_dir, "users")
    buyers = read_table(spark, data_dir, "shop_orders").select(F.col("user_id").alias("id")).distinct()
    return users.join(buyers, "id", "left_semi").select("id", "firstname", "lastname")


USERS_WITH_ORDERS_SQL = """
SELECT id, firstname, lastname FROM users WHERE id IN (SELECT user_id FROM shop_orders)
"""
