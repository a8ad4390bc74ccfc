"""Reports across the forums, the flight board, the warehouses and the whole site's activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import dates
from relata.operators.aggregates import distinct_members_per_group
from relata.operators.graphs import fewest_steps
from relata.operators.ordering import number_rows
from relata.sources.tables import read_table, table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table that has no declared rules, with the types of its files."""
    return spark.read.parquet(table_path(data_dir, name))


def forum_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different users posted in each forum."""
    return distinct_members_per_group(_read(spark, data_dir, "forum_messages"), "forum_id", "user_id", "quantity")


FORUM_PARTICIPANTS_SQL = """
SELECT forum_id, CAST(count(DISTINCT user_id) AS BIGINT) AS quantity FROM forum_messages GROUP BY forum_id
"""


def forum_posts_view(spark: SparkSession, data_dir: str, view: str = "forum_posts") -> DataFrame:
    """Register and read a view of forum posts with their author's and forum's names."""
    users = read_table(spark, data_dir, "users").select(F.col("id").alias("user_id"), "firstname", "lastname")
    forums = _read(spark, data_dir, "forums").select(F.col("id").alias("forum_id"), F.col("name").alias("forum"))
    posts = _read(spark, data_dir, "forum_messages").join(users, "user_id").join(forums, "forum_id")
    posts.select("id", "firstname", "lastname", "forum", "body", "created_at", "updated_at").createOrReplaceTempView(view)
    return spark.table(view)


FORUM_POSTS_VIEW_SQL = """
SELECT p.id, u.firstname, u.lastname, f.name AS forum, p.body, p.created_at, p.updated_at
FROM forum_messages p JOIN users u ON p.user_id = u.id JOIN forums f ON p.forum_id = f.id
"""


def flight_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights between known cities, numbered by id, with the cities' names for their labels.

    Labels match ignoring case; of several that match, the smallest counts.
    """
    named = F.struct(F.min_by("name", "label").alias("name"))
    cities = _read(spark, data_dir, "cities").groupBy(F.lower("label").alias("_label")).agg(named.alias("_city"))
    flights = _read(spark, data_dir, "flights")
    for end in ("from", "to"):
        city = cities.select(F.col("_label").alias(f"_{end}"), F.col("_city.name").alias(f"{end}_name"))
        flights = flights.join(city, F.lower(F.col(end)) == F.col(f"_{end}"))
    found = flights.select("id", F.col("from_name").alias("from"), F.col("to_name").alias("to"))
    return number_rows(found, [F.asc("id")], "position")


FLIGHT_CITY_NAMES_SQL = """
WITH c AS (SELECT lower(label) AS l, first(name ORDER BY label) AS name FROM cities GROUP BY 1)
SELECT f.id, a.name AS "from", b.name AS "to", row_number() OVER (ORDER BY f.id) AS position
FROM flights f JOIN c a ON lower(f."from") = a.l JOIN c b ON lower(f."to") = b.l
"""


def flight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest flights from every city to every other city that can be reached by air.

    Labels are compared ignoring case; flights with an unknown end don't
    count.  The work is bounded by the number of cities, however many flights
    there are.
    """
    flights = _read(spark, data_dir, "flights").select(F.lower("from").alias("a"), F.lower("to").alias("b")).distinct()
    cities = _read(spark, data_dir, "cities").select(F.lower("label").alias("label")).distinct()
    known = flights.join(cities, F.col("a") == F.col("label"), "left_semi").join(cities, F.col("b") == F.col("label"), "left_semi")
    return fewest_steps(known).toDF("from_city", "to_city", "flights")


FLIGHT_CONNECTIONS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT lower(label) AS l FROM cities),
e AS (SELECT DISTINCT lower("from") AS a, lower("to") AS b FROM flights
      WHERE lower("from") IN (SELECT l FROM c) AND lower("to") IN (SELECT l FROM c)),
r(a, b, n) USING KEY (a, b) AS (
  SELECT a, b, 1 FROM e
  UNION SELECT r.a, e.b, min(r.n) + 1 FROM r JOIN e ON r.b = e.a LEFT JOIN recurring.r AS s ON s.a = r.a AND s.b = e.b
  WHERE s.n IS NULL GROUP BY r.a, e.b)
SELECT a AS from_city, b AS to_city, CAST(n AS INTEGER) AS flights FROM r WHERE a <> b
"""


def stock_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and worth of each storehouse's stock by the section of its products."""
    products = read_table(spark, data_dir, "products").select(F.col("id").alias("product_id"), "catalog_id", "price")
    stock = read_table(spark, data_dir, "storehouses_products").select(
        "storehouse_id", "product_id", F.col("value").cast("decimal(20,0)").alias("units")
    )
    sums = stock.join(products, "product_id", "left").groupBy("storehouse_id", "catalog_id").agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("worth")
    )
    names = read_table(spark, data_dir, "catalogs").select(F.col("id").alias("catalog_id"), F.col("name").alias("catalog_name"))
    return sums.join(names, "catalog_id", "left").select(
        "storehouse_id",
        "catalog_id",
        "catalog_name",
        F.coalesce("units", F.lit(0)).cast("decimal(38,0)").alias("units"),
        F.coalesce("worth", F.lit(0)).cast("decimal(38,2)").alias("worth"),
    )


STOCK_WORTH_SQL = """
SELECT s.storehouse_id, p.catalog_id, any_value(c.name) AS catalog_name,
       CAST(coalesce(sum(s.value), 0) AS DECIMAL(38,0)) AS units,
       CAST(coalesce(sum(CAST(s.value AS DECIMAL(18,0)) * p.price), 0) AS DECIMAL(38,2)) AS worth
FROM storehouses_products s LEFT JOIN products p ON s.product_id = p.id LEFT JOIN catalogs c ON p.catalog_id = c.id
GROUP BY s.storehouse_id, p.catalog_id
"""

# What counts as activity: the table and its columns that name the active user.
ACTIVITIES = {
    "messages": ("from_user_id",),
    "likes": ("user_id",),
    "media": ("user_id",),
    "shop_orders": ("user_id",),
    "games": ("user1_id", "user2_id"),
    "forum_messages": ("user_id",),
}


def activity_retention(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """How many users of each starting month are active again in each later month."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    seen = []
    for table, columns in ACTIVITIES.items():
        rows = _read(spark, data_dir, table).where(F.col("created_at") <= dates.stamp(as_of))
        seen.append(rows.select(F.explode(F.array(*columns)).alias("user_id"), month))
    # A user has few months, however many rows: they are collapsed before the months are gathered.
    active = reduce(DataFrame.union, seen).where("user_id is not null").distinct()
    months = active.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    spread = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    return spread.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("month_number")).agg(
        F.count("*").alias("active_users")
    )


ACTIVITY_RETENTION_SQL = """
WITH a AS (
  SELECT from_user_id AS u, created_at AS t FROM messages UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM media UNION ALL SELECT user_id, created_at FROM shop_orders
  UNION ALL SELECT user1_id, created_at FROM games UNION ALL SELECT user2_id, created_at FROM games
  UNION ALL SELECT user_id, created_at FROM forum_messages),
m AS (SELECT DISTINCT u, CAST(date_trunc('month', t) AS DATE) AS month FROM a
      WHERE u IS NOT NULL AND t <= TIMESTAMP '2025-01-01 00:00:00'),
c AS (SELECT *, min(month) OVER (PARTITION BY u) AS cohort FROM m)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS active_users FROM c GROUP BY ALL
"""
