"""Shop reports: stock, prices, catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.numbers import natural_log
from relata.operators.ordering import number_rows, zero_last
from relata.sources.tables import read_table


def stock_zero_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows by ascending quantity with empty stock at the end.

    NULL quantities come first, then non-zero ones ascending, then zeros;
    ties by id.  Positions are numbered across range partitions, never in a
    single task.
    """
    stock = read_table(spark, data_dir, "storehouses_products").select("id", "storehouse_id", "product_id", "value")
    order = zero_last(F.col("value")) + [F.asc("id")]
    return number_rows(stock, order, "position")


STOCK_ZERO_LAST_SQL = """
SELECT id, storehouse_id, product_id, value,
       row_number() OVER (ORDER BY (value = 0) ASC NULLS FIRST, value ASC NULLS FIRST, id) AS position
FROM storehouses_products
"""


def stock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where a stock row holds stock, 0 where it is empty or negative, NULL if unknown."""
    stock = read_table(spark, data_dir, "storehouses_products")
    return stock.select("id", (F.col("value") > 0).cast("int").alias("in_stock"))


STOCK_FLAGS_SQL = "SELECT id, CAST(value > 0 AS INTEGER) AS in_stock FROM storehouses_products"


def log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural logarithm of each product price; NULL for missing, zero or negative prices."""
    products = read_table(spark, data_dir, "products")
    return products.select("id", natural_log(F.col("price")).alias("ln_price"))


LOG_PRICES_SQL = """
SELECT id, CASE WHEN price > 0 THEN ln(CAST(price AS DOUBLE)) END AS ln_price FROM products
"""


def first_products(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` products with the smallest ids (a bounded top-n, not a full sort)."""
    products = read_table(spark, data_dir, "products").select("id", "name")
    return products.orderBy("id").limit(n)


FIRST_PRODUCTS_SQL = "SELECT id, name FROM products ORDER BY id LIMIT 100"


def products_with_catalog(products: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Products with their catalog's name; products without a matching catalog drop."""
    names = catalogs.select(F.col("id").alias("catalog_id"), F.col("name").alias("catalogs_name"))
    return products.join(names, "catalog_id").select(
        F.col("id").alias("product_id"), F.col("name").alias("products_name"), "catalogs_name"
    )


def product_catalog_view(spark: SparkSession, data_dir: str, view: str = "product_catalogs") -> DataFrame:
    """Register and read a view of products with their catalog names."""
    products = read_table(spark, data_dir, "products")
    products_with_catalog(products, read_table(spark, data_dir, "catalogs")).createOrReplaceTempView(view)
    return spark.table(view)


PRODUCT_CATALOG_VIEW_SQL = """
SELECT p.id AS product_id, p.name AS products_name, c.name AS catalogs_name
FROM products p JOIN catalogs c ON p.catalog_id = c.id
"""
