"""Table maintenance jobs: deletes, retention, updates, migrations, guards.

Each job computes a table's next contents with the operators in
:mod:`relata.operators.rewrites`, writes them as a new version in a
:class:`~relata.sources.store.TableStore` and returns the written version
read back, so the result is what a later reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from relata.functions import dates
from relata.operators import rewrites
from relata.operators.ordering import top_k_distinct
from relata.sources.specs import SPECS
from relata.sources.store import TableStore
from relata.sources.tables import read_table, table_path


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def delete_messages_after(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-30 00:00:00", store: TableStore | None = None
) -> DataFrame:
    """Delete messages created after ``cutoff``; NULL stamps and copies stay."""
    store = store or TableStore.for_job(spark, "delete_messages_after")
    messages = read_table(spark, data_dir, "messages")
    return store.write("messages", rewrites.delete_where(messages, F.col("created_at") > dates.stamp(cutoff)))


DELETE_MESSAGES_AFTER_SQL = """
SELECT * FROM messages WHERE created_at IS NULL OR created_at <= TIMESTAMP '2024-06-30 00:00:00'
"""


def purge_future(store: TableStore, tables: dict[str, DataFrame], as_of, column: str = "created_at") -> list[tuple]:
    """Remove rows stamped after ``as_of`` from several tables with one clock value.

    Each table is read once: an observation counts the rows and the removed
    rows while the kept rows are written.  Returns (table, before, removed,
    after) per table.
    """
    clock = dates.stamp(as_of)
    report = []
    for name, df in tables.items():
        future = F.coalesce(F.col(column) > clock, F.lit(False))
        seen = Observation(f"purge_{name}")
        observed = df.observe(
            seen, F.count(F.lit(1)).alias("rows_before"), F.count_if(future).alias("rows_removed")
        )
        store.write(name, observed.where(~future))
        m = seen.get
        report.append((name, m["rows_before"], m["rows_removed"], m["rows_before"] - m["rows_removed"]))
    return report


def purge_future_rows(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00", store: TableStore | None = None
) -> DataFrame:
    """Remove future-dated messages and likes; report counts per table."""
    store = store or TableStore.for_job(spark, "purge_future_rows")
    tables = {n: read_table(spark, data_dir, n) for n in ("messages", "likes")}
    report = purge_future(store, tables, as_of)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
    )


PURGE_FUTURE_ROWS_SQL = """
SELECT 'messages' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE created_at > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE created_at IS NULL OR created_at <= TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) AS rows_after
FROM messages
UNION ALL
SELECT 'likes', count(*), count(*) FILTER (WHERE created_at > TIMESTAMP '2025-01-01 00:00:00'),
       count(*) FILTER (WHERE created_at IS NULL OR created_at <= TIMESTAMP '2025-01-01 00:00:00')
FROM likes
"""


def retain_newest_messages(
    spark: SparkSession, data_dir: str, n: int = 1000, store: TableStore | None = None
) -> DataFrame:
    """Keep only the ``n`` newest distinct messages, unchanged, as the next version."""
    store = store or TableStore.for_job(spark, "retain_newest_messages")
    messages = read_table(spark, data_dir, "messages")
    kept = top_k_distinct(messages, "id", [F.desc_nulls_last("created_at"), F.asc("id")], n)
    return store.write("messages", kept)


RETAIN_NEWEST_MESSAGES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM messages)
QUALIFY row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) <= 1000
"""


def flag_minor_profiles(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01", min_age: int = 18, store: TableStore | None = None
) -> DataFrame:
    """Mark profiles of users under ``min_age`` inactive; others keep their flag."""
    store = store or TableStore.for_job(spark, "flag_minor_profiles")
    profiles = read_table(spark, data_dir, "profiles")
    minor = dates.completed_years(F.col("birthday"), dates.day(as_of)) < min_age
    written = store.write("profiles", rewrites.update_where(profiles, {"is_active": False}, minor))
    return written.select("user_id", "is_active")


FLAG_MINOR_PROFILES_SQL = """
SELECT user_id, CASE WHEN CAST(year(DATE '2025-01-01') - year(birthday) - CASE WHEN month(DATE '2025-01-01') < month(birthday)
  OR (month(DATE '2025-01-01') = month(birthday) AND day(DATE '2025-01-01') < day(birthday)) THEN 1 ELSE 0 END AS INTEGER) < 18
  THEN false ELSE is_active END AS is_active
FROM profiles
"""


def backfill_stamps(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00", store: TableStore | None = None
) -> DataFrame:
    """Fill missing product created_at and updated_at with the load time."""
    store = store or TableStore.for_job(spark, "backfill_stamps")
    products = read_table(spark, data_dir, "products")
    clock = dates.stamp(as_of)
    written = store.write("products", rewrites.fill_omitted(products, {"created_at": clock, "updated_at": clock}))
    return written.select("id", "created_at", "updated_at")


BACKFILL_STAMPS_SQL = """
SELECT id, coalesce(created_at, TIMESTAMP '2025-01-01 00:00:00') AS created_at,
       coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00') AS updated_at FROM products
"""


def apply_column_defaults(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fill the profiles' omitted (NULL) is_active flags with the declared default."""
    store = store or TableStore.for_job(spark, "apply_column_defaults")
    profiles = read_table(spark, data_dir, "profiles")
    written = store.write("profiles", rewrites.fill_omitted(profiles, SPECS["profiles"].defaults))
    return written.select("user_id", "is_active")


APPLY_COLUMN_DEFAULTS_SQL = "SELECT user_id, coalesce(is_active, true) AS is_active FROM profiles"


def shift_keys(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Every user id moved up by ``k``, beside the old id."""
    users = read_table(spark, data_dir, "users").select("id", F.col("id").alias("old_id"))
    return rewrites.shift_keys(users, "id", k)


SHIFT_KEYS_SQL = "SELECT id + 1 AS id, id AS old_id FROM users"


def alter_product_columns(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rename description to details, drop updated_at, add is_listed (default true)."""
    store = store or TableStore.for_job(spark, "alter_product_columns")
    products = read_table(spark, data_dir, "products")
    altered = rewrites.alter_columns(
        products, rename={"description": "details"}, drop=["updated_at"], add={"is_listed": F.lit(True)}
    )
    return store.write("products", altered)


ALTER_PRODUCT_COLUMNS_SQL = """
SELECT id, name, description AS details, price, catalog_id, created_at, true AS is_listed FROM products
"""


def expire_stale_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-01-01 00:00:00",
    wait_days: int = 90,
    store: TableStore | None = None,
) -> DataFrame:
    """Decline requests still pending after ``wait_days``, stamping the change."""
    store = store or TableStore.for_job(spark, "expire_stale_requests")
    requests = read_table(spark, data_dir, "friend_requests")
    deadline = _as_datetime(as_of) - dt.timedelta(days=wait_days)
    stale = (F.lower(dates.strip_space(F.col("status"))) == "requested") & (F.col("requested_at") < dates.stamp(deadline))
    updated = rewrites.update_where(requests, {"status": "declined", "updated_at": dates.stamp(as_of)}, stale)
    return store.write("friend_requests", updated)


EXPIRE_STALE_REQUESTS_SQL = """
SELECT initiator_user_id, target_user_id,
  CASE WHEN stale THEN 'declined' ELSE status END AS status, requested_at,
  CASE WHEN stale THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM (SELECT *, coalesce(lower(trim(status)) = 'requested'
        AND requested_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY, false) AS stale FROM friend_requests)
"""

LEGACY_STAMP_COLUMNS = ("created_at", "updated_at")


def retype_stamps(users: DataFrame, columns=LEGACY_STAMP_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Text stamps as timestamps in place, plus the texts that could not be read.

    One projection converts the columns; the report lists (id, column_name,
    text) for each non-empty text that did not parse.
    """
    converted = users.select(
        *[dates.parse_legacy_stamp(F.col(c)).alias(c) if c in columns else F.col(c) for c in users.columns]
    )
    unreadable = users.select(
        "id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("text"),
                        dates.parse_legacy_stamp(F.col(c)).isNull().alias("_bad"),
                    )
                    for c in columns
                ]
            )
        ).alias("_s"),
    ).where(F.col("_s._bad") & (dates.strip_space(F.col("_s.text")) != "")).select("id", "_s.column_name", "_s.text")
    return converted, unreadable


def legacy_stamp_retype(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Migrate the users' text stamps to timestamps and report unreadable text."""
    store = store or TableStore.for_job(spark, "legacy_stamp_retype")
    converted, unreadable = retype_stamps(read_table(spark, data_dir, "users"))
    store.write("unreadable_stamps", unreadable)
    written = store.write("users", converted)
    return written.select("id", "created_at", "updated_at")


def _legacy_sql(col: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({s}, '(\\d{{1,2}})\\.(\\d{{1,2}})\\.(\\d{{4}}) (\\d{{1,2}}):(\\d{{2}})') "
        f"THEN try_strptime({s}, '%d.%m.%Y %H:%M') END"
    )


LEGACY_STAMP_RETYPE_SQL = (
    f"SELECT id, CAST({_legacy_sql('created_at')} AS TIMESTAMP) AS created_at, "
    f"CAST({_legacy_sql('updated_at')} AS TIMESTAMP) AS updated_at FROM users"
)

PRODUCT_TEXT_COLUMNS = ("name", "description")


def guard_all_null(
    batch: DataFrame, columns=PRODUCT_TEXT_COLUMNS, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a batch whose listed columns may not all be NULL.

    In strict mode any rejected row raises before anything is written.
    """
    accepted, rejected = rewrites.split_by(batch, rewrites.all_null(columns))
    if strict and rejected.limit(1).count() > 0:
        raise ValueError(f"rows with {', '.join(columns)} all NULL were refused")
    return accepted, rejected


def reject_all_null_products(
    spark: SparkSession, data_dir: str, strict: bool = False, store: TableStore | None = None
) -> DataFrame:
    """Refuse products whose name and description are both NULL; accept the rest.

    Accepted rows are written as the products table, rejected rows as a
    report.  Returns each product id with its outcome.
    """
    store = store or TableStore.for_job(spark, "reject_all_null_products")
    products = read_table(spark, data_dir, "products")
    accepted, rejected = guard_all_null(products, strict=strict)
    store.write("rejected_products", rejected)
    store.write("products", accepted)
    outcome = F.when(rewrites.all_null(PRODUCT_TEXT_COLUMNS), "rejected").otherwise("accepted")
    return products.select("id", outcome.alias("outcome"))


REJECT_ALL_NULL_PRODUCTS_SQL = """
SELECT id, CASE WHEN name IS NULL AND description IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome
FROM products
"""


def truncate_reload(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Empty a copy of catalogs, keeping its schema, then reload it from catalogs."""
    store = store or TableStore.for_job(spark, "truncate_reload")
    catalogs = read_table(spark, data_dir, "catalogs")
    store.write("catalogs_copy", catalogs)
    emptied = store.truncate("catalogs_copy")
    if emptied.limit(1).count() != 0 or emptied.schema != catalogs.schema:
        raise RuntimeError("truncated copy is not empty or lost its schema")
    return store.append("catalogs_copy", catalogs)


TRUNCATE_RELOAD_SQL = "SELECT id, name FROM catalogs"


def append_query_result(
    spark: SparkSession,
    data_dir: str,
    archived_before: str = "2023-01-01 00:00:00",
    appended_from: str = "2024-01-01 00:00:00",
    store: TableStore | None = None,
) -> DataFrame:
    """Store early shop orders as a table, then append the result of a later query."""
    store = store or TableStore.for_job(spark, "append_query_result")
    orders = read_table(spark, data_dir, "shop_orders")
    store.write("orders_copy", orders.where(F.col("created_at") < dates.stamp(archived_before)))
    return store.append("orders_copy", orders.where(F.col("created_at") >= dates.stamp(appended_from)))


APPEND_QUERY_RESULT_SQL = """
SELECT * FROM shop_orders WHERE created_at < TIMESTAMP '2023-01-01 00:00:00'
UNION ALL SELECT * FROM shop_orders WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00'
"""


def site_maintenance(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-01-01 00:00:00",
    min_age: int = 18,
    store: TableStore | None = None,
) -> DataFrame:
    """Drop future messages and posts and mark minors inactive, in lasting tables.

    Any later process reads the tables by name from ``TableStore.site``.  Each
    run starts from the input and replaces what the last one published.
    """
    store = store or TableStore.site(spark)
    posts = spark.read.parquet(table_path(data_dir, "forum_messages"))
    purged = purge_future(store, {"messages": read_table(spark, data_dir, "messages"), "forum_messages": posts}, as_of)
    profiles = read_table(spark, data_dir, "profiles")
    minor = dates.completed_years(F.col("birthday"), dates.day(as_of)) < min_age
    seen = Observation("minors")
    observed = profiles.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(minor & ~F.col("is_active").eqNullSafe(False)).alias("changed"),
    )
    store.write("profiles", rewrites.update_where(observed, {"is_active": False}, minor))
    report = [(name, before, removed, 0) for name, before, removed, _ in purged]
    report.append(("profiles", seen.get["rows"], 0, seen.get["changed"]))
    return spark.createDataFrame(
        [(*row, store.read(row[0]).count()) for row in report],
        "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, rows_after bigint",
    )


SITE_MAINTENANCE_SQL = """
WITH posts AS (SELECT 'messages' AS table_name, created_at FROM messages
               UNION ALL SELECT 'forum_messages', created_at FROM forum_messages)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE created_at > TIMESTAMP '2025-01-01 00:00:00') AS rows_removed,
       0 AS rows_changed, count(*) FILTER (WHERE (created_at > TIMESTAMP '2025-01-01 00:00:00') IS NOT TRUE) AS rows_after
FROM posts GROUP BY table_name
UNION ALL
SELECT 'profiles', count(*), 0,
       count(*) FILTER (WHERE birthday > DATE '2007-01-01' AND is_active IS DISTINCT FROM false), count(*)
FROM profiles
"""
