"""Data-quality reports over the raw site tables.

Each job reads the declared rules from :mod:`relata.sources.specs` and
returns the rows or counts that break them, without changing any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import email_key, plain_text, prefix_key
from relata.operators import integrity
from relata.sources.specs import SPECS
from relata.sources.tables import read_table


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in every column a table declares required, zeros included."""
    frames = [
        integrity.null_counts(read_table(spark, data_dir, name), name, spec.required)
        for name, spec in SPECS.items()
        if spec.required
    ]
    return integrity.union_all(frames)


MISSING_REQUIRED_SQL = """
SELECT 'profiles' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS nulls FROM profiles
UNION ALL SELECT 'profiles', 'is_active', count(*) FILTER (WHERE is_active IS NULL) FROM profiles
UNION ALL SELECT 'messages', 'from_user_id', count(*) FILTER (WHERE from_user_id IS NULL) FROM messages
UNION ALL SELECT 'messages', 'to_user_id', count(*) FILTER (WHERE to_user_id IS NULL) FROM messages
UNION ALL SELECT 'media', 'media_type_id', count(*) FILTER (WHERE media_type_id IS NULL) FROM media
UNION ALL SELECT 'media', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM media
UNION ALL SELECT 'likes', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM likes
UNION ALL SELECT 'likes', 'media_id', count(*) FILTER (WHERE media_id IS NULL) FROM likes
UNION ALL SELECT 'friend_requests', 'initiator_user_id', count(*) FILTER (WHERE initiator_user_id IS NULL) FROM friend_requests
UNION ALL SELECT 'friend_requests', 'target_user_id', count(*) FILTER (WHERE target_user_id IS NULL) FROM friend_requests
UNION ALL SELECT 'games', 'user1_id', count(*) FILTER (WHERE user1_id IS NULL) FROM games
UNION ALL SELECT 'games', 'user2_id', count(*) FILTER (WHERE user2_id IS NULL) FROM games
UNION ALL SELECT 'moves', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM moves
"""


def duplicate_emails(spark: SparkSession, data_dir: str, collation: str | None = None) -> DataFrame:
    """Addresses held by two or more users, compared trimmed and ignoring case.

    ``collation`` optionally compares under a Spark collation instead of by
    lower-cased text.
    """
    users = read_table(spark, data_dir, "users")
    found = integrity.duplicate_keys(users, email_key(F.col("email"), collation), "id", "email_key", "users")
    return found.withColumn("email_key", plain_text(F.col("email_key"), collation))


DUPLICATE_EMAILS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
       CAST(count(*) AS BIGINT) AS users, min(id) AS first_id
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def catalog_prefix_duplicates(
    spark: SparkSession, data_dir: str, length: int = 10, collation: str | None = None
) -> DataFrame:
    """Catalog names that clash on their first ``length`` characters."""
    catalogs = read_table(spark, data_dir, "catalogs")
    key = prefix_key(F.col("name"), length, collation)
    found = integrity.duplicate_keys(catalogs, key, "id", "prefix", "catalogs")
    return found.withColumn("prefix", plain_text(F.col("prefix"), collation))


CATALOG_PREFIX_DUPLICATES_SQL = """
SELECT rtrim(lower(substr(name, 1, 10))) AS prefix, CAST(count(*) AS BIGINT) AS catalogs, min(id) AS first_id
FROM catalogs WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per declared reference that point to no parent row, zeros included."""
    tables = {name: read_table(spark, data_dir, name) for name in SPECS}
    return integrity.orphan_counts(spark, tables, SPECS)


def _orphan_sql(table: str, column: str, parent: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS orphans "
        f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join(
    _orphan_sql(t, c, p)
    for t, c, p in [
        ("profiles", "user_id", "users"), ("profiles", "photo_id", "media"),
        ("messages", "from_user_id", "users"), ("messages", "to_user_id", "users"),
        ("media", "user_id", "users"), ("likes", "user_id", "users"), ("likes", "media_id", "media"),
        ("friend_requests", "initiator_user_id", "users"), ("friend_requests", "target_user_id", "users"),
        ("products", "catalog_id", "catalogs"), ("storehouses_products", "product_id", "products"),
        ("shop_orders", "user_id", "users"), ("games", "user1_id", "users"), ("games", "user2_id", "users"),
        ("moves", "game_id", "games"),
    ]
)


def self_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend requests a user sent to themself (the CHECK initiator <> target)."""
    requests = read_table(spark, data_dir, "friend_requests")
    return integrity.predicate_violations(requests, F.col("initiator_user_id") != F.col("target_user_id"))


SELF_FRIEND_REQUESTS_SQL = "SELECT * FROM friend_requests WHERE initiator_user_id = target_user_id"

# Tables whose value domains (enumerations, lengths, JSON text) are reported.
DOMAIN_TABLES = ("users", "profiles", "friend_requests", "games", "media")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their declared domains, per rule, zeros included.

    Each table is scanned once for all of its rules.
    """
    frames = []
    for name in DOMAIN_TABLES:
        rules = [r for r in SPECS[name].domains if r.kind in ("enum", "max_length", "json")]
        if rules:
            frames.append(integrity.domain_violation_counts(read_table(spark, data_dir, name), rules))
    return integrity.union_all(frames)


DOMAIN_VIOLATIONS_SQL = """
SELECT 'gender_enum' AS rule, CAST(count(*) FILTER (WHERE gender NOT IN ('M', 'W')) AS BIGINT) AS violations FROM profiles
UNION ALL SELECT 'hometown_len', count(*) FILTER (WHERE length(hometown) > 100) FROM profiles
UNION ALL SELECT 'status_enum', count(*) FILTER (WHERE status NOT IN ('requested', 'approved', 'declined', 'unfriended')) FROM friend_requests
UNION ALL SELECT 'outcome_enum', count(*) FILTER (WHERE outcome NOT IN ('0', '1', '2')) FROM games
UNION ALL SELECT 'metadata_json', count(*) FILTER (WHERE metadata IS NOT NULL AND NOT json_valid(metadata)) FROM media
UNION ALL SELECT 'firstname_len', count(*) FILTER (WHERE length(firstname) > 50) FROM users
UNION ALL SELECT 'lastname_len', count(*) FILTER (WHERE length(lastname) > 50) FROM users
UNION ALL SELECT 'email_len', count(*) FILTER (WHERE length(email) > 120) FROM users
"""


def referring_columns(parent: str) -> list[tuple[str, tuple[str, ...]]]:
    """Each child table with the columns that reference ``parent``, from the specs."""
    found = []
    for name, spec in SPECS.items():
        cols = tuple(r.column for r in spec.references if r.parent == parent)
        if cols:
            found.append((name, cols))
    return found


def restrict_user_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users without an email that other rows still name, so they cannot be deleted."""
    candidates = read_table(spark, data_dir, "users").where(F.col("email").isNull()).select(F.col("id").alias("user_id"))
    children = [(read_table(spark, data_dir, t), list(cols)) for t, cols in referring_columns("users")]
    return integrity.referring_rows(children, candidates, "user_id", "child_rows")


RESTRICT_USER_DELETE_SQL = """
WITH refs AS (
  SELECT user_id FROM profiles
  UNION ALL SELECT from_user_id FROM messages
  UNION ALL SELECT to_user_id FROM messages WHERE to_user_id IS DISTINCT FROM from_user_id
  UNION ALL SELECT user_id FROM media
  UNION ALL SELECT user_id FROM likes
  UNION ALL SELECT user_id FROM shop_orders
  UNION ALL SELECT initiator_user_id FROM friend_requests
  UNION ALL SELECT target_user_id FROM friend_requests WHERE target_user_id IS DISTINCT FROM initiator_user_id
  UNION ALL SELECT user1_id FROM games
  UNION ALL SELECT user2_id FROM games WHERE user2_id IS DISTINCT FROM user1_id)
SELECT user_id, CAST(count(*) AS BIGINT) AS child_rows FROM refs
WHERE user_id IN (SELECT id FROM users WHERE email IS NULL) GROUP BY user_id
"""
