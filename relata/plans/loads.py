"""Loads of raw tables into clean, typed tables with quarantine.

A load reads each raw table with its declared schema, collapses copies,
evaluates every rule of a row in one pass (reference rules as joins against
the parents' key sets, the rest as column expressions), and writes each
table once, partitioned into the clean rows and the quarantined rows with
the first rule they broke.  Each run writes new versions, so a rerun
replaces the outputs instead of appending to them; with ``out_root`` the
versions are recorded there and a rerun in another process continues from
them.

The report counts rows read, written, quarantined and (where copies
collapse) collapsed; the last three always add up to the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.concurrency import run_each
from relata.functions.dates import strip_space
from relata.functions.text import email_key, is_json, prefix_key
from relata.operators import rewrites
from relata.operators.integrity import later_duplicates, unique_keys, violation
from relata.sources.specs import GAME_OUTCOMES, GENDERS, REQUEST_STATUSES, SPECS
from relata.sources.store import PASSED, TableStore
from relata.sources.tables import read_table


def with_known(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: true where ``column`` is NULL or matches a key in ``keys``.

    ``keys`` is one column of distinct parent keys, as made by
    :func:`~relata.operators.integrity.unique_keys` (a raw parent table may
    repeat a key, which must not duplicate child rows).  A left join keeps
    every row; Spark broadcasts the keys when their measured size allows, and
    otherwise splits skewed partitions (a hot parent, many NULL references).
    """
    hits = keys.select(keys.columns[0]).toDF("_key").withColumn("_hit", F.lit(True))
    joined = df.join(hits, df[column] == hits["_key"], "left")
    return joined.withColumn(flag, F.col(column).isNull() | F.col("_hit").isNotNull()).drop("_key", "_hit")


def with_known_on_key(
    df: DataFrame, key: str, checks: list[tuple[str, DataFrame, str]], source: DataFrame | None = None
) -> DataFrame:
    """Add several reference flags while the wide rows cross the network once.

    The parents are probed with a narrow projection (``key`` and the
    referencing columns) of ``source`` (default ``df``), the flags are
    combined per ``key`` and joined back to ``df``.  When ``df`` is already
    hash-partitioned by ``key`` (as after collapsing copies by it), that last
    join moves only the narrow flags.  Rows sharing ``key`` must agree on the
    referencing columns.
    """
    narrow = (df if source is None else source).select(key, *[column for column, _, _ in checks])
    for column, keys, flag in checks:
        narrow = with_known(narrow, column, keys, flag)
    flags = narrow.groupBy(key).agg(*[F.min(F.col(flag)).alias(flag) for _, _, flag in checks])
    return df.join(flags, key, "left")


def _output_store(spark: SparkSession, job: str, out_root: str | None) -> TableStore:
    """The durable store at ``out_root`` (a rerun publishes the next versions), else a fresh one."""
    return TableStore.open(spark, out_root) if out_root else TableStore.for_job(spark, job)


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL."""
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])


def _report_row(table: str, read: int, counts: dict[str, int]) -> tuple[str, int, int, int, int]:
    written = counts.get(PASSED, 0)
    quarantined = sum(v for k, v in counts.items() if k != PASSED)
    return table, read, written, quarantined, read - written - quarantined


def _load(store: TableStore, table: str, raw: DataFrame, prepared: DataFrame, rules, columns) -> tuple:
    read = raw.count()
    counts = store.write_checked(table, prepared, first_broken(rules), columns)
    return _report_row(table, read, counts)


def social_tables(spark: SparkSession, data_dir: str, store: TableStore, workers: int = 6) -> list[tuple]:
    """Load users, profiles, messages, media, likes and friend requests into ``store``.

    References are checked against the raw parent tables, so the six tables
    load side by side.  Returns (table, read, written, quarantined,
    collapsed) per table.
    """
    raw = {t: read_table(spark, data_dir, t) for t in ("users", "profiles", "messages", "media", "likes", "friend_requests")}
    user_ids = unique_keys(raw["users"], "id", "user-ids")
    media_ids = unique_keys(raw["media"], "id", "media-ids")

    def users() -> tuple:
        flagged = later_duplicates(raw["users"], email_key(F.col("email")), "id", "_dup_email")
        flagged = later_duplicates(flagged, F.col("phone"), "id", "_dup_phone")
        return _load(store, "users", raw["users"], flagged,
                     [("duplicate_email", F.col("_dup_email")), ("duplicate_phone", F.col("_dup_phone"))],
                     raw["users"].columns)

    def profiles() -> tuple:
        flagged = with_known(raw["profiles"], "user_id", user_ids, "_user_ok")
        flagged = with_known(flagged, "photo_id", media_ids, "_photo_ok")
        gender = F.upper(strip_space(F.col("gender")))
        return _load(store, "profiles", raw["profiles"], flagged, [
            ("unknown_user", ~F.col("_user_ok")),
            ("unknown_photo", ~F.col("_photo_ok")),
            ("gender_domain", F.col("gender").isNotNull() & ~gender.isin(list(GENDERS))),
        ], raw["profiles"].columns)

    def messages() -> tuple:
        # Copies of a message share its id, so hashing the id collapses them;
        # the references are checked on (id, sender, recipient) only, so the
        # bodies are shuffled once.
        flagged = with_known_on_key(
            raw["messages"].dropDuplicates(["id"]),
            "id",
            [("from_user_id", user_ids, "_from_ok"), ("to_user_id", user_ids, "_to_ok")],
            source=raw["messages"],
        )
        return _load(store, "messages", raw["messages"], flagged,
                     [("unknown_sender", ~F.col("_from_ok")), ("unknown_recipient", ~F.col("_to_ok"))],
                     raw["messages"].columns)

    def media() -> tuple:
        flagged = with_known(raw["media"], "user_id", user_ids, "_owner_ok")
        return _load(store, "media", raw["media"], flagged, [
            ("unknown_owner", ~F.col("_owner_ok")),
            ("metadata_json", F.col("metadata").isNotNull() & ~is_json(F.col("metadata"))),
        ], raw["media"].columns)

    def likes() -> tuple:
        flagged = with_known(raw["likes"], "user_id", user_ids, "_user_ok")
        flagged = with_known(flagged, "media_id", media_ids, "_media_ok")
        return _load(store, "likes", raw["likes"], flagged,
                     [("unknown_user", ~F.col("_user_ok")), ("unknown_media", ~F.col("_media_ok"))],
                     raw["likes"].columns)

    def friend_requests() -> tuple:
        pair = ["initiator_user_id", "target_user_id"]
        newest = rewrites.newest_per_key(
            raw["friend_requests"], pair, [F.coalesce(F.col("updated_at"), F.col("requested_at")), F.col("status")]
        ).select(*raw["friend_requests"].columns)
        flagged = with_known(newest, "initiator_user_id", user_ids, "_from_ok")
        flagged = with_known(flagged, "target_user_id", user_ids, "_to_ok")
        status = F.lower(strip_space(F.col("status")))
        return _load(store, "friend_requests", raw["friend_requests"], flagged, [
            ("unknown_initiator", ~F.col("_from_ok")),
            ("unknown_target", ~F.col("_to_ok")),
            ("status_domain", F.col("status").isNotNull() & ~status.isin(list(REQUEST_STATUSES))),
            ("self_request", F.col("initiator_user_id") == F.col("target_user_id")),
        ], raw["friend_requests"].columns)

    return run_each(spark, lambda job: job(), [users, profiles, messages, media, likes, friend_requests], workers)


def social_load(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Load the social tables: keys, references and domains enforced, failures quarantined."""
    store = store or _output_store(spark, "social_load", out_root)
    return spark.createDataFrame(
        social_tables(spark, data_dir, store),
        "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, rows_collapsed bigint",
    )


def unsigned_rules(table: str) -> list[tuple[str, Column]]:
    """The declared unsigned columns of ``table`` as (rule, broken) pairs."""
    return [(r.name, violation(r)) for r in SPECS[table].domains if r.kind == "non_negative"]


def shop_tables(spark: SparkSession, data_dir: str, store: TableStore, workers: int = 4) -> list[tuple]:
    """Load catalogs, products, stock and shop orders into ``store``, side by side.

    No reference between these tables is declared, so dangling ids stay.
    Returns (table, read, written, quarantined, collapsed) per table.
    """
    raw = {t: read_table(spark, data_dir, t) for t in ("catalogs", "products", "storehouses_products", "shop_orders")}
    catalogs = later_duplicates(raw["catalogs"], prefix_key(F.col("name")), "id", "_dup_prefix")
    jobs = [
        ("catalogs", catalogs, [("name_prefix_duplicate", F.col("_dup_prefix"))]),
        ("products", raw["products"],
         [("all_null_text", rewrites.all_null(["name", "description"]))] + unsigned_rules("products")),
        ("storehouses_products", raw["storehouses_products"], unsigned_rules("storehouses_products")),
        ("shop_orders", raw["shop_orders"], unsigned_rules("shop_orders")),
    ]
    return run_each(
        spark, lambda job: _load(store, job[0], raw[job[0]], job[1], job[2], raw[job[0]].columns), jobs, workers
    )


def shop_load(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Load the shop tables: name prefix key, all-NULL guard and unsigned columns enforced."""
    store = store or _output_store(spark, "shop_load", out_root)
    report = [row[:4] for row in shop_tables(spark, data_dir, store)]
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )


def chess_tables(spark: SparkSession, data_dir: str, store: TableStore) -> list[tuple]:
    """Load games, then moves against the accepted games, into ``store``.

    Returns (table, read, written, quarantined, collapsed) per table.
    """
    raw = {t: read_table(spark, data_dir, t) for t in ("games", "moves", "users")}
    user_ids = unique_keys(raw["users"], "id", "user-ids")
    games = with_known(raw["games"], "user1_id", user_ids, "_p1_ok")
    games = with_known(games, "user2_id", user_ids, "_p2_ok")
    report = [_load(store, "games", raw["games"], games, [
        ("unknown_player1", ~F.col("_p1_ok")),
        ("unknown_player2", ~F.col("_p2_ok")),
        ("outcome_domain", F.col("outcome").isNotNull() & ~F.col("outcome").isin(list(GAME_OUTCOMES))),
    ], raw["games"].columns)]
    # Moves must belong to a game that was accepted, so they meet the clean games.
    accepted = unique_keys(store.read("games"), "id", "game-ids")
    moves = with_known(raw["moves"], "game_id", accepted, "_game_ok")
    report.append(_load(store, "moves", raw["moves"], moves,
                        [("unknown_game", ~F.col("_game_ok"))] + unsigned_rules("moves"),
                        raw["moves"].columns))
    return report


def chess_load(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Load games and moves: player and game references and the outcome domain enforced."""
    store = store or _output_store(spark, "chess_load", out_root)
    report = [row[:4] for row in chess_tables(spark, data_dir, store)]
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )


SOCIAL_LOAD_SQL = r"""
WITH
u AS (SELECT id, phone, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM users),
ub AS (SELECT coalesce(ek IS NOT NULL AND id > min(id) OVER (PARTITION BY ek), false)
           OR coalesce(phone IS NOT NULL AND id > min(id) OVER (PARTITION BY phone), false) AS bad FROM u),
pb AS (SELECT user_id NOT IN (SELECT id FROM users)
           OR coalesce(photo_id NOT IN (SELECT id FROM media), false)
           OR coalesce(upper(trim(gender)) NOT IN ('M', 'W'), false) AS bad FROM profiles),
m AS (SELECT DISTINCT * FROM messages),
mb AS (SELECT from_user_id NOT IN (SELECT id FROM users) OR to_user_id NOT IN (SELECT id FROM users) AS bad FROM m),
db AS (SELECT user_id NOT IN (SELECT id FROM users)
           OR coalesce(NOT json_valid(metadata), false) AS bad FROM media),
lb AS (SELECT user_id NOT IN (SELECT id FROM users) OR media_id NOT IN (SELECT id FROM media) AS bad FROM likes),
f AS (SELECT * FROM friend_requests QUALIFY row_number() OVER (
        PARTITION BY initiator_user_id, target_user_id
        ORDER BY coalesce(updated_at, requested_at) DESC NULLS LAST, status DESC NULLS LAST,
                 requested_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1),
fb AS (SELECT initiator_user_id NOT IN (SELECT id FROM users) OR target_user_id NOT IN (SELECT id FROM users)
           OR coalesce(lower(trim(status)) NOT IN ('requested', 'approved', 'declined', 'unfriended'), false)
           OR initiator_user_id = target_user_id AS bad FROM f)
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined,
       (SELECT count(*) FROM users) - count(*) AS rows_collapsed FROM ub
UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad), (SELECT count(*) FROM profiles) - count(*) FROM pb
UNION ALL SELECT 'messages', (SELECT count(*) FROM messages), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad), (SELECT count(*) FROM messages) - count(*) FROM mb
UNION ALL SELECT 'media', (SELECT count(*) FROM media), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad), (SELECT count(*) FROM media) - count(*) FROM db
UNION ALL SELECT 'likes', (SELECT count(*) FROM likes), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad), (SELECT count(*) FROM likes) - count(*) FROM lb
UNION ALL SELECT 'friend_requests', (SELECT count(*) FROM friend_requests), count(*) FILTER (WHERE NOT bad),
       count(*) FILTER (WHERE bad), (SELECT count(*) FROM friend_requests) - count(*) FROM fb
"""

SHOP_LOAD_SQL = """
WITH
cb AS (SELECT coalesce(name IS NOT NULL AND id > min(id) OVER (PARTITION BY rtrim(lower(substr(name, 1, 10)))), false)
           AS bad FROM catalogs),
pb AS (SELECT coalesce((name IS NULL AND description IS NULL) OR price < 0 OR catalog_id < 0, false) AS bad FROM products),
sb AS (SELECT coalesce(storehouse_id < 0 OR product_id < 0 OR value < 0, false) AS bad FROM storehouses_products),
ob AS (SELECT coalesce(user_id < 0, false) AS bad FROM shop_orders)
SELECT 'catalogs' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_written,
       count(*) FILTER (WHERE bad) AS rows_quarantined FROM cb
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM pb
UNION ALL SELECT 'storehouses_products', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM sb
UNION ALL SELECT 'shop_orders', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ob
"""

CHESS_LOAD_SQL = """
WITH
g AS (SELECT *, user1_id NOT IN (SELECT id FROM users) OR user2_id NOT IN (SELECT id FROM users)
          OR coalesce(outcome NOT IN ('0', '1', '2'), false) AS bad FROM games),
mb AS (SELECT game_id NOT IN (SELECT id FROM g WHERE NOT bad) OR coalesce(seconds < 0, false) AS bad FROM moves)
SELECT 'games' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_written,
       count(*) FILTER (WHERE bad) AS rows_quarantined FROM g
UNION ALL SELECT 'moves', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM mb
"""
