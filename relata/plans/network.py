"""Jobs on the network of accounts: duplicate persons, friends in common, influence."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.concurrency import run_each
from relata.functions.dates import strip_space
from relata.functions.text import email_key
from relata.operators.graphs import components, influence, shared_neighbours, top_per_item
from relata.operators.integrity import cascade_keys, named_keys, union_all, unique_keys, without_keys
from relata.sources.store import TableStore, materialize
from relata.sources.tables import table_path

# The columns that name a user, by table.
USER_REFERENCES = {
    "profiles": ("user_id",),
    "messages": ("from_user_id", "to_user_id"),
    "media": ("user_id",),
    "likes": ("user_id",),
    "friend_requests": ("initiator_user_id", "target_user_id"),
    "shop_orders": ("user_id",),
    "games": ("user1_id", "user2_id"),
    "forums": ("admin_user_id",),
    "forum_messages": ("user_id",),
}

# Rows that belong to a row of another table: their table, the column that names it, and its table.
OWNED_ROWS = {"likes": ("media_id", "media"), "moves": ("game_id", "games"), "forum_messages": ("forum_id", "forums")}


def same_person(users: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` for every account of a person but the one with the smallest id.

    Accounts with the same email (trimmed, ignoring case) or phone are one
    person's, also through a chain of other accounts.  Every account is
    linked to the first one with its email or phone, so a phone that very
    many share costs one link each.
    """
    spark = users.sparkSession
    email, phone = email_key(F.col("email")), strip_space(F.col("phone").cast("string"))
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("value")) for kind, key in (("email", email), ("phone", phone))])
    named = users.select(F.col("id").alias("a"), F.explode(keys).alias("key")).where("key.value <> ''")
    first = named.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("accounts")).where("accounts > 1")
    links = named.join(materialize(spark, first, "first-accounts"), "key").select("a", "b")
    moved = components(links).where("item <> component")
    return materialize(spark, moved.select(F.col("item").alias("old_id"), F.col("component").alias("new_id")), "persons")


def merge_duplicate_accounts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keep one account per person and move everything the person's other accounts own to it.

    Writes users with the kept accounts only, and the nine tables that name
    users with the kept ids.  Rows are moved as they are: a person may then
    have several profiles or a friend request to themself, which the
    integrity checks report.  Returns, per original account, its kept id and
    how many values in other tables named it, if it was merged.
    """
    store = store or TableStore.for_job(spark, "merged_accounts")
    users = spark.read.parquet(table_path(data_dir, "users"))
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in USER_REFERENCES}
    moved = same_person(users)

    def write(name: str) -> None:
        if name == "users":
            store.write(name, users.join(moved, users["id"] == moved["old_id"], "left_anti"))
            return
        table = tables[name]
        for column in USER_REFERENCES[name]:
            table = cascade_keys(table, column, moved)
        store.write(name, table)

    run_each(spark, write, ["users", *tables])
    named = union_all(
        [tables[t].select(F.explode(F.array(*columns)).alias("old_id")) for t, columns in USER_REFERENCES.items()]
    )
    counts = named_keys(named.groupBy("old_id").agg(F.count("*").alias("n")), "old_id", moved, "old_id", "n")
    merged = moved.join(counts, "old_id", "left").withColumnRenamed("old_id", "user_id")
    return users.select(F.col("id").alias("user_id")).join(merged, "user_id", "left").select(
        "user_id",
        F.coalesce("new_id", "user_id").alias("kept_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("references_moved"),
    )


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS v FROM users
  UNION ALL SELECT id, 'p' || phone FROM users),
f AS (SELECT v, min(id) AS id FROM k WHERE length(v) > 1 GROUP BY v),
l AS (SELECT DISTINCT k.id AS a, f.id AS b FROM k JOIN f USING (v)),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
p AS (SELECT u.id, coalesce(min(r.b), u.id) AS kept FROM users u LEFT JOIN r ON r.a = u.id GROUP BY u.id),
n AS (
  SELECT user_id AS u FROM profiles UNION ALL SELECT user_id FROM media UNION ALL SELECT user_id FROM likes
  UNION ALL SELECT user_id FROM shop_orders UNION ALL SELECT user_id FROM forum_messages
  UNION ALL SELECT from_user_id FROM messages UNION ALL SELECT to_user_id FROM messages
  UNION ALL SELECT initiator_user_id FROM friend_requests UNION ALL SELECT target_user_id FROM friend_requests
  UNION ALL SELECT user1_id FROM games UNION ALL SELECT user2_id FROM games UNION ALL SELECT admin_user_id FROM forums),
c AS (SELECT u, count(*) AS n FROM n GROUP BY u)
SELECT p.id AS user_id, kept AS kept_id, CASE WHEN kept = p.id THEN 0 ELSE coalesce(c.n, 0) END AS references_moved
FROM p LEFT JOIN c ON c.u = p.id
"""


def erase(store: TableStore, tables: dict[str, DataFrame], ids: DataFrame) -> list[tuple[str, int, int, int, int]]:
    """Write ``tables`` without the users in ``ids`` (column ``_key``, each once) and without all that belongs to them.

    A row goes if any column of it names an erased user, or media, a game or
    a forum that goes.  Profiles that stay lose a photo that goes.  Returns,
    per table, its name and its rows before, removed, changed and after.
    """
    spark = store.spark

    def going(name: str) -> DataFrame:
        named = [tables[name].join(ids, F.col(c) == F.col("_key"), "left_semi") for c in USER_REFERENCES[name]]
        return unique_keys(union_all([rows.select("id") for rows in named]), "id", f"erased-{name}")

    owners = [owner for _, owner in OWNED_ROWS.values()]
    gone = dict(zip(owners, run_each(spark, going, owners), strict=True))

    def write(name: str) -> tuple[str, int, int, int, int]:
        rows, changed = tables[name], 0
        for column in ("id",) if name == "users" else USER_REFERENCES.get(name, ()):
            rows = without_keys(rows, column, ids)
        if name in OWNED_ROWS:
            column, owner = OWNED_ROWS[name]
            rows = without_keys(rows, column, gone[owner])
        if name == "profiles":
            changed = rows.join(gone["media"], F.col("photo_id") == F.col("_key"), "left_semi").count()
            photos = rows.join(gone["media"], F.col("photo_id") == F.col("_key"), "left")
            rows = photos.withColumn("photo_id", F.when(F.col("_key").isNull(), F.col("photo_id"))).drop("_key")
        before, after = tables[name].count(), store.write(name, rows).count()
        return name, before, before - after, changed, after

    return run_each(spark, write, tables)


def erase_accounts(
    spark: SparkSession, data_dir: str, user_ids: Iterable[int] | int | None = None, store: TableStore | None = None
) -> DataFrame:
    """Erase accounts with everything that belongs to them, so that no row refers to them any more.

    Without ``user_ids``, the users whose profile is inactive are erased.
    Writes all eleven tables and returns, for each, how many rows it had,
    lost, changed and has now.
    """
    names = ("users", *USER_REFERENCES, "moves")
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in names}
    if user_ids is None:
        inactive = tables["profiles"].where("not is_active").select(F.col("user_id").alias("id"))
        chosen = tables["users"].join(inactive, "id", "left_semi")
    else:
        named = [user_ids] if isinstance(user_ids, int) else user_ids
        chosen = spark.createDataFrame([(i,) for i in named], "id long")
    report = erase(store or TableStore.for_job(spark, "erased_accounts"), tables, unique_keys(chosen, "id", "erased-users"))
    columns = ("rows_before", "rows_removed", "rows_changed", "rows_after")
    return spark.createDataFrame(report, ", ".join(["table_name string", *[f"{c} bigint" for c in columns]]))


ERASE_ACCOUNTS_SQL = r"""
WITH e AS (SELECT id FROM users WHERE id IN (SELECT user_id FROM profiles WHERE NOT is_active)),
m AS (SELECT id FROM media WHERE user_id IN (FROM e)),
g AS (SELECT id FROM games WHERE user1_id IN (FROM e) OR user2_id IN (FROM e)),
f AS (SELECT id FROM forums WHERE admin_user_id IN (FROM e)),
r AS (
  SELECT 'users' AS t, id IN (FROM e) AS gone, false AS changed FROM users
  UNION ALL SELECT 'profiles', user_id IN (FROM e), photo_id IN (FROM m) FROM profiles
  UNION ALL SELECT 'messages', from_user_id IN (FROM e) OR to_user_id IN (FROM e), false FROM messages
  UNION ALL SELECT 'media', user_id IN (FROM e), false FROM media
  UNION ALL SELECT 'likes', user_id IN (FROM e) OR media_id IN (FROM m), false FROM likes
  UNION ALL SELECT 'friend_requests', initiator_user_id IN (FROM e) OR target_user_id IN (FROM e), false FROM friend_requests
  UNION ALL SELECT 'shop_orders', user_id IN (FROM e), false FROM shop_orders
  UNION ALL SELECT 'games', user1_id IN (FROM e) OR user2_id IN (FROM e), false FROM games
  UNION ALL SELECT 'moves', game_id IN (FROM g), false FROM moves
  UNION ALL SELECT 'forums', admin_user_id IN (FROM e), false FROM forums
  UNION ALL SELECT 'forum_messages', user_id IN (FROM e) OR forum_id IN (FROM f), false FROM forum_messages)
SELECT t AS table_name, count(*) AS rows_before, count_if(gone) AS rows_removed,
       count_if(changed AND gone IS NOT TRUE) AS rows_changed, count(*) - count_if(gone) AS rows_after
FROM r GROUP BY t
"""


def friendships(requests: DataFrame) -> DataFrame:
    """``(a, b)``, in both directions, for all users whose newest request, whoever asked, is approved."""
    one, other = F.col("initiator_user_id"), F.col("target_user_id")
    state = F.struct(F.coalesce("updated_at", "requested_at").alias("at"), F.lower(strip_space(F.col("status"))).alias("status"))
    newest = requests.where(one != other).groupBy(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).agg(
        F.max(state).alias("state")
    )
    friends = newest.where("state.status = 'approved'").select("a", "b")
    return friends.union(friends.select("b", "a"))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` people with whom they share most friends without being friends."""
    requests = spark.read.parquet(table_path(data_dir, "friend_requests"))
    shared = shared_neighbours(materialize(spark, friendships(requests), "friends"))

    def suggestion(user: str, suggested: str):
        return F.struct(F.col(user).alias("user_id"), F.col(suggested).alias("suggested_id"), F.col("shared").alias("common_friends"))

    both = shared.select(F.inline(F.array(suggestion("a", "b"), suggestion("b", "a"))))
    return top_per_item(both, "user_id", "suggested_id", "common_friends", k)


FRIEND_SUGGESTIONS_SQL = r"""
WITH s AS (
  SELECT least(initiator_user_id, target_user_id) AS a, greatest(initiator_user_id, target_user_id) AS b,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, coalesce(updated_at, requested_at) AS t
  FROM friend_requests WHERE initiator_user_id <> target_user_id),
p AS (SELECT a, b FROM s QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY t DESC NULLS LAST, status DESC NULLS LAST) = 1
        AND status = 'approved'),
f AS (SELECT a, b FROM p UNION ALL SELECT b, a FROM p),
c AS (SELECT x.a AS u, y.b AS v, count(*) AS n FROM f x JOIN f y ON x.b = y.a AND x.a <> y.b GROUP BY ALL)
SELECT u AS user_id, v AS suggested_id, n AS common_friends,
       CAST(row_number() OVER (PARTITION BY u ORDER BY n DESC, v) AS INTEGER) AS position
FROM c ANTI JOIN f ON c.u = f.a AND c.v = f.b QUALIFY position <= 10
"""


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by influence: those count most to whom many write who are influential themselves.

    How often one user wrote to another doesn't matter, nor do messages to oneself.
    """
    messages = spark.read.parquet(table_path(data_dir, "messages"))
    links = messages.select(F.col("from_user_id").alias("a"), F.col("to_user_id").alias("b")).where("a <> b").distinct()
    return influence(materialize(spark, links, "links")).withColumnRenamed("item", "user_id")
