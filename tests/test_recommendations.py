from collections import defaultdict

from relata.plans.recommendations import by_popularity, media_recommendations, most_popular, suggestions
from relata.sources.store import TableStore
from tests.oracle import duckdb_rows


def test_every_user_gets_new_media(spark, data_dir):
    store = TableStore.for_job(spark, "recommendation-test")
    found, liked = defaultdict(list), defaultdict(set)
    for row in media_recommendations(spark, data_dir, store=store).collect():
        found[row["user_id"]].append((row["position"], row["media_id"]))
    media = {m for (m,) in duckdb_rows(data_dir, "SELECT id FROM media")[1]}
    for user, medium in duckdb_rows(data_dir, "SELECT user_id, media_id FROM likes WHERE media_id IN (SELECT id FROM media)")[1]:
        liked[user].add(medium)
    assert found.keys() == liked.keys()
    for user, rows in found.items():
        assert sorted(p for p, _ in rows) == list(range(1, 11))
        assert len({m for _, m in rows} & media - liked[user]) == 10
    share = {r["method"]: r["share"] for r in store.read("recommendation_quality").collect()}
    assert share["suggested"] >= 0.8 * share["most popular"] > 0


def test_taste_and_popularity(spark):
    # Made-up likes: users 1 to 3 share a taste for media 1 to 3, users 5 to 9 for 4 and 5; nobody likes 6.
    likes = [(u, m) for u in (1, 2, 3) for m in (1, 2, 3)] + [(u, m) for u in range(5, 10) for m in (4, 5)] + [(4, 1), (4, 2)]
    table = spark.createDataFrame(likes, "user_id long, media_id long")
    ranked = by_popularity(table, spark.range(1, 7).withColumnRenamed("id", "media_id"))
    assert [r["media_id"] for r in ranked.orderBy("place").collect()] == [4, 5, 1, 2, 3, 6]
    for k in (1, 2, 9):
        popular = defaultdict(set)
        for row in most_popular(table, ranked, k).collect():
            popular[row["user_id"]].add(row["media_id"])
        for user in range(1, 10):
            left = [m for m in (4, 5, 1, 2, 3, 6) if (user, m) not in likes]
            assert popular[user] == set(left[:k])
    found = {(r["user_id"], r["position"]): r["media_id"] for r in suggestions(table, ranked, 9, prior=1).collect()}
    assert [found[4, p] for p in range(1, 5)] == [3, 4, 5, 6]
    assert suggestions(table.limit(0), ranked, 3).count() == 0
