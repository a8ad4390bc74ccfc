from collections import defaultdict

import pytest

from relata.plans.chess import player_ratings


def plain_ratings(games, start=1000.0, k=20.0):
    """The same ratings, one game after another."""
    months, ratings, total = defaultdict(list), {}, defaultdict(int)
    for g in games:
        if g["outcome"] in ("0", "1", "2") and g["created_at"] is not None and g["user1_id"] != g["user2_id"]:
            months[g["created_at"].year, g["created_at"].month].append(g)
            for player in (g["user1_id"], g["user2_id"]):
                ratings[player] = start
                total[player] += 1
    for month in sorted(months):
        surplus = defaultdict(list)
        for g in months[month]:
            first = {"1": 1.0, "2": 0.0, "0": 0.5}[g["outcome"]]
            for me, foe, score in ((g["user1_id"], g["user2_id"], first), (g["user2_id"], g["user1_id"], 1 - first)):
                surplus[me].append(score - 1 / (1 + 10 ** ((ratings[foe] - ratings[me]) / 400)))
        for player, parts in surplus.items():
            ratings[player] += (700 / len(parts) if k * len(parts) > 700 else k) * sum(parts)
    return {p: (r, total[p]) for p, r in ratings.items()}


@pytest.mark.parametrize("k", [20.0, 300.0])
def test_matches_game_by_game_ratings(spark, data_dir, k):
    expected = plain_ratings(spark.read.parquet(f"{data_dir}/games.parquet").collect(), k=k)
    found = {r["user_id"]: r for r in player_ratings(spark, data_dir, k=k).collect()}
    assert found.keys() == expected.keys()
    for player, (rating, games) in expected.items():
        assert found[player]["games"] == games and found[player]["rating"] == pytest.approx(rating, abs=1e-6)
