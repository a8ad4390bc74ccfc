"""Chess club reports: wins, seats, game lengths, move numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.numbers import fibonacci
from relata.operators import aggregates as agg
from relata.operators.integrity import union_all
from relata.sources.specs import GAME_OUTCOMES
from relata.sources.store import TableStore, materialize
from relata.sources.tables import read_table


def winner(games: DataFrame) -> DataFrame:
    """The winning user per game: outcome 1 is the first seat, 2 the second."""
    won = F.when(F.col("outcome") == "1", F.col("user1_id")).when(F.col("outcome") == "2", F.col("user2_id"))
    return games.select(won.alias("user_id")).where(F.col("user_id").isNotNull())


def wins_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games won per user from either seat, in one scan of the games."""
    return agg.count_by(winner(read_table(spark, data_dir, "games")), "user_id", "wins")


WINS_PER_PLAYER_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS wins FROM (
  SELECT CASE outcome WHEN '1' THEN user1_id WHEN '2' THEN user2_id END AS user_id FROM games)
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def game_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games played per user, counting both seats (a self-game counts twice)."""
    seats = agg.values_of_columns(read_table(spark, data_dir, "games"), ["user1_id", "user2_id"], "user_id")
    return agg.count_by(seats, "user_id", "seats")


GAME_SEATS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS seats FROM (
  SELECT user1_id AS user_id FROM games UNION ALL SELECT user2_id FROM games) GROUP BY user_id
"""


def game_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known game's total thinking time; games without moves drop."""
    games = read_table(spark, data_dir, "games").select(F.col("id").alias("game_id"))
    moves = read_table(spark, data_dir, "moves")
    return agg.child_totals(games, "game_id", moves, "game_id", F.col("seconds").cast("double"), "seconds")


GAME_LENGTHS_SQL = """
SELECT m.game_id, sum(CAST(m.seconds AS DOUBLE)) AS seconds
FROM moves m JOIN games g ON m.game_id = g.id GROUP BY m.game_id
"""


def column_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product of each game's non-NULL move times, zeros and signs included."""
    moves = read_table(spark, data_dir, "moves")
    return agg.product_by(moves, "game_id", F.col("seconds"), "product")


COLUMN_PRODUCT_SQL = """
SELECT game_id, product(CAST(seconds AS DOUBLE)) AS product
FROM moves WHERE seconds IS NOT NULL GROUP BY game_id
"""


def fibonacci_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each move with the Fibonacci number of its move number."""
    moves = read_table(spark, data_dir, "moves")
    return moves.select("id", "number_move", fibonacci(F.col("number_move")).alias("fib"))


FIBONACCI_COLUMN_SQL = """
WITH RECURSIVE f(n, a, b) AS (SELECT 0, CAST(0 AS HUGEINT), CAST(1 AS HUGEINT)
  UNION ALL SELECT n + 1, b, a + b FROM f WHERE n < 92)
SELECT m.id, m.number_move,
       CAST(CASE WHEN m.number_move IS NULL OR m.number_move <= 0 THEN 0 ELSE f.a END AS BIGINT) AS fib
FROM moves m LEFT JOIN f ON f.n = m.number_move
"""


def finished_games(games: DataFrame) -> DataFrame:
    """Games whose outcome is exactly one of the declared values."""
    return games.where(F.col("outcome").isin(list(GAME_OUTCOMES)))


def snapshot_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the finished games as a new table and read it back."""
    store = TableStore.for_job(spark, "finished_games")
    return store.write("finished_games", finished_games(read_table(spark, data_dir, "games")))


SNAPSHOT_TABLE_AS_SQL = "SELECT * FROM games WHERE outcome IN ('0', '1', '2')"


def player_ratings(spark: SparkSession, data_dir: str, start: float = 1000.0, k: float = 20.0) -> DataFrame:
    """Elo ratings of all players, updated once per calendar month.

    A month's games are all judged by the ratings from before it, so months
    follow each other while the games of one are rated in parallel.  ``k``
    shrinks for a player with so many games that the sum could overshoot.
    """
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    score = F.when(F.col("outcome") == "1", 1.0).when(F.col("outcome") == "2", 0.0).otherwise(0.5)
    games = finished_games(read_table(spark, data_dir, "games")).where("created_at is not null and user1_id <> user2_id")

    def seat(user: str, opponent: str, score: Column) -> Column:
        return F.struct(F.col(user).alias("user_id"), F.col(opponent).alias("opponent"), score.alias("score"))

    both = F.array(seat("user1_id", "user2_id", score), seat("user2_id", "user1_id", 1 - score))
    seats = games.select(month, F.inline(both))
    # Months lie together in the files, so that each pass reads only its own.
    seats = materialize(spark, seats.repartitionByRange("month", "user_id", "opponent").sortWithinPartitions("month"), "seats")
    ratings = seats.groupBy("user_id").agg(F.lit(float(start)).alias("rating"), F.count("*").alias("games"))
    ratings = materialize(spark, ratings, "ratings")
    for (played,) in seats.select("month").distinct().orderBy("month").collect():
        own = ratings.select("user_id", "rating")
        other = ratings.select(F.col("user_id").alias("opponent"), F.col("rating").alias("other_rating"))
        expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("other_rating") - F.col("rating")) / 400))
        rated = seats.where(F.col("month") == F.lit(played)).join(own, "user_id").join(other, "opponent")
        surplus = rated.groupBy("user_id").agg(
            (F.sum(F.col("score") - expected) * F.least(F.lit(float(k)), 700 / F.count("*"))).alias("change")
        )
        changed = F.col("rating") + F.coalesce("change", F.lit(0.0))
        ratings = ratings.join(surplus, "user_id", "left").select("user_id", changed.alias("rating"), "games")
        ratings = materialize(spark, ratings, "ratings")
    return ratings


def played_moves(games: DataFrame, moves: DataFrame, stretch: int) -> DataFrame:
    """The moves of known games in playing order, in stretches of up to ``stretch``.

    White space in a move is ignored.  A game ends at its first missing or
    empty move.  Returns game_id, outcome, number (of the stretch, from 0) and moves.
    """
    playing = Window.partitionBy("game_id").orderBy("number_move", F.desc_nulls_last("color"), "id")
    text = F.regexp_replace("move", r"\s+", "")
    missing = F.when(F.coalesce(text, F.lit("")) == "", 1).otherwise(0)
    played = moves.where("number_move is not null").select(
        "game_id",
        text.alias("move"),
        (F.row_number().over(playing) - 1).alias("place"),
        F.sum(missing).over(playing.rowsBetween(Window.unboundedPreceding, 0)).alias("missing"),
    )
    number = F.floor(F.col("place") / F.lit(stretch)).cast("int")
    parts = played.where("missing = 0").groupBy("game_id", number.alias("number")).agg(
        F.sort_array(F.collect_list(F.struct("place", "move"))).getField("move").alias("moves")
    )
    return parts.join(games.select(F.col("id").alias("game_id"), "outcome"), "game_id")


def opening_tree(spark: SparkSession, data_dir: str, min_games: int = 2, stretch: int = 8) -> DataFrame:
    """Every sequence of moves that at least ``min_games`` games begin with, and how these games ended.

    Lines grow by up to ``stretch`` moves per round, and only games whose line
    is still shared by enough others stay for the next one.
    """
    parts = played_moves(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "moves"), stretch)
    # Stretches of the same number lie together in the files, so that each round reads only its own.
    parts = materialize(spark, parts.repartitionByRange("number", "game_id").sortWithinPartitions("number"), "moves")
    games, lines, number = parts.where("number = 0").withColumn("line", F.lit("")), [], 0
    while True:
        upto = F.explode(F.sequence(F.lit(1), F.size("moves"))).alias("n")
        line = F.ltrim(F.concat_ws(" ", "line", F.array_join(F.slice("moves", F.lit(1), F.col("n")), " ")))
        begun = games.select("game_id", "outcome", "line", "moves", upto).select("outcome", line.alias("line"), "n")
        ended = [F.count_if(F.col("outcome") == o).alias(name) for o, name in (("1", "white_wins"), ("0", "draws"), ("2", "black_wins"))]
        found = begun.groupBy("line", (F.col("n") + number * stretch).alias("length")).agg(F.count("*").alias("games"), *ended)
        lines.append(materialize(spark, found.where(F.col("games") >= min_games), "lines"))
        number += 1
        shared = lines[-1].where(F.col("length") == number * stretch).select("line")
        if not shared.limit(1).count():
            return union_all(lines)
        whole = F.ltrim(F.concat_ws(" ", "line", F.array_join("moves", " ")))
        going = games.where(F.size("moves") == stretch).select("game_id", whole.alias("line")).join(shared, "line", "left_semi")
        games = materialize(spark, parts.where(F.col("number") == number).join(going, "game_id"), "games")


OPENING_TREE_SQL = r"""
WITH m AS (SELECT game_id, number_move, color, id, nullif(regexp_replace(move, '\s+', '', 'g'), '') AS move
           FROM moves WHERE number_move IS NOT NULL),
p AS (SELECT game_id, count(*) OVER w AS length, string_agg(move, ' ') OVER w AS line, count(*) OVER w - count(move) OVER w AS missing
      FROM m WINDOW w AS (PARTITION BY game_id ORDER BY number_move, color DESC NULLS LAST, id ROWS UNBOUNDED PRECEDING))
SELECT line, CAST(length AS INTEGER) AS length, count(*) AS games, count(*) FILTER (WHERE outcome = '1') AS white_wins,
       count(*) FILTER (WHERE outcome = '0') AS draws, count(*) FILTER (WHERE outcome = '2') AS black_wins
FROM p JOIN games g ON g.id = p.game_id WHERE missing = 0 GROUP BY line, length HAVING count(*) >= 2
"""
