"""Media that users are likely to like, learned from what all users like.

How likely a user is to like a medium is judged from each medium that they
like already: the share of those who like it that like the other one too.  Where few
people like a medium, that share says little, so it is mixed with the share
of all users, as if ``prior`` more people with average taste liked it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.graphs import most_shared, top_per_item
from relata.operators.ordering import number_rows
from relata.session import parallelism
from relata.sources.store import TableStore, materialize
from relata.sources.tables import table_path

SIMILAR = 100  # media remembered as liked together with one medium
PRIOR = 200


def by_popularity(likes: DataFrame, media: DataFrame) -> DataFrame:
    """All ``media`` with their number of ``likes`` and their ``place``, from 1 for the most liked."""
    counts = likes.groupBy("media_id").agg(F.count("*").alias("likes"))
    counted = media.join(counts, "media_id", "left").fillna(0, "likes")
    return materialize(media.sparkSession, number_rows(counted, [F.desc("likes"), F.asc("media_id")], "place"), "popularity")


def most_popular(likes: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """``(user_id, media_id, likes)``: the ``k`` most liked media that each user doesn't like yet.

    A user's liked media leave gaps in the places; the first k places in gaps
    are the answer, so no user meets more than k other media.
    """
    places = likes.join(ranked, "media_id").select("user_id", "place")
    places = places.union(likes.select("user_id", F.lit(0).cast("bigint")).distinct())
    in_order = Window.partitionBy("user_id").orderBy("place")
    after = F.coalesce(F.lead("place").over(in_order) - 1, F.lit(ranked.count()))
    gaps = places.select("user_id", "place", F.least(after, F.row_number().over(in_order) - 1 + k).alias("last"))
    gap = F.when(F.col("last") > F.col("place"), F.sequence(F.col("place") + 1, F.col("last")))
    return gaps.select("user_id", F.explode(gap).alias("place")).join(ranked, "place").select("user_id", "media_id", "likes")


def suggestions(likes: DataFrame, ranked: DataFrame, k: int, prior: float = PRIOR) -> DataFrame:
    """``(user_id, media_id, score, position)``: the ``k`` media that each user is likeliest to like next.

    ``likes`` holds each ``(user_id, media_id)`` once.  Candidates are the
    media liked together with the user's own and the most popular ones.
    """
    spark = likes.sparkSession
    similar = most_shared(likes.select(F.col("user_id").alias("a"), F.col("media_id").alias("b")), SIMILAR)
    similar = similar.select(F.col("item").alias("liked"), F.col("other").alias("media_id"), "shared").join(ranked, "media_id")
    lists = [F.collect_list(c).alias(c) for c in ("media_id", "shared", "likes")]
    similar = materialize(spark, similar.groupBy("liked").agg(*lists), "similar-media")

    trust = likes.join(ranked, "media_id").select(
        "user_id", F.col("media_id").alias("liked"), (1 / (F.col("likes") + F.lit(prior))).alias("trust")
    )
    trust = materialize(spark, trust, "trust")
    everyone = trust.groupBy("user_id").agg((F.sum("trust") * prior).alias("general"))
    everyone = materialize(spark, everyone, "taste")

    def one(rows: DataFrame, media_id: str, likes: Column) -> DataFrame:
        lists = F.array(media_id).alias("media_id"), F.array(F.lit(0).cast("bigint")).alias("shared"), F.array(likes).alias("likes")
        return rows.select("user_id", F.lit(0.0).alias("trust"), *lists)

    # Candidates travel to their user as lists, once; a user's own media go along without a number of likes.
    own = trust.join(similar, "liked").select("user_id", "trust", "media_id", "shared", "likes")
    lists = own.union(one(most_popular(likes, ranked, k), "media_id", F.col("likes")))
    lists = lists.union(one(trust, "liked", F.lit(None).cast("bigint"))).repartition(parallelism(spark), "user_id")
    candidates = lists.select("user_id", "trust", F.inline(F.arrays_zip("media_id", "shared", "likes")))
    candidates = candidates.groupBy("user_id", "media_id").agg(
        F.sum(F.col("shared") * F.col("trust")).alias("own"), F.max("likes").alias("likes"), F.bool_or(F.col("likes").isNull()).alias("known")
    )
    share = F.col("likes") / F.lit(max(everyone.count(), 1))
    scored = candidates.where("not known").join(everyone, "user_id")
    scored = scored.select("user_id", "media_id", (F.col("own") + F.col("general") * share).alias("score"))
    return top_per_item(scored, "user_id", "media_id", "score", k)


def quality(known: DataFrame, media: DataFrame, k: int) -> DataFrame:
    """How often a user's newest liked medium is suggested from the other likes: ``(method, share)``.

    Counts users with two liked media or more, for these suggestions and for
    the most popular media.
    """
    spark = known.sparkSession
    newest = known.groupBy("user_id", "media_id").agg(F.max("id").alias("id")).groupBy("user_id").agg(
        F.max_by("media_id", F.struct("id", "media_id")).alias("media_id"), F.count("*").alias("liked")
    )
    held = materialize(spark, newest.where("liked > 1").select("user_id", "media_id"), "held-back")
    rest = known.select("user_id", "media_id").distinct().join(held, ["user_id", "media_id"], "left_anti")
    rest = materialize(spark, rest, "likes")
    ranked, users = by_popularity(rest, media), held.count()
    methods = {"suggested": suggestions(rest, ranked, k), "most popular": most_popular(rest, ranked, k)}
    caught = {name: held.join(found, ["user_id", "media_id"], "left_semi").count() for name, found in methods.items()}
    shares = [(name, n / users if users else None) for name, n in caught.items()]
    return spark.createDataFrame(shares, "method string, share double")


def media_recommendations(spark: SparkSession, data_dir: str, k: int = 10, store: TableStore | None = None) -> DataFrame:
    """For every user who likes something, the ``k`` media that they are likeliest to like next.

    Also writes the table ``recommendation_quality``, see :func:`quality`.
    """
    media = spark.read.parquet(table_path(data_dir, "media")).select(F.col("id").alias("media_id")).distinct()
    likes = spark.read.parquet(table_path(data_dir, "likes")).select("id", "user_id", "media_id")
    known = materialize(spark, likes.join(media, "media_id", "left_semi"), "known-likes")
    store = store or TableStore.for_job(spark, "recommendations")
    store.write("recommendation_quality", quality(known, media, k))
    liked = materialize(spark, known.select("user_id", "media_id").distinct(), "likes")
    return suggestions(liked, by_popularity(liked, media), k).select("user_id", "media_id", "position")
