"""Questions about links between rows: who belongs together, who shares friends, who can be reached.

Links are rows of two columns.  Each round of an operator that works in
rounds writes its result, so that plans stay short and a lost executor
repeats one round at most.  What a round has aggregated is written before it
is joined: Spark then knows its size, broadcasts it if it is small and
splits the rows of a very common value otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.operators.packed_links import PackedLinks
from relata.session import parallelism
from relata.sources.store import materialize

HUB_BLOCK = 2000


def components(links: DataFrame) -> DataFrame:
    """``(item, component)`` for every item of the links ``(a, b)``: the smallest item that it reaches.

    Alternates two steps until all links lead straight there: every item passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    Links to oneself are ignored, repeated ones change nothing.
    """
    spark = links.sparkSession

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        least = materialize(spark, least, "components")
        kept = edges.where("b > a") if larger else edges
        moved = kept.join(least, "a").select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))
        if not larger:
            moved = moved.union(least.select("a", F.col("root").alias("b")))
        return materialize(spark, moved.where("a > b").distinct(), "components")

    def settled(edges: DataFrame) -> bool:
        """Whether every item has a single link down, to an item that has none."""
        ends = F.inline(F.array(*[F.struct(F.col(c).alias("item"), F.lit(n).alias("down")) for c, n in (("a", 1), ("b", 0))]))
        links = edges.select(ends).groupBy("item").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
        return not links.where("down > 1 or (down = 1 and least = 0)").limit(1).count()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = materialize(spark, edges, "components")
    while not settled(edges):
        edges = star(star(edges, True), False)
    roots = edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(roots)


def pairs_around(links: DataFrame, block: int = HUB_BLOCK) -> DataFrame:
    """``(a, b, shared)`` for all a < b that some ``a`` of ``links`` is linked to both, and how many are.

    ``links`` holds each link ``(a, b)`` once.  The pairs around one item
    grow with the square of its links, so a hub's links are dealt into
    blocks, each of which meets all of the hub's links in a task of its own.
    """
    hubs = links.groupBy("a").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks")).where("blocks > 1")
    hubs = materialize(links.sparkSession, hubs, "hubs")
    around = links.join(hubs, "a", "left").select(
        F.col("a").alias("hub"), F.col("b").alias("member"), F.coalesce("blocks", F.lit(1)).alias("blocks")
    )
    one = around.select("hub", F.col("member").alias("a"), F.pmod(F.xxhash64("member"), "blocks").cast("int").alias("block"))
    other = around.select("hub", F.col("member").alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # A fixed number of tasks: few rows meet here, but they make many pairs.
    tasks = parallelism(links.sparkSession)
    one, other = (side.repartition(tasks, "hub", "block") for side in (one, other))
    pairs = one.join(other, ["hub", "block"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def most_shared(links: DataFrame, k: int, block: int = HUB_BLOCK, hubs: int = 8) -> DataFrame:
    """``(item, other, shared, position)``: the ``k`` others that share most of an item's neighbours.

    ``links`` holds each link ``(a, b)`` once; items and others are from ``b``, neighbours from ``a``.
    The pairs around the largest few ``hubs`` aren't listed, as they would outnumber
    all others.  Items linked to the same hubs differ by their other neighbours
    only: where two have none in common, the smallest of such items come first.
    """
    spark = links.sparkSession
    largest = links.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > block).orderBy(F.desc("n"), "a").limit(hubs)
    largest = materialize(spark, largest.agg(F.collect_list("a").alias("all")).select(F.posexplode("all").alias("bit", "a")), "hubs")
    sets = links.join(largest, "a").groupBy("b").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("hubs"))
    sets = materialize(spark, sets.withColumnRenamed("b", "item"), "hub-members")

    pairs = pairs_around(links.join(largest, "a", "left_anti"), block)
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("item").alias(side), F.col("hubs").alias(f"hubs_{side}")), side, "left")
    common = F.coalesce(F.bit_count(F.col("hubs_a").bitwiseAND(F.col("hubs_b"))), F.lit(0))
    pairs = pairs.select("a", "b", (F.col("shared") + common).alias("shared"))
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("other"), "shared") for x, y in ("ab", "ba")])))

    # One more than k, as an item doesn't go with itself.
    members = top_per_item(sets.select("hubs", F.col("item").alias("other"), F.lit(0).alias("n")), "hubs", "other", "n", k + 1)
    kinds = sets.select(F.col("hubs").alias("kind")).distinct()
    overlap = F.bit_count(F.col("kind").bitwiseAND(F.col("hubs"))).cast("bigint")
    near = kinds.crossJoin(members).select("kind", "other", overlap.alias("shared")).where("shared > 0")
    near = materialize(spark, top_per_item(near, "kind", "other", "shared", k + 1).drop("position"), "hub-members")
    near = sets.join(near, F.col("hubs") == F.col("kind")).where("item <> other").select("item", "other", "shared")
    # All rows of an item meet in one task, for both the sums and the order.
    found = both.union(near).repartition(parallelism(spark), "item")
    return top_per_item(found.groupBy("item", "other").agg(F.max("shared").alias("shared")), "item", "other", "shared", k)


def shared_neighbours(links: DataFrame, block: int = HUB_BLOCK) -> DataFrame:
    """``(a, b, shared)`` for all a < b that aren't linked themselves but have neighbours in common.

    ``links`` holds each link ``(a, b)`` in both directions, once.
    """
    return pairs_around(links, block).join(links, ["a", "b"], "left_anti")


def fewest_steps(links: DataFrame) -> DataFrame:
    """``(a, b, steps)`` for all a <> b such that links lead from a to b, with the smallest number of them.

    A way of more than L steps begins with one of exactly L.  So the pairs
    that are L steps apart, continued by every way of up to L steps, give all
    pairs up to 2L apart, and the rounds grow with the logarithm of the
    longest way only.
    """
    spark, tasks = links.sparkSession, parallelism(links.sparkSession)
    direct = links.select("a", "b", F.lit(1).alias("steps")).where("a <> b").distinct()
    known, longest = materialize(spark, direct, "steps"), 1
    while known.where(F.col("steps") == longest).limit(1).count():
        # Spread by number: these few rows are continued in very many ways.
        first = known.where(F.col("steps") == longest).select("a", F.col("b").alias("via")).repartition(tasks, "a")
        then = known.select(F.col("a").alias("via"), "b", (F.col("steps") + longest).alias("steps"))
        found = known.union(first.join(then, "via").where("a <> b").select("a", "b", "steps"))
        known = materialize(spark, found.groupBy("a", "b").agg(F.min("steps").alias("steps")), "steps")
        longest *= 2
    return known


def influence(links: DataFrame, follow: float = 0.85, accuracy: float = 0.0005) -> DataFrame:
    """``(item, influence)``: the share of time that a walk along the links spends at each item.

    At each step the walk follows one of the item's links with probability
    ``follow``; otherwise, and where no link leads on, it starts anew at any
    item.  ``links`` holds each ``(a, b)`` once, without links to oneself.

    New starts reach all items alike.  So each item's weight is 1 plus what
    follows from the weights of those who link to it, and the weights divided
    by their sum are the result.  Before each round the weights are scaled so
    that their sum fits the same rule, which leaves only their proportions to
    settle.

    No weight is wrong by more than the part ``accuracy`` at the end.  If every
    weight changes by less than some part of 1 in a step, none is wrong by more
    than that part.  A larger change at one item, divided by its weight, is the
    part by which it can mislead any other, times the walk's visits to the item
    before it leaves for good: 1 / (1 - follow ** 2) at most.
    """
    tolerance = accuracy / 2
    packed = PackedLinks(links, follow)
    if not packed.count:
        return packed.items.select("item", F.lit(1.0).alias("influence"))
    settled, scale, doubt = None, 1.0, None
    while doubt is None or doubt / (1 - follow**2) > tolerance:
        settled = packed.after(settled, scale, 4, tolerance)
        change, doubt, total = settled.agg(F.sum("change"), F.sum("doubt"), F.sum("total")).first()
        scale = packed.count / (packed.count - change)
    return packed.weights(settled).select("item", (F.col("weight") / F.lit(total)).alias("influence"))


def top_per_item(pairs: DataFrame, item: str, other: str, score: str, k: int) -> DataFrame:
    """The ``k`` pairs of each ``item`` with the highest ``score`` (ties: smallest ``other``), with their ``position``.

    Spark keeps the first k of each item per task before it shuffles them.
    """
    order = Window.partitionBy(item).orderBy(F.desc(score), F.asc(other))
    return pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
