"""Graph analyses over the user-hashtag graph, built from DataFrame joins.

The graph is the set of distinct (user, hashtag) links.  Neither analysis
materialises hashtag-hashtag pairs: a user linked to many hashtags would make
that quadratic.  Each step instead joins the link list with per-node values and
aggregates per node, so work per iteration is linear in the number of links.
Iterations cut their lineage with reliable checkpoints in the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import checkpoint_root

DAMPING = 0.85


def user_hashtag_links(posts: DataFrame) -> DataFrame:
    """Distinct (user, hashtag) pairs of posts where both are present."""
    return (posts.where(F.col("user").isNotNull() & F.col("hashtag").isNotNull())
            .select("user", "hashtag").distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Components of an undirected graph: node, component (its smallest node).

    Rounds alternate two steps until no link changes.  The first connects every larger
    neighbour of a node with the smallest node around it, the second does so for every
    smaller one.  This halves long chains again and again, so the number of rounds grows with
    the logarithm of a component's length, and no step gathers a node's neighbours in one row.
    Nodes that only link to themselves or to null are left out.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .distinct().checkpoint())
    state = _signature(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        around = least.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        upward = (edges.join(around, edges["low"] == around["node"])
                  .select("high", "least").distinct())
        lowest = upward.groupBy("high").agg(F.min("least").alias("lowest"))
        edges = (upward.join(lowest, "high")
                 .select(F.explode(F.array(F.struct(F.col("least").alias("high"), "lowest"),
                                           F.struct("high", "lowest"))).alias("e"))
                 .select("e.high", F.col("e.lowest").alias("low"))
                 .where("high != low").distinct().checkpoint())
        before, state = state, _signature(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    """Number of the distinct links and sum of their hashes; equal when nothing changed."""
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def hashtag_components(links: DataFrame) -> DataFrame:
    """Connected components of the bipartite user-hashtag graph, per hashtag.

    Hashtags that one user posted under belong together: each is linked with the smallest
    hashtag of that user, so a user adds no more links than posts.  Returns hashtag,
    component (its smallest hashtag), component_hashtags, component_users.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    first = links.groupBy("user").agg(F.min("hashtag").alias("first_hashtag"))
    components = connected_components(links.join(first, "user"), "hashtag", "first_hashtag")
    labels = (links.select("hashtag").distinct()
              .join(components.withColumnRenamed("node", "hashtag"), "hashtag", "left")
              .select("hashtag", F.coalesce("component", "hashtag").alias("component"))
              .checkpoint())
    users = (first.join(labels, first["first_hashtag"] == labels["hashtag"])
             .groupBy("component").agg(F.count(F.lit(1)).alias("component_users")))
    hashtags = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_hashtags"))
    return (labels.join(hashtags, "component").join(users, "component")
            .select("hashtag", "component", "component_hashtags", "component_users"))


def shared_user_rank(links: DataFrame, damping: float = DAMPING,
                     tolerance: float = 1e-6) -> DataFrame:
    """Random-walk importance of hashtags linked by shared users.

    Hashtags g and h are linked with weight w(g, h), the number of distinct
    users who posted under both.  The rank is the fixed point of
    r(h) = (1 - d) / N + d * (sum_g r(g) w(g, h) / W(g) + D / N), where W(g) is
    g's total link weight and D the rank held by hashtags without links.

    The weighted sum is computed without forming pairs: with x(g) = r(g)/W(g),
    y(u) = sum of x over u's hashtags, the inflow of h is
    sum over h's users of y(u), minus |users of h| * x(h) to drop the self link.
    Iteration stops when no rank changes by more than ``tolerance`` relatively.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.checkpoint()
    user_degree = links.groupBy("user").agg(F.count(F.lit(1)).alias("degree"))
    nodes = (links.join(user_degree, "user")
             .groupBy("hashtag")
             .agg(F.count(F.lit(1)).alias("n_users"),
                  F.sum(F.col("degree") - 1).alias("weight"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("hashtag", F.lit(0.0).alias("rank"))
    ranks = nodes.select("hashtag", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        state = ranks.join(nodes, "hashtag").withColumn(
            "x", F.when(F.col("weight") > 0, F.col("rank") / F.col("weight"))
            .otherwise(F.lit(0.0)))
        dangling = state.where(F.col("weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
        user_mass = (links.join(state.select("hashtag", "x"), "hashtag")
                     .groupBy("user").agg(F.sum("x").alias("y")))
        inflow = (links.join(user_mass, "user")
                  .groupBy("hashtag").agg(F.sum("y").alias("sy")))
        updated = (state.join(inflow, "hashtag", "left")
                   .select("hashtag",
                           (F.lit((1.0 - damping) / n)
                            + F.lit(damping) * (F.coalesce(F.col("sy"), F.lit(0.0))
                                                - F.col("n_users") * F.col("x")
                                                + F.lit(dangling / n))).alias("rank"),
                           F.col("rank").alias("previous"))
                   .checkpoint())
        change = updated.agg(F.max(F.abs(F.col("rank") - F.col("previous"))
                                   / F.col("rank"))).first()[0]
        ranks = updated.select("hashtag", "rank")
        if change is not None and change < tolerance:
            break
    return ranks
