"""Co-click pairs and their connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.session import stored


def co_clicked_pairs(clicks: DataFrame, min_shared: int = 3, max_products_per_user: int = 500) -> DataFrame:
    """Product pairs ``a < b`` clicked by at least ``min_shared`` of the same visitors.

    Clicks are first reduced to distinct (visitor, product).  Visitors with
    more than ``max_products_per_user`` distinct products (crawlers) are left
    out, which bounds the pairs one visitor can emit by the square of that
    cap; pairs are then counted with a map-side-combined aggregate.
    """
    distinct = clicks.select("user_id", "product_id").distinct()
    breadth = distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("__k"))
    kept = distinct.join(
        breadth.where(F.col("__k") <= max_products_per_user).select("user_id"), "user_id", "left_semi"
    )
    a = kept.select("user_id", F.col("product_id").alias("product_a"))
    b = kept.select("user_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "user_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("shared_users"))
        .where(F.col("shared_users") >= min_shared)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``edges`` has ``src`` and ``dst``; the result has ``node`` and ``label``.  Each round hooks every
    larger neighbour of a node to its smallest one, then every node and its smaller neighbours to their
    smallest.  Distances shrink by half or more, so the rounds grow with the logarithm of a component's
    longest path.  They end when the edges form stars, which a checksum taken with the row count shows.
    Each round is written to the shared folder once; a lost executor repeats part of one round at most.
    """
    edges = stored(edges.select("src", "dst").where("src is not null and dst is not null"), "components")
    a, b = F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    links = stored(edges.where("src <> dst").select(a, b).distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "components")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
