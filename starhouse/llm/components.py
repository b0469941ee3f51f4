"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starhouse.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node around u."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .filter("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them. Edges run from the larger to the smaller node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): component is the smallest node reachable.

    Self-links, repeated links and links with a null end are ignored. Each round
    makes paths shorter by about half, so rounds grow with the logarithm of the
    longest path. No node's neighbours are ever gathered in one row; a hub's join
    can be split by adaptive execution.
    """
    stars = reliable_checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .filter("a is not null and b is not null and a != b").distinct())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        stars = reliable_checkpoint(_small_star(_large_star(stars)))
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
