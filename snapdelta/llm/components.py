"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.sources.workspace import shared_dir


def closer_stars(stars: DataFrame) -> DataFrame:
    """One round: the links ``a`` to ``b`` with the neighbours of every node pointed to the smallest among them.

    The joins are hinted to be sorted and merged. Tables that Spark takes for small would be sent
    through the driver in every round, and it keeps them until its memory is next cleared.
    """
    both = stars.union(stars.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least.hint("merge"), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links(a, b)`` that isn't its own component.

    Each round points the neighbours of every node to the smallest among them, first
    the larger neighbours and then the smaller ones, until every component is a star
    around its smallest node. The number of rounds grows with the logarithm of the
    longest chain. Links with a NULL end and links of a node with itself are ignored.
    Each round is checkpointed in the session's shared folder.
    """
    spark = links.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = ordered.where("a > b").distinct().checkpoint(), None
    while True:
        stars = closer_stars(stars).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
