"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every linked id to the smallest id that its links reach.

    `links` has two columns of one type, read as undirected links a-b; the result
    has the columns id and component. Links are turned towards the smallest
    neighbour, first from each id's larger and then from its smaller
    neighbours, until nothing changes; that takes a number of turns that
    grows with the logarithm of the longest path. Every turn is written to
    the checkpoint folder. Rows with a null id are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    mark = None
    while mark != (mark := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()):
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = moved.union(smallest).distinct().checkpoint()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select(F.col("b"), F.col("b")).distinct()
    )
