"""Connected components of a graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import cut_lineage


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``pairs`` (``a, b``): the smallest id it is connected to.

    Alternating large-star and small-star steps (Kiveris et al., 2014): each node's larger,
    then smaller, neighbours are linked to its lowest neighbour, until every component is a
    star around its root. The number of links never grows, lowest neighbours are
    pre-aggregated, and links are a written table after each round.
    """
    links = cut_lineage(pairs.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(large.distinct(), "links")
        lowest = _lowest_neighbour(large)
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.withColumnRenamed("low", "b")
        )
        links = cut_lineage(small.filter("a != b").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
