"""Connected components of a table of links, by alternating stars.

Each round points every node at the smallest node it is linked to, first for its larger
neighbours and then for its smaller ones, until the links form one star per component.
The number of rounds grows with the logarithm of the longest chain. Minima are taken
before rows are shuffled, and a node with very many links only meets its own minimum in a
join, which Spark splits when it is skewed. Links are cut from their lineage after each
round with ``checkpoint()``, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger node to the smaller."""
    low = _smallest(links)
    moved = links.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Repeated links, links in both directions and links of a node to itself change
    nothing; links with a null end are ignored. No links give no rows.
    """
    prepare(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    alone = ends.filter("a = b").select("a", "b")
    stars = ends.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stars.distinct().checkpoint()
    state = None
    while True:
        # A round that leaves every link as it was leaves their number and the sum of their hashes alike.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        stars = _small_star(_large_star(stars).distinct()).checkpoint()
    roots = stars.select(F.col("b").alias("a"), "b")
    return (
        stars.unionByName(roots).unionByName(alone)
        .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    )
