"""Connected components of a table of links, by alternating star contractions.

Each round links every node to the smallest node it knows: first its larger
neighbours, then its smaller ones. The links end as one star per component, after
about as many rounds as the logarithm of the longest path. All rounds are joins and
aggregations; a node with very many links is summed before the shuffle, and a skewed
join partition is split by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Nodes ``a`` with a link, and ``b``, the smallest node that links reach from there.

    ``links`` has two columns of one orderable type; links to oneself are ignored. A
    component's smallest node has no row of its own.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return current
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
