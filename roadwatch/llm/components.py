"""Connected components of a graph whose links are rows of a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import cut_lineage


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the least b of each a; only minima are gathered,
    so a node with very many links costs one row per task."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a")


def _materialised(links: DataFrame) -> DataFrame:
    # Renaming makes the checkpoint's columns its own, apart from those of the join below it.
    return cut_lineage(links.distinct().toDF("x", "y")).toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link, ``root`` being the smallest
    node that it reaches (roots themselves are left out).

    ``links`` has two columns of one orderable type; their names, order,
    repeats, self-links and nulls do not matter.  Alternates the large-star
    and small-star steps of Kiveris et al. (2014): every round hangs nodes
    onto smaller neighbours and about halves the distances, until all links
    point straight to a root.
    """
    a, b = (F.col(c) for c in links.columns)
    links = _materialised(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                          .where("a > b"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (_with_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())
        small = _with_least(large)
        links = _materialised(small.select("a", "m").union(small.where("b > m").select("b", "m")))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.toDF("node", "root")
        before = state
