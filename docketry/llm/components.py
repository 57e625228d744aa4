"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.session import cut_lineage, remove_stages


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Name, for every linked node but a component's smallest, that smallest node.

    ``links`` has two columns of one orderable type, in any order, with repeats and self
    links allowed; NULL ends link nothing.  Returns (node, component); nodes that are not
    in it are the smallest of their component or linked with nothing.  Each round moves every node's links to the
    smallest neighbour known, so the rounds grow with the logarithm of a component's
    length; each is written to the shared folder in place of the one before, and nothing but a
    checksum reaches the driver.  A node with very many links is one skewed join key, which Spark splits.
    """
    a, b = (links[c] for c in links.columns)
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = _checksum(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        wide = cut_lineage(wide, "links")
        remove_stages(links)
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        links = (wide.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        links = cut_lineage(links, "links")
        remove_stages(wide)
        after = _checksum(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
