"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, and that one to none."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.where("down + up > 1 and down > 0").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, component.

    ``links`` has long columns a and b, in any direction, repeats allowed.  Only
    nodes that reach a smaller one are returned; any other node is its own
    component.  Alternating large-star and small-star steps (Kiveris et al.,
    2014) halve the depth of the trees, so a chain of n links takes about log n
    rounds.  Every round is written to the shared folder, and only a count reaches
    the driver.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
