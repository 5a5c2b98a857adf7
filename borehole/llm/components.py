"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borehole.llm.common import stored


#: Parts into which the links of one hub are dealt at least; adaptive execution splits large parts further.
HUB_PARTS = 4


def _large_star(links: DataFrame) -> DataFrame:
    """Link each upper end to the smallest neighbour of its lower end.

    A hub may hold a large share of all links, so each node's minimum is
    copied to several parts and the links meet it there.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("b"), "m", F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("a"), F.lit(HUB_PARTS)).cast("int")
    return links.withColumn("part", part).join(lowest, ["b", "part"], "left").select("a", F.coalesce("m", "b").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return links.join(lowest, "a").select(ends, F.col("m").alias("b")).where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each linked node has one link, which leads to a node without any."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.select("end.*").groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("lowest"))
    return nodes.where("links > 1 or links = 1 and lowest = 0").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter.  Returns ``node, root`` without the roots
    themselves.  Rounds of large and small stars (Kiveris et al., 2014) run
    until all links lead straight to roots; each round is stored, so a lost
    executor costs one round at most.  An empty table gives an empty result.
    """
    x, y = links.columns
    edges = stored(links.where(F.col(x) != F.col(y)).select(
        F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "components")
    while not _settled(edges):
        edges = stored(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
