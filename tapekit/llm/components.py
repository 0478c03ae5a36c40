"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapekit.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger and then to its smaller neighbours. Stars
    around the smallest nodes remain after a number of steps that grows with
    the logarithm of the size of a component, also for long chains. The
    smallest neighbour is a partial aggregate joined back to the links, so a
    node with very many neighbours never has to fit into one task. Each step is
    written to shared storage. Links with a null end are ignored, repeated
    links and self-links are harmless, no links give no rows.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark, last = _fingerprint(stars), None
    while mark != last:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        wide = stage(wide, "links-wide")
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct("a", F.col("least").alias("b")))).alias("link")).select("link.*")
        stars = stage(near.where("a <> b").distinct(), "links-near")
        mark, last = _fingerprint(stars), mark
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
