"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairspark.llm.tables import stored
from fairspark.sources.workspace import scratch_tables


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and component.

    `links` has columns a and b, in any direction; repeated links and loops do no harm. Links are
    turned into stars, alternately around the smallest neighbour of all nodes and of the smaller
    ones, until nothing changes. Every step works on links one by one, so a node may have any
    number of them. Nodes without a link to another node are left out.
    """
    spark = links.sparkSession
    with scratch_tables(spark) as keep:
        links = keep(_distinct(links), "links")
        seen = None
        while (state := _fingerprint(links)) != seen:
            seen = state
            both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            stars = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            links = keep(_distinct(stars), "links")
            stars = _to_smallest(links).select("b", "least").union(links.groupBy("a").agg(F.min("b"))).toDF("a", "b")
            links = keep(_distinct(stars), "links")
        return stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "components")


def _distinct(links: DataFrame) -> DataFrame:
    """Links from larger to smaller nodes."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Adds `least`, the smallest of a node and its neighbours, to each of its links."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
