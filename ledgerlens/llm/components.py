"""Connected components of a graph that is only ever held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the lowest of itself and its neighbours, as ``low``."""
    return links.groupBy("a").agg(F.min("b").alias("low")) \
        .select(F.col("a").alias("node"), F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the lowest node it is connected with.

    ``links`` has columns ``a`` and ``b``; nodes without a link are not returned.
    Links are moved to ever lower neighbours, in turn those of higher and those of lower
    nodes, until every node links to the lowest of its component (alternating large
    and small stars).  That takes few rounds, even for long chains.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_lowest(large), F.col("a") == F.col("node"))
        links = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(small.select("a", F.col("low").alias("b")))
                       .where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
