"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.session import stored



def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to its smallest neighbour.

    ``links`` has high > low.  With ``larger``, each node ties its larger
    neighbours to the least of itself and all neighbours, else it ties itself
    and its smaller neighbours.
    """
    if larger:
        ends = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = ends.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("least"))
        tied = links.join(least, links["low"] == least["node"]).select("high", F.least("low", "least").alias("low"))
    else:
        least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        tied = (links.join(least, links["high"] == least["node"])
                .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                          F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("l"))
                .select("l.*").filter("high > low"))
    return tied.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two BIGINT columns, ``high`` > ``low``.  Each round writes its links to
    the shared checkpoint folder; long chains shrink by half per round.  Nodes
    without links do not appear.
    """
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_stars(_stars(links, True), False), "links")
    own = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(own)
