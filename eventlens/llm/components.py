"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of node ids. Links with a null end are left out, and
    nodes without links are not returned. Large-star and small-star steps take
    turns: each moves links towards smaller nodes until every node hangs directly
    on the smallest of its group, in about log(n) steps even for long chains. No
    step gathers a node's neighbours in one place, so a node may have any number.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    links = links.where("node is not null and node <> to and to is not null").distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        links = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        hung = links.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stored(hung.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            least = links.select("to", F.col("to").alias("component")).distinct()
            return links.select("node", F.col("to").alias("component")).union(least)
        before = now
