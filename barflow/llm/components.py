"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import materialize


# A node's links are spread over so many tasks when its smallest neighbour is attached to them.
SPREAD = 16


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest id linked to it directly or through others.

    Only nodes that have a link to another node are returned; links with a null
    end are ignored. Each round ties every node's larger neighbours to its
    smallest one, then every node's smaller neighbours, until the links form
    stars (Kiveris et al., Connected Components in MapReduce and Beyond, 2014).
    The links are stored after each round and never leave the executors.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    pairs = materialize(pairs.where(links[a].isNotNull() & links[b].isNotNull() & (F.col("node") != F.col("to"))).distinct())
    before = None
    while True:
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if after == before:
            return pairs.withColumnRenamed("to", "component")
        before = after
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = _tie(both, F.col("to") > F.col("node"))
        smaller = large.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).where("node != to").distinct()
        nearest = smaller.groupBy("node").agg(F.min("to").alias("least"))
        tied = _attach(smaller, nearest).select(F.col("to").alias("node"), F.col("least").alias("to"))
        pairs = materialize(tied.where("node != to").union(nearest).distinct())


def _tie(both: DataFrame, chosen) -> DataFrame:
    """Link the chosen neighbours of each node to the smallest of the node and its neighbours."""
    nearest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return _attach(both.where(chosen), nearest).select(F.col("to").alias("node"), F.col("least").alias("to"))


def _attach(links: DataFrame, nearest: DataFrame) -> DataFrame:
    """Join each link with the row of ``nearest`` for its node; a node with very many links keeps no single task busy."""
    copies = nearest.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = links.withColumn("place", F.pmod(F.xxhash64("to"), F.lit(SPREAD)).cast("int"))
    return placed.join(copies, ["node", "place"]).drop("place")
