"""Connected components of links, by alternating star contractions.

Each turn links every node's larger neighbours to its smallest one, then every
node and its smaller neighbours to the smallest of them.  The links soon form
stars around the smallest node of each component.  The smallest neighbour is an
aggregate, so a node that has a large share of all links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import Scratch


def _to_smallest(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Links (u, v) moved to u's smallest neighbour, or to u if that is smaller."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return scratch.materialize(moved.unionByName(least.withColumnRenamed("m", "v")).where("u != v").distinct(), name)


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    ``links`` has two non-null columns of nodes of one type, in any direction.
    """
    a, b = links.columns
    links = scratch.materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = _to_smallest(scratch.materialize(large, "large-star"), scratch, "small-star")
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = found
