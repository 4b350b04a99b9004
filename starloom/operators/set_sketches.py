"""Stored sketches of sets, which answer questions about unions and overlaps without the rows.

A theta sketch keeps at most ``2**LOG_SIZE`` hash values of a set.  Sets of up
to that size are counted exactly; beyond it, the standard error of a union is
0.8 % and that of an overlap 0.8 % of the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SIZE = 14


def sketch_sets(rows: DataFrame, by: list[str], member: str) -> DataFrame:
    """One sketch for each group of ``by``, over its distinct non-null members."""
    return rows.where(F.col(member).isNotNull()).groupBy(*by).agg(F.theta_sketch_agg(member, LOG_SIZE).alias("sketch"))


def shared_members(sketches: DataFrame, by: str) -> DataFrame:
    """For each two values a < b of ``by``: estimated members of either and of both.

    A value's sketches are united first, so there is one row for each value.
    Each then looks up the others by name.
    """
    whole = sketches.groupBy(by).agg(F.theta_union_agg("sketch", LOG_SIZE).alias("sketch"))
    names = F.array_sort(F.collect_set(by))
    others = F.filter("names", lambda name: name > F.col("a"))
    pairs = whole.select(F.col(by).alias("a"), F.col("sketch").alias("left"))
    # The list of names has one entry for each value; the result has a row for each pair of them.
    named = whole.agg(names.alias("names")).withColumn("one", F.lit(1))
    pairs = pairs.withColumn("one", F.lit(1)).join(named, "one").select("a", "left", F.explode(others).alias("b"))
    pairs = pairs.join(whole.select(F.col(by).alias("b"), F.col("sketch").alias("right")), "b")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select("a", "b", size(F.theta_union("left", "right", LOG_SIZE)).alias("either"), size(F.theta_intersection("left", "right")).alias("both"))
