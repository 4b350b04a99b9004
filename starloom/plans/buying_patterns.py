"""What customers do over time: items bought together, and who orders again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import Scratch


SLICE_ITEMS = 1000
"""Items of an order that one task pairs with the others; a larger order is spread over several tasks."""


def items_bought_together(lines: DataFrame, scratch: Scratch, *, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """Pairs of items that share an order, with confidence both ways and lift.

    Orders are reduced to their distinct items first, so repeated lines and a
    frequent item's many units cost nothing in the join.  A large order's items
    are dealt to slices, each of which meets all of its items.
    """
    baskets = lines.where("Order_Id is not null and Item_Id is not null").select("Order_Id", "Item_Id").distinct()
    baskets = scratch.materialize(baskets, "baskets")
    orders = baskets.select("Order_Id").distinct().count()
    large = baskets.groupBy("Order_Id").agg(F.ceil(F.count(F.lit(1)) / slice_items).cast("int").alias("slices")).where("slices > 1")
    sliced = baskets.join(large, "Order_Id", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    left = sliced.select("Order_Id", F.pmod(F.xxhash64("Item_Id"), F.col("slices")).cast("int").alias("slice"), F.col("Item_Id").alias("item_a"))
    right = sliced.select("Order_Id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("Item_Id").alias("item_b"))
    pairs = left.join(right, ["Order_Id", "slice"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    holding = baskets.groupBy("Item_Id").agg(F.count(F.lit(1)).alias("n"))
    for x in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("Item_Id").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")), f"item_{x}")
    return pairs.select(
        "item_a",
        "item_b",
        "orders",
        (F.col("orders") / F.col("n_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("n_b")).alias("confidence_ba"),
        (F.col("orders") * F.lit(float(orders)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many of each month's new customers have a line in each later month."""
    known = lines.where("Cust_Id is not null and Order_Date is not null")
    active = known.select("Cust_Id", F.trunc("Order_Date", "month").alias("month")).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("Cust_Id")))
    since = F.months_between("month", "cohort").cast("int")
    counts = cohorts.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    counts = counts.withColumn("cohort_size", size)
    return counts.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )
