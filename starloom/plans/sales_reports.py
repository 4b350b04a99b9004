"""Business reports over the reporting table and the source lines.

Exact sums stay decimal.  Distinct counts inside a group (orders per
category or customer) are exact; the two estimating reports use mergeable
sketches, which aggregate map-side and merge in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import rank_small

MONEY_SUM = "decimal(22,2)"

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error, so a 5% bound holds with a wide margin; small groups stay in
# the sketch's exact list mode.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def sales_by_month(report: DataFrame) -> DataFrame:
    return report.groupBy("Month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty_Ordered").cast("bigint").alias("qty"),
        F.sum("Discount_Amount").cast(MONEY_SUM).alias("discount"),
        F.sum("Total").cast(MONEY_SUM).alias("total"),
    )


def sales_by_region_year(report: DataFrame) -> DataFrame:
    return report.groupBy("Region", "Year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Total").cast(MONEY_SUM).alias("total"),
    )


def sales_by_category(report: DataFrame) -> DataFrame:
    return report.groupBy("Category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("Order_Id").alias("orders"),
        F.sum("Qty_Ordered").cast("bigint").alias("qty"),
        F.sum("Total").cast(MONEY_SUM).alias("total"),
    )


def _top_by_revenue(grouped: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("revenue").desc_nulls_last(), F.col(key).asc_nulls_first()]
    top = grouped.orderBy(*order).limit(k)
    return rank_small(top, "rank", order).withColumn("rank", F.col("rank").cast("int"))


def top_items_by_revenue(report: DataFrame, k: int = 10) -> DataFrame:
    grouped = report.groupBy("Item_Id").agg(
        F.sum("Total").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    return _top_by_revenue(grouped, "Item_Id", k).select("rank", "Item_Id", "revenue", "lines")


def top_customers_by_revenue(report: DataFrame, k: int = 10) -> DataFrame:
    grouped = report.groupBy("Cust_Id").agg(
        F.sum("Total").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("Order_Id").alias("orders"),
    )
    return _top_by_revenue(grouped, "Cust_Id", k).select("rank", "Cust_Id", "revenue", "orders")


def approx_distinct_customers_by_month(source: DataFrame) -> DataFrame:
    """Estimated distinct customers per month (HLL sketch; NULL ids ignored)."""
    sketch = F.hll_sketch_agg(F.col("Cust_Id"), HLL_LG_K)
    return source.groupBy("Month").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("customers")
    )


def approx_total_percentiles_by_region(source: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line Total per region (GK summaries)."""
    pct = F.percentile_approx("Total", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    money = "decimal(12,2)"
    return (
        source.where(F.col("Total").isNotNull())
        .groupBy("Region")
        .agg(pct.alias("_p"))
        .select(
            "Region",
            F.col("_p")[0].cast(money).alias("p50"),
            F.col("_p")[1].cast(money).alias("p90"),
            F.col("_p")[2].cast(money).alias("p99"),
        )
    )
