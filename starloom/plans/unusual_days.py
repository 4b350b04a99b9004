"""Days on which a region sold far more or less than it usually does on that weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 13
SPREADS = 8
MONEY_SUM = "decimal(22,2)"


def _median(values: Column) -> Column:
    """The middle one of an odd number of values."""
    return F.get(F.array_sort(values), F.lit(WEEKS // 2))


def unusual_days(lines: DataFrame) -> DataFrame:
    """Days whose total is far from that of the same weekday in the 13 weeks before.

    A region's days run from its first to its last, days without sales
    included.  ``expected`` is the median of the 13 totals and ``spread`` the
    median distance from it; neither is moved by a few earlier outliers.  Days
    with a shorter past aren't judged, nor are those where nothing is expected.

    Lines are summed by region and day first; what follows has a row for each.
    """
    dated = lines.where(F.col("Order_Date").isNotNull())
    sold = dated.groupBy("Region", "Order_Date").agg(F.coalesce(F.sum("Total"), F.lit(0)).cast(MONEY_SUM).alias("total"))
    span = sold.groupBy("Region").agg(F.min("Order_Date").alias("first"), F.max("Order_Date").alias("last"))
    calendar = span.select("Region", F.explode(F.sequence("first", "last")).alias("Order_Date"), F.lit(0).cast(MONEY_SUM).alias("total"))
    days = sold.unionByName(calendar).groupBy("Region", "Order_Date").agg(F.sum("total").cast(MONEY_SUM).alias("total"))

    weeks = Window.partitionBy("Region", F.weekday("Order_Date")).orderBy("Order_Date").rowsBetween(-WEEKS, -1)
    judged = days.withColumn("past", F.collect_list("total").over(weeks)).where(F.size("past") == WEEKS)
    judged = judged.withColumn("expected", _median(F.col("past")))
    judged = judged.withColumn("spread", _median(F.transform("past", lambda t: F.abs(t - F.col("expected")))).cast(MONEY_SUM))
    far = F.abs(F.col("total") - F.col("expected")) > SPREADS * F.col("spread")
    return judged.where((F.col("expected") != 0) & far).select("Region", "Order_Date", "total", "expected", "spread")
