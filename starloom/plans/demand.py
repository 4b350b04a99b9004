"""How many units of each item will be ordered in each of the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import Scratch

WEEKS = 4
"""Weeks that are forecast."""
HISTORY = 52
"""Weeks that a forecast looks back at most."""
TRIALS = 8
"""Past weeks from which each candidate is tried out on the weeks that followed."""
KEPT = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 0.98)
"""Candidates: what a week weighs compared with the week after it; 0 repeats the last week."""


def _level(past: Column, kept: Column, length: int) -> Column:
    """The mean of ``length`` weekly totals, latest first, in which each weighs ``kept`` times the one before."""
    weighted = F.transform(past, lambda units, i: units * F.pow(kept, i))
    total = F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b)
    return total * (1 - kept) / (1 - F.pow(kept, F.lit(length)))


def demand_forecast(lines: DataFrame, scratch: Scratch, cutoff: dt.date | None = None) -> DataFrame:
    """Item_Id, week (1 to 4), forecast and actual units of every item ordered up to ``cutoff``.

    Week w is the seven days that end 7 w days after the cutoff, by default 28
    days before the latest order.  An item's forecast is its exponentially
    weighted weekly mean.  How fast the weights fall is chosen for all items
    together: each candidate forecasts the four weeks after eight past ones,
    and the one with the smallest squared error is used.  Nothing after the
    cutoff takes part in this.  Weeks without lines count as 0, as do those
    before the first line if the history is shorter than the trials need.
    Lines without an item or a date are left out; without any line up to the
    cutoff there are no rows.

    Lines are summed by item and week first, so an item that holds most lines
    has no more rows than others.
    """
    dated = lines.where(F.col("Item_Id").isNotNull() & F.col("Order_Date").isNotNull())
    first, last = dated.agg(F.min("Order_Date"), F.max("Order_Date")).first()
    cutoff = cutoff or (last or dt.date(1970, 1, 29)) - dt.timedelta(7 * WEEKS)
    known = (cutoff - first).days // 7 + 1 if first else 0
    length = max(1, min(HISTORY, known - TRIALS - WEEKS + 1))
    reach = length + TRIALS + WEEKS

    # Weeks back from the cutoff, negative after it; all those out of reach are one, which keeps their items.
    back = F.least(F.floor(F.datediff(F.lit(cutoff), "Order_Date") / 7), F.lit(reach)).cast("int")
    weekly = dated.groupBy("Item_Id", back.alias("back")).agg(F.coalesce(F.sum("Qty_Ordered"), F.lit(0)).alias("units"))
    weekly = weekly.where(F.col("back") >= -WEEKS)
    sold = weekly.groupBy("Item_Id").agg(F.max("back").alias("oldest"), F.map_from_entries(F.collect_list(F.struct("back", "units"))).alias("sold"))

    def totals(start: int, stop: int) -> Column:
        return F.transform(F.sequence(F.lit(start), F.lit(stop)), lambda i: F.coalesce(F.try_element_at("sold", i), F.lit(0)))

    items = sold.where("oldest >= 0").select("Item_Id", totals(0, reach - 1).alias("past"), totals(-WEEKS, -1).alias("later"))
    items = scratch.materialize(items, "weekly-units")

    start = F.explode(F.sequence(F.lit(WEEKS), F.lit(WEEKS + TRIALS - 1))).alias("start")
    tried = items.select("past", start).select("past", "start", F.explode(F.array(*map(F.lit, KEPT))).alias("kept"))
    level = _level(F.slice("past", F.col("start") + 1, length), F.col("kept"), length)
    tried = tried.select("kept", level.alias("level"), F.slice("past", F.col("start") - WEEKS + 1, WEEKS).alias("came"))
    error = F.aggregate("came", F.lit(0.0), lambda a, units: a + F.pow(units - F.col("level"), F.lit(2)))
    best = tried.groupBy("kept").agg(F.sum(error).alias("error")).orderBy("error", "kept").first()

    level = _level(F.slice("past", 1, length), F.lit(best.kept if best else 0.0), length)
    weeks = items.select("Item_Id", level.alias("forecast"), F.posexplode(F.reverse("later")).alias("place", "actual"))
    return weeks.select("Item_Id", (F.col("place") + 1).alias("week"), "forecast", F.col("actual").cast("bigint").alias("actual"))
