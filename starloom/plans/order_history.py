"""The history of orders: every version of an order header, and the order book it implies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import all_equal_null_safe, utc_day
from starloom.operators.as_of import as_of_join
from starloom.operators.dimension import AUDIT_COLUMNS, with_audit_dates
from starloom.operators.keys import number_rows
from starloom.sales import DIM_ORDERS
from starloom.session import Scratch

HISTORY_ORDER = ("Order_Date", "Order_Id", "Valid_From")
ROWS_A_TASK = 200_000
"""Snapshots that a task sorts at most, but for the chance of the hash; several sorts hold them at once."""


def by_order(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows dealt by Order_Id over so many tasks that the share of each stays the same size."""
    return rows.repartition(max(1, -(-count // ROWS_A_TASK)), "Order_Id")


def order_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version of an order, with the time from and until which it was valid.

    A version begins with an order's first export and with each one that
    differs from the export before; repeated exports begin none.  Both windows
    use the same key, so the snapshots are shuffled once.
    """
    attributes = DIM_ORDERS.attributes
    by_export = Window.partitionBy("Order_Id").orderBy("Valid_From")
    exported = snapshots.select(*[F.col(a.lower()).alias(a) for a in attributes], F.col("exported_at").alias("Valid_From"))
    before = F.lag(F.struct(*attributes)).over(by_export)
    opened = exported.withColumn("_opens", ~before.eqNullSafe(F.struct(*attributes))).where("_opens").drop("_opens")
    ended = opened.withColumn("Valid_To", F.lead("Valid_From").over(by_export))
    return ended.withColumn("Is_Current", F.col("Valid_To").isNull())


def order_history(snapshots: DataFrame, run_date: dt.date, scratch: Scratch) -> DataFrame:
    """The change-history dimension: versions with audit dates and a gap-free key."""
    versions = with_audit_dates(order_versions(snapshots), run_date)
    return number_rows(versions, DIM_ORDERS.key, HISTORY_ORDER, scratch)


def status_at_landing(lines: DataFrame, history: DataFrame, scratch: Scratch) -> DataFrame:
    """Each landed line with the version of its order that was in force when the line landed."""
    versions = history.select("Order_Id", "Purchase_Id", "Status", "Valid_From")
    return as_of_join(lines, versions, "Order_Id", "landed_at", "Valid_From", scratch)


PRIOR_COLUMNS = (*DIM_ORDERS.attributes, "Valid_From", "Valid_To", "Is_Current", *AUDIT_COLUMNS, DIM_ORDERS.key)


def merge_history(prior: DataFrame, snapshots: DataFrame, run_date: dt.date, scratch: Scratch) -> DataFrame:
    """The order history with further snapshots worked in, however late they come.

    ``snapshots`` holds all that have arrived so far; a stored history doesn't
    tell at which instants an order was exported unchanged.
    A prior version counts as a snapshot taken when it began, unless there is a
    real one of that order and instant.  Versions are then formed anew.  One
    that covers the beginning of prior versions continues the earliest of them:
    it keeps that row's key, load and creation date, and also its modification
    date if nothing changed.  Other versions are new and get keys after the
    largest prior one.  Merging the same snapshots again changes nothing.

    Snapshots and prior rows are shuffled by order once; all windows and
    groupings below follow that partitioning.
    """
    attributes = F.struct(*DIM_ORDERS.attributes)
    columns = lambda df, at: df.select(*[F.col(a.lower()).alias(a) for a in DIM_ORDERS.attributes], F.col(at).alias("at"))
    old = F.struct(*PRIOR_COLUMNS)
    known = prior.select("Order_Id", F.col("Valid_From").alias("at"), F.lit(1).alias("rank"), attributes.alias("header"), old.alias("prior"))
    seen = columns(snapshots, "exported_at").select("Order_Id", "at", F.lit(0).alias("rank"), attributes.alias("header"))
    rows = by_order(seen.unionByName(known, allowMissingColumns=True), snapshots.count() + prior.count())
    # One row for each order and instant; a real snapshot's header comes first.
    instants = rows.groupBy("Order_Id", "at").agg(F.min_by("header", "rank").alias("header"), F.max("prior").alias("prior"))

    in_time = Window.partitionBy("Order_Id").orderBy("at")
    opens = (~F.lag("header").over(in_time).eqNullSafe(F.col("header"))).cast("int")
    counted = instants.withColumn("opens", opens).withColumn("version", F.sum("opens").over(in_time))
    versions = counted.groupBy("Order_Id", "version").agg(
        F.min("at").alias("Valid_From"),
        F.min_by("header", "at").alias("header"),
        F.min_by("prior", F.when(F.col("prior").isNotNull(), F.col("at"))).alias("prior"),
    )
    versions = versions.withColumn("Valid_To", F.lead("Valid_From").over(Window.partitionBy("Order_Id").orderBy("Valid_From")))
    versions = versions.select("header.*", "Valid_From", "Valid_To", F.col("Valid_To").isNull().alias("Is_Current"), "prior")
    versions = scratch.materialize(versions, "versions")

    facts = PRIOR_COLUMNS[: -len(AUDIT_COLUMNS) - 1]
    same = all_equal_null_safe([(F.col(c), F.col(f"prior.{c}")) for c in facts])
    modified = F.when(same, F.col("prior.TGT_MODIFIED_DATE")).otherwise(F.lit(run_date)).alias("TGT_MODIFIED_DATE")
    kept = versions.where("prior is not null").select(*facts, "prior.LOAD_DATE", "prior.TGT_CREATED_DATE", modified, f"prior.{DIM_ORDERS.key}")
    top = prior.agg(F.max(DIM_ORDERS.key)).first()[0] or 0
    new = with_audit_dates(versions.where("prior is null").select(*facts), run_date)
    new = number_rows(new, DIM_ORDERS.key, HISTORY_ORDER, scratch, start=top)
    return kept.unionByName(new).select(DIM_ORDERS.key, *facts, *AUDIT_COLUMNS)


def order_book(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and their sales by status at the end of every month.

    A version adds its order to the month in which it begins and takes it out
    of the month in which the next one begins.  Only the sums of these changes,
    one row per month and status, are carried forward through the months.
    """
    sales = lines.groupBy("Order_Id").agg(F.sum("Total").alias("total"), F.count("Total").alias("priced"))
    versions = history.select("Order_Id", "Status", "Valid_From", "Valid_To").join(sales, "Order_Id", "left")
    change = lambda when, sign: F.struct(F.trunc(utc_day(F.col(when)), "month").alias("month"), F.lit(sign).alias("sign"))
    changes = versions.select("Status", "total", "priced", F.explode(F.array(change("Valid_From", 1), change("Valid_To", -1))).alias("c"))
    changes = changes.where("c.month is not null").groupBy("Status", "c.month").agg(
        F.sum("c.sign").alias("orders"), F.sum(F.col("total") * F.col("c.sign")).alias("total"), F.sum(F.col("priced") * F.col("c.sign")).alias("priced")
    )
    # From here on there is one row per month and status.
    by_month = Window.partitionBy("Status").orderBy("month")
    standing = changes.select(
        "Status",
        "month",
        *[F.sum(c).over(by_month).alias(c) for c in ("orders", "total", "priced")],
        F.lead("month").over(by_month).alias("next"),
        F.max("month").over(Window.partitionBy()).alias("last"),
    )
    until = F.coalesce(F.add_months("next", -1), "last")
    months = standing.where("orders > 0").withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    total = F.when(F.col("priced") > 0, F.col("total")).cast("decimal(22,2)")
    return months.select(F.date_format("month", "yyyy-MM").alias("as_of_month"), "Status", "orders", total.alias("total"))
