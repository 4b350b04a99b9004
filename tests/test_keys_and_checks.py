"""Surrogate keys are gap-free and stable; every check can fail."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from starloom.operators.keys import number_rows
from starloom.plans import checks, jobs
from starloom.plans.warehouse import Star
from starloom.session import Scratch


def test_keys_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    keyed = number_rows(df, "k", ["a", "b"], Scratch(spark, "t"), split_ties=True)
    w = Window.orderBy("a", "b")
    expected = df.withColumn("k", F.row_number().over(w)).groupBy("a", "b").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi")
    )
    got = keyed.groupBy("a", "b").agg(F.min("k").alias("lo"), F.max("k").alias("hi"))
    assert sorted(got.collect()) == sorted(expected.collect())
    stats = keyed.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first()
    assert tuple(stats) == (1, 5000, 5000)


def test_keys_ignore_input_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 1000).alias("v"))
    a = number_rows(df.repartition(1), "k", ["v"], Scratch(spark, "a"))
    b = number_rows(df.repartition(13), "k", ["v"], Scratch(spark, "b"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_one_huge_group_of_copies_is_split_over_tasks(spark):
    # A third of the rows are identical; the tie-breaker spreads them over partitions.
    same = spark.range(0, 3000).select(F.lit(1).alias("v"))
    rest = spark.range(0, 6000).select((F.col("id") + 2).alias("v"))
    keyed = number_rows(same.unionByName(rest), "k", ["v"], Scratch(spark, "c"), split_ties=True)
    assert keyed.agg(F.countDistinct("k"), F.max("k")).first() == (9000, 9000)


@pytest.fixture(scope="module")
def good(spark) -> Star:
    return jobs.star(spark, data_dir("sf0.001"))


def failing(star: Star) -> set[str]:
    return {r.check_name for r in checks.reconciliation_report(star).collect() if not r.ok}


def test_good_load_passes_structural_checks(good):
    for fn in (checks.check_row_counts, checks.check_fact_orphans, checks.check_key_sequence,
               checks.check_round_trip, checks.check_measure_values):
        assert all(r.ok for r in fn(good).collect()), fn.__name__


def test_delete_one_fact_row(good):
    top = good.fact.agg(F.max("Sales_ID")).first()[0]
    bad = good.with_fact(good.fact.where(F.col("Sales_ID") != top))
    assert {"check_count_year", "check_count_by_year", "check_count_state",
            "check_count_by_state", "check_count_by_gender", "check_control_totals"} <= failing(bad)
    assert not checks.check_round_trip(bad).first().ok


def test_change_the_largest_total(good):
    top = good.fact.orderBy(F.desc("Total")).first().Sales_ID
    total = F.when(F.col("Sales_ID") == top, F.col("Total") + F.lit(decimal.Decimal("0.01")))
    bad = good.with_fact(good.fact.withColumn("Total", total.otherwise(F.col("Total")).cast("decimal(12,2)")))
    assert {"check_control_totals", "check_top_records"} <= failing(bad)
    assert not all(r.ok for r in checks.check_measure_values(bad).collect())


def test_repeat_a_region_under_a_new_key(good):
    region = good.dims["dim_region"]
    extra = region.limit(1).withColumn("Region_Id", F.lit(999).cast("bigint"))
    dims = {**good.dims, "dim_region": region.unionByName(extra)}
    bad = Star(good.model, good.source, good.staging, dims, good.fact, good.report)
    assert "check_duplicate_keys" in failing(bad)
    assert not all(r.ok for r in checks.check_key_sequence(bad).collect())


def test_move_an_order_date(good):
    orders = good.dims["dim_orders"]
    moved = orders.withColumn(
        "Order_Date",
        F.when(F.col("Purchase_Id") == 1, F.date_add("Order_Date", 1)).otherwise(F.col("Order_Date")),
    )
    dims = {**good.dims, "dim_orders": moved}
    bad = Star(good.model, good.source, good.staging, dims, good.fact, good.report)
    assert "check_column_values" in failing(bad)


def test_delete_one_order(good):
    once = (
        good.dims["dim_orders"].groupBy("Order_Id").count().where("count = 1 AND Order_Id IS NOT NULL")
        .orderBy("Order_Id").first().Order_Id
    )
    orders = good.dims["dim_orders"].where(F.col("Order_Id") != once)
    dims = {**good.dims, "dim_orders": orders}
    bad = Star(good.model, good.source, good.staging, dims, good.fact, good.report)
    assert {"check_count_year", "check_count_by_year", "check_column_values",
            "check_key_domain"} <= failing(bad)
    assert not all(r.ok for r in checks.check_fact_orphans(bad).collect())
