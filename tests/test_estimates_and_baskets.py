"""Estimating reports stay within their stated errors; a large order gives the same pairs however it is sliced."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import bag, data_dir
from starloom.plans import jobs
from starloom.plans.buying_patterns import items_bought_together
from starloom.plans.sales_reports import approx_distinct_customers_by_month, approx_total_percentiles_by_region
from starloom.session import Scratch


def _check_percentiles(lines, estimates):
    totals = {}
    for region, total in lines:
        if total is not None:
            totals.setdefault(region, []).append(total)
    got = {r.Region: r for r in estimates.collect()}
    assert got.keys() == totals.keys()
    for region, values in totals.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9, 0.99), got[region][1:], strict=True):
            places = [i for i, v in enumerate(values, 1) if v == value]
            assert places and min(abs(i - math.ceil(q * n)) for i in places) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_within_their_errors(spark, folder):
    lines = jobs.source_lines(spark, data_dir(folder))
    exact = {r.Month: r.n for r in lines.groupBy("Month").agg(F.count_distinct("Cust_Id").alias("n")).collect()}
    for r in jobs.approx_distinct_customers_by_month(spark, data_dir(folder)).collect():
        assert abs(r.customers - exact.pop(r.Month)) <= (0.05 * r.customers if r.customers > 100 else 0)
    assert not exact
    _check_percentiles(lines.select("Region", "Total").collect(), jobs.approx_total_percentiles_by_region(spark, data_dir(folder)))


def test_estimates_of_large_groups(spark):
    # Made-up lines: 200,000 customers in one month, and totals that repeat.
    lines = spark.range(200_000).repartition(7).selectExpr("id Cust_Id", "'2020-01' Month", "'West' Region", "cast(id * 7919 % 50021 as decimal(12,2)) Total")
    (month,) = approx_distinct_customers_by_month(lines).collect()
    assert abs(month.customers - 200_000) <= 0.05 * 200_000
    _check_percentiles(lines.select("Region", "Total").collect(), approx_total_percentiles_by_region(lines))


def test_slices_of_a_large_order_lose_and_repeat_no_pair(spark):
    # A made-up order of 80 items beside small ones.
    lines = spark.createDataFrame([("big", i) for i in range(80)] + [(f"o{i % 9}", i % 11) for i in range(60)] + [(None, 1), ("x", None)], "Order_Id string, Item_Id bigint")
    whole = items_bought_together(lines, Scratch(spark, "test")).collect()
    assert len(whole) == 80 * 79 // 2
    assert bag(items_bought_together(lines, Scratch(spark, "test"), slice_items=7).collect()) == bag(whole)
