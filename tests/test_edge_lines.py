"""The edge fixture: eleven made-up lines covering each cleaning and join rule."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators import build_fact, denormalize
from starloom.plans import checks, profile
from starloom.plans.warehouse import build_star
from starloom.sales import RAW_SCHEMA, SALES
from starloom.session import Scratch

RUN = dt.date(2024, 1, 31)


def base_line() -> dict:
    # Invented values for the test; personal fields are placeholders.
    return {
        "order_id": "A1", "order_date": dt.date(2020, 5, 1), "status": "complete",
        "item_id": 1, "sku": "pen", "qty_ordered": 3, "price": decimal.Decimal("5.00"),
        "value": decimal.Decimal("10.00"), "discount_amount": decimal.Decimal("0.00"),
        "total": decimal.Decimal("10.00"), "category": "office", "payment_method": "cod",
        "bi_st": "billed", "cust_id": 7, "year": 2020, "month": "2020-05", "ref_num": 99,
        "name_prefix": "Mx.", "first_name": "First", "middle_initial": "X",
        "last_name": "Last", "gender": "F", "age": 30, "full_name": "Last, First",
        "e_mail": "user@example.com", "customer_since": "1/1/2019", "ssn": "000-00-0000",
        "phone_no": "555-0100", "place_name": "Place", "county": "County", "city": "City",
        "state": "TX", "zip": "73301", "region": "South", "user_name": "user7",
        "discount_percent": decimal.Decimal("0.00"),
    }


CHANGES = [
    {},                                   # 1 kept, quantity 2
    {},                                   # 2 exact duplicate
    {"qty_ordered": 1},                   # 3 removed (true quantity 0)
    {"qty_ordered": 0},                   # 4 kept with quantity -1
    {"qty_ordered": None},                # 5 removed
    {"status": "refund"},                 # 6 second order tuple
    {"state": None},                      # 7 lost by the default fact
    {"order_id": None},                   # 8 lost by the default fact
    {"age": 31},                          # 9 age is a measure
    {"sku": "pen v2", "total": decimal.Decimal("99.00")},  # 10 second item tuple
    {"zip": "01234"},                     # 11 new address, zero kept
]


@pytest.fixture(scope="module")
def edge_star(spark):
    rows = [{**base_line(), **c} for c in CHANGES]
    raw = spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)
    return build_star(spark, raw, Scratch(spark, "edge"), run_date=RUN)


def test_cleaning(edge_star):
    qty = sorted(r.Qty_Ordered for r in edge_star.source.collect())
    assert qty == [-1, 2, 2, 2, 2, 2, 2, 2, 2]


def test_dimension_rows(edge_star):
    counts = {n: d.count() for n, d in edge_star.dims.items()}
    assert counts == {
        "dim_orders": 3, "dim_items": 2, "dim_customers": 1, "dim_address": 3, "dim_region": 1,
    }
    dates = {r.LOAD_DATE for d in edge_star.dims.values() for r in d.collect()}
    assert dates == {RUN}


def test_default_fact_loses_null_attribute_lines(edge_star):
    assert edge_star.fact.count() == 7
    totals = edge_star.fact.agg(F.sum("Total"), F.sum("Qty_Ordered")).first()
    assert totals[0] == decimal.Decimal("159.00") and totals[1] == 11
    lost = profile.lost_lines(edge_star.staging, SALES, ["o", "i", "c", "a", "r"]).collect()
    assert sorted((r.o, r.a) for r in lost) == [(False, True), (True, False)]


def test_null_safe_fact_keeps_every_line(edge_star):
    fact = build_fact(edge_star.staging, edge_star.dims, SALES, null_safe=True)
    assert fact.count() == 9
    totals = fact.agg(F.sum("Total"), F.sum("Qty_Ordered")).first()
    assert totals[0] == decimal.Decimal("179.00") and totals[1] == 15
    star = edge_star.with_fact(fact)
    state = checks.check_count_state(star).first()
    assert (state.source_count, state.target_count) == (8, 8)


def test_checks_report_the_lost_lines(edge_star):
    state = checks.check_count_state(edge_star).first()
    assert (state.source_count, state.target_count, state.ok) == (8, 7, False)
    report = {r.check_name: r.ok for r in checks.reconciliation_report(edge_star).collect()}
    assert report["check_count_year"] is False and report["check_duplicate_keys"] is True


def test_top_line_and_leading_zero(edge_star):
    top = checks.check_top_records(edge_star).orderBy("rank").first()
    assert top.source_item_name == "pen v2" and top.source_total == decimal.Decimal("99.00")
    zips = {r.Zip for r in edge_star.dims["dim_address"].collect()}
    assert "01234" in zips


def test_report_round_trip(edge_star):
    assert checks.check_round_trip(edge_star).first().ok
    report = denormalize(edge_star.fact, edge_star.dims, SALES)
    assert report.count() == 7


def test_empty_input(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    star = build_star(spark, raw, Scratch(spark, "empty"), run_date=RUN)
    assert star.staging.count() == 0 and star.fact.count() == 0
    totals = {r.measure: r for r in checks.check_control_totals(star).collect()}
    assert totals["Total"].source_sum is None and totals["Total"].ok
    seq = {r.table_name: r.ok for r in checks.check_key_sequence(star).collect()}
    assert all(seq.values())


def test_report_joins_the_largest_dimension_first(edge_star):
    order = ["dim_region", "dim_items", "dim_address", "dim_customers", "dim_orders"]
    report = denormalize(edge_star.fact, edge_star.dims, SALES, join_order=order)
    joins = [x for x in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in x]
    # The plan lists the last join first.
    assert [next(n for n in order if f"({SALES.dimension(n).key}#" in x) for x in joins] == order
