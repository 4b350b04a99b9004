"""Demand forecasts: week borders, no look ahead, and errors below those of repeating the last week."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from conftest import bag, data_dir
from starloom.plans import jobs
from starloom.plans.demand import KEPT, TRIALS, WEEKS, demand_forecast
from starloom.session import Scratch

CUT = dt.date(2021, 6, 30)
SCHEMA = "Item_Id bigint, Order_Date date, Qty_Ordered int, back string, sold string"


def frame(spark, rows):
    """Lines made up for the test; two columns clash with names that the forecast uses."""
    return spark.createDataFrame([(i, CUT + dt.timedelta(days) if days is not None else None, n, "b", "s") for i, days, n in rows], SCHEMA)


def forecast(spark, rows, cutoff=CUT):
    return {(r.Item_Id, r.week): (r.forecast, r.actual) for r in demand_forecast(frame(spark, rows), Scratch(spark, "test"), cutoff).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_better_than_repeating_the_last_week(spark, folder):
    lines = [r for r in jobs.source_lines(spark, data_dir(folder)).select("Item_Id", "Order_Date", "Qty_Ordered").collect() if r.Item_Id is not None and r.Order_Date]
    cutoff = max(r.Order_Date for r in lines) - dt.timedelta(28)
    units = Counter()
    for r in lines:
        units[r.Item_Id, -((cutoff - r.Order_Date).days // 7)] += r.Qty_Ordered
    rows = jobs.demand_forecast(spark, data_dir(folder)).collect()
    assert {(r.Item_Id, r.week) for r in rows} == {(r.Item_Id, w) for r in lines if r.Order_Date <= cutoff for w in (1, 2, 3, 4)}
    assert len(rows) == len({(r.Item_Id, r.week) for r in rows})
    assert all(r.actual == units[r.Item_Id, r.week] for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= sum((units[r.Item_Id, 0] - r.actual) ** 2 for r in rows)


def test_week_borders_and_steady_items(spark):
    steady = [(1, -7 * w, 5) for w in range(80)] + [(1, d, n) for d, n in ((1, 1), (7, 2), (8, 4), (28, 8), (29, 16))]
    old = [(2, -2000, 3)]
    left_out = [(None, 0, 9), (3, None, 9), (4, 1, 9)]
    found = forecast(spark, steady + old + left_out)
    assert {k: v[1] for k, v in found.items()} == {(1, 1): 3, (1, 2): 4, (1, 3): 0, (1, 4): 8, (2, 1): 0, (2, 2): 0, (2, 3): 0, (2, 4): 0}
    assert all(found[1, w][0] == pytest.approx(5) and found[2, w][0] == 0 for w in (1, 2, 3, 4))


def test_weights_are_those_with_the_least_error_in_the_past(spark):
    past = [(i * 7 + w * w * (i + 3)) % 11 for i in range(3) for w in range(90)]
    rows = [(i, -7 * w, past[90 * i + w]) for i in range(3) for w in range(90)]

    def level(i, start, kept):
        weights = [kept**k for k in range(52)]
        return sum(a * b for a, b in zip(weights, past[90 * i + start :])) / sum(weights)

    def error(kept):
        return sum((level(i, s, kept) - past[90 * i + s - w]) ** 2 for i in range(3) for s in range(WEEKS, WEEKS + TRIALS) for w in range(1, WEEKS + 1))

    best = min(KEPT, key=error)
    found = forecast(spark, rows)
    assert all(found[i, w][0] == pytest.approx(level(i, 0, best)) for i in range(3) for w in (1, 2, 3, 4))


def test_later_lines_change_only_what_came(spark):
    rows = [(i % 5, -(i * 13 % 400), i % 4) for i in range(300)]
    before, after = forecast(spark, rows), forecast(spark, rows + [(1, 3, 50), (9, 5, 7)])
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert after[1, 1][1] == 50


def test_no_lines(spark):
    assert forecast(spark, []) == forecast(spark, [], None) == {}
    assert bag(demand_forecast(frame(spark, [(1, 40, 2)]), Scratch(spark, "test"), CUT).collect()) == Counter()
