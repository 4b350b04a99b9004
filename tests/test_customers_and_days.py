"""Sketches, same customers, table differences and unusual days against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import bag, data_dir
from starloom.operators.components import components
from starloom.operators.table_difference import differences, differing_ranges, store_sides
from starloom.plans import jobs
from starloom.plans.same_customers import close_pairs, same_customers
from starloom.plans.unusual_days import unusual_days
from starloom.session import Scratch
from starloom.sources.tables import read_input

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_customers_are_within_five_percent(spark, folder):
    path = data_dir(folder)
    members = {}
    for r in jobs.source_lines(spark, path).dropna(subset=["Cust_Id", "Month", "Category"]).select("Category", "Cust_Id").distinct().collect():
        members.setdefault(r.Category, set()).add(r.Cust_Id)
    got = jobs.sales_set_sketches(spark, path).collect()
    assert {(r.category_a, r.category_b) for r in got} == {(a, b) for a in members for b in members if a.encode() < b.encode()}
    for r in got:
        a, b = members[r.category_a], members[r.category_b]
        assert abs(r.customers_either - len(a | b)) <= 0.05 * len(a | b)
        assert abs(r.customers_both - len(a & b)) <= 0.05 * len(a | b)


def test_large_sets_keep_the_stated_error_and_stored_months_stay(spark):
    # Made-up customers: two categories of 150,000 that share 50,000.
    lines = spark.range(150_000).selectExpr("id Cust_Id", "'a' Category", "'2020-01' Month").unionByName(
        spark.range(100_000, 250_000).selectExpr("id Cust_Id", "'b' Category", "'2020-02' Month")
    )
    path = Scratch(spark, "test").path("sketches")
    jobs.store_set_sketches(spark, lines.where("Month = '2020-01'"), path)
    first = set(spark.read.parquet(path).inputFiles())
    sketches = jobs.store_set_sketches(spark, lines.unionByName(lines), path)
    assert first < set(sketches.inputFiles()) and sketches.count() == 2
    (row,) = jobs.shared_members(sketches, "Category").collect()
    assert abs(row.either - 250_000) < 0.03 * 250_000 and abs(row.both - 50_000) < 0.03 * 250_000


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _groups_by_hand(rows):
    plain = lambda t: t and "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)).lower()
    rows = [(r[0], plain(r[1]), plain(r[2]), r[3], plain(r[4])) for r in rows]
    group = {r[0]: r[0] for r in rows}
    find = lambda x: x if group[x] == x else find(group[x])
    for i, a in enumerate(rows):
        for b in rows[:i]:
            close = None not in (*a[1:2], *a[3:], *b[1:2], *b[3:]) and a[3] == b[3] and _edits(a[1], b[1]) <= 2 and _edits(a[4], b[4]) <= 2
            if close or (a[2] is not None and a[2] == b[2]):
                x, y = sorted((find(a[0]), find(b[0])))
                group[y] = x
    roots = [find(r[0]) for r in rows]
    return {(r[0], g, roots.count(g)) for r, g in zip(rows, roots, strict=True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_customers_equal_comparing_all_pairs(spark, folder):
    columns = ["cust_id", "full_name", "e_mail", "zip", "place_name"]
    rows = [tuple(r) for r in read_input(spark, data_dir(folder), "accounts").select(*columns).collect()]
    assert set(map(tuple, jobs.same_customer_groups(spark, data_dir(folder)).collect())) == _groups_by_hand(rows)


def test_short_and_shifted_names_lose_no_link(spark):
    # Made-up names over two letters, all in one zip code, so that many are within two edits.
    draw = random.Random(1)
    text = lambda: "".join(draw.choice("aé") for _ in range(draw.choice((0, 1, 2, 5, 9, 12))))
    rows = [(i, text(), None, "1", draw.choice(("x", "xyz12", None))) for i in range(120)]
    df = spark.createDataFrame(rows, "cust_id bigint, full_name string, e_mail string, zip string, place_name string")
    assert set(map(tuple, same_customers(df, Scratch(spark, "test")).collect())) == _groups_by_hand(rows)
    assert same_customers(df.limit(0), Scratch(spark, "test")).collect() == []


def test_pieces_of_names_are_never_broadcast(spark):
    path = Scratch(spark, "test").path("names")
    spark.createDataFrame([(1, "Anna Bell", "1"), (2, "Anna Ball", "1")], "k bigint, t string, g string").write.parquet(path)
    pairs = close_pairs(spark.read.parquet(path), "k", "t", "g")
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]


def test_components_of_long_chains_and_large_stars(spark):
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(5001, 5300)]
    links = spark.createDataFrame([*chain, *star, (3, 1), (2, 3), (7, 7)], "a int, b int")
    got = {r.node: r.component for r in components(links, Scratch(spark, "test")).collect()}
    assert got == {i: 1000 for i in range(1000, 1061)} | {i: 5000 for i in range(5000, 5300)} | {1: 1, 2: 1, 3: 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_changed_order_is_found(spark, folder):
    path = data_dir(folder)
    current = {}
    for r in jobs.dim_orders_history(spark, path).where("Is_Current").collect():
        current[r.Order_Id] = (r.Order_Date, r.Status)
    replica = {r.order_id: (r.order_date, r.status) for r in read_input(spark, path, "replica_orders").collect()}
    want = []
    for order in current.keys() | replica.keys():
        ours, theirs = current.get(order), replica.get(order)
        if ours != theirs:
            kind = "missing" if theirs is None else "extra" if ours is None else "changed"
            want.append((order, kind, *(ours or (None, None)), *(theirs or (None, None))))
    assert want and bag(jobs.table_difference(spark, path).collect()) == bag(want)


def test_only_ranges_that_differ_are_read(spark, capsys):
    left = spark.range(20_000).selectExpr("lpad(id, 6, '0') k", "id v", "cast(null as string) w")
    right = left.selectExpr("k", "if(k = '007777', null, v) v", "w").where("k != '012345'")
    stored = store_sides(left, right, "k", Scratch(spark, "test").path("sides"), ranges=100)
    assert bag(differences(stored).select("k", "difference").collect()) == bag([("007777", "changed"), ("012345", "missing")])
    assert len(differing_ranges(stored)) == 2
    differences(stored).explain("formatted")
    assert re.search(r"PartitionFilters: \[key_range#\d+ IN \(", capsys.readouterr().out)
    assert stored.rows().where(F.col("key_range").isin(differing_ranges(stored))).count() < 1000
    same = store_sides(left, left, "k", Scratch(spark, "test").path("sides"), ranges=100)
    assert differing_ranges(same) == [] and differences(same).collect() == []


def _unusual_by_hand(lines):
    totals = {}
    for region, day, total in lines:
        if day is not None:
            days = totals.setdefault(region, {})
            days[day] = days.get(day, Decimal(0)) + (total or 0)
    out = []
    for region, days in totals.items():
        day = min(days)
        while day <= max(days):
            past = [day - dt.timedelta(7 * w) for w in range(1, 14)]
            if past[-1] >= min(days):
                past = [days.get(d, Decimal(0)) for d in past]
                expected = statistics.median(past)
                spread = statistics.median(abs(p - expected) for p in past)
                if expected and abs(days.get(day, 0) - expected) > 8 * spread:
                    out.append((region, day, days.get(day, Decimal(0)), expected, spread))
            day += dt.timedelta(1)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unusual_days_equal_a_search_by_hand(spark, folder):
    lines = jobs.source_lines(spark, data_dir(folder)).select("Region", "Order_Date", "Total").collect()
    assert bag(jobs.unusual_sales_days(spark, data_dir(folder)).collect()) == bag(_unusual_by_hand(map(tuple, lines)))


def test_planted_days_are_found_and_a_flat_series_gives_none(spark):
    start = dt.date(2020, 1, 1)
    # Made-up sales: a region that sells the same every day, and one with a peak and a day without sales.
    flat = [("flat", start + dt.timedelta(i), Decimal("10.00")) for i in range(200)]
    real = [(None, start + dt.timedelta(i), Decimal(100 + i % 5) + (900 if i == 150 else 0)) for i in range(200) if i != 170]
    df = spark.createDataFrame([*flat, *real, (None, None, Decimal(1))], "Region string, Order_Date date, Total decimal(12,2)")
    assert [(r.Region, (r.Order_Date - start).days) for r in unusual_days(df).orderBy("Order_Date").collect()] == [(None, 150), (None, 170)]
