"""As-of joins and merges of the order history, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import time
import uuid

import pytest

from conftest import bag, data_dir
from starloom.operators.as_of import as_of_join
from starloom.plans import jobs, order_history
from starloom.session import Scratch, checkpoint_root
from starloom.sources.tables import ensure_database, read_input, stored_table

RUN = dt.date(2024, 1, 31)


def test_as_of_join_equals_a_nested_loop(spark):
    draw = random.Random(3)
    # Made-up keys, of which one holds most rows.
    key = lambda: draw.choice(["hot"] * 6 + ["a", "b", "é", " a"])
    versions = sorted({(key(), draw.randrange(400)) for _ in range(250)})
    versions = [(k, t, f"{k}{t}") for k, t in versions]
    events = [(i, draw.choice([key(), None]), draw.choice([draw.randrange(-5, 420), 77, None])) for i in range(3000)]
    left = spark.createDataFrame(events, "id int, k string, at int").repartition(7)
    right = spark.createDataFrame([*versions, (None, 1, "null")], "k string, since int, label string")
    got = as_of_join(left, right, "k", "at", "since", Scratch(spark, "test"))
    want = []
    for i, k, at in events:
        past = [(t, label) for v, t, label in versions if v == k and at is not None and t <= at]
        want.append((i, k, at, *(max(past) if past else (None, None))))
    assert got.columns == ["id", "k", "at", "since", "label"]
    assert bag(got.collect()) == bag(want)


def _versions(snapshots):
    """(order, instant) -> header rows become versions: [header, from, to]."""
    out = {}
    for order in {o for o, _ in snapshots}:
        opened = []
        for at in sorted(t for o, t in snapshots if o == order):
            header = snapshots[order, at]
            if not opened or opened[-1][0] != header:
                opened.append([header, at])
        ends = [v[1] for v in opened[1:]] + [None]
        out[order] = [(*v, end) for v, end in zip(opened, ends, strict=True)]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_at_landing_equals_a_search_per_line(spark, folder):
    path = data_dir(folder)
    header = lambda r: (r.ref_num, r.order_date, r.status, r.year, r.month)
    snapshots = {(r.order_id, r.exported_at): header(r) for r in read_input(spark, path, "file_order_snapshots").collect()}
    versions = _versions(snapshots)
    lines = jobs.order_file_ingest(spark, path).select("file_name", "line_no", "order_id").collect()
    landed = {}
    for r in jobs.order_files(spark, path).select("file_name", "landed_at").distinct().collect():
        landed[r.file_name] = min(r.landed_at, landed.get(r.file_name, r.landed_at))
    want = []
    for r in lines:
        past = [(since, h[2]) for h, since, _ in versions.get(r.order_id, []) if since <= landed[r.file_name]]
        since, status = past[-1] if past else (None, None)
        want.append((r.file_name, r.line_no, r.order_id, landed[r.file_name], status, since))
    got = jobs.order_status_at_landing(spark, path)
    assert bag(got.drop("Purchase_Id").collect()) == bag(want)
    assert got.where("(Purchase_Id is null) != (Status is null and Valid_From is null)").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_history_keeps_keys_and_a_second_merge_changes_nothing(spark, folder):
    path = data_dir(folder)
    prior = read_input(spark, path, "prior_orders").collect()
    snapshots = {(r.Order_Id, r.Valid_From): (r.Ref_Num, r.Order_Date, r.Status, r.Year, r.Month) for r in prior}
    for r in read_input(spark, path, "order_snapshots").collect():
        snapshots[r.order_id, r.exported_at] = (r.ref_num, r.order_date, r.status, r.year, r.month)
    want, new = [], []
    for order, versions in _versions(snapshots).items():
        for header, since, until in versions:
            row = (order, *header, since, until, until is None)
            old = [p for p in prior if p.Order_Id == order and p.Valid_From >= since and (until is None or p.Valid_From < until)]
            if not old:
                new.append((*row, RUN, RUN, RUN))
                continue
            p = min(old, key=lambda p: p.Valid_From)
            before = (p.Order_Id, p.Ref_Num, p.Order_Date, p.Status, p.Year, p.Month, p.Valid_From, p.Valid_To, p.Is_Current)
            want.append((p.Purchase_Id, *row, p.LOAD_DATE, p.TGT_CREATED_DATE, p.TGT_MODIFIED_DATE if row == before else RUN))
    new.sort(key=lambda r: (r[2] is not None, r[2] or RUN, r[0].encode(), r[6]))
    top = max((p.Purchase_Id for p in prior), default=0)
    want += [(top + i, *r) for i, r in enumerate(new, 1)]

    db = f"merge_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{checkpoint_root(spark)}/{db}.db")
    table, files = f"{db}.dim_orders_history", read_input(spark, path, "order_snapshots")
    read_input(spark, path, "prior_orders").write.saveAsTable(table)
    assert bag(jobs.merge_order_history(spark, table, files, RUN).collect()) == bag(want)
    assert bag(jobs.merge_order_history(spark, table, files.orderBy("status"), dt.date(2025, 1, 1)).collect()) == bag(want)
    # A stop after the old table was renamed and before the new one took its name.
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}__before_{time.time_ns():020d}")
    assert bag(stored_table(spark, table).collect()) == bag(want)


def test_snapshots_that_arrive_in_any_order_give_the_full_history(spark):
    snapshots = read_input(spark, data_dir("sf0.001"), "order_snapshots")
    full = jobs.dim_orders_history(spark, data_dir("sf0.001"), RUN)
    db = f"merge_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{checkpoint_root(spark)}/{db}.db")
    table = f"{db}.dim_orders_history"
    full.limit(0).write.saveAsTable(table)
    for arrived in ("1", "1, 0", "1, 0, 2"):
        merged = jobs.merge_order_history(spark, table, snapshots.where(f"pmod(hash(*), 3) in ({arrived})"), RUN)
    columns = full.drop("Purchase_Id").columns
    assert bag(merged.select(columns).collect()) == bag(full.select(columns).collect())


def test_more_snapshots_take_more_tasks(spark):
    rows = spark.range(10).selectExpr("cast(id as string) as Order_Id")
    tasks = [order_history.by_order(rows, n * order_history.ROWS_A_TASK).rdd.getNumPartitions() for n in (0, 1, 500)]
    assert tasks == [1, 1, 500]
