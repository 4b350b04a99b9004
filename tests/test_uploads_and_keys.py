"""Stalled uploads, key discovery and the bucketed star against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from conftest import bag, data_dir
from starloom.plans import jobs
from starloom.sales import SALES
from starloom.session import Scratch
from starloom.streaming.stalled_uploads import StalledUploads, chunk_stream

HOUR = dt.timedelta(hours=1)


def _stalled_by_hand(rows):
    clock, files = max(r["arrived_at"] for r in rows), {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    out = []
    for name, chunks in files.items():
        deadline, n, first = min(r["arrived_at"] for r in chunks) + HOUR, max(r["chunk_count"] for r in chunks), {}
        for r in chunks:
            if 1 <= r["chunk_no"] <= n:
                first[r["chunk_no"]] = min(r["arrived_at"], first.get(r["chunk_no"], r["arrived_at"]))
        in_time = {c for c, t in first.items() if t <= deadline}
        if len(in_time) < n and clock > deadline:
            done = max(first.values()) if len(first) == n else None
            out.append(tuple(t.replace(tzinfo=None) if isinstance(t, dt.datetime) else t for t in (name, deadline, n - len(in_time), 1 not in in_time, done)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stalled_uploads_in_one_run(spark, folder):
    rows = pq.read_table(f"{data_dir(folder)}/upload_chunks.parquet").to_pylist()
    want = _stalled_by_hand(rows)
    assert want and bag(jobs.stalled_file_stream(spark, data_dir(folder)).collect()) == bag(want)


def test_stalled_uploads_over_restarts_and_in_any_order(spark):
    table = pq.read_table(f"{data_dir('sf0.001')}/upload_chunks.parquet").slice(0, 400)
    rows = table.to_pylist()
    draw, at = random.Random(4), list(range(len(rows)))
    # Some rows are read a few batches late.
    at.sort(key=lambda i: i + draw.choice([0] * 9 + [150]))
    landing, target = tempfile.mkdtemp(prefix="chunks-"), f"{tempfile.mkdtemp(prefix='uploads-')}/u"
    seen = []
    for part in range(5):
        some = at[part * 80 : part * 80 + 80]
        pq.write_table(table.take(some), f"{landing}/part-{part}.parquet")
        seen += [rows[i] for i in some]
        uploads = StalledUploads(spark, target, remember=dt.timedelta(days=30))
        uploads.start(chunk_stream(spark, landing)).awaitTermination()
        assert bag(uploads.reports().collect()) == bag(_stalled_by_hand(seen))
    # A batch that runs again changes nothing.
    uploads.process_batch(spark.createDataFrame(table.take(at[320:400]).to_pandas(), table_schema(uploads)), 4)
    assert bag(uploads.reports().collect()) == bag(_stalled_by_hand(seen))


def table_schema(uploads):
    return uploads.open_chunks().schema


def test_finished_uploads_are_forgotten(spark):
    uploads = StalledUploads(spark, f"{tempfile.mkdtemp(prefix='uploads-')}/u", remember=dt.timedelta(days=1))
    start = dt.datetime(2021, 7, 1)
    for day in range(6):
        # Made-up uploads: one whole file a day, and one that lacks its header.
        rows = [(f"whole{day}", 1, 1, start + dt.timedelta(day)), (f"part{day}", 2, 2, start + dt.timedelta(day))]
        uploads.process_batch(spark.createDataFrame(rows, uploads.open_chunks().schema), day)
        assert uploads.open_chunks().count() <= 4
    assert {(r.file_name, r.header_missing) for r in uploads.reports().collect()} == {(f"part{day}", True) for day in range(5)}


def _keys_by_hand(rows, name, attributes):
    out, n = [], len(rows)
    for target in (None, *attributes):
        minimal = []
        for size in range(len(attributes) + 1):
            for chosen in combinations(attributes, size):
                if target in chosen or any({*m} <= {*chosen} for m in minimal):
                    continue
                groups = {}
                for r in rows:
                    value = tuple(r[a] for a in attributes) if target is None else r[target]
                    groups.setdefault(tuple(r[c] for c in chosen), Counter())[value] += 1
                exceptions = n - sum(max(g.values()) for g in groups.values())
                if n and 100 * exceptions <= n:
                    minimal.append(chosen)
                    out.append((name, ",".join(chosen), target, exceptions))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_discovered_keys_equal_trying_every_set(spark, folder):
    rows = [r.asDict() for r in jobs.source_lines(spark, data_dir(folder)).collect()]
    want = [x for d in SALES.dimensions for x in _keys_by_hand(rows, d.name, d.attributes)]
    assert bag(jobs.dimension_key_discovery(spark, data_dir(folder)).collect()) == bag(want)


def test_no_lines_have_no_keys(spark):
    none = jobs.source_lines(spark, data_dir("sf0.001")).limit(0)
    assert jobs.key_discovery.key_discovery(none, SALES.dimensions, jobs.Scratch(spark, "test")).collect() == []


def test_bucketed_star_joins_orders_without_a_shuffle(spark):
    path = data_dir("sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    report = jobs.bucketed_star(spark, path)
    assert report.columns == jobs.report_sales(spark, path).columns
    assert bag(report.collect()) == bag(jobs.report_sales(spark, path).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        database = next(d.name for d in spark.catalog.listDatabases() if d.name.startswith("starloom_buckets_"))
        fact, orders = (spark.table(f"{database}.{t}_by_purchase_id") for t in ("fact_sales", "dim_orders"))
        plan = fact.join(orders, "Purchase_Id")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
