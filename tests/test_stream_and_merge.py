"""Streaming load survives restarts and repeated deliveries; merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import bag, data_dir
from starloom.operators.clean import clean_lines
from starloom.plans import jobs
from starloom.sales import SALES
from starloom.streaming.file_stream import OrderFileStream, landed_lines_stream


def split_landings(
    source: str, landing: str, copies: list[tuple[str, object]], first: int = 0
) -> None:
    """Write each selected landed copy as its own Parquet file in ``landing``."""
    table = pq.read_table(source)
    for i, (name, landed) in enumerate(copies, start=first):
        rows = [r for r in table.to_pylist() if r["file_name"] == name and r["landed_at"] == landed]
        part = table.schema.empty_table().from_pylist(rows, schema=table.schema)
        pq.write_table(part, f"{landing}/part-{i:04d}.parquet")


def test_stream_restart_without_loss_or_repeats(spark):
    folder = data_dir("odd")
    source = f"{folder}/order_files.parquet"
    table = pq.read_table(source).select(["file_name", "landed_at"]).to_pylist()
    copies = sorted({(r["file_name"], r["landed_at"]) for r in table}, key=lambda c: (c[1], c[0]))
    landing = tempfile.mkdtemp(prefix="landing-")
    target = f"{tempfile.mkdtemp(prefix='stream-')}/{uuid.uuid4().hex}"

    half = len(copies) // 2
    split_landings(source, landing, copies[:half])
    stream = OrderFileStream(spark, target)
    stream.start(landed_lines_stream(spark, landing)).awaitTermination()
    first_run = stream.lines().count()

    # The rest lands later, including a repeated delivery of an earlier file.
    split_landings(source, landing, copies[half:], first=half)
    repeat = copies[0]
    pq.write_table(
        pq.read_table(f"{landing}/part-0000.parquet"), f"{landing}/part-9999.parquet"
    )
    restarted = OrderFileStream(spark, target)
    restarted.start(landed_lines_stream(spark, landing)).awaitTermination()

    expected = clean_lines(
        jobs.order_file_ingest(spark, folder), SALES.cleaning, passthrough=("file_name", "line_no")
    )
    got = restarted.lines()
    assert got.count() > first_run
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())
    assert got.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    assert repeat[0] in {r.file_name for r in got.select("file_name").distinct().collect()}

    totals = expected.groupBy("Order_Date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Total").cast("decimal(22,2)").alias("total")
    )
    assert bag(restarted.daily_totals().collect()) == bag(totals.collect())


def test_stream_of_part_files_with_landings_split_and_headers_last(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    rows = pq.read_table(f"{data_dir('sf0.001')}/order_files.parquet")
    table = f"{folder}/order_files.parquet"
    os.mkdir(table)
    headers = [r["line_no"] == 1 for r in rows.select(["line_no"]).to_pylist()]
    groups = [[i for i, h in enumerate(headers) if not h and i % 2 == k] for k in (0, 1)] + [[i for i, h in enumerate(headers) if h]]
    target = f"{tempfile.mkdtemp(prefix='stream-')}/{uuid.uuid4().hex}"
    for k, group in enumerate(groups):
        pq.write_table(rows.take(group), f"{table}/part-{k}.parquet")
        # Each part comes in a run of its own, as after a restart.
        stream = OrderFileStream(spark, target)
        stream.start(landed_lines_stream(spark, table)).awaitTermination()
        assert (stream.lines().count() == 0) == (k < 2)
    assert stream.waiting().count() == 0
    expected = clean_lines(
        jobs.order_file_ingest(spark, data_dir("sf0.001")), SALES.cleaning, passthrough=("file_name", "line_no")
    )
    assert bag(stream.lines().collect()) == bag(expected.select(*stream.lines().columns).collect())
    assert bag(jobs.order_file_stream_load(spark, folder).collect()) == bag(stream.lines().collect())


def test_stream_jobs_match_batch_ingest(spark):
    folder = data_dir("sf0.001")
    lines = jobs.order_file_stream_load(spark, folder)
    batch = clean_lines(
        jobs.order_file_ingest(spark, folder), SALES.cleaning, passthrough=("file_name", "line_no")
    )
    assert bag(lines.collect()) == bag(batch.select(*lines.columns).collect())


def test_customer_merge_keeps_prior_rows_and_is_idempotent(spark):
    folder = data_dir("odd")
    prior = spark.read.parquet(f"{folder}/prior_customers.parquet")
    merged = jobs.customer_dimension_merge(spark, folder)
    rows = merged.collect()
    prior_rows = prior.collect()
    assert bag(prior_rows) <= bag(rows)
    top = max(r.User_Id for r in prior_rows)
    added = sorted(r.User_Id for r in rows if r.User_Id > top)
    assert added == list(range(top + 1, top + 1 + len(added)))
    assert len({r.User_Id for r in rows}) == len(rows)
    again = jobs.merge_into_dimension(
        spark, _table_of(spark, merged), jobs.source_lines(spark, folder), "dim_customers"
    )
    assert bag(again.collect()) == bag(rows)


def _table_of(spark, df) -> str:
    """The stored table a merge result reads (its only input file folder)."""
    names = [db.name for db in spark.catalog.listDatabases() if db.name.startswith("starloom_customers_")]
    for name in names:
        if spark.table(f"{name}.dim_customers").inputFiles() == df.inputFiles():
            return f"{name}.dim_customers"
    raise AssertionError("merged table not found")


def test_merge_dates_use_the_run_date(spark):
    folder = data_dir("sf0.001")
    merged = jobs.customer_dimension_merge(spark, folder)
    prior_top = spark.read.parquet(f"{folder}/prior_customers.parquet").agg(F.max("User_Id")).first()[0]
    new = merged.where(F.col("User_Id") > prior_top)
    today = dt.datetime.now(dt.timezone.utc).date()
    assert {r.LOAD_DATE for r in new.collect()} <= {today}
