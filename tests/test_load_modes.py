"""The stored load: refuse to overwrite by default, identical tables on rerun."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from conftest import bag, data_dir
from starloom.operators.clean import clean_lines
from starloom.plans import jobs, warehouse
from starloom.plans.warehouse import load_warehouse
from starloom.sales import SALES
from starloom.session import checkpoint_root
from starloom.sources.tables import ensure_database, read_input, table_location

RUN = dt.date(2024, 1, 31)


def test_error_mode_refuses_and_overwrite_reproduces(spark):
    raw = read_input(spark, data_dir("sf0.001"), "order_lines")
    db = f"modes_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{checkpoint_root(spark)}/{db}.db")
    counts = {r.table_name: r.row_count for r in load_warehouse(spark, raw, database=db, run_date=RUN).collect()}
    assert set(counts) == set(SALES.table_names)
    first = {t: bag(spark.table(f"{db}.{t}").collect()) for t in SALES.table_names}

    with pytest.raises(RuntimeError, match="already exist"):
        load_warehouse(spark, raw, database=db, run_date=RUN)

    # A stop part-way: the fact is gone, the rest is stale; overwrite rebuilds all.
    spark.sql(f"DROP TABLE {db}.fact_sales")
    load_warehouse(spark, raw, database=db, run_date=RUN, mode="overwrite").collect()
    again = {t: bag(spark.table(f"{db}.{t}").collect()) for t in SALES.table_names}
    assert again == first


def _database(spark) -> str:
    db = f"modes_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{checkpoint_root(spark)}/{db}.db")
    return db


def _contents(spark, db):
    return {t: bag(spark.table(f"{db}.{t}").collect()) for t in SALES.table_names}


def test_overwrite_replaces_files_left_by_a_stopped_load(spark):
    raw = read_input(spark, data_dir("sf0.001"), "order_lines")
    db, clean = _database(spark), _database(spark)
    load_warehouse(spark, raw, database=clean, run_date=RUN)
    # As after a stop: files of every table, none of them registered.
    for table in SALES.table_names:
        spark.table(f"{clean}.{table}").limit(3).write.parquet(table_location(spark, db, table))
    with pytest.raises(RuntimeError, match="already exist"):
        load_warehouse(spark, raw, database=db, run_date=RUN)
    for _ in range(2):
        load_warehouse(spark, raw, database=db, run_date=RUN, mode="overwrite")
        assert _contents(spark, db) == _contents(spark, clean)
    # The files that were there aren't the load's to delete.
    assert spark.read.parquet(table_location(spark, db, "dim_items")).count() == 3


def test_export_load_overwrites_left_over_rejected_lines_and_checks_them_first(spark):
    lines = pq.read_table(f"{data_dir('sf0.001')}/sales_exports.parquet").to_pylist()
    path = tempfile.mkdtemp(prefix="exports-")
    for name in sorted({r["file_name"] for r in lines}):
        text = [r["line"] for r in sorted(lines, key=lambda r: r["line_no"]) if r["file_name"] == name]
        # The last line is made up for the test: it lacks most fields.
        Path(path, Path(name).name).write_text("\n".join([*text, "000001,2020-01-01"]) + "\n")
    db = _database(spark)
    spark.range(2).write.parquet(table_location(spark, db, jobs.REJECTED_TABLE))
    with pytest.raises(RuntimeError, match="already exist"):
        jobs.load_exports(spark, path, database=db)
    assert spark.catalog.listTables(db) == []
    report = jobs.load_exports(spark, path, database=db, mode="overwrite")
    assert report.count() > 0
    assert {r.reason for r in spark.table(f"{db}.{jobs.REJECTED_TABLE}").collect()} == {"wrong field count"}


def test_a_batch_counts_once_however_often_it_is_loaded(spark, monkeypatch):
    raw = read_input(spark, data_dir("sf0.001"), "order_lines")
    first, second = raw.where("item_id % 3 != 0 or item_id is null"), raw.where("item_id % 3 = 0")
    once, stopped = _database(spark), _database(spark)
    for db in (once, stopped):
        load_warehouse(spark, first, database=db, run_date=RUN)
    warehouse.extend_warehouse(spark, second, "b1", database=once, run_date=RUN)
    expected = _contents(spark, once)
    assert expected["staging_sales"].total() == clean_lines(raw, SALES.cleaning).count()

    # Two stops: with the dimensions extended, and before the report is made.
    real = warehouse.build_fact
    def stop(*args, **options):
        raise KeyboardInterrupt
    monkeypatch.setattr(warehouse, "build_fact", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse.extend_warehouse(spark, second, "b1", database=stopped, run_date=RUN)
    monkeypatch.setattr(warehouse, "build_fact", real)
    monkeypatch.setattr(warehouse, "denormalize", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse.extend_warehouse(spark, second, "b1", database=stopped, run_date=dt.date(2024, 2, 9))
    monkeypatch.undo()
    for _ in range(2):
        warehouse.extend_warehouse(spark, second, "b1", database=stopped, run_date=dt.date(2024, 2, 9))
        assert _contents(spark, stopped) == expected


def test_load_stops_on_an_unexpected_schema(spark):
    raw = read_input(spark, data_dir("sf0.001"), "order_lines").drop("ssn")
    db = f"schema_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{checkpoint_root(spark)}/{db}.db")
    with pytest.raises(ValueError, match="missing"):
        load_warehouse(spark, raw, database=db)
    assert spark.catalog.listTables(db) == []
