"""Landed CSV lines: the Spark parse equals a plain Python parse of the same text."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from conftest import data_dir
from starloom.plans import jobs
from starloom.sales import RAW_SCHEMA


def python_value(text: str, dtype: T.DataType):
    """(valid, value) by the ingest rules, written out directly."""
    if text == "":
        return True, None
    if isinstance(dtype, T.StringType):
        return True, text
    if isinstance(dtype, T.DateType):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            try:
                return True, dt.date.fromisoformat(text)
            except ValueError:
                return False, None
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
        if m:
            try:
                return True, dt.date(int(m[3]), int(m[1]), int(m[2]))
            except ValueError:
                return False, None
        return False, None
    if isinstance(dtype, T.DecimalType):
        if re.fullmatch(r"[+-]?\d+(\.\d{1,%d})?" % dtype.scale, text):
            return True, decimal.Decimal(text).quantize(decimal.Decimal(1).scaleb(-dtype.scale))
        return False, None
    if re.fullmatch(r"[+-]?\d+", text):
        limit = 2**31 if isinstance(dtype, T.IntegerType) else 2**63
        value = int(text)
        return -limit <= value < limit, value
    return False, None


def python_ingest(folder: str):
    rows = pq.read_table(f"{folder}/order_files.parquet").to_pylist()
    first = {}
    for r in rows:
        f = r["file_name"]
        first[f] = min(first.get(f, r["landed_at"]), r["landed_at"])
    headers = {(r["file_name"], r["landed_at"]): r["line"].split(",") for r in rows if r["line_no"] == 1}
    expected_names = sorted(f.name for f in RAW_SCHEMA.fields)
    valid, rejected = {}, set()
    for r in rows:
        if r["line_no"] == 1 or r["line"] == "" or r["landed_at"] != first[r["file_name"]]:
            continue
        header = headers.get((r["file_name"], r["landed_at"]))
        fields = next(csv.reader([r["line"]]), [])
        ok = header is not None and sorted(header) == expected_names and len(fields) == 36
        values = {}
        if ok:
            for f in RAW_SCHEMA.fields:
                good, v = python_value(fields[header.index(f.name)], f.dataType)
                ok = ok and good
                values[f.name] = v
        key = (r["file_name"], r["line_no"])
        if ok:
            valid[key] = tuple(values[f.name] for f in RAW_SCHEMA.fields)
        else:
            rejected.add(key)
    return valid, rejected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_python_parse(spark, folder):
    path = data_dir(folder)
    valid, rejected = python_ingest(path)
    got = {
        (r.file_name, r.line_no): tuple(r[f.name] for f in RAW_SCHEMA.fields)
        for r in jobs.order_file_ingest(spark, path).collect()
    }
    got_rejects = jobs.order_file_rejects(spark, path).collect()
    assert got == valid
    assert {(r.file_name, r.line_no) for r in got_rejects} == rejected
    assert all(r.reason for r in got_rejects)


def test_delivery_audit_adds_up(spark):
    path = data_dir("odd")
    audit = jobs.file_delivery_audit(spark, path).collect()
    for r in audit:
        assert r.data_lines == r.valid_lines + r.rejected_lines
        assert r.repeated == (r.copy_no > 1)
    firsts = [r for r in audit if r.copy_no == 1]
    assert sum(r.valid_lines for r in firsts) == jobs.order_file_ingest(spark, path).count()
    assert any(r.repeated for r in audit)


def test_late_lines_are_five_days_or_more(spark):
    path = data_dir("odd")
    late = jobs.late_order_lines(spark, path).collect()
    assert late and all(r.days_late >= 5 for r in late)
    for r in late[:20]:
        assert (r.landed_at.date() - r.order_date).days == r.days_late


def test_load_from_files_equals_load_of_ingested_lines(spark):
    path = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.warehouse_load_from_files(spark, path).collect()}
    ingested = jobs.order_file_ingest(spark, path)
    kept = ingested.where("qty_ordered IS NOT NULL AND qty_ordered != 1").count()
    assert counts["source_sales"] == kept == counts["staging_sales"]
