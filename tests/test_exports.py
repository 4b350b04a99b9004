"""Loading CSV exports from a path, the load's parameters, and the check of report columns."""

from __future__ import annotations

import csv
import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import bag, data_dir
from starloom.plans import checks, jobs
from starloom.plans.warehouse import Star
from starloom.sales import SALES
from starloom.sources.tables import ensure_database

DAY = dt.date(2021, 5, 4)

# An invented order line, as text.
LINE = {
    "order_id": "000123", "order_date": "3/9/2021", "status": "paid", "item_id": "7", "sku": 'Cup, "large"', "qty_ordered": "3",
    "price": "2.50", "value": "5.00", "discount_amount": "0.00", "total": "5.00", "category": "Home", "payment_method": "cod",
    "bi_st": "Net", "cust_id": "42", "year": "2021", "month": "2021-03", "ref_num": "9", "gender": "F", "age": "40",
    "place_name": "Springfield", "county": "Lane", "city": "Springfield", "state": "OR", "zip": "00501", "region": "West",
    "user_name": "someone", "discount_percent": "0.00",
}


def write_export(path, lines: list[dict], spell, seed: int) -> None:
    names = list(SALES.raw_columns)
    random.Random(seed).shuffle(names)
    with path.open("w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow([spell(n) for n in names])
        writer.writerows([[line.get(n, "") for n in names] for line in lines])


def new_database(spark) -> str:
    name = f"exports_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name)
    return name


def test_exports_load_whatever_their_headers_look_like(spark, tmp_path):
    write_export(tmp_path / "a.csv", [LINE, LINE | {"qty_ordered": "n/a"}], lambda n: n.replace("_", " ").title(), 1)
    write_export(tmp_path / "b.csv", [LINE | {"order_id": "000124"}], str.upper, 2)
    (tmp_path / "c.csv").write_text("no,header\n1,2\n")
    database = new_database(spark)
    report = jobs.load_exports(spark, str(tmp_path), database=database, run_date=DAY)
    assert sorted((r.Order_Id, r.Zip, r.Item_Name, r.Qty_Ordered) for r in report.collect()) == [
        ("000123", "00501", 'Cup, "large"', 2), ("000124", "00501", 'Cup, "large"', 2),
    ]
    reasons = [r.reason for r in spark.table(f"{database}.rejected_lines").collect()]
    assert sorted(reasons) == ["bad number: qty_ordered", "missing header", "missing header"]
    with pytest.raises(RuntimeError, match="already exist"):
        jobs.load_exports(spark, str(tmp_path), database=database, run_date=DAY)
    before = bag(report.collect())
    assert bag(jobs.load_exports(spark, str(tmp_path), database=database, run_date=DAY, mode="overwrite").collect()) == before


def test_load_takes_database_run_date_and_mode(spark):
    folder, database = data_dir("odd"), new_database(spark)
    counts = bag(jobs.warehouse_load(spark, folder, database=database, run_date=DAY).collect())
    with pytest.raises(RuntimeError, match="already exist"):
        jobs.warehouse_load(spark, folder, database=database)
    assert {r.LOAD_DATE for r in spark.table(f"{database}.dim_region").collect()} == {DAY}
    assert bag(jobs.warehouse_load(spark, folder, database=database, run_date=DAY, mode="overwrite").collect()) == counts


def test_the_star_is_stored_as_named_tables(spark):
    star = jobs.star(spark, data_dir("odd"))
    for name, table in star.tables().items():
        assert spark.table(f"{star.database}.{name}").count() == table.count()


def test_report_columns_agree_until_a_dimension_changes(spark):
    star = jobs.star(spark, data_dir("odd"))
    rows = checks.check_report_columns(star).collect()
    lines = star.fact.count()
    assert len(rows) == 18 and all(r.ok and r.compared == lines for r in rows)
    dims = dict(star.dims)
    dims["dim_items"] = dims["dim_items"].withColumn("Category", F.lit("?"))
    dims["dim_region"] = dims["dim_region"].limit(0)
    broken = Star(star.model, star.source, star.staging, dims, star.fact, star.report)
    assert {r.attribute: r.differing for r in checks.check_report_columns(broken).collect() if not r.ok} == {"Category": lines, "Region": lines}
