"""Plan shape: built-in expressions only, and no single-task numbering of data."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from starloom import session
from starloom.operators.keys import number_rows
from starloom.plans import checks, jobs, warehouse
from starloom.session import Scratch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark):
    folder = data_dir("sf0.001")
    star = jobs.star(spark, folder)
    frames = [star.fact, star.report, jobs.order_file_ingest(spark, folder)]
    frames += [fn(star) for fn in checks.TEN_CHECKS.values()]
    for df in frames:
        plan = physical(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_numbering_sorts_by_range_and_windows_only_partition_counts(spark):
    df = spark.range(0, 20000).select((F.col("id") % 97).alias("v"))
    scratch = Scratch(spark, "plan")
    sorted_plan = physical(df.orderBy("v"))
    assert "rangepartitioning" in sorted_plan
    keyed = number_rows(df, "k", ["v"], scratch)
    plan = physical(keyed)
    # The only single-partition exchange feeds the window over per-partition counts.
    assert plan.count("SinglePartition") <= 1
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_a_load_deals_lines_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_STARS", {})
    monkeypatch.setattr(session, "ROWS_A_TASK", 50)
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before, plans, build_fact = spark.conf.get(setting, None), [], warehouse.build_fact

    def noted(*args, **options):
        fact = build_fact(*args, **options)
        plans.append(physical(fact.repartition("Sales_ID")))
        return fact

    monkeypatch.setattr(warehouse, "build_fact", noted)
    lines = jobs.star(spark, data_dir("sf0.001")).source.count()
    assert len(plans) == 1
    assert f", {-(-lines // 50)})" in plans[0]
    assert spark.conf.get(setting, None) == before


def test_a_star_that_keeps_null_attributes_is_a_load_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_STARS", {})
    star = jobs.star(spark, data_dir("sf0.001"), null_safe=True)
    assert spark.table(f"{star.database}.fact_sales").count() == star.source.count()
    assert spark.table(f"{star.database}.report_sales").count() == star.source.count()
