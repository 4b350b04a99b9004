"""The warehouse load: raw lines -> nine stored tables, in dependency order.

source_sales -> staging_sales (+ line key) -> five dimensions -> fact_sales
-> report_sales.  Every table is derived from the stored table before it, so
the raw input is scanned once, and one run date stamps every audit column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.model import StarModel
from starloom.operators import (
    build_dimension,
    build_fact,
    clean_lines,
    denormalize,
    extend_dimension,
    number_rows,
)
from starloom.plans.schema_check import require_schema
from starloom.sales import SALES
from starloom.session import Scratch, shuffles_for
from starloom.sources.tables import existing_tables, qualified, save_table


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass
class Star:
    """The frames of one load; checks and reports read these."""

    model: StarModel
    source: DataFrame
    staging: DataFrame
    dims: dict[str, DataFrame]
    fact: DataFrame
    report: DataFrame
    database: str | None = None

    def dim(self, name: str) -> DataFrame:
        return self.dims[name]

    def tables(self) -> dict[str, DataFrame]:
        m = self.model
        out = {m.source_table: self.source, m.staging_table: self.staging}
        out.update(self.dims)
        out[m.fact_table] = self.fact
        out[m.report_table] = self.report
        return out

    def with_fact(self, fact: DataFrame, *, rebuild_report: bool = True) -> "Star":
        report = denormalize(fact, self.dims, self.model) if rebuild_report else self.report
        return Star(self.model, self.source, self.staging, dict(self.dims), fact, report)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str | None, model: StarModel = SALES
    ) -> "Star":
        def t(name: str) -> DataFrame:
            return spark.table(qualified(database, name))

        return cls(
            model,
            t(model.source_table),
            t(model.staging_table),
            {d.name: t(d.name) for d in model.dimensions},
            t(model.fact_table),
            t(model.report_table),
            database,
        )


def add_line_key(source: DataFrame, model: StarModel, scratch: Scratch) -> DataFrame:
    """Staging lines: the source lines with a gap-free line key.

    Keys follow the line-order column, ties broken by every other column in
    output order, so the same lines always get the same keys.
    """
    return number_rows(
        source, model.line_key, model.line_order_columns, scratch, split_ties=True
    )


def smallest_first(spark: SparkSession, dims: dict[str, DataFrame]) -> list[str]:
    """Dimension names by stored row count; counting Parquet reads only footers."""
    sizes = {name: df.count() for name, df in dims.items()}
    return sorted(dims, key=lambda n: (sizes[n], n))


def build_star(
    spark: SparkSession,
    raw: DataFrame,
    scratch: Scratch,
    *,
    model: StarModel = SALES,
    run_date: dt.date | None = None,
    null_safe: bool = False,
) -> Star:
    """Build every table of the star as materialised frames, without a catalog."""
    run_date = run_date or today_utc()
    source = scratch.materialize(clean_lines(raw, model.cleaning), model.source_table)
    staging = scratch.materialize(add_line_key(source, model, scratch), model.staging_table)
    dims = {
        d.name: scratch.materialize(build_dimension(staging, d, run_date, scratch), d.name)
        for d in model.dimensions
    }
    order = smallest_first(spark, dims)
    fact = scratch.materialize(
        build_fact(staging, dims, model, null_safe=null_safe, join_order=order),
        model.fact_table,
    )
    report = denormalize(fact, dims, model, join_order=order)
    return Star(model, source, staging, dims, fact, report)


def row_counts(spark: SparkSession, database: str | None, tables: list[str]) -> DataFrame:
    parts = [
        spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    *,
    database: str | None = None,
    run_date: dt.date | None = None,
    mode: str = "error",
    fmt: str = "parquet",
    null_safe: bool = False,
    model: StarModel = SALES,
    also_written: tuple[str, ...] = (),
) -> DataFrame:
    """Build and store the nine tables; return (table_name, row_count) per table.

    mode 'error' fails before writing anything if any table exists, or one of
    ``also_written``, which the caller is going to write besides; mode
    'overwrite' replaces them, and since keys are deterministic a rerun over
    the same input (also after a stop part-way) gives identical tables.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    require_schema(raw, model.raw_columns)
    tables = list(model.table_names)
    if mode == "error":
        found = existing_tables(spark, database, [*tables, *also_written])
        if found:
            raise RuntimeError(f"tables already exist: {found}")
    run_date = run_date or today_utc()
    scratch = Scratch(spark, "load")
    try:
        def save(df: DataFrame, name: str) -> DataFrame:
            return save_table(df, name, database=database, fmt=fmt, mode=mode)

        source = save(clean_lines(raw, model.cleaning), model.source_table)
        with shuffles_for(spark, source.count()):
            staging = save(add_line_key(source, model, scratch), model.staging_table)
            dims = {
                d.name: save(build_dimension(staging, d, run_date, scratch), d.name)
                for d in model.dimensions
            }
            order = smallest_first(spark, dims)
            fact = save(
                build_fact(staging, dims, model, null_safe=null_safe, join_order=order),
                model.fact_table,
            )
            save(denormalize(fact, dims, model, join_order=order), model.report_table)
    finally:
        scratch.cleanup()
    return row_counts(spark, database, tables)


BATCHES_TABLE = "loaded_batches"
_BATCHES = "batch string, table_name string, rows_before bigint, key_before bigint, run_date date, finished boolean"


def _batch_marks(
    spark: SparkSession, database: str | None, batch: str, run_date: dt.date, model: StarModel
) -> tuple[dict[str, Row], bool]:
    """How the tables stood before ``batch``, noted on its first attempt, and whether it is finished."""
    log = qualified(database, BATCHES_TABLE)
    if spark.catalog.tableExists(log):
        noted = spark.table(log).where(F.col("batch") == batch).collect()
        if noted:
            return {r.table_name: r for r in noted if not r.finished}, any(r.finished for r in noted)
    keys = {d.name: d.key for d in model.dimensions} | {model.staging_table: model.line_key}
    marks = []
    for name in model.table_names:
        key = F.max(keys[name]) if name in keys else F.lit(None)
        rows, top = spark.table(qualified(database, name)).agg(F.count(F.lit(1)), key.cast("bigint")).first()
        marks.append((batch, name, rows, top or 0, run_date, False))
    # One file, so that either all marks are noted or none.
    spark.createDataFrame(marks, _BATCHES).coalesce(1).write.mode("append").saveAsTable(log)
    return _batch_marks(spark, database, batch, run_date, model)


def extend_warehouse(
    spark: SparkSession,
    new_raw: DataFrame,
    batch: str,
    *,
    database: str | None = None,
    run_date: dt.date | None = None,
    model: StarModel = SALES,
) -> DataFrame:
    """Append a batch of raw lines to a stored star, once, however often it is loaded.

    New lines get line keys after the largest stored one; tuples that a
    dimension lacks are added with keys after its largest key; fact and report
    rows are appended for the new lines only.  Existing rows never change.

    ``batch`` names the lines.  Before its first append, the table
    ``loaded_batches`` notes each table's rows and largest key.  A rerun after a
    stop works from these marks: it derives the same rows again and appends
    them to the tables that still stand at their mark.  A finished batch is
    left alone.  Batches are loaded one after another.
    """
    require_schema(new_raw, model.raw_columns)
    marks, finished = _batch_marks(spark, database, batch, run_date or today_utc(), model)
    if finished:
        return row_counts(spark, database, list(model.table_names))
    run_date = marks[model.fact_table].run_date
    scratch = Scratch(spark, "extend")

    def append(df: DataFrame, name: str) -> None:
        table = qualified(database, name)
        now, before = spark.table(table).count(), marks[name].rows_before
        if now == before:
            df.write.mode("append").option("compression", "zstd").saveAsTable(table)
        elif now != before + (added := df.count()):
            raise RuntimeError(f"{table} has {now} rows, but {before} before batch {batch} and {before + added} after it")

    try:
        source = scratch.materialize(clean_lines(new_raw, model.cleaning), "new_source")
        with shuffles_for(spark, marks[model.staging_table].rows_before + source.count()):
            staging = scratch.materialize(
                number_rows(
                    source, model.line_key, model.line_order_columns, scratch,
                    start=marks[model.staging_table].key_before, split_ties=True,
                ),
                "new_staging",
            )
            dims = {}
            for d in model.dimensions:
                before = spark.table(qualified(database, d.name)).where(F.col(d.key) <= marks[d.name].key_before)
                added = scratch.materialize(extend_dimension(before, staging, d, run_date, scratch), f"new_{d.name}")
                append(added, d.name)
                dims[d.name] = spark.table(qualified(database, d.name))
            order = smallest_first(spark, dims)
            fact = scratch.materialize(build_fact(staging, dims, model, join_order=order), "new_fact")
            report = denormalize(fact, dims, model, join_order=order)
            new = {model.source_table: source, model.staging_table: staging, model.fact_table: fact, model.report_table: report}
            for name, df in new.items():
                append(df, name)
        done = spark.createDataFrame([(batch, None, None, None, run_date, True)], _BATCHES)
        done.write.mode("append").saveAsTable(qualified(database, BATCHES_TABLE))
    finally:
        scratch.cleanup()
    return row_counts(spark, database, list(model.table_names))
