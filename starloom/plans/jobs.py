"""Runnable jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet`` (order_lines,
order_files, prior_customers).  Jobs over the star build it once per session
and input, stored as nine named tables in a database under the checkpoint
folder, and then read these tables, the way checks run after a nightly load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import build_fact, clean_lines, denormalize
from starloom.operators.fact import attach_key
from starloom.operators.dimension import extend_dimension
from starloom.operators.set_sketches import shared_members, sketch_sets
from starloom.operators.table_difference import differences, store_sides
from starloom.plans import buying_patterns, checks, demand, key_discovery, order_history, profile, sales_reports, same_customers, sql_tables, unusual_days
from starloom.plans.bucketed_star import bucketed_report
from starloom.plans.schema_check import schema_check
from starloom.plans.warehouse import (
    Star,
    extend_warehouse,
    load_warehouse,
    smallest_first,
    today_utc,
)
from starloom.streaming.file_stream import OrderFileStream, landed_lines_stream
from starloom.streaming.stalled_uploads import StalledUploads, chunk_stream
from starloom.sales import SALES
from starloom.session import Scratch, checkpoint_root, path_exists, shuffles_for
from starloom.sources import landed_files
from starloom.sources.sales_exports import parse_exports
from starloom.sources.tables import ensure_database, read_input, replace_table, save_table, stored_table

_STARS: dict[tuple, Star] = {}


def _input_signature(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file of a table, so that a change in any part shows."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "order_lines")


def star(
    spark: SparkSession, folder: str, *, null_safe: bool = False, run_date: dt.date | None = None
) -> Star:
    """The star of ``folder``'s order lines, built once per session and input.

    A star that keeps lines with NULL attributes shares the lines and dimensions
    of the default star if that is there, and is loaded by itself otherwise.
    """
    run_date = run_date or today_utc()
    path = f"{folder.rstrip('/')}/order_lines.parquet"
    key = (spark.sparkContext.applicationId, _input_signature(spark, path), run_date)
    built, base = _STARS.get(key + (null_safe,)), _STARS.get(key + (False,))
    if built is None and base is None:
        database = _fresh_database(spark, "sales")
        load_warehouse(spark, order_lines(spark, folder), database=database, run_date=run_date, null_safe=null_safe)
        built = Star.from_catalog(spark, database)
    elif built is None:
        scratch, order = Scratch(spark, "star-null-safe"), smallest_first(spark, base.dims)
        with shuffles_for(spark, base.staging.count()):
            fact = build_fact(base.staging, base.dims, SALES, null_safe=True, join_order=order)
            fact = scratch.materialize(fact, "fact_sales_null_safe")
            report = scratch.materialize(denormalize(fact, base.dims, SALES, join_order=order), "report_sales_null_safe")
        built = Star(SALES, base.source, base.staging, base.dims, fact, report)
    _STARS[key + (null_safe,)] = built
    return built


def source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines straight from the raw table (no key needed)."""
    return clean_lines(order_lines(spark, folder), SALES.cleaning)


# Warehouse tables ------------------------------------------------------------


def source_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).source


def staging_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).staging


def dim_orders(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    return star(spark, folder, run_date=run_date).dims["dim_orders"]


def dim_items(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    return star(spark, folder, run_date=run_date).dims["dim_items"]


def dim_customers(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    return star(spark, folder, run_date=run_date).dims["dim_customers"]


def dim_address(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    return star(spark, folder, run_date=run_date).dims["dim_address"]


def dim_region(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    return star(spark, folder, run_date=run_date).dims["dim_region"]


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact


def fact_sales_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder, null_safe=True).fact


def report_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).report


def lines_per_year_star(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per year through the star: staging -> dim_orders -> fact -> join back."""
    s = star(spark, folder)
    spec = SALES.dimension("dim_orders")
    fact = attach_key(s.staging.select(SALES.line_key, *spec.attributes), s.dims[spec.name], spec)
    back = fact.select(spec.key).join(s.dims[spec.name].select(spec.key, "Year"), spec.key)
    return profile.rows_per_group(back, "Year")


def lost_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    flags = ["lost_orders", "lost_items", "lost_customers", "lost_address", "lost_region"]
    return profile.lost_lines(star(spark, folder).staging, SALES, flags)


# Profiling of the cleaned lines ------------------------------------------------


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(source_lines(spark, folder))


def null_order_id_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_lines(source_lines(spark, folder), "Order_Id")


def distinct_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(source_lines(spark, folder), "Order_Id")


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(source_lines(spark, folder), "State")


def distinct_months(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(star(spark, folder).dims["dim_orders"], "Month")


def lines_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rows_per_group(source_lines(spark, folder), "Gender")


def lines_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return profile.non_null_per_group(source_lines(spark, folder), "Year", "year_count", "position")


def lines_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return profile.non_null_per_group(source_lines(spark, folder), "State", "state_count", "position")


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    df = profile.sums(
        source_lines(spark, folder),
        ["Total", "Discount_Amount", "Qty_Ordered"],
        ["sum_total", "sum_discount_amount", "sum_qty_ordered"],
    )
    return df.select(
        df.sum_total.cast(sales_reports.MONEY_SUM).alias("sum_total"),
        df.sum_discount_amount.cast(sales_reports.MONEY_SUM).alias("sum_discount_amount"),
        df.sum_qty_ordered.cast("bigint").alias("sum_qty_ordered"),
    )


def top_lines_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_lines(
        source_lines(spark, folder), "Total", ["Item_Name", "Qty_Ordered", "Category"]
    )


# An example login: the wholesale account's, which holds the most lines.
DEFAULT_LOOKUP_USER = "qwholesale_bulk"


def user_name_lookup(
    spark: SparkSession, folder: str, user_name: str = DEFAULT_LOOKUP_USER
) -> DataFrame:
    return profile.lines_of_user(source_lines(spark, folder), "User_Name", user_name, "Order_Id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profile.repeated_rows(source_lines(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    rules = SALES.cleaning
    return profile.cleaning_audit(order_lines(spark, folder), rules.quantity, rules.quantity_offset)


def calendar_mismatch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profile.calendar_mismatches(
        star(spark, folder).staging, SALES.line_key, "Order_Date", "Year", "Month"
    )


def business_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    specs = [SALES.dimension(n) for n in ("dim_orders", "dim_items", "dim_customers")]
    return profile.business_key_conflicts(source_lines(spark, folder), specs)


# Reconciliation -----------------------------------------------------------------


def check_count_year(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_count_year(star(spark, folder))


def check_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_count_by_year(star(spark, folder))


def check_count_state(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_count_state(star(spark, folder))


def check_count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_count_by_state(star(spark, folder))


def check_count_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_count_by_gender(star(spark, folder))


def check_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_control_totals(star(spark, folder))


def check_top_records(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_top_records(star(spark, folder))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_duplicate_keys(star(spark, folder))


def check_column_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_column_values(star(spark, folder))


def check_key_domain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_key_domain(star(spark, folder))


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.reconciliation_report(star(spark, folder))


def reconciliation_report_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return checks.reconciliation_report(star(spark, folder, null_safe=True))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_row_counts(star(spark, folder))


def check_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_fact_orphans(star(spark, folder))


def check_key_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_key_sequence(star(spark, folder))


def check_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_round_trip(star(spark, folder))


def check_measure_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_measure_values(star(spark, folder))


def check_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_report_columns(star(spark, folder))


# Reports ------------------------------------------------------------------------


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.sales_by_month(star(spark, folder).report)


def sales_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.sales_by_region_year(star(spark, folder).report)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.sales_by_category(star(spark, folder).report)


def top_items_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.top_items_by_revenue(star(spark, folder).report)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.top_customers_by_revenue(star(spark, folder).report)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.approx_distinct_customers_by_month(source_lines(spark, folder))


def approx_total_percentiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.approx_total_percentiles_by_region(source_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return buying_patterns.customer_retention(source_lines(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return buying_patterns.items_bought_together(source_lines(spark, folder), Scratch(spark, "baskets"))


# The history of orders ------------------------------------------------------------


def dim_orders_history(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Store every version of every order as a table and read it back by name."""
    scratch = Scratch(spark, "history")
    history = order_history.order_history(read_input(spark, folder, "order_snapshots"), run_date or today_utc(), scratch)
    stored = save_table(history, "dim_orders_history", database=_fresh_database(spark, "history"))
    scratch.cleanup()
    return stored


def order_book_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return order_history.order_book(dim_orders_history(spark, folder), source_lines(spark, folder))


def merge_order_history(spark: SparkSession, table: str, snapshots: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Work snapshots into the stored history ``table``, in place, and return it."""
    scratch = Scratch(spark, "history-merge")
    merged = order_history.merge_history(stored_table(spark, table), snapshots, run_date or today_utc(), scratch)
    stored = replace_table(merged, table)
    scratch.cleanup()
    return stored


def order_history_merge(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Merge all order snapshots into a stored copy of the history of an earlier load."""
    table = f"{_fresh_database(spark, 'history')}.dim_orders_history"
    read_input(spark, folder, "prior_orders").write.saveAsTable(table)
    return merge_order_history(spark, table, read_input(spark, folder, "order_snapshots"), run_date)


def order_status_at_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order lines with their order's version at that time."""
    scratch = Scratch(spark, "status-at-landing")
    history = order_history.order_history(read_input(spark, folder, "file_order_snapshots"), today_utc(), scratch)
    return order_history.status_at_landing(landed_files.landed_order_ids(order_files(spark, folder), SALES.raw_schema), history, scratch)


def table_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose current header differs from another system's copy."""
    columns = ["Order_Id", "Order_Date", "Status"]
    current = order_history.order_versions(read_input(spark, folder, "order_snapshots")).where("Is_Current").select(*columns)
    replica = read_input(spark, folder, "replica_orders").select("order_id", "order_date", "status").toDF(*columns)
    stored = store_sides(current, replica, "Order_Id", Scratch(spark, "difference").path("sides"))
    return differences(stored).select(
        "Order_Id", "difference", "left.Order_Date", "left.Status",
        F.col("right.Order_Date").alias("replica_order_date"), F.col("right.Status").alias("replica_status"),
    )


# Customers and their sets ----------------------------------------------------------


def same_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return same_customers.same_customers(read_input(spark, folder, "accounts"), Scratch(spark, "same-customers"))


def store_set_sketches(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Store the customers of each month and category as sketches; months already stored under ``path`` stay as they are."""
    named = lines.dropna(subset=["Month", "Category"])
    if path_exists(spark, path):
        named = named.join(spark.read.parquet(path).select("Month").distinct(), "Month", "left_anti")
    sketch_sets(named, ["Month", "Category"], "Cust_Id").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def sales_set_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers two categories share, from stored sketches."""
    sketches = store_set_sketches(spark, source_lines(spark, folder), Scratch(spark, "sketches").path("customers"))
    return shared_members(sketches, "Category").toDF("category_a", "category_b", "customers_either", "customers_both")


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    return unusual_days.unusual_days(source_lines(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Units of each item in each of the four weeks after ``cutoff``, forecast and as they came."""
    return demand.demand_forecast(source_lines(spark, folder), Scratch(spark, "demand"), cutoff)


def dimension_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return key_discovery.key_discovery(source_lines(spark, folder), SALES.dimensions, Scratch(spark, "keys"))


def bucketed_star(spark: SparkSession, folder: str) -> DataFrame:
    """The report from a star whose fact and orders are stored in buckets of the order key."""
    return bucketed_report(spark, star(spark, folder), _fresh_database(spark, "buckets"), "dim_orders")


# Landed CSV files -----------------------------------------------------------------


def order_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "order_files")


def order_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return landed_files.ingest(order_files(spark, folder), SALES.raw_schema)


def order_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return landed_files.rejects(order_files(spark, folder), SALES.raw_schema)


def file_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landed_files.delivery_audit(order_files(spark, folder), SALES.raw_schema)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed_files.late_lines(order_files(spark, folder), SALES.raw_schema)


# Stored loads ----------------------------------------------------------------------


def _fresh_database(spark: SparkSession, label: str) -> str:
    """A new, empty database under the checkpoint folder for one load."""
    name = f"starloom_{label}_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, name, f"{checkpoint_root(spark)}/{name}.db")
    return name


def warehouse_load(
    spark: SparkSession, folder: str, *, database: str | None = None, run_date: dt.date | None = None, mode: str = "error"
) -> DataFrame:
    """Load order_lines into nine tables, of a new database unless one is named; row count per table."""
    database = database or _fresh_database(spark, "load")
    return load_warehouse(spark, order_lines(spark, folder), database=database, run_date=run_date, mode=mode)


def warehouse_load_from_files(
    spark: SparkSession, folder: str, *, database: str | None = None, run_date: dt.date | None = None, mode: str = "error"
) -> DataFrame:
    """The same load, fed by the valid lines of each landed file's first copy."""
    lines = order_file_ingest(spark, folder).drop("file_name", "line_no")
    database = database or _fresh_database(spark, "files")
    return load_warehouse(spark, lines, database=database, run_date=run_date, mode=mode)


REJECTED_TABLE = "rejected_lines"


def load_exports(
    spark: SparkSession, path: str, *, database: str | None = None, run_date: dt.date | None = None, mode: str = "error"
) -> DataFrame:
    """Load the CSV sales exports under ``path`` into the nine tables and return the stored report.

    Lines that can't be used go to the table ``rejected_lines`` with a reason.
    """
    database = database or _fresh_database(spark, "exports")
    scratch = Scratch(spark, "exports")
    parsed = scratch.materialize(parse_exports(spark, path, SALES.raw_schema), "parsed")
    lines = parsed.where("reason is null").select(*SALES.raw_columns)
    load_warehouse(spark, lines, database=database, run_date=run_date, mode=mode, also_written=(REJECTED_TABLE,))
    save_table(parsed.where("reason is not null").select("file_name", "line", "reason"), REJECTED_TABLE, database=database, mode=mode)
    scratch.cleanup()
    return Star.from_catalog(spark, database).report


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load from order_lines, then the landed files appended as a new batch."""
    database = _fresh_database(spark, "incremental")
    load_warehouse(spark, order_lines(spark, folder), database=database).collect()
    batch = order_file_ingest(spark, folder).drop("file_name", "line_no")
    return extend_warehouse(spark, batch, "landed order files", database=database)


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return schema_check(order_lines(spark, folder), SALES.raw_columns)


# Dimension merge ---------------------------------------------------------------


def merge_into_dimension(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    dimension: str,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Append to a stored dimension the tuples of ``lines`` it lacks; return the table.

    Existing rows keep their keys and dates.  The new rows are materialised
    before the append, so the write never reads the table it extends, and a
    second run with the same lines finds nothing to add.
    """
    spec = SALES.dimension(dimension)
    scratch = Scratch(spark, "merge")
    added = extend_dimension(spark.table(table), lines, spec, run_date or today_utc(), scratch)
    scratch.materialize(added, "added").write.mode("append").saveAsTable(table)
    scratch.cleanup()
    return spark.table(table)


def customer_dimension_merge(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Upsert today's customer tuples into a stored copy of the prior customer dimension."""
    database = _fresh_database(spark, "customers")
    table = f"{database}.dim_customers"
    read_input(spark, folder, "prior_customers").write.saveAsTable(table)
    return merge_into_dimension(spark, table, source_lines(spark, folder), "dim_customers", run_date)


# Streaming ---------------------------------------------------------------------


def _run_order_file_stream(spark: SparkSession, folder: str) -> OrderFileStream:
    target = f"{checkpoint_root(spark)}/starloom-stream-{uuid.uuid4().hex}"
    stream = OrderFileStream(spark, target)
    query = stream.start(landed_lines_stream(spark, f"{folder.rstrip('/')}/order_files.parquet"))
    query.awaitTermination()
    return stream


def order_file_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    return _run_order_file_stream(spark, folder).lines()


def daily_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run_order_file_stream(spark, folder).daily_totals()


def stalled_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose upload stalled, from the stream of uploaded chunks."""
    uploads = StalledUploads(spark, Scratch(spark, "uploads").path("stream"))
    uploads.start(chunk_stream(spark, f"{folder.rstrip('/')}/upload_chunks.parquet")).awaitTermination()
    return uploads.reports()


# The load's steps in SQL over catalog tables -------------------------------------


def table_ctas(spark: SparkSession, folder: str) -> DataFrame:
    """The fact created by CREATE TABLE AS SELECT over the stored staging and dimensions."""
    database = star(spark, folder).database
    return sql_tables.fact_by_ctas(spark, database, f"fact_ctas_{uuid.uuid4().hex[:8]}")


def sql_over_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The report selected in SQL from the stored fact and dimensions."""
    return sql_tables.report_by_sql(spark, star(spark, folder).database)


def join_left_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """The column check in its SQL form: orders whose date differs through the fact."""
    return sql_tables.column_check_by_sql(spark, star(spark, folder).database)


def table_save(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned lines as a managed table and read them back by name."""
    database = _fresh_database(spark, "save")
    return save_table(source_lines(spark, folder), "source_sales", database=database)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw lines as a catalog table over their files and scan it by name."""
    database = _fresh_database(spark, "scan")
    path = f"{folder.rstrip('/')}/order_lines.parquet"
    spark.sql(f"CREATE TABLE {database}.order_lines USING parquet LOCATION '{path}'")
    return spark.table(f"{database}.order_lines")
