"""Source-to-target reconciliation checks.

Each check returns one DataFrame holding both sides and a boolean ``ok``.
Two sides are compared by tagging their rows and aggregating the union once:
one shuffle of partial aggregates, NULL being its own group, and no join
between the sides that could drop or multiply rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import all_equal_null_safe, any_null
from starloom.model import StarModel
from starloom.plans.profile import top_lines
from starloom.plans.warehouse import Star
from starloom.session import Scratch

_SIDE = "_source_side"


def _tagged(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    s = source.select(*columns, F.lit(True).alias(_SIDE))
    t = target.select(*columns, F.lit(False).alias(_SIDE))
    return s.unionByName(t)


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _src() -> Column:
    return F.col(_SIDE)


def compare_counts(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """count(column) and count(*) on each side, in one row."""
    c = F.col(column)
    return (
        _tagged(source, target, [column])
        .agg(
            F.count_if(_src() & c.isNotNull()).alias("source_count"),
            F.count_if(~_src() & c.isNotNull()).alias("target_count"),
            F.count_if(_src()).alias("source_rows"),
            F.count_if(~_src()).alias("target_rows"),
        )
        .withColumn(
            "ok",
            (F.col("source_count") == F.col("target_count"))
            & (F.col("source_rows") == F.col("target_rows")),
        )
    )


def compare_groups(
    source: DataFrame, target: DataFrame, column: str, *, non_null_counts: bool = True
) -> DataFrame:
    """Per value of ``column`` on either side: count(column) and count(*) per side."""
    c = F.col(column)
    aggs = []
    if non_null_counts:
        aggs += [
            F.count_if(_src() & c.isNotNull()).alias("source_count"),
            F.count_if(~_src() & c.isNotNull()).alias("target_count"),
        ]
    aggs += [
        F.count_if(_src()).alias("source_rows"),
        F.count_if(~_src()).alias("target_rows"),
    ]
    ok = F.col("source_rows") == F.col("target_rows")
    if non_null_counts:
        ok = ok & (F.col("source_count") == F.col("target_count"))
    return _tagged(source, target, [column]).groupBy(column).agg(*aggs).withColumn("ok", ok)


def compare_totals(
    source: DataFrame, target: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Exact sums per measure on each side; two NULL sums are equal."""
    money = "decimal(38,2)"

    def side(df: DataFrame, flag: bool) -> DataFrame:
        sums = df.agg(*[F.sum(m).cast(money).alias(m) for m in measures])
        rows = F.array(
            *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("total")) for m in measures]
        )
        return sums.select(F.explode(rows).alias("r")).select(
            "r.measure", "r.total", F.lit(flag).alias(_SIDE)
        )

    both = side(source, True).unionByName(side(target, False))
    return (
        both.groupBy("measure")
        .agg(
            F.max(F.when(_src(), F.col("total"))).alias("source_sum"),
            F.max(F.when(~_src(), F.col("total"))).alias("target_sum"),
        )
        .withColumn("ok", F.col("source_sum").eqNullSafe(F.col("target_sum")))
    )


def compare_top(
    source: DataFrame, target: DataFrame, by: str, then: Sequence[str], k: int = 10
) -> DataFrame:
    """Top-k lines of each side side by side, matched on rank 1..k."""
    cols = [*then, by]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        top = top_lines(df, by, then, k)
        return top.select("rank", *[F.col(c).alias(f"{prefix}_{c.lower()}") for c in cols])

    s, t = side(source, "source"), side(target, "target")
    joined = s.join(t, "rank", "full_outer")
    ok = all_equal_null_safe(
        (F.col(f"source_{c.lower()}"), F.col(f"target_{c.lower()}")) for c in cols
    )
    return joined.withColumn("ok", ok)


def duplicate_tuples(dims: dict[str, DataFrame], model: StarModel) -> DataFrame:
    """Per dimension: rows, distinct attribute tuples, tuples held by several rows."""
    parts = []
    for spec in model.dimensions:
        per_tuple = dims[spec.name].groupBy(*spec.attributes).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_tuple.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_tuples"),
                F.count_if(F.col("n") > 1).alias("duplicate_tuples"),
            ).select(F.lit(spec.name).alias("dimension"), "*")
        )
    return _union_all(parts).withColumn("ok", F.col("duplicate_tuples") == 0)


def compare_line_dates(
    staging: DataFrame,
    fact: DataFrame,
    dim: DataFrame,
    *,
    line_key: str,
    dim_key: str,
    column: str,
) -> DataFrame:
    """Per staging line: is there a fact row, and does its dimension row agree on column?"""
    target = (
        fact.select(line_key, dim_key)
        .join(dim.select(dim_key, F.col(column).alias("_target")), dim_key, "left")
        .select(line_key, "_target", F.lit(True).alias("_matched"))
    )
    per_line = (
        staging.select(line_key, F.col(column).alias("_source"))
        .join(target, line_key, "left")
        .groupBy(line_key)
        .agg(
            F.max(F.col("_matched").isNotNull()).alias("_has_fact"),
            F.max(F.col("_matched").isNotNull() & ~F.col("_source").eqNullSafe(F.col("_target"))).alias(
                "_differs"
            ),
        )
    )
    return per_line.agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(~F.col("_has_fact")).alias("missing"),
        F.count_if(F.col("_differs")).alias("differing"),
    ).withColumn("ok", (F.col("missing") == 0) & (F.col("differing") == 0))


def compare_domains(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Distinct values per side (NULL one value) and values found on one side only."""
    per_value = (
        _tagged(source, target, [column])
        .groupBy(column)
        .agg(F.max(_src()).alias("_s"), F.max(~_src()).alias("_t"))
    )
    return per_value.agg(
        F.count_if(F.col("_s")).alias("source_values"),
        F.count_if(F.col("_t")).alias("target_values"),
        F.count_if(F.col("_s") & ~F.col("_t")).alias("only_source"),
        F.count_if(~F.col("_s") & F.col("_t")).alias("only_target"),
    ).withColumn("ok", (F.col("only_source") == 0) & (F.col("only_target") == 0))


# The ten source-to-target checks of a load -----------------------------------


def _fact_with(star: Star, dim_name: str) -> DataFrame:
    spec = star.model.dimension(dim_name)
    return star.fact.join(star.dims[dim_name], spec.key, "inner")


def check_count_year(star: Star) -> DataFrame:
    return compare_counts(star.source, _fact_with(star, "dim_orders"), "Year")


def check_count_by_year(star: Star) -> DataFrame:
    return compare_groups(star.source, _fact_with(star, "dim_orders"), "Year")


def check_count_state(star: Star) -> DataFrame:
    return compare_counts(star.source, _fact_with(star, "dim_address"), "State")


def check_count_by_state(star: Star) -> DataFrame:
    return compare_groups(star.source, _fact_with(star, "dim_address"), "State")


def check_count_by_gender(star: Star) -> DataFrame:
    return compare_groups(star.source, star.report, "Gender", non_null_counts=False)


def check_control_totals(star: Star) -> DataFrame:
    return compare_totals(star.source, star.fact, star.model.control_measures)


def check_top_records(star: Star) -> DataFrame:
    then = ["Item_Name", "Qty_Ordered", "Category"]
    return compare_top(star.source, _fact_with(star, "dim_items"), "Total", then)


def check_duplicate_keys(star: Star) -> DataFrame:
    return duplicate_tuples(star.dims, star.model)


def check_column_values(star: Star) -> DataFrame:
    return compare_line_dates(
        star.staging,
        star.fact,
        star.dims["dim_orders"],
        line_key=star.model.line_key,
        dim_key="Purchase_Id",
        column="Order_Date",
    )


def check_key_domain(star: Star) -> DataFrame:
    return compare_domains(star.source, star.dims["dim_orders"], "Order_Id")


TEN_CHECKS: dict[str, Callable[[Star], DataFrame]] = {
    "check_count_year": check_count_year,
    "check_count_by_year": check_count_by_year,
    "check_count_state": check_count_state,
    "check_count_by_state": check_count_by_state,
    "check_count_by_gender": check_count_by_gender,
    "check_control_totals": check_control_totals,
    "check_top_records": check_top_records,
    "check_duplicate_keys": check_duplicate_keys,
    "check_column_values": check_column_values,
    "check_key_domain": check_key_domain,
}


def _cells(star: Star) -> tuple[DataFrame, DataFrame]:
    """Lines and control totals by year, state and gender, on the source side and through the fact.

    Both are small, whatever the number of lines.  A fact row whose order or
    address key has no dimension row counts on neither side of that dimension.
    """
    sums = [F.count(F.lit(1)).alias("rows"), *[F.sum(m).cast("decimal(38,2)").alias(m) for m in star.model.control_measures]]
    source = star.source.groupBy("Year", "State", "Gender").agg(*sums)
    fact = star.fact
    for name, column in (("dim_address", "State"), ("dim_orders", "Year")):
        spec = star.model.dimension(name)
        fact = fact.join(star.dims[name].select(spec.key, column, F.lit(True).alias(f"_has_{column}")), spec.key, "left")
    return source, fact.groupBy("Year", "_has_Year", "State", "_has_State").agg(*sums)


def _cell_checks(star: Star, scratch: Scratch) -> list[DataFrame]:
    """Verdicts of the six checks that follow from counts and totals of the cells."""
    source, target = (scratch.materialize(df, "cells") for df in _cells(star))
    gender = star.report.groupBy("Gender").agg(F.count(F.lit(1)).alias("rows"))
    measures = star.model.control_measures

    def per_value(column: str, other: DataFrame) -> DataFrame:
        both = _tagged(source, other, [column, "rows"]).groupBy(column)
        side = lambda flag: F.coalesce(F.sum(F.when(F.col(_SIDE) == flag, F.col("rows"))), F.lit(0))
        return both.agg(side(True).alias("s"), side(False).alias("t"))

    def verdict(name: str, df: DataFrame, failing: Column) -> DataFrame:
        return df.agg(F.coalesce(failing, F.lit(0)).cast("bigint").alias("failing")).select(F.lit(name).alias("check_name"), "failing")

    differing = F.count_if(F.col("s") != F.col("t"))
    parts = [verdict("check_count_by_gender", per_value("Gender", gender), differing)]
    for column in ("Year", "State"):
        values = per_value(column, target.where(f"_has_{column}"))
        known = F.when(F.col(column).isNotNull(), F.col("s") - F.col("t"))
        unequal = (F.coalesce(F.sum(known), F.lit(0)) != 0) | (F.coalesce(F.sum(F.col("s") - F.col("t")), F.lit(0)) != 0)
        parts += [verdict(f"check_count_by_{column.lower()}", values, differing), verdict(f"check_count_{column.lower()}", values, unequal.cast("int"))]
    total = lambda m, flag: F.sum(F.when(F.col(_SIDE) == flag, F.col(m)))
    wrong = [(~total(m, True).eqNullSafe(total(m, False))).cast("int") for m in measures]
    return [*parts, verdict("check_control_totals", _tagged(source, target, measures), sum(wrong, F.lit(0)))]


def reconciliation_report(star: Star) -> DataFrame:
    """One verdict per check: how many of its rows are not ok.

    Counts and totals of all checks come from one pass over the source lines
    and one over the fact; only the checks of single lines and ids read their
    columns again.
    """
    parts = _cell_checks(star, Scratch(star.fact.sparkSession, "report"))
    for name in ("check_top_records", "check_duplicate_keys", "check_column_values", "check_key_domain"):
        failing = TEN_CHECKS[name](star).agg(F.count_if(~F.col("ok")).alias("failing"))
        parts.append(failing.select(F.lit(name).alias("check_name"), "failing"))
    return _union_all(parts).withColumn("ok", F.col("failing") == 0)


# Structural checks of the stored star ----------------------------------------


def check_row_counts(star: Star) -> DataFrame:
    """Each table's rows against the count that the source lines imply."""
    m = star.model
    complete = ~any_null(m.attributes)
    lines = star.source.agg(
        F.count(F.lit(1)).alias("all"), F.count_if(complete).alias("complete")
    )
    expected = {
        m.staging_table: lines.select(F.col("all").alias("e")),
        m.fact_table: lines.select(F.col("complete").alias("e")),
        m.report_table: lines.select(F.col("complete").alias("e")),
    }
    for spec in m.dimensions:
        expected[spec.name] = (
            star.source.select(*spec.attributes).distinct().agg(F.count(F.lit(1)).alias("e"))
        )
    tables = star.tables()
    order = [m.staging_table] + [d.name for d in m.dimensions] + [m.fact_table, m.report_table]
    parts = []
    for name in order:
        rows = tables[name].agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("rows").alias("_k"), "v"
        )
        exp = expected[name].select(
            F.lit(name).alias("table_name"), F.lit("expected").alias("_k"), F.col("e").alias("v")
        )
        parts += [rows, exp]
    return (
        _union_all(parts)
        .groupBy("table_name")
        .agg(
            F.max(F.when(F.col("_k") == "rows", F.col("v"))).alias("rows"),
            F.max(F.when(F.col("_k") == "expected", F.col("v"))).alias("expected_rows"),
        )
        .withColumn("ok", F.col("rows") == F.col("expected_rows"))
    )


def check_fact_orphans(star: Star) -> DataFrame:
    """Per fact key: rows whose key is NULL or missing from its dimension."""
    parts = []
    for spec in star.model.dimensions:
        orphans = star.fact.select(spec.key).join(
            star.dims[spec.name].select(spec.key), spec.key, "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(spec.key).alias("key_column"), "orphan_rows"
            )
        )
    return _union_all(parts).withColumn("ok", F.col("orphan_rows") == 0)


def check_key_sequence(star: Star) -> DataFrame:
    """Each surrogate key: unique, non-NULL and exactly 1..N."""
    m = star.model
    keyed = [(m.staging_table, star.staging, m.line_key)] + [
        (d.name, star.dims[d.name], d.key) for d in m.dimensions
    ]
    parts = []
    for name, df, key in keyed:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(key).alias("distinct_keys"),
                F.min(key).cast("bigint").alias("min_key"),
                F.max(key).cast("bigint").alias("max_key"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    ok = (F.col("distinct_keys") == F.col("rows")) & (
        (F.col("rows") == 0)
        | ((F.col("min_key") == 1) & (F.col("max_key") == F.col("rows")))
    )
    return _union_all(parts).withColumn("ok", F.coalesce(ok, F.lit(False)))


def check_round_trip(star: Star) -> DataFrame:
    """Report vs complete source lines as bags, by row multiplicity."""
    m = star.model
    cols = list(m.report_columns)
    source = star.source.where(~any_null(m.attributes))
    per_row = (
        _tagged(source, star.report, cols)
        .groupBy(*cols)
        .agg(F.count_if(_src()).alias("_s"), F.count_if(~_src()).alias("_r"))
    )
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_r"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("only_source"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_s"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("only_report"),
    ).withColumn("ok", (F.col("only_source") == 0) & (F.col("only_report") == 0))


def check_measure_values(star: Star) -> DataFrame:
    """Per measure: lines in both staging and fact, and how many disagree."""
    m = star.model
    s = star.staging.select(m.line_key, *[F.col(c).alias(f"_s_{c}") for c in m.measures])
    f = star.fact.select(m.line_key, *[F.col(c).alias(f"_f_{c}") for c in m.measures])
    both = s.join(f, m.line_key, "inner")
    sums = both.agg(
        F.count(F.lit(1)).alias("compared"),
        *[
            F.count_if(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_f_{c}"))).alias(f"_d_{c}")
            for c in m.measures
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col("compared").alias("compared"),
                F.col(f"_d_{c}").alias("differing"),
            )
            for c in m.measures
        ]
    )
    return (
        sums.select(F.explode(rows).alias("r"))
        .select("r.measure", "r.compared", "r.differing")
        .withColumn("ok", F.col("differing") == 0)
    )


def check_report_columns(star: Star) -> DataFrame:
    """Per dimension attribute: lines whose staging value differs from the one the fact's key reaches.

    The report has no line key, so its values are taken from the dimension rows
    that the fact points to.  A key without a row differs in every attribute.
    """
    model = star.model
    lines = star.staging.select(model.line_key, *[a for d in model.dimensions for a in d.attributes])
    lines = lines.join(star.fact.select(model.line_key, *[d.key for d in model.dimensions]), model.line_key)
    counts = [F.count(F.lit(1)).alias("compared")]
    for d in model.dimensions:
        row = F.struct(*[F.col(a).alias(a) for a in d.attributes]).alias(f"_{d.name}")
        lines = lines.join(star.dims[d.name].select(d.key, row), d.key, "left")
        for a in d.attributes:
            reached = F.col(f"_{d.name}")
            counts.append(F.count_if(reached.isNull() | ~reached[a].eqNullSafe(F.col(a))).alias(a))
    totals = lines.agg(*counts)
    rows = [
        F.struct(F.lit(d.name).alias("dimension"), F.lit(a).alias("attribute"), F.col("compared"), F.col(a).alias("differing"), (F.col(a) == 0).alias("ok"))
        for d in model.dimensions
        for a in d.attributes
    ]
    return totals.select(F.inline(F.array(*rows)))
