"""Profiling of cleaned lines: NULLs, value lists, grouped counts, totals, top lines.

All of these run as partial + final aggregates (map-side combine before the
shuffle) or as a per-partition top-k, so a hot value costs one row per map
task, never a task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import any_null
from starloom.model import DimensionSpec, StarModel
from starloom.operators.keys import rank_small


def null_profile(df: DataFrame) -> DataFrame:
    """One row: per column, the number of NULLs (NaN and empty text are not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_lines(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values; NULL is one value, text compared exactly."""
    return df.select(column).distinct()


def rows_per_group(df: DataFrame, column: str, name: str = "lines") -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def non_null_per_group(df: DataFrame, column: str, name: str, position: str) -> DataFrame:
    """count(column) per value of column (the NULL group counts 0), with its position.

    The position numbers the groups by ascending value, NULL first; the grouped
    result has one row per distinct value of a low-cardinality column.
    """
    grouped = df.groupBy(column).agg(F.count(column).alias(name))
    return rank_small(grouped, position, [F.col(column).asc_nulls_first()]).select(
        column, name, F.col(position).cast("int")
    )


def sums(df: DataFrame, measures: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Exact sums (decimal stays decimal); NULL over no non-NULL value."""
    return df.agg(*[F.sum(m).alias(n) for m, n in zip(measures, names)])


def top_lines(
    df: DataFrame, by: str, then: Sequence[str], k: int = 10, rank: str = "rank"
) -> DataFrame:
    """The k lines largest in ``by`` (NULLs last), ties by ``then`` ascending, NULLs last.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only those k rows per task reach the final merge.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in then]
    top = df.select(by, *then).orderBy(*order).limit(k)
    ranked = rank_small(top, rank, order)
    return ranked.select(F.col(rank).cast("int"), *then, by)


def lines_of_user(df: DataFrame, user_column: str, user: str, group: str) -> DataFrame:
    """Orders of one login, matched exactly; one row per order with its line count."""
    return (
        df.where(F.col(user_column) == F.lit(user))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns, NULL = NULL) with their copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def cleaning_audit(raw: DataFrame, quantity: str, offset: int) -> DataFrame:
    """Account for every raw line in the quantity filter, in one pass."""
    q = F.col(quantity)
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(q == F.lit(offset)).alias("removed_zero"),
        F.count_if(q.isNull()).alias("removed_null"),
        F.count_if(q < F.lit(offset)).alias("kept_negative"),
        F.count_if(q.isNotNull() & (q != F.lit(offset))).alias("kept_rows"),
    )


def calendar_mismatches(df: DataFrame, key: str, date: str, year: str, month: str) -> DataFrame:
    """Lines whose Year or yyyy-MM Month disagrees with (or is missing for) their date."""
    d = F.col(date)
    bad_year = F.col(year).isNull() | (F.col(year) != F.year(d))
    bad_month = F.col(month).isNull() | (F.col(month) != F.date_format(d, "yyyy-MM"))
    return df.where(d.isNotNull() & (bad_year | bad_month)).select(key, date, year, month)


def business_key_conflicts(lines: DataFrame, specs: Sequence[DimensionSpec]) -> DataFrame:
    """Business ids with several distinct attribute tuples in their dimension."""
    parts = []
    for spec in specs:
        bid = spec.business_id
        tuples = lines.select(*spec.attributes).distinct()
        conflicts = (
            tuples.groupBy(bid)
            .agg(F.count(F.lit(1)).alias("tuples"))
            .where(F.col("tuples") > 1)
            .select(
                F.lit(spec.name).alias("dimension"),
                F.col(bid).cast("string").alias("business_id"),
                "tuples",
            )
        )
        parts.append(conflicts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lost_lines(staging: DataFrame, model: StarModel, flags: Sequence[str]) -> DataFrame:
    """Lines with a NULL attribute, flagged by the dimensions whose join drops them."""
    cols = {
        flag: any_null(spec.attributes) for flag, spec in zip(flags, model.dimensions)
    }
    return staging.where(any_null(model.attributes)).select(
        model.line_key, *[c.alias(f) for f, c in cols.items()]
    )
