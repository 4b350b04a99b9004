"""Dimensions: distinct attribute tuples, audit dates, gap-free surrogate key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import equal_keys
from starloom.model import DimensionSpec
from starloom.operators.keys import number_rows
from starloom.session import Scratch

AUDIT_COLUMNS = ("LOAD_DATE", "TGT_CREATED_DATE", "TGT_MODIFIED_DATE")


def with_audit_dates(
    df: DataFrame, run_date: dt.date, names: Sequence[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Append the audit dates, all equal to the load's single run date."""
    return df.withColumns({n: F.lit(run_date).cast("date") for n in names})


def distinct_tuples(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct attribute tuples; NULL equals NULL, text compared exactly.

    Planned as a partial + final hash aggregate, so a value held by a third of
    all lines is reduced map-side before any shuffle.
    """
    return lines.select(*spec.attributes).distinct()


def build_dimension(
    lines: DataFrame, spec: DimensionSpec, run_date: dt.date, scratch: Scratch
) -> DataFrame:
    """One row per distinct tuple, with audit dates and key 1..N in spec order."""
    tuples = with_audit_dates(distinct_tuples(lines, spec), run_date)
    return number_rows(tuples, spec.key, spec.order, scratch)


def new_tuples(existing: DataFrame, lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct tuples of ``lines`` that ``existing`` does not hold (NULL = NULL)."""
    tuples = distinct_tuples(lines, spec)
    known = existing.select(*[F.col(a).alias(f"_k_{a}") for a in spec.attributes])
    cond = equal_keys(
        [tuples[a] for a in spec.attributes],
        [known[f"_k_{a}"] for a in spec.attributes],
        null_safe=True,
    )
    return tuples.join(known, cond, "left_anti")


def extend_dimension(
    existing: DataFrame,
    lines: DataFrame,
    spec: DimensionSpec,
    run_date: dt.date,
    scratch: Scratch,
) -> DataFrame:
    """Rows to add to ``existing``: its missing tuples, keyed from max key + 1.

    Existing rows keep their keys and dates; rerunning on the extended
    dimension with the same lines adds nothing.
    """
    top = existing.agg(F.max(spec.key)).first()[0]
    added = with_audit_dates(new_tuples(existing, lines, spec), run_date)
    numbered = number_rows(added, spec.key, spec.order, scratch, start=int(top or 0))
    return numbered.select(*existing.columns)
