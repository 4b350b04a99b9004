"""Cleaning: correct the quantity, drop personal columns, rename, filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import CleaningRules


def check_names(df: DataFrame, rules: CleaningRules) -> None:
    """Raise on a rule naming an absent column (Spark's drop would ignore it)."""
    present = {c.lower() for c in df.columns}
    named = (rules.quantity, *rules.drop, *(old for old, _ in rules.rename_overrides))
    unknown = sorted({n for n in named if n.lower() not in present})
    if unknown:
        raise ValueError(f"cleaning rules name columns missing from the input: {unknown}")


def clean_lines(
    raw: DataFrame, rules: CleaningRules, passthrough: tuple[str, ...] = ()
) -> DataFrame:
    """Raw lines -> source lines.

    The quantity is corrected first and filtered after, so a raw quantity
    equal to the offset (true quantity 0) and a NULL quantity are removed,
    while a smaller raw quantity stays with a negative value.  Repeated lines
    stay repeated; values other than the quantity are copied unchanged.
    ``passthrough`` columns (such as a line's file and line number) are kept
    under their own names.
    """
    check_names(raw, rules)
    q = rules.quantity
    corrected = raw.withColumn(q, F.col(q) - F.lit(rules.quantity_offset))
    kept = corrected.drop(*rules.drop)
    renamed = kept.withColumnsRenamed(
        {c: rules.new_name(c) for c in kept.columns if c not in passthrough}
    )
    return renamed.where(F.col(rules.cleaned_quantity) != F.lit(0))
