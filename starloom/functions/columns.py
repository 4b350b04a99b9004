"""Small, codegen-friendly column expressions shared by the operators.

Spark compares strings byte-wise in UTF-8, which is Unicode code point order,
so plain ascending sorts already order text by code point.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_first(names: Iterable[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def any_null(names: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


def equal_keys(left: Iterable[Column], right: Iterable[Column], null_safe: bool) -> Column:
    """Conjunction of pairwise equalities; ``<=>`` when NULL must match NULL."""
    pairs = [(a.eqNullSafe(b) if null_safe else a == b) for a, b in zip(left, right)]
    return reduce(lambda a, b: a & b, pairs)


def all_equal_null_safe(pairs: Iterable[tuple[Column, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in pairs])


def differs_null_safe(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
