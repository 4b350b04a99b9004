"""Input schema check: the raw columns must be exactly the expected ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def schema_check(raw: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per name expected or present (case-insensitive), with where it occurs.

    Reads only the input's schema; the result has one row per column name.
    """
    present = {c.lower(): c for c in raw.columns}
    wanted = {e.lower(): e for e in expected}
    rows = []
    for low, name in wanted.items():
        rows.append((name, True, low in present))
    for low, name in present.items():
        if low not in wanted:
            rows.append((name, False, True))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("expected", T.BooleanType()),
            T.StructField("present", T.BooleanType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    return raw.sparkSession.createDataFrame(
        [(n, e, p, e and p) for n, e, p in rows], schema
    )


def require_schema(raw: DataFrame, expected: Sequence[str]) -> None:
    """Stop a load before it writes anything when the raw columns are not as expected."""
    present = {c.lower() for c in raw.columns}
    wanted = {e.lower() for e in expected}
    if present != wanted:
        raise ValueError(
            "raw input columns differ from the expected ones: "
            f"missing {sorted(wanted - present)}, unexpected {sorted(present - wanted)}"
        )
