"""Column-expression helpers built only from Spark's built-in functions."""

from starloom.functions.columns import (
    all_equal_null_safe,
    any_null,
    asc_nulls_first,
    differs_null_safe,
    equal_keys,
    utc_day,
)

__all__ = [
    "all_equal_null_safe",
    "any_null",
    "asc_nulls_first",
    "differs_null_safe",
    "equal_keys",
    "utc_day",
]
