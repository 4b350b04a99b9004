"""Warehouse operators: each takes DataFrames and returns a DataFrame plan."""

from starloom.operators.clean import clean_lines
from starloom.operators.dimension import build_dimension, extend_dimension, with_audit_dates
from starloom.operators.fact import build_fact
from starloom.operators.keys import number_rows
from starloom.operators.report import denormalize

__all__ = [
    "build_dimension",
    "build_fact",
    "clean_lines",
    "denormalize",
    "extend_dimension",
    "number_rows",
    "with_audit_dates",
]
