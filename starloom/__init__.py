"""starloom: build and verify star-schema warehouses with Spark.

From flat order lines and a short declarative model, starloom cleans and
profiles the lines, derives deduplicated dimensions with gap-free surrogate
keys and audit dates, assembles the fact table, flattens it into a reporting
table, and reconciles source against target.  Every step is a DataFrame
transformation that Spark plans and runs; nothing passes through the driver.
"""

from starloom.model import CleaningRules, DimensionSpec, StarModel
from starloom.sales import SALES

__all__ = ["CleaningRules", "DimensionSpec", "StarModel", "SALES"]
