"""Denormalisation: the star flattened back into business columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.model import StarModel


def denormalize(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    model: StarModel,
    *,
    join_order: Sequence[str] | None = None,
) -> DataFrame:
    """Join each fact row to its dimension rows by surrogate key.

    Output: the dimension attributes in model order, then the measures; no
    keys or audit dates.  Each dimension is pruned to key + attributes before
    the join, so only those columns are read.

    ``join_order`` lists dimension names, smallest first.  The largest is joined
    first: dimensions too large to be broadcast need the rows shuffled, which is
    cheap while these still hold keys instead of texts.
    """
    names = [*reversed(join_order)] if join_order else [d.name for d in model.dimensions]
    out = fact
    for name in names:
        spec = model.dimension(name)
        out = out.join(dims[name].select(spec.key, *spec.attributes), spec.key, "inner")
    return out.select(*model.report_columns)
