"""Fact assembly: natural attribute tuples -> surrogate keys, plus measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import equal_keys
from starloom.model import DimensionSpec, StarModel


def attach_key(
    lines: DataFrame, dim: DataFrame, spec: DimensionSpec, *, null_safe: bool = False
) -> DataFrame:
    """Inner-join lines to a dimension on its whole attribute tuple, adding its key.

    With ``=`` a line with a NULL attribute finds no row and is dropped; with
    ``null_safe`` NULL matches NULL (``<=>`` still plans as an equi-join).
    Dimension tuples are distinct, so no line is repeated.  No join hint:
    Spark broadcasts a dimension only when its measured size is under the
    broadcast threshold and sort-merges otherwise, splitting skewed keys.
    """
    tag = f"_{spec.name}_"
    d = dim.select(
        *[F.col(a).alias(tag + a) for a in spec.attributes], F.col(spec.key)
    )
    cond = equal_keys(
        [lines[a] for a in spec.attributes],
        [d[tag + a] for a in spec.attributes],
        null_safe,
    )
    return lines.join(d, cond, "inner").drop(*[tag + a for a in spec.attributes])


def build_fact(
    staging: DataFrame,
    dims: Mapping[str, DataFrame],
    model: StarModel,
    *,
    null_safe: bool = False,
    join_order: Sequence[str] | None = None,
) -> DataFrame:
    """Line key, the five surrogate keys and the measures of every matched line.

    ``join_order`` lists dimension names, smallest first: small dimensions are
    broadcast and replace their attributes by a key before the large one is
    shuffle-joined, which keeps the shuffled rows narrow.
    """
    names = list(join_order or [d.name for d in model.dimensions])
    needed = {model.line_key, *model.attributes, *model.measures}
    lines = staging.select(*[c for c in staging.columns if c in needed])
    for name in names:
        lines = attach_key(lines, dims[name], model.dimension(name), null_safe=null_safe)
    return lines.select(*model.fact_columns)
