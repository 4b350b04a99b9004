"""Gap-free surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(c))`` moves every row into one task.  Here
the frame is sorted globally instead (Spark range-partitions it, so the sort
runs in parallel and a hot leading value is split by the later sort columns),
each row records its partition and position through
``monotonically_increasing_id``, and the sorted rows are written once to the
shared scratch folder.  Writing fixes the partition layout: the range
boundaries come from sampling, and a recomputed plan could pick others.

From the stored rows, a table with one row per partition holds the partition's
row count; a running sum over it gives each partition's offset.  That table
is bounded by the number of partitions of the sort, not by the data, which is
what makes broadcasting it back safe.  Key = offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import asc_nulls_first
from starloom.session import Scratch

# monotonically_increasing_id puts the partition index above bit 33.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def partition_of(position: Column) -> Column:
    """The partition in which ``monotonically_increasing_id`` gave a position."""
    return F.shiftright(position, _POSITION_BITS)


def number_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    scratch: Scratch,
    *,
    start: int = 0,
    split_ties: bool = False,
) -> DataFrame:
    """Append ``key`` numbering the rows start+1 .. start+N in ``order``.

    ``order`` columns sort ascending with NULLs first; text sorts by code point.
    With ``split_ties`` an arbitrary unique tie-breaker is added last, so that
    a large group of identical rows can still spread over several sort
    partitions; such rows are interchangeable, so the keys stay fixed as a bag.
    The result reads the materialised rows, so it is stable across actions.
    """
    columns = df.columns
    sort = asc_nulls_first(order)
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        sort.append(F.col("_tie"))
    ordered = df.orderBy(*sort).withColumn("_pos", F.monotonically_increasing_id())
    stored = scratch.materialize(ordered.select(*columns, "_pos"), f"{key}-sorted")

    stored = stored.withColumn("_part", partition_of(F.col("_pos")))
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = stored.join(F.broadcast(offsets), "_part")
    new_key = (
        F.col("_offset")
        + F.col("_pos").bitwiseAND(F.lit(_POSITION_MASK))
        + F.lit(start + 1)
    ).cast("bigint")
    return numbered.select(*columns, new_key.alias(key))


def rank_small(df: DataFrame, name: str, order: Sequence) -> DataFrame:
    """Number a result that is small by construction (a top-k, one row per year).

    Only for outputs whose row count is bounded independently of the data, so
    that the single window partition stays tiny.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
