"""As-of join: for each event, the latest version of its key that had begun by then.

Events and versions are sorted together once, by key and time.  The version
that an event needs is then the last one above it, which a running window over
each sort partition finds.  An event whose partition holds no version above it
takes the last version of the partitions before; that table has one row per
partition.  So no event is paired with more than one version, and a key that
holds a large share of all events is spread over as many partitions as its
rows fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import partition_of
from starloom.session import Scratch


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str, scratch: Scratch
) -> DataFrame:
    """Add to each event the columns of the latest version of its ``key`` with ``since`` <= ``at``.

    The key has the same name and type on both sides; the other columns have
    different names.  An event without such a version, or with a null key or
    time, gets nulls.  A key has one version at a time.
    """
    values = [c for c in versions.columns if c != key]
    event = F.struct(*[c for c in events.columns if c != key])
    version = F.struct(F.col(key), *values)
    rows = events.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), event.alias("_event"), F.lit(None).cast(version_type(versions, key)).alias("_version")
    ).unionByName(
        versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
            F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_kind"), version.alias("_version")
        ),
        allowMissingColumns=True,
    )
    # The last column splits events that share both key and time.
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    rows = rows.orderBy("_key", "_at", "_kind", "_tie").drop("_tie").withColumn("_pos", F.monotonically_increasing_id())
    rows = scratch.materialize(rows, "as-of").withColumn("_part", partition_of(F.col("_pos")))

    above = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("_version", ignorenulls=True)
    filled = rows.withColumn("_found", last.over(above)).where("_kind = 1")
    tails = rows.groupBy("_part").agg(F.max_by("_version", F.when(F.col("_kind") == 0, F.col("_pos"))).alias("_version"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("_part", last.over(before).alias("_carried"))
    filled = filled.join(F.broadcast(carried), "_part").withColumn("_found", F.coalesce("_found", "_carried"))
    # The last version above may belong to another key.
    found = F.when((F.col(f"_found.{key}") == F.col("_key")) & F.col("_at").isNotNull(), F.col("_found"))
    filled = filled.withColumn("_found", found)
    own = [F.col("_key").alias(c) if c == key else F.col(f"_event.{c}") for c in events.columns]
    return filled.select(*own, *[F.col(f"_found.{c}") for c in values])


def version_type(versions: DataFrame, key: str) -> str:
    """The type of a version as one value."""
    return versions.select(F.struct(F.col(key), *[c for c in versions.columns if c != key]).alias("v")).schema["v"].dataType.simpleString()
