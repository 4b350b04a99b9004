"""Differences between two tables, found through stored digests of key ranges.

Both tables are cut into the same ranges of keys and stored by range.  Each
range of each side has a digest: its number of rows and a sum of row hashes.
Ranges are gathered into wider ones, whose digests are the sums of theirs.
A comparison starts with the widest and goes into those that differ, and
only the rows of ranges that differ are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import all_equal_null_safe

RANGES = 1024
WIDER = 32


@dataclass(frozen=True)
class StoredSides:
    """Where the rows of both tables and their digests are stored, and which columns they have."""

    spark: SparkSession
    folder: str
    key: str
    values: tuple[str, ...]

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")

    def digests(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/digests")


def store_sides(left: DataFrame, right: DataFrame, key: str, folder: str, *, ranges: int = RANGES) -> StoredSides:
    """Store two tables of equal columns, and their digests, by key range under the new ``folder``.

    ``key`` is non-null and unique within a table.  Ranges follow the keys of
    both tables together, so they are about equally large.
    """
    values = tuple(c for c in left.columns if c != key)
    sides = left.select(F.lit(0).alias("side"), key, *values).unionByName(right.select(F.lit(1).alias("side"), key, *values))
    by_range = sides.repartitionByRange(ranges, key).withColumn("key_range", F.spark_partition_id())
    by_range.write.partitionBy("key_range").parquet(f"{folder}/rows")
    stored = StoredSides(left.sparkSession, folder, key, values)
    # A null leaves a hash as it is, so the nulls' places are hashed as well.
    digest = F.xxhash64(key, *values, *[F.col(v).isNull() for v in values]).cast("decimal(38,0)")
    digests = stored.rows().groupBy("key_range", "side").agg(F.count(F.lit(1)).alias("rows"), F.sum(digest).alias("digest"))
    digests.write.parquet(f"{folder}/digests")
    return stored


def differing_ranges(stored: StoredSides) -> list[int]:
    """The key ranges whose digests differ; there are at most as many as ranges were asked for."""
    signed = lambda c: F.sum(F.when(F.col("side") == 0, F.col(c)).otherwise(-F.col(c)))
    differs = (F.col("rows") != 0) | (F.col("digest") != 0)
    wide = stored.digests().groupBy(F.floor(F.col("key_range") / WIDER).alias("wide"))
    # Digests of one side could make up for each other across ranges only by a collision of hashes.
    wide = [r.wide for r in wide.agg(signed("rows").alias("rows"), signed("digest").alias("digest")).where(differs).collect()]
    inner = stored.digests().where(F.floor(F.col("key_range") / WIDER).isin(wide)).groupBy("key_range")
    return sorted(r.key_range for r in inner.agg(signed("rows").alias("rows"), signed("digest").alias("digest")).where(differs).collect())


def differences(stored: StoredSides) -> DataFrame:
    """Rows that differ: the key, ``difference``, and the values of both sides as ``left`` and ``right``.

    ``difference`` is 'missing' if only the left table has the key, 'extra' if
    only the right one has it, and 'changed' if their values differ.
    """
    rows = stored.rows().where(F.col("key_range").isin(differing_ranges(stored)))
    side = lambda n: F.max(F.when(F.col("side") == n, F.struct(*stored.values)))
    both = rows.groupBy(stored.key).agg(side(0).alias("left"), side(1).alias("right"))
    same = all_equal_null_safe([(F.col(f"left.{v}"), F.col(f"right.{v}")) for v in stored.values])
    kind = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").when(~same, "changed")
    return both.withColumn("difference", kind).where("difference is not null").select(stored.key, "difference", "left", "right")
