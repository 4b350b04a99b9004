"""The fact and its largest dimension stored in buckets of their common key, to be joined without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import StarModel
from starloom.operators import denormalize
from starloom.plans.warehouse import Star, smallest_first
from starloom.sales import SALES
from starloom.sources.tables import qualified

BUCKETS = 64


def store_buckets(df: DataFrame, name: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Store a table in buckets of ``key``, sorted by it; each bucket is written by one task as one file."""
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def bucketed_report(
    spark: SparkSession, star: Star, database: str, dimension: str, *, buckets: int = BUCKETS, model: StarModel = SALES
) -> DataFrame:
    """The report read from a fact and a dimension that lie in buckets of the dimension's key.

    That join reads matching buckets together and comes first, as the fact must
    not be shuffled before.  The other dimensions follow, largest first.
    """
    key = model.dimension(dimension).key
    fact = store_buckets(star.fact, qualified(database, f"{model.fact_table}_by_{key.lower()}"), key, buckets)
    dims = star.dims | {dimension: store_buckets(star.dims[dimension], qualified(database, f"{dimension}_by_{key.lower()}"), key, buckets)}
    order = [name for name in smallest_first(spark, dims) if name != dimension]
    return denormalize(fact, dims, model, join_order=[*order, dimension])
