"""Outputs of micro-batches, each in a folder named by its batch.

A batch reads only outputs of batches before it and overwrites its own, so a
batch that runs again after a restart gives what it gave before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import path_exists


def batch_ids(spark: SparkSession, root: str, prefix: str = "batch_id") -> list[int]:
    """Batches with an output folder ``<root>/<prefix>=<id>``, in order."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def last_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What the latest batch before ``batch_id`` wrote; no rows if there is none."""
    ids = [i for i in batch_ids(spark, root) if i < batch_id]
    return spark.read.schema(schema).parquet(f"{root}/batch_id={ids[-1]}") if ids else spark.createDataFrame([], schema)
