"""Session helpers: the shared scratch folder and materialisation.

Lineage is cut by writing Parquet into the folder that the cluster names in
``spark.checkpoint.dir``.  A run takes its own sub-folder there, so a rerun
never reads a half-written folder of an earlier run, and only that sub-folder
is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_A_TASK = 100_000
"""Order lines that a task of a load sorts or joins, so that they fit its memory at any size."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised intermediate data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="starloom-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (used only on our own scratch)."""
    fs, jpath = _hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, shuffles deal ``rows`` rows over enough partitions to sort each in memory.

    With a fixed number of partitions, each grows with the input until its sort
    spills.  Spark still merges partitions that turn out small.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    usual = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(name, str(max(usual, -(-rows // ROWS_A_TASK))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class Scratch:
    """A run's private folder under the checkpoint root.

    ``materialize`` writes a frame as Parquet and returns a frame reading it
    back, so later jobs see exactly the rows of that one execution even if the
    plan contains sampling (range partitioning) or non-deterministic ids.
    """

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/starloom-{label}-{uuid.uuid4().hex}"
        self._n = 0

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:03d}-{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        target = self.path(name)
        df.write.mode("error").option("compression", "zstd").parquet(target)
        return self.spark.read.parquet(target)

    def cleanup(self) -> None:
        remove_tree(self.spark, self.root)
