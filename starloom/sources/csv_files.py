"""Delimited text files read with Spark's CSV reader.

``read_csv`` is the plain reader: header row, separator, and either an
explicit schema or types inferred by one extra pass over the files.
``read_csv_by_header`` reads a folder whose files do not share a column
order: files are grouped by their header line (one sub-folder per layout),
each group is read with its own inferred schema, and the groups are aligned
by column name.  Only the list of layouts (a handful of folders) is looked at
on the driver; the rows never are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    sep: str = ",",
    header: bool = True,
    schema: T.StructType | str | None = None,
    infer_schema: bool = True,
) -> DataFrame:
    reader = (
        spark.read.format("csv")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.load(path)


def _layout_folders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        str(s.getPath()) for s in fs.listStatus(jpath) if s.isDirectory()
        and not s.getPath().getName().startswith(("_", "."))
    )


def read_csv_by_header(spark: SparkSession, root: str, *, sep: str = ",") -> DataFrame:
    """Read ``root/<layout>/...`` folders, each inferred on its own, aligned by name.

    A column whose inferred type differs between layouts is kept as text.
    """
    folders = _layout_folders(spark, root)
    if not folders:
        raise ValueError(f"no CSV layouts under {root}")
    schemas = [read_csv(spark, folder, sep=sep).schema for folder in folders]
    types: dict[str, set[str]] = {}
    for field in (f for schema in schemas for f in schema.fields):
        types.setdefault(field.name, set()).add(field.dataType.simpleString())
    # Text is read as such: a number turned back into text may be spelled in another way.
    parts = []
    for folder, schema in zip(folders, schemas, strict=True):
        kinds = [T.StructField(f.name, T.StringType() if len(types[f.name]) > 1 else f.dataType) for f in schema.fields]
        parts.append(read_csv(spark, folder, sep=sep, schema=T.StructType(kinds)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
