"""Table sources and sinks: Parquet inputs, catalog tables, CTAS.

The storage format is an option (``fmt``); Parquet is the default because it
is always available.  Any format whose connector is on the classpath works
the same way through ``DataFrameWriter.saveAsTable``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.session import path_exists


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def qualified(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def table_location(spark: SparkSession, database: str | None, table: str) -> str | None:
    """Where a managed table of this name would be stored."""
    db = database or spark.catalog.currentDatabase()
    try:
        root = spark.catalog.getDatabase(db).locationUri
    except Exception:
        return None
    return f"{root.rstrip('/')}/{table.lower()}"


def existing_tables(
    spark: SparkSession, database: str | None, tables: Iterable[str]
) -> list[str]:
    """Tables that exist in the catalog, or whose managed folder is already on storage."""
    found = []
    for t in tables:
        name = qualified(database, t)
        location = table_location(spark, database, t)
        if spark.catalog.tableExists(name) or (location and path_exists(spark, location)):
            found.append(t)
    return found


def save_table(
    df: DataFrame,
    table: str,
    *,
    database: str | None = None,
    fmt: str = "parquet",
    mode: str = "error",
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Store ``df`` as a table and return a frame reading the stored table.

    Mode 'overwrite' also works where an unfinished load left files behind.
    """
    spark, name = df.sparkSession, qualified(database, table)
    writer = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    if mode == "overwrite" and (folder := own_folder(spark, database, table)):
        writer = writer.option("path", folder)
    writer.saveAsTable(name)
    return spark.table(name)


def own_folder(spark: SparkSession, database: str | None, table: str) -> str | None:
    """A new folder for a table whose usual one is taken, or None if Spark can use that.

    A load that stopped before it registered a table leaves files there, and
    Spark refuses to create a managed table over them.  They aren't touched:
    the table gets a folder of its own beside them.
    """
    name, location = qualified(database, table), table_location(spark, database, table)
    if spark.catalog.tableExists(name):
        taken = spark.catalog.getTable(name).tableType == "EXTERNAL"
    else:
        taken = bool(location) and path_exists(spark, location)
    return f"{location}-{uuid.uuid4().hex}" if taken else None


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Let ``df``, which may read the table ``name``, take its place; the table before it is kept.

    The rows are stored under a new name first.  Then the old table is renamed
    to ``<name>__before_<time>``, and the new one takes its name.  Nothing is
    deleted, and a stop at any point loses nothing: see ``stored_table``.
    """
    spark, run = df.sparkSession, f"{time.time_ns():020d}"
    database, _, table = name.rpartition(".")
    save_table(df, f"{table}__new_{run}", database=database or None)
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__before_{run}")
    spark.sql(f"ALTER TABLE {name}__new_{run} RENAME TO {name}")
    return spark.table(name)


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name``; if a run stopped while replacing it, the one it had before takes its name again."""
    if not spark.catalog.tableExists(name):
        database, _, table = name.rpartition(".")
        before = f"{table}__before_".lower()
        kept = sorted(t.name for t in spark.catalog.listTables(database or None) if t.name.lower().startswith(before))
        if kept:
            spark.sql(f"ALTER TABLE {qualified(database or None, kept[-1])} RENAME TO {name}")
    return spark.table(name)


def create_table_as(
    spark: SparkSession, table: str, query: str, *, database: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """``CREATE TABLE ... USING fmt AS <query>``; fails if the table exists."""
    name = qualified(database, table)
    spark.sql(f"CREATE TABLE {name} USING {fmt} AS {query}")
    return spark.table(name)
