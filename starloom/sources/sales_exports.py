"""Flat CSV sales exports, whose headers spell the raw columns in their own way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.landed_files import header_ok, landed_copies, parse_lines


def parse_exports(spark: SparkSession, path: str, raw_schema: T.StructType) -> DataFrame:
    """All data lines of the CSV files under ``path``: file_name, line, the typed columns and ``reason``.

    A header names the raw columns in any order and case, with spaces or
    underscores.  It is known by its names, so that a large file can be read by
    many tasks.  ``reason`` says why a line can't be used and is null otherwise.
    """
    names = [f.name for f in raw_schema.fields]
    text = F.regexp_replace("value", "\r$", "")
    spelled = F.translate(F.lower(text), ' "﻿', "_")
    is_header = header_ok(F.split(spelled, ",", -1), names)
    files = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.when(is_header, 1).otherwise(2).alias("line_no"),
        F.when(is_header, spelled).otherwise(text).alias("line"),
    )
    return parse_lines(files, landed_copies(files), raw_schema).drop("landed_at", "line_no")
