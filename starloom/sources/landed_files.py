"""Landed CSV order files, stored one row per text line.

A landed copy is identified by (file_name, landed_at); line 1 is its header,
which says where each column sits.  Lines are parsed with Spark's CSV parser
(``from_csv``, JVM-side) into an array of text fields, placed by header name,
then typed with ``try_cast``/``try_to_date`` plus plain-number and date-shape
patterns.  A line failing any rule is kept out of the typed lines and carries
a reason instead.

The per-copy table (one row per landed copy, with its header) is the only
thing joined to the lines; Spark broadcasts it when its measured size allows
and otherwise sort-merges, splitting a file that holds a large share of all
lines into several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import utc_day

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
INTEGER = r"^[+-]?[0-9]+$"

_MALFORMED = "_malformed"
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',  # inner quotes are doubled
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MALFORMED,
    # The parser's default read buffer is a million characters per call; a
    # line is a few hundred.
    "inputBufferSize": "4096",
}


def _decimal_pattern(scale: int) -> str:
    return rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}})?$" if scale else INTEGER


def landed_copies(files: DataFrame) -> DataFrame:
    """One row per landed copy: file_name, landed_at, header line, copy number.

    Copies come from a key-only aggregate over all lines (map-side combined);
    headers from the line-1 rows alone.  copy_no numbers a file's copies 1, 2,
    ... by landing time; the window runs over this per-copy table, never over
    the lines.
    """
    keys = ["file_name", "landed_at"]
    copies = files.select(*keys).distinct()
    headers = (
        files.where(F.col("line_no") == 1)
        .groupBy(*keys)
        .agg(F.max("line").alias("header_line"))
    )
    per_copy = copies.join(headers, keys, "left")
    by_landing = Window.partitionBy("file_name").orderBy(F.col("landed_at").asc())
    return per_copy.withColumn("copy_no", F.row_number().over(by_landing).cast("int"))


def first_landings(files: DataFrame) -> DataFrame:
    """Each file_name's earliest copy; later copies add nothing."""
    return landed_copies(files).where(F.col("copy_no") == 1)


def header_ok(header: Column, expected: list[str]) -> Column:
    """Line 1 holds exactly the expected names, each once, in any order."""
    want = F.array(*[F.lit(n) for n in expected])
    return F.coalesce(
        (F.size(header) == len(expected))
        & (F.size(F.array_distinct(header)) == len(expected))
        & (F.size(F.array_except(header, want)) == 0),
        F.lit(False),
    )


def _typed(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is-valid) for one text field; an empty field is NULL and valid."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, T.DateType):
        iso = F.try_to_date(text, "yyyy-MM-dd")
        us = F.try_to_date(text, "M/d/yyyy")
        value = F.when(text.rlike(ISO_DATE), iso).when(text.rlike(US_DATE), us)
        return value, text.isNull() | value.isNotNull()
    if isinstance(dtype, T.DecimalType):
        shape = _decimal_pattern(dtype.scale)
    else:
        shape = INTEGER
    value = F.when(text.rlike(shape), text.try_cast(dtype))
    return value, text.isNull() | value.isNotNull()


def parse_lines(files: DataFrame, copies: DataFrame, raw_schema: T.StructType) -> DataFrame:
    """Parse the non-empty data lines of the given copies.

    Returns file_name, landed_at, line_no, line, the typed raw columns (NULL
    where invalid) and ``reason`` (NULL for a valid line).

    The CSV split runs once per line, before the join, since it does not
    depend on the header; the header's column positions are computed once per
    copy on the small per-copy table, so a line only indexes into its fields.
    """
    names = [f.name for f in raw_schema.fields]
    n = len(names)
    ddl = ", ".join([f"_f{i} STRING" for i in range(n)] + [f"{_MALFORMED} STRING"])
    header = F.split(F.col("header_line"), ",", -1)
    per_copy = copies.select(
        "file_name",
        "landed_at",
        F.col("header_line").isNull().alias("_no_header"),
        header_ok(header, names).alias("_header_ok"),
        *[F.array_position(header, name).cast("int").alias(f"_at{i}") for i, name in enumerate(names)],
    )
    data = (
        files.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("_p", F.from_csv(F.col("line"), ddl, CSV_OPTIONS))
        .select(
            "file_name",
            "landed_at",
            "line_no",
            "line",
            F.array(*[F.col(f"_p._f{i}") for i in range(n)]).alias("_fields"),
            F.col(f"_p.{_MALFORMED}").isNotNull().alias("_malformed"),
        )
    )
    joined = data.join(per_copy, ["file_name", "landed_at"], "inner")

    typed, checks = [], []
    for i, field in enumerate(raw_schema.fields):
        at = F.col(f"_at{i}")
        text = F.when(at > 0, F.element_at(F.col("_fields"), F.greatest(at, F.lit(1))))
        value, valid = _typed(text, field.dataType)
        typed.append(value.alias(field.name))
        kind = "date" if isinstance(field.dataType, T.DateType) else "number"
        if not isinstance(field.dataType, T.StringType):
            checks.append(F.when(~valid, F.lit(f"bad {kind}: {field.name}")))
    reason = F.coalesce(
        F.when(F.col("_no_header"), F.lit("missing header")),
        F.when(~F.col("_header_ok"), F.lit("bad header")),
        F.when(F.col("_malformed"), F.lit("wrong field count")),
        *checks,
    )
    return joined.select(
        "file_name", "landed_at", "line_no", "line", *typed, reason.alias("reason")
    )


def ingest(files: DataFrame, raw_schema: T.StructType) -> DataFrame:
    """Valid data lines of each file's first landing, typed as raw order lines."""
    names = [f.name for f in raw_schema.fields]
    parsed = parse_lines(files, first_landings(files), raw_schema)
    return parsed.where(F.col("reason").isNull()).select(
        *names, "file_name", F.col("line_no").cast("int")
    )


def landed_order_ids(files: DataFrame, raw_schema: T.StructType) -> DataFrame:
    """Which order each valid line of a first landing belongs to, and when it landed."""
    parsed = parse_lines(files, first_landings(files), raw_schema)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").cast("int"), F.col("order_id").alias("Order_Id"), "landed_at"
    )


def rejects(files: DataFrame, raw_schema: T.StructType) -> DataFrame:
    """Invalid non-empty data lines of each first landing, text unchanged, with reason."""
    parsed = parse_lines(files, first_landings(files), raw_schema)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int"), "line", "reason"
    )


def delivery_audit(files: DataFrame, raw_schema: T.StructType) -> DataFrame:
    """Per landed copy: line counts, valid/rejected split, header check, repeat flag."""
    names = [f.name for f in raw_schema.fields]
    copies = landed_copies(files)
    parsed = parse_lines(files, copies, raw_schema)
    counts = parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    out = copies.join(counts, ["file_name", "landed_at"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        "landed_at",
        "copy_no",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        F.coalesce("rejected_lines", zero).alias("rejected_lines"),
        header_ok(F.split(F.col("header_line"), ",", -1), names).alias("header_ok"),
        (F.col("copy_no") > 1).alias("repeated"),
    )


def late_lines(files: DataFrame, raw_schema: T.StructType, min_days: int = 5) -> DataFrame:
    """Valid first-landing lines dated at least ``min_days`` before their landing's UTC day."""
    parsed = parse_lines(files, first_landings(files), raw_schema)
    days = F.datediff(utc_day(F.col("landed_at")), F.col("order_date"))
    return (
        parsed.where(F.col("reason").isNull() & F.col("order_date").isNotNull())
        .withColumn("days_late", days.cast("int"))
        .where(F.col("days_late") >= min_days)
        .select("file_name", F.col("line_no").cast("int"), "order_date", "landed_at", "days_late")
    )
