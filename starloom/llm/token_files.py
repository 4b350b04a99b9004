"""Documents' token ids as Parquet files that can be read in part.

The files hold one row per document in ascending ``doc_id`` order.  Ids are a
list column in dictionary encoding, the other columns are delta-encoded
integers; row groups and pages have a fixed size and page indexes, so a reader
takes only the columns, row groups and pages that it needs.

Spark's own writer makes them: a lost task is written again and a half-written
file never shows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.text_arrays import text_slices
from starloom.llm.token_ids import text_encoder
from starloom.session import Scratch

END_ID = 0
ROW_GROUP_BYTES = 32 * 2**20
PAGE_BYTES = 256 * 2**10

_ROW = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int = END_ID,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Write the ids of every document's whole text to the new folder ``path``.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty
    text gives only the end id.  A null doc_id sorts first.  ``part`` numbers
    the files in order and ``part_start`` counts the ids before the document
    within its file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = text_encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                ids, starts = encoder.encode(batch.column(1)[a:b])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view("<i4")))
                columns = [
                    batch.column(0)[a:b],
                    pa.array(np.full(b - a, part, np.int32)),
                    pa.array(starts[:-1] + done),
                    pa.array(np.diff(starts)),
                    lists,
                ]
                done += int(starts[-1])
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "part_start", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        rows.mapInArrow(encode, _ROW)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the ids of all documents before.

    Columns: doc_id, start, n_tokens, ids.  Select a few and only those are
    read.  The table that is broadcast has one row per file.
    """
    stored = spark.read.schema(_ROW).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = lists.flatten().to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            ends = ends - ends[0]
            found = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files, read them back, and say where each document lies."""
    path = Scratch(spark, "token-files").path("tokens")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return with_ids_crc32(read_token_files(spark, path))
