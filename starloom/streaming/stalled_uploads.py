"""Report files whose upload stalls while the stream of uploaded chunks runs.

The stream's clock is the latest arrival seen so far.  A file is due a while
after its first chunk; once the clock has passed that time, it is reported if
chunks are missing, whether or not another of its chunks ever comes.  Chunks
that come later only complete the report.

Each batch rewrites the chunks of open files and adds the reports that are new
or changed.  Files are forgotten some time after both their deadline and their
last chunk, so the state follows the uploads of the last days, not all there
ever were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.streaming.batches import batch_ids, last_before

CHUNKS = "file_name string, chunk_no int, chunk_count int, arrived_at timestamp"
_REPORT = "file_name string, deadline timestamp, missing_chunks bigint, header_missing boolean, completed_at timestamp"


class StalledUploads:
    """State and reports of one stream, all under the folder ``target``.

    ``wait`` is the time that a file has from its first chunk.  ``remember`` is
    how long a file is kept after it is due and quiet.  Within that time rows
    may come in any order, and a chunk sent again counts at its first arrival;
    a chunk that comes still later counts as a new upload.
    """

    def __init__(
        self, spark: SparkSession, target: str, *, wait: dt.timedelta = dt.timedelta(hours=1), remember: dt.timedelta = dt.timedelta(days=7)
    ):
        self.spark, self.wait, self.remember = spark, wait, remember
        root = target.rstrip("/")
        self.open_dir, self.clock_dir, self.reports_dir = f"{root}/open", f"{root}/clock", f"{root}/reports"
        self.checkpoint = f"{root}/_stream_checkpoint"

    def open_chunks(self) -> DataFrame:
        """The chunks of files that are still remembered."""
        return last_before(self.spark, self.open_dir, 1 << 62, f"{CHUNKS}").select("file_name", "chunk_no", "chunk_count", "arrived_at")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        before = last_before(self.spark, self.clock_dir, batch_id, "clock timestamp").agg(F.max("clock")).first()[0]
        chunks = last_before(self.spark, self.open_dir, batch_id, CHUNKS).withColumn("new", F.lit(False))
        chunks = chunks.unionByName(batch.select(*chunks.columns[:-1], F.lit(True).alias("new")))
        clock = batch.agg(F.max("arrived_at")).first()[0]
        clock = max(t for t in (clock, before) if t is not None) if clock or before else None
        if clock is None:
            return
        self.spark.createDataFrame([(clock,)], "clock timestamp").write.mode("overwrite").parquet(f"{self.clock_dir}/batch_id={batch_id}")

        chunks = chunks.groupBy("file_name", "chunk_no").agg(
            F.min("arrived_at").alias("arrived_at"), F.max("chunk_count").alias("chunk_count"), F.max("new").alias("new")
        )
        files = chunks.groupBy("file_name").agg(
            F.max("chunk_count").alias("n"), (F.min("arrived_at") + F.lit(self.wait)).alias("deadline"),
            F.max("arrived_at").alias("last"), F.max("new").alias("new"),
        )
        kept = chunks.join(files.select("file_name", "deadline", "last", "n"), "file_name")
        remembered = F.greatest("deadline", "last") + F.lit(self.remember) >= F.lit(clock)
        kept.where(remembered).select("file_name", "chunk_no", "chunk_count", "arrived_at").write.mode("overwrite").parquet(f"{self.open_dir}/batch_id={batch_id}")

        # Files whose deadline has passed since the batch before, and those that got chunks after it.
        due = F.col("deadline") < F.lit(clock)
        fresh = F.lit(True) if before is None else F.col("new") | (F.col("deadline") >= F.lit(before))
        counted = F.col("chunk_no").between(1, F.col("n"))
        in_time = counted & (F.col("arrived_at") <= F.col("deadline"))
        arrived = kept.groupBy("file_name").agg(
            F.count_if(in_time).alias("in_time"), F.count_if(in_time & (F.col("chunk_no") == 1)).alias("header"),
            F.count_if(counted).alias("arrived"), F.max(F.when(counted, F.col("arrived_at"))).alias("complete"),
        )
        reports = files.where(due & fresh).join(arrived, "file_name").select(
            "file_name", "deadline", (F.col("n") - F.col("in_time")).cast("bigint").alias("missing_chunks"),
            (F.col("header") == 0).alias("header_missing"), F.when(F.col("arrived") == F.col("n"), F.col("complete")).alias("completed_at"),
        )
        # A file that was in time is noted only if an earlier batch may have reported it.
        noted = F.col("missing_chunks") > 0
        if before is not None:
            noted |= F.col("deadline") < F.lit(before)
        reports.where(noted).write.mode("overwrite").parquet(f"{self.reports_dir}/batch_id={batch_id}")

    def reports(self) -> DataFrame:
        """One row for each file that stalled, as its latest report says."""
        if not batch_ids(self.spark, self.reports_dir):
            return self.spark.createDataFrame([], _REPORT)
        stored = self.spark.read.schema(f"{_REPORT}, batch_id bigint").parquet(self.reports_dir)
        columns = [c for c in stored.columns if c != "batch_id"]
        latest = stored.groupBy("file_name").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
        return latest.select("r.*").where("missing_chunks > 0")

    def start(self, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        """Start the stream over a streaming frame of chunks."""
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def chunk_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the chunks stored as Parquet at ``path``, a file or a folder."""
    return spark.readStream.schema(CHUNKS).option("recursiveFileLookup", "true").parquet(path)
