"""Continuous load of landed order-file lines with Structured Streaming.

One streaming query reads landed lines (file_name, landed_at, line_no, line)
and hands each micro-batch to ``foreachBatch``, which:

1. keeps only one landing of each file_name: the first that is seen is
   registered, its lines are taken from whatever part or batch brings them, and
   other copies of the file are ignored however late they arrive;
2. holds lines back until their file's header has arrived, parses them by it,
   quarantines invalid ones, and cleans the valid ones by the source rules;
   a line delivered again is known by its landing's stored lines, so the stream
   itself keeps no state that grows;
3. appends the cleaned lines and folds their per-day counts and totals into
   the stored daily totals.

Every output of batch N is written to a folder named by N with overwrite, and
reads only outputs of batches before N, so a batch replayed after a restart
rewrites exactly what it wrote before: no loss and no double counting.  The
stream's own checkpoint (in the shared folder) records which input is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.model import StarModel
from starloom.operators.clean import clean_lines
from starloom.sales import SALES
from starloom.sources.landed_files import parse_lines
from starloom.streaming.batches import batch_ids

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MONEY_SUM = "decimal(22,2)"


class OrderFileStream:
    """State and outputs of one continuous load, all under ``target``."""

    def __init__(self, spark: SparkSession, target: str, model: StarModel = SALES):
        self.spark = spark
        self.model = model
        root = target.rstrip("/")
        self.lines_dir = f"{root}/lines"
        self.rejects_dir = f"{root}/rejects"
        self.landings_dir = f"{root}/landings"
        self.headers_dir = f"{root}/headers"
        self.waiting_dir = f"{root}/waiting"
        self.incoming_dir = f"{root}/incoming"
        self.parsed_dir = f"{root}/parsed"
        self.totals_dir = f"{root}/daily_totals"
        self.checkpoint = f"{root}/_stream_checkpoint"

    # Stored outputs ----------------------------------------------------------

    def _read_before(self, root: str, prefix: str, batch_id: int) -> DataFrame | None:
        ids = [i for i in batch_ids(self.spark, root, prefix) if i < batch_id]
        if not ids:
            return None
        paths = [f"{root}/{prefix}={i}" for i in ids]
        return self.spark.read.parquet(*paths)

    def lines(self) -> DataFrame:
        """Cleaned lines loaded so far, with file_name and line_no."""
        cols = list(self.model.source_columns) + ["file_name", "line_no"]
        if not batch_ids(self.spark, self.lines_dir, "batch_id"):
            return self.spark.createDataFrame([], self._lines_schema()).select(*cols)
        return self.spark.read.parquet(self.lines_dir).select(*cols)

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.rejects_dir).drop("batch_id")

    def waiting(self) -> DataFrame | None:
        """Lines whose header hasn't arrived yet; None before the first batch."""
        ids = batch_ids(self.spark, self.waiting_dir, "batch_id")
        return self.spark.read.parquet(f"{self.waiting_dir}/batch_id={ids[-1]}") if ids else None

    def daily_totals(self) -> DataFrame:
        ids = batch_ids(self.spark, self.totals_dir, "v")
        schema = "Order_Date date, lines bigint, total decimal(22,2)"
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.totals_dir}/v={ids[-1]}")

    def _lines_schema(self) -> T.StructType:
        raw = {f.name: f.dataType for f in self.model.raw_schema.fields}
        fields = [
            T.StructField(self.model.cleaning.new_name(c), raw[c])
            for c in self.model.raw_columns
            if c.lower() not in {d.lower() for d in self.model.cleaning.drop}
        ]
        return T.StructType(
            fields
            + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
        )

    # One micro-batch ---------------------------------------------------------

    def _stored(self, root: str, ids: list[int], df: DataFrame | None = None) -> DataFrame:
        """Write ``df`` as the output of one batch, and read the given batches' outputs."""
        paths = [f"{root}/batch_id={i}" for i in ids]
        if df is not None:
            df.write.mode("overwrite").parquet(paths[0])
        return self.spark.read.option("basePath", root).parquet(*paths)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch; the source is read once, into this batch's folder."""
        model, line = self.model, ["file_name", "line_no"]
        landing, columns = ["file_name", "landed_at"], batch.columns
        batch = self._stored(self.incoming_dir, [batch_id], batch.dropDuplicates([*landing, "line_no"])).select(columns)
        earlier = [i for i in batch_ids(self.spark, self.landings_dir, "batch_id") if i < batch_id]
        known = self._stored(self.landings_dir, earlier) if earlier else None
        seen = batch if known is None else batch.join(known, "file_name", "left_anti")
        new = seen.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        new = self._stored(self.landings_dir, [batch_id], new)
        lines = batch.join(new, landing, "left_semi")

        # Landings that began in an earlier batch: take their lines that aren't loaded yet.
        begun = known and known.join(batch.select(landing).distinct(), landing, "left_semi")
        since = begun and begun.agg(F.min("batch_id")).first()[0]
        if since is not None:
            more = batch.join(begun, landing, "left_semi")
            for root in (self.parsed_dir, self.waiting_dir):
                loaded = [i for i in batch_ids(self.spark, root, "batch_id") if since <= i < batch_id]
                if loaded:
                    more = more.join(self._stored(root, loaded).select(line), line, "left_anti")
            lines = lines.unionByName(more)

        headers = lines.where("line_no = 1").select(*landing, F.col("line").alias("header_line"))
        headers.write.mode("overwrite").parquet(f"{self.headers_dir}/batch_id={batch_id}")
        headers = self._read_before(self.headers_dir, "batch_id", batch_id + 1)
        held = [i for i in batch_ids(self.spark, self.waiting_dir, "batch_id") if i < batch_id]
        if held:
            lines = lines.unionByName(self._stored(self.waiting_dir, held[-1:]).select(columns))
        waiting = lines.join(headers, landing, "left_anti").select(*columns)
        waiting.write.mode("overwrite").parquet(f"{self.waiting_dir}/batch_id={batch_id}")

        parsed = self._stored(self.parsed_dir, [batch_id], parse_lines(lines, headers, model.raw_schema).drop("landed_at"))
        valid = parsed.where(F.col("reason").isNull()).select(
            *model.raw_columns, "file_name", F.col("line_no").cast("int")
        )
        cleaned = clean_lines(valid, model.cleaning, passthrough=("file_name", "line_no"))
        cleaned.write.mode("overwrite").parquet(f"{self.lines_dir}/batch_id={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select(
            "file_name", F.col("line_no").cast("int"), "line", "reason"
        ).write.mode("overwrite").parquet(f"{self.rejects_dir}/batch_id={batch_id}")
        added = self.spark.read.parquet(f"{self.lines_dir}/batch_id={batch_id}")
        self._fold_totals(added, batch_id)

    def _fold_totals(self, added: DataFrame, batch_id: int) -> None:
        fresh = added.groupBy("Order_Date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("Total").cast(MONEY_SUM).alias("total")
        )
        # Each version holds the totals after its batch; fold into the latest earlier one.
        ids = [i for i in batch_ids(self.spark, self.totals_dir, "v") if i < batch_id]
        if ids:
            before = self.spark.read.parquet(f"{self.totals_dir}/v={ids[-1]}")
            fresh = (
                before.unionByName(fresh)
                .groupBy("Order_Date")
                .agg(
                    F.sum("lines").cast("bigint").alias("lines"),
                    F.sum("total").cast(MONEY_SUM).alias("total"),
                )
            )
        fresh.write.mode("overwrite").parquet(f"{self.totals_dir}/v={batch_id}")

    # Running -----------------------------------------------------------------

    def start(self, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        """Start the stream over a streaming frame of landed lines; a line delivered again counts once."""
        writer = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def landed_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the landed lines stored as Parquet at ``path``, a file or a folder of part files at any depth."""
    return spark.readStream.schema(LANDED_LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
