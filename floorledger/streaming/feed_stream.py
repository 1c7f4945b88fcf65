"""Loading landed files continuously with Structured Streaming.

New rows of the landed-file table arrive as micro-batches. Each micro-batch of files is
applied to the raw table in arrival order exactly as a batch load would (``load_pending``),
and the records of rejected files go to a quarantine table with their reason.

Restarts have no double effects: the stream's checkpoint records which source files were
consumed, the raw table's load log records every file applied (a replayed micro-batch finds
its files there and changes nothing), and the quarantine takes in each file once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.plans.load import load_pending, seed_raw
from floorledger.plans.stage import refresh_daily_summary
from floorledger.plans.warehouse import Warehouse
from floorledger.session import new_workspace
from floorledger.sources import feed
from floorledger.sources.tables import feed_records, machine_days

FILES_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp_ntz, header string"


def landed_file_stream(spark: SparkSession, folder: str, table: str = "feed_files", files_per_batch: int | None = None) -> DataFrame:
    """The landed-file table of a folder as a stream (its Parquet files, oldest first)."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def quarantine_rows(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every record (blank ones included) of each rejected file, with the file's reason."""
    verdicts = feed.acceptance(files, records).where(~F.col("accepted")).select("file_id", "reason")
    named = files.select("file_id", "file_name").join(verdicts, "file_id")
    return records.join(named, "file_id").select("file_id", "file_name", "record_no", "record", "reason")


def apply_file_batch(wh: Warehouse, files: DataFrame, records: DataFrame) -> None:
    """Apply one micro-batch of landed files: load accepted ones, quarantine rejected ones."""
    mine = records.join(files.select("file_id"), "file_id", "left_semi")
    load_pending(wh, files, mine)
    known = wh.quarantine.read().select("file_id").distinct()
    rejected = quarantine_rows(files, mine).join(known, "file_id", "left_anti")
    if not rejected.isEmpty():
        wh.quarantine.append(rejected)


def run_feed_stream(wh: Warehouse, stream: DataFrame, records: Callable[[], DataFrame], checkpoint: str, after_batch: Callable[[Warehouse], object] | None = None):
    """Run the file stream until every available file is processed.

    ``records`` reads the record table; it is called in each micro-batch, so that it sees
    records that landed since the stream began. ``after_batch`` runs after each micro-batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_file_batch(wh, batch, records())
        if after_batch is not None:
            after_batch(wh)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _streamed_warehouse(spark: SparkSession, folder: str, label: str, after_batch=None) -> Warehouse:
    wh = Warehouse(spark, new_workspace(spark, label))
    seed_raw(wh, machine_days(spark, folder))
    run_feed_stream(wh, landed_file_stream(spark, folder), lambda: feed_records(spark, folder), f"{wh.root}/_checkpoints/feed", after_batch)
    return wh


def stream_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after the landed files have been streamed in."""
    return _streamed_warehouse(spark, folder, "stream_feed_load").raw.read()


def stream_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of rejected files set aside while streaming, with the reason."""
    return _streamed_warehouse(spark, folder, "stream_reject_quarantine").quarantine.read()


def stream_files_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary after the landed files have streamed through raw and staging."""
    wh = _streamed_warehouse(spark, folder, "stream_files_to_marts", refresh_daily_summary)
    refresh_daily_summary(wh)  # changes nothing unless no file has landed yet
    return wh.marts["daily_summary"].read()
