"""Watching a folder for CSV files and loading each into the raw table as it lands.

A file's path names its arrival time and number, as in ``landing/20260131T054500.250000-17.csv``.
These decide which file's rows win, so the order in which files are noticed changes nothing. Each
micro-batch reads its new files once. Files already applied are known from the raw table's load log,
which also tells each file's counts, or why it was rejected and which columns it lacks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.plans.load import load_log
from floorledger.plans.warehouse import Warehouse
from floorledger.sources.csvfile import csv_lines, csv_records
from floorledger.streaming.feed_stream import apply_file_batch

_NAMED = r"^.*([0-9]{8}T[0-9]{6}(?:\.[0-9]{6})?)-([0-9]+)"
_TIME = "yyyyMMdd'T'HHmmss[.SSSSSS]"


def file_name(arrived_at: Column, file_id: Column) -> Column:
    """The part of a path that names a file's arrival time and number."""
    return F.concat(F.date_format(arrived_at, "yyyyMMdd'T'HHmmss.SSSSSS"), F.lit("-"), file_id.cast("string"))


def load_csv_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Apply the files that some lines come from, whole, unless they were applied before."""
    scratch = f"{wh.root}/_scratch/csv-{uuid.uuid4().hex}"
    try:
        files, records = csv_records(lines, scratch)
        part = lambda group: F.regexp_extract("path", _NAMED, group)
        named = files.select(
            part(2).cast("bigint").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.to_timestamp_ntz(part(1), F.lit(_TIME)).alias("arrived_at"), "header", "unclosed",
        )
        apply_file_batch(wh, named, records.select(part(2).cast("bigint").alias("file_id"), "record_no", "record"))
    finally:
        wh.raw.delete_own_folder(scratch)


def follow_csv_folder(wh: Warehouse, folder: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Load every file of the folder not loaded yet; returns the outcome of all files so far."""
    reader = wh.spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = csv_lines(reader, folder).writeStream.foreachBatch(lambda lines, _: load_csv_lines(wh, lines))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return load_log(wh)
