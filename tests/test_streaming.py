"""Streams give the batch answer whatever the split into micro-batches."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F
from floorledger.plans.load import load_pending, seed_raw
from floorledger.plans.warehouse import Warehouse
from floorledger.streaming import feed_stream
from floorledger.sources.tables import feed_files, feed_records, machine_days



def _ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _split(df, folder, name, pieces, order):
    """Write a table as several Parquet files, in order, so a stream sees several batches."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("__piece", F.ntile(pieces).over(Window.orderBy(*order)))
    staging = folder + "-pieces"
    for i in range(1, pieces + 1):
        out = os.path.join(staging, str(i))
        ranked.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(out)
        part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        shutil.copy(os.path.join(out, part), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_feed_stream_equals_ordered_batch_and_survives_restart(spark, small, scratch_dir):
    files, records = feed_files(spark, small), feed_records(spark, small)
    src = os.path.join(scratch_dir, "src")
    _split(files, src, "feed_files", 3, ["arrived_at", "file_id"])

    batch = Warehouse(spark, os.path.join(scratch_dir, "batch"))
    seed_raw(batch, machine_days(spark, small))
    load_pending(batch, files, records)

    wh = Warehouse(spark, os.path.join(scratch_dir, "stream"))
    seed_raw(wh, machine_days(spark, small))
    ck = os.path.join(scratch_dir, "ck")
    feed_stream.run_feed_stream(wh, feed_stream.landed_file_stream(spark, src, files_per_batch=1), lambda: records, ck)
    first = wh.raw.versions()[-1]
    # A restart with the same checkpoint finds nothing new and changes nothing.
    feed_stream.run_feed_stream(wh, feed_stream.landed_file_stream(spark, src, files_per_batch=1), lambda: records, ck)
    assert wh.raw.versions()[-1] == first
    assert _ordered(wh.raw.read().collect()) == _ordered(batch.raw.read().collect())
    rejected = feed_stream.quarantine_rows(files, records).count()
    assert wh.quarantine.read().count() == rejected
