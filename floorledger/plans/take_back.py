"""Undoing the load of a wrong file.

Raw gets back the rows that the file overwrote and loses those it added. Keys that a later file sent again
keep that file's values. What a key held before comes from the earlier landed files, or from the rows the
raw table started with, so nothing has to be recorded when files are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.plans.load import RejectedFile, keep_failure_counts, load_log, retrying
from floorledger.plans.stage import build_marts, restage_months, stage_incremental
from floorledger.plans.warehouse import Warehouse, raw_month
from floorledger.schema import MEASURE_COLUMNS, NATURAL_KEY, RAW_COLUMNS, REQUIRED_COLUMNS
from floorledger.sources import feed
from floorledger.sources.tables import feed_files, feed_records, machine_days

_VALUES = ("manufacturer", *MEASURE_COLUMNS, "ingested_at")


def taken_back_rows(start: DataFrame, sent: DataFrame) -> DataFrame:
    """For each file, what taking it back alone changes in raw: one row per key that no later file sent again.

    ``start`` holds the raw rows from before all files, ``sent`` the parsed records of accepted files with
    file_id and arrived_at. ``action`` is restore, with the values from before the file, or delete.
    ``restored_file`` is the file that brought those values.
    """
    key = list(NATURAL_KEY)
    stored = start.join(sent.select(*key).distinct(), key, "left_semi").select(*RAW_COLUMNS, F.lit(None).cast("bigint").alias("file_id"))
    loaded = sent.select(*REQUIRED_COLUMNS, F.col("arrived_at").cast("timestamp_ntz").alias("ingested_at"), "file_id")
    in_order = Window.partitionBy(*key).orderBy(F.col("ingested_at").asc_nulls_first(), F.col("file_id").asc_nulls_first())
    before = F.lag(F.struct(*_VALUES, F.col("file_id").alias("restored_file"))).over(in_order)
    versions = stored.unionByName(loaded).select(*key, "file_id", before.alias("before"), F.lead(F.lit(True)).over(in_order).isNull().alias("is_last"))
    action = F.when(F.col("before").isNull(), "delete").otherwise("restore")
    return versions.where(F.col("is_last") & F.col("file_id").isNotNull()).select("file_id", *key, action.alias("action"), "before.*")


def _loaded_records(wh: Warehouse, files: DataFrame, records: DataFrame, file_id: int) -> tuple[DataFrame, DataFrame]:
    """Parsed records of the file, and of all files that count with it, for the keys that it sent."""
    outcome = load_log(wh).where(F.col("file_id") == file_id).first()
    if outcome is None:
        raise KeyError(f"file {file_id} was never loaded")
    if outcome.status != "loaded":
        raise RejectedFile(f"file {file_id} was rejected, so there is nothing to take back")
    gone = [f for f in wh.raw.meta().get("taken_back") or [] if f != file_id]
    loaded = load_log(wh).where((F.col("status") == "loaded") & ~F.col("file_id").isin(gone)).select("file_id")
    parse = lambda some: feed.parse_feed_records(some, records.join(some.select("file_id"), "file_id", "left_semi"), keep_context=True)
    mine = parse(files.where(F.col("file_id") == file_id))
    return mine, parse(files.join(loaded, "file_id", "left_semi")).join(mine.select(*NATURAL_KEY), list(NATURAL_KEY), "left_semi")


@retrying
def _restore_raw(wh: Warehouse, sent: DataFrame, file_id: int, months: list[str]) -> None:
    base = wh.raw.manifest()
    if file_id in (base["meta"].get("taken_back") or []):
        return
    start = wh.raw.read(version=wh.raw.versions()[0], inner=True).where("file_id is null")
    changes = taken_back_rows(start.select(*RAW_COLUMNS), sent).where(F.col("file_id") == file_id)
    current = wh.raw.read(parts=months, version=base["version"], inner=True)
    restored = changes.where("action = 'restore'").select(*RAW_COLUMNS, F.col("restored_file").alias("file_id"))
    kept = current.join(changes.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti")
    deleted = changes.where("action = 'delete'").count()
    meta = {**base["meta"], "taken_back": [*(base["meta"].get("taken_back") or []), file_id]}
    if meta.get("rows") is not None:
        meta["rows"] -= deleted
    wh.raw.replace_partitions(kept.unionByName(restored.select(*current.columns)), months, meta, None, base)


def take_back(wh: Warehouse, files: DataFrame, records: DataFrame, file_id: int) -> None:
    """Leave raw, staging and marts as if the file had never been loaded.

    Only the months that the file touched are read and rewritten. The file stays in the load log and isn't
    loaded again. A file that was rejected or never loaded raises an error, and nothing changes. After
    a stop, the same call finishes the work. Marts kept by ``mart_changes`` need a new start afterwards.
    """
    mine, sent = _loaded_records(wh, files, records, file_id)
    months = sorted(r[0] for r in mine.select(raw_month()).distinct().collect())
    _restore_raw(wh, sent, file_id, months)
    if "check_failures" in wh.raw.meta():
        keep_failure_counts(wh)
    if wh.staging.exists():
        stage_incremental(wh)
        restage_months(wh, months)
        build_marts(wh)


def take_back_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    """What taking back each accepted landed file alone would change in the fully loaded raw table."""
    files, records = feed_files(spark, folder), feed_records(spark, folder)
    accepted = feed.acceptance(files, records).where("accepted").select("file_id")
    sent = feed.parse_feed_records(files, records, keep_context=True).join(accepted, "file_id", "left_semi")
    return taken_back_rows(machine_days(spark, folder), sent).drop("restored_file")
