"""Keyed upserts of text batches into the raw table, one file or many in order.

A load inserts rows whose natural key is new and overwrites manufacturer and measures
of existing keys (NULLs included), stamping every written row with the load time;
nothing is deleted. Keys compare as exact texts.

Applying many files in arrival order is computed in one pass: for every key sent by
accepted files, the last sender in (arrived_at, file_id) order supplies the final values,
and the first sender counts as an insert when the key was not stored before. This equals
loading the files one by one, with one shuffle on the key instead of one table rewrite
per file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorledger.schema import NATURAL_KEY, REQUIRED_COLUMNS


def load_order():
    """Sort key of a landed file: arrival time, then file id."""
    return F.struct("arrived_at", "file_id")


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows whose key the batch does not send, plus every batch row."""
    kept = target.join(batch.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def stored_keys_among(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct target keys that the batch also sends (a semi join; the batch side is the build side)."""
    keys = batch.select(*NATURAL_KEY).distinct()
    return target.select(*NATURAL_KEY).join(keys, list(NATURAL_KEY), "left_semi").distinct()


def ordered_versions(target: DataFrame, records: DataFrame) -> DataFrame:
    """Accepted records tagged with their key's first and last sender and prior storage.

    ``records`` holds the eight text columns plus file_id and arrived_at. Adds
    ``is_first`` (earliest sender of the key), ``is_last`` (latest sender) and
    ``was_stored`` (the key existed in the target before any of these files).
    """
    stored = stored_keys_among(target, records).withColumn("was_stored", F.lit(True))
    by_key = Window.partitionBy(*NATURAL_KEY)
    tagged = records.withColumn("__o", load_order())
    tagged = tagged.withColumn("is_first", F.col("__o") == F.min("__o").over(by_key))
    tagged = tagged.withColumn("is_last", F.col("__o") == F.max("__o").over(by_key))
    joined = tagged.join(stored, list(NATURAL_KEY), "left")
    return joined.withColumn("was_stored", F.coalesce("was_stored", F.lit(False))).drop("__o")


def final_rows(versions: DataFrame) -> DataFrame:
    """The row each key ends with: values of its last sender, stamped with that load time and file."""
    last = versions.where("is_last")
    return last.select(*REQUIRED_COLUMNS, F.col("arrived_at").cast("timestamp_ntz").alias("ingested_at"), "file_id")


def per_file_inserts(versions: DataFrame) -> DataFrame:
    return versions.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("csv_rows"),
        F.count_if(F.col("is_first") & ~F.col("was_stored")).alias("inserted"),
    )


def replaced_and_written(target: DataFrame, records: DataFrame, figures: dict[str, Column], overwrite: bool = False) -> DataFrame:
    """Each row that records write, with figures of it and of the stored rows it replaces.

    ``records`` holds the eight text columns plus file_id and arrived_at. Adds the structs
    ``written`` and ``replaced`` of the given figures, which are summed over stored rows that
    share a key; ``replaced`` is NULL for a new key. Records of files older than the stored
    row's write nothing, unless ``overwrite`` is set.
    """
    key = list(NATURAL_KEY)
    no_file = F.lit(None).cast("bigint")
    load = F.struct(F.col("ingested_at").cast("timestamp_ntz").alias("arrived_at"), (F.col("file_id") if "file_id" in target.columns else no_file).alias("file_id"))
    sent = records.select(*key, "file_id", "arrived_at", F.lit(None).cast("struct<arrived_at:timestamp_ntz,file_id:bigint>").alias("stored_at"), F.struct(*[c.alias(n) for n, c in figures.items()]).alias("written"))
    stored = target.join(records.select(*key).distinct(), key, "left_semi").groupBy(*key)
    stored = stored.agg(F.max(load).alias("stored_at"), *[F.sum(c).alias(n) for n, c in figures.items()])
    stored = stored.select(*key, no_file.alias("file_id"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"), "stored_at", F.struct(*figures).alias("written"))
    by_key = Window.partitionBy(*key)
    versions = sent.unionByName(stored).withColumn("stored_at", F.max("stored_at").over(by_key))
    if not overwrite:
        versions = versions.where(F.col("arrived_at").isNull() | F.col("stored_at").isNull() | (load_order() >= F.col("stored_at")))
    in_order = by_key.orderBy(F.col("arrived_at").asc_nulls_first(), F.col("file_id").asc_nulls_first())
    return versions.withColumn("replaced", F.lag("written").over(in_order)).where("file_id is not null")


def running_totals(df: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Running sums in (arrived_at, file_id) order, as a two-level prefix sum.

    ``totals`` names the column of each sum and the value it sums up. Rows are summed within
    their arrival day first (one window partition per day), then each day adds the totals of
    all earlier days (a window over the per-day totals), so no single task sorts every file.
    """
    within = Window.partitionBy("__day").orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("__day", F.to_date("arrived_at"))
    days = rows.groupBy("__day").agg(*[F.sum(value).alias(out) for out, value in totals.items()])
    days = days.select(F.col("__day").alias("__of_day"), *[F.coalesce(F.sum(out).over(before), F.lit(0)).alias(f"__before_{out}") for out in totals])
    rows = rows.withColumns({f"__in_{out}": F.sum(value).over(within) for out, value in totals.items()}).join(days, F.col("__day") == F.col("__of_day"))
    return rows.select(*df.columns, *[(F.col(f"__before_{out}") + F.col(f"__in_{out}")).alias(out) for out in totals])
