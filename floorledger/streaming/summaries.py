"""Summaries kept current while raw rows stream in, with late rows updating old days.

Raw rows are typed as for staging and aggregated by Structured Streaming's own state
store per (business day, venue): sums of turnover, revenue and games, and a row count.
State is keyed by venue-day, so a late row for an old day updates that day's state; no
watermark drops anything. Each micro-batch emits the venue-days it changed (update
mode), which ``foreachBatch`` upserts into a venue-day table; the daily summary and the
venue totals are then re-derived for the days or venues touched. Because a venue-day
row exists exactly when the venue has rows that day, counting them gives exact distinct
counts (venues reporting per day, active days per venue) across any batch split.

Upserts by key are idempotent, so a micro-batch replayed after a restart writes the same
values again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorledger.operators.staging import merge_delta, to_staging
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import RAW_SCHEMA
from floorledger.session import new_workspace
from floorledger.sources.versioned import VersionedTable

VENUE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("bus_date", T.DateType()),
        T.StructField("venue_code", T.StringType()),
        T.StructField("turnover", T.DecimalType(38, 6)),
        T.StructField("revenue", T.DecimalType(38, 6)),
        T.StructField("games", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def raw_row_stream(spark: SparkSession, folder: str, table: str = "machine_days", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def venue_day_state(rows: DataFrame) -> DataFrame:
    """Streaming aggregation per venue-day over typed rows (kept in the state store)."""
    typed = to_staging(rows)
    return typed.groupBy("bus_date", "venue_code").agg(
        F.sum("turnover_sum").alias("turnover"),
        F.sum("gmp_sum").alias("revenue"),
        F.sum("games_played_sum").alias("games"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _month(c):
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM"), F.lit("none"))


class StreamingSummaries:
    """Venue-day table, daily summary and venue totals under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.venue_days = VersionedTable(spark, f"{root}/venue_days", VENUE_DAY_SCHEMA, _month("bus_date"))
        wh = Warehouse(spark, root)
        self.daily = VersionedTable(spark, f"{root}/daily_summary", wh.marts["daily_summary"].schema, _month("bus_date"))
        self.venues = VersionedTable(spark, f"{root}/venue_turnover", wh.marts["venue_turnover"].schema)

    def apply(self, changed: DataFrame) -> None:
        """Upsert changed venue-days, then re-derive the touched days and all venue totals."""
        changed = changed.select(*VENUE_DAY_SCHEMA.fieldNames())
        shape = changed.agg(F.collect_set(_month("bus_date")).alias("m")).first()
        months = sorted(shape["m"] or [])
        if not months:
            return
        current = self.venue_days.read(parts=months)
        keys = ["bus_date", "venue_code"]
        merged = current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
        self.venue_days.replace_partitions(merged, months)
        days = self.venue_days.read(parts=months)
        daily = days.groupBy("bus_date").agg(
            F.sum("turnover").alias("daily_turnover"),
            F.sum("revenue").alias("daily_revenue"),
            F.sum("games").alias("daily_games_played"),
            F.count(F.lit(1)).alias("venues_reporting"),
        )
        self.daily.replace_partitions(daily, months)
        totals = self.venue_days.read().groupBy("venue_code").agg(
            F.sum("turnover").alias("total_turnover"),
            F.sum("games").alias("total_games_played"),
            F.count(F.lit(1)).alias("days_active"),
        )
        self.venues.replace(totals)


def run_summary_stream(summaries: StreamingSummaries, rows: DataFrame, checkpoint: str):
    query = (
        venue_day_state(rows)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: summaries.apply(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _summaries(spark: SparkSession, folder: str, label: str) -> StreamingSummaries:
    summaries = StreamingSummaries(spark, new_workspace(spark, label))
    run_summary_stream(summaries, raw_row_stream(spark, folder), f"{summaries.root}/_checkpoints/summary")
    return summaries


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summaries(spark, folder, "stream_daily_summary").daily.read()


def stream_venue_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return _summaries(spark, folder, "stream_venue_turnover").venues.read()


def run_staging_stream(wh: Warehouse, rows: DataFrame, checkpoint: str):
    """Keep staging current: each micro-batch of raw rows replaces staged rows by typed key."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        delta = to_staging(batch)
        if not wh.staging.exists():
            wh.staging.replace(delta)
            return
        months = sorted(delta.agg(F.collect_set(_month("bus_date")).alias("m")).first()["m"] or [])
        if months:
            scratch = f"{wh.root}/_scratch/stage-{uuid.uuid4().hex}"
            try:
                wh.staging.replace_partitions(merge_delta(wh.staging.read(parts=months), delta, scratch), months)
            finally:
                wh.staging.delete_own_folder(scratch)

    query = (
        rows.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table kept current from the raw rows as a stream."""
    wh = Warehouse(spark, new_workspace(spark, "stream_stage"))
    run_staging_stream(wh, raw_row_stream(spark, folder), f"{wh.root}/_checkpoints/stage")
    return wh.staging.read()


