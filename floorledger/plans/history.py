"""The daily summary as it stood at any past moment.

Each raw row has versions: the stored row, known from its load, and the record of every accepted file that
sent its key, known from the file's arrival. A new version adds its figures to its business day and takes
those of the version before it away. The sums of these changes up to a moment are the summary of that moment,
so no moment is worked out anew from all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.operators.staging import is_unparsable, to_staging
from floorledger.plans.load import judge_whole_files
from floorledger.schema import NATURAL_KEY, REQUIRED_COLUMNS
from floorledger.session import new_workspace
from floorledger.sources.tables import feed_files, feed_records, machine_days

_SUMS = {"daily_turnover": "turnover_sum", "daily_revenue": "gmp_sum", "daily_games_played": "games_played_sum"}
_TYPES = {"daily_turnover": "decimal(38,6)", "daily_revenue": "decimal(38,6)", "daily_games_played": "bigint"}


def row_versions(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Typed versions of every raw row with the time each is known from, and its place among them.

    ``sent`` holds the records of accepted files with file_id and arrived_at. At equal times a file's record
    comes after the stored row, and files go by id. Versions whose date doesn't parse are left out.
    """
    known = F.col("ingested_at").cast("timestamp_ntz")
    versions = stored.select(*REQUIRED_COLUMNS, known.alias("ingested_at"), F.lit(None).cast("bigint").alias("file_id"))
    versions = versions.unionByName(sent.select(*REQUIRED_COLUMNS, F.col("arrived_at").alias("ingested_at"), "file_id"))
    beside = (~is_unparsable()).alias("counts"), F.struct(*NATURAL_KEY).alias("raw_key"), F.col("file_id")
    return to_staging(versions, strict=False, beside=beside).where("bus_date is not null").withColumnRenamed("ingested_at", "known_from")


def summary_history(versions: DataFrame) -> DataFrame:
    """One row per business day and time from which some version of it is known, with the day's figures from then on.

    A version with a number that doesn't parse replaces earlier ones, but counts in no figure.
    """
    counts = F.col("counts").cast("bigint")
    figures = {"n_rows": counts} | {name: F.when(F.col("counts"), F.coalesce(F.col(c), F.lit(0))).otherwise(0) for name, c in _SUMS.items()}
    figures |= {f"{name}_n": F.when(F.col(c).isNotNull(), counts).otherwise(0) for name, c in _SUMS.items()}
    in_order = Window.partitionBy("raw_key").orderBy("known_from", F.col("file_id").asc_nulls_first())
    changes = versions.select("bus_date", "venue_code", "known_from", *[(f - F.coalesce(F.lag(f).over(in_order), F.lit(0))).alias(name) for name, f in figures.items()])
    by_venue = changes.groupBy("bus_date", "venue_code", "known_from").agg(*[F.sum(name).alias(name) for name in figures])

    # A venue starts or stops reporting when its number of rows leaves or reaches zero.
    so_far = Window.partitionBy("bus_date", "venue_code").orderBy("known_from")
    rows = F.sum("n_rows").over(so_far)
    by_venue = by_venue.withColumn("rows_after", rows).withColumn("rows_before", F.col("rows_after") - F.col("n_rows"))
    reports = (F.col("rows_after") > 0).cast("bigint") - (F.col("rows_before") > 0).cast("bigint")
    by_venue = by_venue.withColumn("venues", F.when(F.col("venue_code").isNotNull(), reports).otherwise(0))

    names = [*figures, "venues"]
    by_day = by_venue.groupBy("bus_date", "known_from").agg(*[F.sum(name).alias(name) for name in names])
    until_then = Window.partitionBy("bus_date").orderBy("known_from")
    by_day = by_day.select("bus_date", "known_from", F.lead("known_from").over(until_then).alias("known_until"), *[F.sum(name).over(until_then).alias(name) for name in names])
    sums = [F.when(F.col(f"{name}_n") > 0, F.col(name)).cast(_TYPES[name]).alias(name) for name in _SUMS]
    return by_day.select("bus_date", "known_from", "known_until", *sums, F.col("venues").alias("venues_reporting"))


def summary_as_known(history: DataFrame, moment) -> DataFrame:
    """The daily summary as it stood at one moment; days without any counted row are absent."""
    at = F.lit(moment).cast("timestamp_ntz")
    then = history.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
    return then.where("venues_reporting > 0").select("bus_date", *_SUMS, "venues_reporting")


def daily_summary_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of the daily summary, from the loaded history and the landed files."""
    _, sent = judge_whole_files(feed_files(spark, folder), feed_records(spark, folder), new_workspace(spark, "daily_summary_as_known"))
    return summary_history(row_versions(machine_days(spark, folder), sent))
