"""Loading every usable record, whatever else its file holds.

Each record is judged by itself. Those with a fault are set aside in the quarantine table with
the first fault that applies; all others are upserted into raw in arrival order, so one bad
record blocks neither its file nor later checks of the raw and staging tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.functions.dates import parse_date
from floorledger.functions.numbers import parse_games, parse_money
from floorledger.plans.load import load_pending, warehouse_from_folder
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import NATURAL_KEY, REQUIRED_COLUMNS
from floorledger.sources import feed
from floorledger.sources.tables import feed_files, feed_records


def judge_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every non-empty record with its fields, its text (``given``) and its fault (NULL if usable)."""
    split = feed.records_with_headers(files, records).withColumn("given", F.col("record"))
    fields = feed.map_required(split)
    typed = {"turnover_sum": parse_money, "gmp_sum": parse_money, "games_played_sum": parse_games}
    not_typed = F.greatest(*[F.col(c).isNotNull() & parse(F.col(c)).isNull() for c, parse in typed.items()])
    below = [F.coalesce(typed[c](F.col(c)) < 0, F.lit(False)) for c in ("turnover_sum", "games_played_sum")]
    fault = (
        F.when(~F.col("header_ok"), "missing_columns")
        .when(F.col("n_fields") > F.col("header_fields"), "extra_fields")
        .when(F.greatest(*[F.col(k).isNull() for k in NATURAL_KEY]), "null_key")
        .when(F.col("manufacturer").isNull(), "null_manufacturer")
        .when(parse_date(F.col("bus_date")).isNull(), "invalid_date")
        .when(not_typed, "invalid_number")
        .when(below[0] | below[1], "below_zero")
    )
    return fields.select("file_id", "file_name", "arrived_at", "record_no", "given", *REQUIRED_COLUMNS, fault.alias("reason"))


def load_usable(wh: Warehouse, files: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the usable records of files not yet applied; returns each file's outcome."""

    def judge(todo: DataFrame, mine: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
        spark = todo.sparkSession
        judge_records(todo, mine).write.parquet(f"{scratch}/judged")
        judged = spark.read.parquet(f"{scratch}/judged")
        # Of several faultless records of a file with one key, the last is used.
        same_key = Window.partitionBy("file_id", *NATURAL_KEY)
        faultless = judged.where("reason is null").withColumn("reason", F.when(F.col("record_no") < F.max("record_no").over(same_key), "repeated_key"))
        faultless.write.parquet(f"{scratch}/faultless")
        faultless = spark.read.parquet(f"{scratch}/faultless")
        aside = judged.where("reason is not null").unionByName(faultless.where("reason is not null"))
        known = wh.quarantine.read().select("file_id").distinct()  # from a load that stopped before its commit
        wh.quarantine.append(aside.join(known, "file_id", "left_anti").withColumnRenamed("given", "record"))

        usable = faultless.where("reason is null").dropDuplicates(["file_id", *NATURAL_KEY])
        counts = usable.groupBy("file_id").agg(F.count("*").alias("data_rows"))
        verdicts = todo.select("file_id").join(counts, "file_id", "left").fillna(0)
        return verdicts.select("file_id", "data_rows", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")), usable

    return load_pending(wh, files, records, judge=judge)


def salvage_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load all usable landed records and return those set aside, with the reason."""
    wh = warehouse_from_folder(spark, folder, "salvage_feed_records")
    load_usable(wh, feed_files(spark, folder), feed_records(spark, folder))
    return wh.quarantine.read().select("file_id", "record_no", "record", "reason")
