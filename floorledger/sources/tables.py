"""Reading the input tables of a data folder.

A folder holds one Parquet file or directory per table: ``machine_days`` (the raw layer
as loaded so far), ``feed_files`` (landed CSV files, one row each with its header line)
and ``feed_records`` (the lines of each landed file after its header).
"""

from pyspark.sql import DataFrame, SparkSession

from floorledger.schema import RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def machine_days(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer: eight text columns plus the load time, in canonical order."""
    return read_table(spark, folder, "machine_days").select(*RAW_COLUMNS)


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files").select("file_id", "file_name", "arrived_at", "header")


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_records").select("file_id", "record_no", "record")
