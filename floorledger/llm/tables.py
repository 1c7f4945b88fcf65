"""Reading the text tables of a data folder, and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.session import new_workspace


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later jobs then start from the written rows, also after executors were lost.
    """
    path = f"{new_workspace(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text leaves ``fold`` when divided by ``folds``; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def share(key: str, fraction: float | Column) -> Column:
    """A fixed pseudo-random share of the rows, chosen by the hash of ``key``."""
    return F.pmod(F.xxhash64(F.lit("share"), F.col(key)), F.lit(1 << 30)) <= fraction * (1 << 30)
