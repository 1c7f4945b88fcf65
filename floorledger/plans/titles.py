"""Game titles that are probably misspellings of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.functions.unicode import normalize_key_text
from floorledger.operators.similar import near_texts
from floorledger.sources import feed
from floorledger.sources.tables import feed_files, feed_records, machine_days


def likely_misspellings(titles: DataFrame) -> DataFrame:
    """Pairs of titles one or two edits apart, the rarer one first, from one ``title`` a row.

    Titles are compared whatever their case, surrounding white space and Unicode form.
    """
    counted = titles.where("title is not null").groupBy("title").agg(F.count("*").alias("n"))
    counted = counted.groupBy(normalize_key_text(F.col("title")).alias("text")).agg(F.sum("n").alias("n"))
    with_rows = near_texts(counted)
    for side in ("longer", "shorter"):
        with_rows = with_rows.join(counted.select(F.col("text").alias(side), F.col("n").alias(f"{side}_rows")), side)
    one, other = (F.struct(F.col(f"{side}_rows").alias("n"), F.col(side).alias("text")) for side in ("longer", "shorter"))
    rarer = (one["n"] < other["n"]) | ((one["n"] == other["n"]) & (one["text"] > other["text"]))
    pairs = with_rows.select("distance", F.when(rarer, one).otherwise(other).alias("rare"), F.when(rarer, other).otherwise(one).alias("likely"))
    return pairs.select(
        F.col("rare.text").alias("title"), F.col("likely.text").alias("likely_title"), "distance",
        F.col("rare.n").alias("title_rows"), F.col("likely.n").alias("likely_rows"),
    )


def near_spelled_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Likely misspellings among the titles of the loaded history and of landed files."""
    landed = feed.parse_feed_records(feed_files(spark, folder), feed_records(spark, folder))
    return likely_misspellings(machine_days(spark, folder).unionByName(landed, allowMissingColumns=True).select(F.col("egm_description").alias("title")))
