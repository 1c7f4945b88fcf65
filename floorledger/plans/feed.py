"""Jobs over landed files: parsing, validation, profiling and text casts.

Each takes (spark, folder) and reads ``feed_files`` and ``feed_records`` (and, where a
job compares with stored rows, ``machine_days``) from the folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.functions.dates import parse_date
from floorledger.functions.numbers import is_number, parse_games, parse_money
from floorledger.schema import NATURAL_KEY
from floorledger.sources import feed
from floorledger.sources.tables import feed_files, feed_records, machine_days


def _inputs(spark, folder):
    return feed_files(spark, folder), feed_records(spark, folder)


def parse_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of every loadable-header file, eight text fields plus width."""
    return feed.parse_feed_records(*_inputs(spark, folder))


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return feed.file_headers(feed_files(spark, folder)).select(
        "file_id", "header_columns", "missing_columns", "header_ok"
    )


def feed_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed.malformed_records(*_inputs(spark, folder))


def feed_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return feed.null_key_records(feed.parse_feed_records(*_inputs(spark, folder)))


def feed_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return feed.duplicate_keys(feed.parse_feed_records(*_inputs(spark, folder)))


def feed_file_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    return feed.acceptance(*_inputs(spark, folder))


def load_preview(files: DataFrame, records: DataFrame, raw: DataFrame) -> DataFrame:
    """Per accepted file, how many records would insert and update against ``raw``.

    Each file is judged alone against the raw table as given. Record keys are matched
    to the distinct raw keys with one equi join on the four key texts.
    """
    accepted = feed.acceptance(files, records).where("accepted").select("file_id", "data_rows")
    parsed = feed.parse_feed_records(files, records).join(accepted.select("file_id"), "file_id", "left_semi")
    stored = raw.select(*NATURAL_KEY).distinct().withColumn("__stored", F.lit(True))
    matched = parsed.join(stored, list(NATURAL_KEY), "left")
    inserts = matched.groupBy("file_id").agg(F.count_if(F.col("__stored").isNull()).alias("would_insert"))
    total = raw.count()
    out = accepted.join(inserts, "file_id", "left").fillna(0, subset=["would_insert"])
    return out.select(
        "file_id",
        F.col("data_rows").alias("csv_rows"),
        F.col("would_insert").cast("bigint"),
        (F.col("data_rows") - F.col("would_insert")).cast("bigint").alias("would_update"),
        (F.lit(total) + F.col("would_insert")).cast("bigint").alias("total_after"),
    )


def feed_load_preview(spark: SparkSession, folder: str) -> DataFrame:
    return load_preview(feed_files(spark, folder), feed_records(spark, folder), machine_days(spark, folder))


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, date range, invalid and late dates, NULL measures and venues per readable file.

    A file that holds only its header has no rows, dates or venues.
    """
    parsed = feed.parse_feed_records(*_inputs(spark, folder), keep_context=True)
    day = parse_date(F.col("bus_date"))
    late = F.datediff(F.to_date("arrived_at"), F.col("__day")) > 1
    nulls = sum(F.col(c).isNull().cast("int") for c in ("turnover_sum", "gmp_sum", "games_played_sum"))
    figures = (
        parsed.withColumn("__day", day)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.min("__day").alias("min_date"),
            F.max("__day").alias("max_date"),
            F.count_if(F.col("__day").isNull()).alias("invalid_dates"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            F.sum(nulls).cast("bigint").alias("null_measures"),
            F.count_distinct("venue_code").alias("venues"),
        )
    )
    readable = feed.file_headers(feed_files(spark, folder)).where("header_ok").select("file_id")
    counts = ["data_rows", "invalid_dates", "late_rows", "null_measures", "venues"]
    return readable.join(figures, "file_id", "left").fillna(0, counts)


def _texts(spark, folder, columns) -> DataFrame:
    """Distinct non-NULL texts of the given columns across raw rows and landed records."""
    raw = machine_days(spark, folder)
    parsed = feed.parse_feed_records(*_inputs(spark, folder))
    parts = [src.select(F.col(c).alias("raw_text")) for src in (raw, parsed) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_text").isNotNull()).distinct()


def safe_cast_to_date(spark: SparkSession, folder: str) -> DataFrame:
    return _texts(spark, folder, ["bus_date"]).withColumn("parsed", parse_date(F.col("raw_text")))


def cast_games_played(spark: SparkSession, folder: str) -> DataFrame:
    texts = _texts(spark, folder, ["games_played_sum"])
    return texts.select("raw_text", parse_games(F.col("raw_text")).alias("games"), is_number(F.col("raw_text")).alias("ok"))


def cast_money(spark: SparkSession, folder: str) -> DataFrame:
    texts = _texts(spark, folder, ["turnover_sum", "gmp_sum"])
    return texts.select("raw_text", parse_money(F.col("raw_text")).alias("amount"), is_number(F.col("raw_text")).alias("ok"))
