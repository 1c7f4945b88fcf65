"""Reading landed CSV files held as a table of header lines and a table of records.

A landed file is its header line (``feed_files.header``) followed by its records
(``feed_records``, one CSV record per row, possibly spanning lines inside quotes). Every
field is kept as text: header names are trimmed, fields are matched to the eight
required columns by name, extra columns are dropped, short records are padded with
NULL, and the empty field and NA-like tokens become NULL.

Splitting and unquoting are native Spark expressions, so parsing runs in the executors'
JVMs over all records at once. The file table, one small row per file, is joined to
the records on ``file_id``; the planner broadcasts it when its measured size is under
the broadcast threshold and otherwise shuffles both sides on ``file_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.csvtext import header_names, is_blank, na_to_null, split_fields
from floorledger.schema import NATURAL_KEY, REQUIRED_COLUMNS

PARSED_COLUMNS = ("file_id", "record_no", *REQUIRED_COLUMNS, "n_fields")


def file_headers(feed_files: DataFrame) -> DataFrame:
    """One row per landed file with its header names, missing required columns and width."""
    names = header_names(F.col("header"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    with_names = feed_files.withColumn("header_columns", names)
    # A file without a header line lacks every column.
    missing = F.filter(required, lambda c: ~F.coalesce(F.array_contains(F.col("header_columns"), c), F.lit(False)))
    return (
        with_names.withColumn("missing_columns", missing)
        .withColumn("header_ok", F.size("missing_columns") == 0)
        .withColumn("header_fields", F.size("header_columns").cast("int"))
    )


def split_records(feed_records: DataFrame) -> DataFrame:
    """Non-blank records split into fields, with their field count."""
    return (
        feed_records.where(~is_blank(F.col("record")))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("n_fields", F.size("fields").cast("int"))
    )


def records_with_headers(feed_files: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Split records joined to their file's header information (every file)."""
    headers = file_headers(feed_files).select(
        "file_id", "file_name", "arrived_at", "header_columns", "missing_columns", "header_ok", "header_fields"
    )
    return split_records(feed_records).join(headers, "file_id")


def _field(name: str):
    pos = F.array_position(F.col("header_columns"), F.lit(name))
    return na_to_null(F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))))


def map_required(records: DataFrame) -> DataFrame:
    """Pick the eight required fields by header name; NA tokens become NULL."""
    extra = [c for c in records.columns if c not in ("fields", "record")]
    return records.select(*extra, *[_field(c).alias(c) for c in REQUIRED_COLUMNS])


def parse_feed_records(feed_files: DataFrame, feed_records: DataFrame, keep_context: bool = False) -> DataFrame:
    """One row per non-blank record of every file whose header has all required columns."""
    parsed = map_required(records_with_headers(feed_files, feed_records).where(F.col("header_ok")))
    if keep_context:
        return parsed
    return parsed.select(*PARSED_COLUMNS)


def malformed_records(feed_files: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Records whose field count differs from their header's: 'long' or 'short'."""
    recs = records_with_headers(feed_files, feed_records)
    return recs.where(F.col("n_fields") != F.col("header_fields")).select(
        "file_id",
        "record_no",
        "n_fields",
        "header_fields",
        F.when(F.col("n_fields") > F.col("header_fields"), "long").otherwise("short").alias("kind"),
    )


def null_key_records(parsed: DataFrame) -> DataFrame:
    """Parsed records with a NULL key field, listing those fields in key order."""
    flags = F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in NATURAL_KEY])
    nulls = F.filter(flags, lambda x: x.isNotNull())
    return (
        parsed.withColumn("null_columns", nulls)
        .where(F.size("null_columns") > 0)
        .select("file_id", "record_no", "null_columns")
    )


def duplicate_keys(parsed: DataFrame) -> DataFrame:
    """Keys (all four fields non-NULL) carried by more than one record of one file."""
    complete = parsed.where(F.greatest(*[F.col(k).isNull() for k in NATURAL_KEY]) == F.lit(False))
    return (
        complete.groupBy("file_id", *NATURAL_KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def acceptance(feed_files: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Whether each landed file may be loaded, and if not the first reason and its records.

    Reasons, in order: ``open_quote`` (the column ``unclosed``, if given, is set: a quote stays
    open up to the end of the file), ``extra_fields`` (a record longer than the header),
    ``missing_columns``, ``null_key`` (a NULL key field), ``duplicate_key`` (a key on two
    records). Counting runs in two aggregation levels, first per file and key, then per
    file, so a file holding a large share of all records is still split over many tasks.
    """
    unclosed = F.col("unclosed") if "unclosed" in feed_files.columns else F.lit(False)
    headers = file_headers(feed_files).select("file_id", "header_ok", "header_fields", unclosed.alias("unclosed"))
    recs = map_required(records_with_headers(feed_files, feed_records))
    key_null = F.greatest(*[F.col(k).isNull() for k in NATURAL_KEY])
    per_key = recs.groupBy("file_id", *NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("n_fields") > F.col("header_fields")).alias("long"),
        F.count_if(key_null).alias("null_key"),
    )
    key_complete = F.greatest(*[F.col(k).isNull() for k in NATURAL_KEY]) == F.lit(False)
    per_file = per_key.groupBy("file_id").agg(
        F.sum("n").alias("data_rows"),
        F.sum("long").alias("long_records"),
        F.sum("null_key").alias("null_key_records"),
        F.sum(F.when(key_complete & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dup_records"),
    )
    joined = headers.join(per_file, "file_id", "left").fillna(
        0, subset=["data_rows", "long_records", "null_key_records", "dup_records"]
    )
    reason = (
        F.when(F.col("unclosed"), "open_quote")
        .when(F.col("long_records") > 0, "extra_fields")
        .when(~F.col("header_ok"), "missing_columns")
        .when(F.col("null_key_records") > 0, "null_key")
        .when(F.col("dup_records") > 0, "duplicate_key")
    )
    bad = (
        F.when(F.col("reason") == "extra_fields", F.col("long_records"))
        .when(F.col("reason") == "null_key", F.col("null_key_records"))
        .when(F.col("reason") == "duplicate_key", F.col("dup_records"))
        .otherwise(F.lit(0))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("bad_records", bad.cast("bigint"))
        .select(F.col("file_id"), F.col("data_rows").cast("bigint"), "accepted", "reason", "bad_records")
    )
