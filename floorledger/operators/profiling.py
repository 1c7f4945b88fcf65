"""Data-quality investigations over the raw text table.

These find entities split across keys by spelling: titles or venues that differ only in
case, white space or Unicode form; titles reported under two manufacturer spellings;
floor positions that differ only by zero padding; machine-days sent under two date
spellings. Each first reduces the raw rows to distinct texts with counts, so the costly
comparison work runs on a small, deduplicated set.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorledger.functions.dates import parse_date, parse_date_strict
from floorledger.functions.numbers import is_number
from floorledger.functions.unicode import normalize_key_text
from floorledger.operators.matching import repeated_digests, rows_with, rows_without
from floorledger.operators.staging import to_staging
from floorledger.schema import MEASURE_COLUMNS, REQUIRED_COLUMNS
from floorledger.session import new_workspace


def key_text_variants(raw: DataFrame, columns=("venue_code", "egm_description", "manufacturer")) -> DataFrame:
    """Texts that collapse to the same normalised value as another text of their column."""
    counted = None
    for c in columns:
        part = (
            raw.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("variant"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("column_name", F.lit(c))
        )
        counted = part if counted is None else counted.unionByName(part)
    normed = counted.withColumn("normalized", normalize_key_text(F.col("variant")))
    w = Window.partitionBy("column_name", "normalized")
    return (
        normed.withColumn("__variants", F.count(F.lit(1)).over(w))
        .where(F.col("__variants") >= 2)
        .select("column_name", "normalized", "variant", "row_count")
    )


def manufacturer_conflicts(raw: DataFrame) -> DataFrame:
    """Venue and title pairs seen with two or more manufacturer values (NULL is a value)."""
    agg = raw.groupBy("venue_code", "egm_description").agg(
        F.array_sort(F.collect_set("manufacturer")).alias("__names"),
        F.max(F.col("manufacturer").isNull().cast("int")).alias("__has_null"),
        F.count(F.lit(1)).alias("row_count"),
    )
    null_tail = F.when(F.col("__has_null") == 1, F.array(F.lit(None).cast("string"))).otherwise(
        F.array().cast("array<string>")
    )
    return (
        agg.where(F.size("__names") + F.col("__has_null") >= 2)
        .select("venue_code", "egm_description", F.concat("__names", null_tail).alias("manufacturers"), "row_count")
    )


def strip_leading_zeros(fp):
    return F.when(fp.rlike("^0+$"), F.lit("0")).otherwise(F.regexp_replace(fp, "^0+", ""))


def fp_padding_variants(raw: DataFrame) -> DataFrame:
    counted = raw.groupBy("venue_code", "fp").agg(F.count(F.lit(1)).alias("row_count"))
    counted = counted.withColumn("stripped", strip_leading_zeros(F.col("fp")))
    w = Window.partitionBy("venue_code", "stripped")
    return (
        counted.withColumn("__n", F.count(F.lit(1)).over(w))
        .where(F.col("__n") >= 2)
        .select("venue_code", "fp", "stripped", "row_count")
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """NULLs, distinct texts, lengths and unparseable values of each raw text column.

    The columns are unpivoted into (column_name, value) so one distinct aggregation keyed
    by column covers all eight, instead of eight separate distinct counts.
    """
    long = raw.select(*REQUIRED_COLUMNS).unpivot([], list(REQUIRED_COLUMNS), "column_name", "value")
    v = F.col("value")
    bad = (
        F.when(F.col("column_name") == "bus_date", parse_date(v).isNull())
        .when(F.col("column_name").isin("turnover_sum", "gmp_sum", "games_played_sum"), ~is_number(v))
        .otherwise(F.lit(False))
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_distinct(v).alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.count_if(v.isNotNull() & bad).alias("unparseable"),
    )


def date_spelling_collisions(raw: DataFrame) -> DataFrame:
    """Typed machine-day keys carried by more than one raw row."""
    typed = raw.select(
        parse_date_strict(F.col("bus_date")).alias("__day"), "venue_code", "egm_description", "fp", "bus_date"
    )
    agg = typed.groupBy("__day", "venue_code", "egm_description", "fp").agg(
        F.count(F.lit(1)).alias("spellings"), F.array_sort(F.collect_list("bus_date")).alias("raw_dates")
    )
    return agg.where(F.col("spellings") > 1).select(
        F.col("__day").alias("bus_date"), "venue_code", "egm_description", "fp", "spellings", "raw_dates"
    )


def _most_frequent(counted: DataFrame, group: str, text: str) -> DataFrame:
    """For each group the text with the most rows; equal counts go to the smallest text."""
    totals = counted.groupBy(group, text).agg(F.sum("n").alias("n"))
    return totals.groupBy(group).agg(F.min(F.struct(-F.col("n"), F.col(text)))[text].alias("best"))


def conformed_machine_days(raw: DataFrame) -> DataFrame:
    """One typed row per real machine-day: spelling variants merged, manufacturers filled in.

    Venues and titles are the same when their normalised texts are. The row loaded last gives
    the measures, the most frequent spelling the texts. Texts are compared after counting, so
    only distinct ones are normalised and joined back. Most machine-days have one row, which is
    taken as it is; only the others are brought together. Digests that tell them apart are kept in
    a new folder of the session's checkpoint folder, which the result reads.
    """
    known = {}
    for column in ("venue_code", "egm_description"):
        texts = raw.groupBy(column).agg(F.count("*").alias("n")).withColumn("same", normalize_key_text(F.col(column)))
        best = _most_frequent(texts, "same", column)
        known[column] = texts.select(F.col(column).alias(f"{column}_given"), "same").join(best, "same").select(f"{column}_given", F.col("best").alias(f"{column}_best"))
    titles = known["egm_description"]
    makers = raw.where("manufacturer is not null").groupBy("egm_description", "manufacturer").agg(F.count("*").alias("n"))
    makers = makers.join(titles, F.col("egm_description") == F.col("egm_description_given"))
    makers = _most_frequent(makers, "egm_description_best", "manufacturer").select(F.col("egm_description_best").alias("made"), F.col("best").alias("manufacturer"))

    rows = to_staging(raw, beside=(F.col("bus_date").alias("sent_date"),))
    for column, texts in known.items():
        rows = rows.join(texts, F.col(column) == F.col(f"{column}_given"))
    key = ("bus_date", "venue_code_best", "egm_description_best", "fp")
    row = F.struct("ingested_at", "sent_date", "venue_code", "egm_description", *MEASURE_COLUMNS)
    repeated = repeated_digests(rows, key, new_workspace(raw.sparkSession, "conformed_machine_days"))
    merged = rows_with(rows, repeated, key).groupBy(*key).agg(F.max(row).alias("latest"), F.count("*").alias("source_rows"))
    merged = merged.unionByName(rows_without(rows, repeated, key).select(*key, row.alias("latest"), F.lit(1).cast("bigint").alias("source_rows")))
    return merged.join(makers, F.col("egm_description_best") == F.col("made"), "left").select(
        "bus_date", F.col("venue_code_best").alias("venue_code"), F.col("egm_description_best").alias("egm_description"), "manufacturer", "fp",
        *[F.col(f"latest.{c}") for c in MEASURE_COLUMNS], F.col("latest.ingested_at"), "source_rows",
    )
