"""Typing raw rows for staging, and the incremental update of the staging table.

Staging holds one typed row per raw row: the business date becomes a date, money
becomes decimal(28,6) and games played a bigint rounded half away from zero. Text
columns and the load time pass through unchanged; nothing is trimmed, removed or
deduplicated, so a machine-day sent under two date spellings stays two rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.functions.dates import parse_date, parse_date_strict
from floorledger.functions.numbers import (
    parse_games,
    parse_games_strict,
    parse_money,
    parse_money_strict,
)
from floorledger.operators.matching import rows_with, rows_without, shared_digests
from floorledger.schema import NATURAL_KEY, STAGING_COLUMNS, WATERMARK_FLOOR


def to_staging(raw: DataFrame, strict: bool = True, beside: tuple[Column, ...] = ()) -> DataFrame:
    """Project raw text rows to the nine typed staging columns, and those in ``beside``.

    With ``strict`` a non-NULL text that does not parse fails the query when the column is
    evaluated (a write of all columns always evaluates it); otherwise it becomes NULL.
    """
    if strict:
        date_c = parse_date_strict(F.col("bus_date"))
        money = {c: parse_money_strict(F.col(c), c) for c in ("turnover_sum", "gmp_sum")}
        games = parse_games_strict(F.col("games_played_sum"))
    else:
        date_c = parse_date(F.col("bus_date"))
        money = {c: parse_money(F.col(c)) for c in ("turnover_sum", "gmp_sum")}
        games = parse_games(F.col("games_played_sum"))
    return raw.select(
        date_c.alias("bus_date"),
        "venue_code",
        "egm_description",
        "manufacturer",
        "fp",
        money["turnover_sum"].alias("turnover_sum"),
        money["gmp_sum"].alias("gmp_sum"),
        games.alias("games_played_sum"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        *beside,
    )


def is_unparsable() -> Column:
    """Whether a raw row holds a date or number text that does not parse."""
    parsed = {"bus_date": parse_date, "turnover_sum": parse_money, "gmp_sum": parse_money, "games_played_sum": parse_games}
    return F.greatest(*[F.col(c).isNotNull() & parse(F.col(c)).isNull() for c, parse in parsed.items()])


def watermark_value(staging: DataFrame) -> Column:
    """Aggregate expression: latest staged load time, or the floor for an empty table."""
    return F.coalesce(F.max("ingested_at"), F.lit(WATERMARK_FLOOR).cast("timestamp_ntz"))


def high_watermark(staging: DataFrame) -> DataFrame:
    """One row, one column ``watermark``."""
    return staging.agg(watermark_value(staging).alias("watermark"))


def delta_after(raw: DataFrame, watermark) -> DataFrame:
    """Raw rows loaded strictly after the watermark.

    There is no cutoff on the business date: a late row for an old day is included.
    A literal watermark reaches the Parquet scan as a pushed filter.
    """
    return raw.filter(F.col("ingested_at") > F.lit(watermark).cast("timestamp_ntz"))


def merge_delta(staging: DataFrame, delta: DataFrame, scratch: str) -> DataFrame:
    """Staged rows whose typed key matches no delta row, plus every delta row.

    Delta rows sharing one typed key are all kept. Only staged rows that may match are compared
    by key; all others pass through. The result reads digests kept in the new folder ``scratch``.
    """
    digests = shared_digests(staging, delta, NATURAL_KEY, scratch)
    staged, keys = rows_with(staging, digests, NATURAL_KEY), rows_with(delta.select(*NATURAL_KEY), digests, NATURAL_KEY)
    kept = staged.join(keys, [staged[k].eqNullSafe(keys[k]) for k in NATURAL_KEY], "left_anti")
    kept = kept.unionByName(rows_without(staging, digests, NATURAL_KEY))
    return kept.select(*STAGING_COLUMNS).unionByName(delta.select(*STAGING_COLUMNS))
