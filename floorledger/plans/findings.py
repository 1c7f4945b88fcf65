"""What the stored history tells about itself: where bad rows come from, and when machines changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.functions.dates import parse_date
from floorledger.functions.numbers import parse_games, parse_money
from floorledger.operators.explanations import outstanding_patterns
from floorledger.operators.levels import steady_levels
from floorledger.operators.profiling import conformed_machine_days
from floorledger.plans.load import raw_after_feed
from floorledger.schema import GAMES_COLUMN, GAMES_WARN_LIMIT, MACHINE_KEY, MONEY_COLUMNS
from floorledger.sources.tables import machine_days

#: Columns whose values may explain a problem.
ORIGINS = ("bus_date", "venue_code", "egm_description", "manufacturer", "fp", "ingested_at")


def explain_failures(raw: DataFrame) -> DataFrame:
    """The loads, venues, titles or combinations of them that hold an outstanding share of each problem of raw rows."""
    games = parse_games(F.col(GAMES_COLUMN))
    invalid = [F.col(c).isNotNull() & parse_money(F.col(c)).isNull() for c in MONEY_COLUMNS]
    problems = {
        "null_manufacturer": F.col("manufacturer").isNull(),
        "invalid_date": parse_date(F.col("bus_date")).isNull(),
        "invalid_number": F.greatest(*invalid, F.col(GAMES_COLUMN).isNotNull() & games.isNull()),
        "below_zero": F.greatest(parse_money(F.col("turnover_sum")) < 0, games < 0),
        "outlier": games > GAMES_WARN_LIMIT,
    }
    return outstanding_patterns(raw, problems, ORIGINS, {"null_manufacturer": "manufacturer", "invalid_date": "bus_date"})


def failure_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Explained problems of the raw table after every landed file."""
    return explain_failures(raw_after_feed(spark, folder))


def turnover_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady daily turnover of every machine; each but a machine's first starts with a lasting change."""
    levels = steady_levels(conformed_machine_days(machine_days(spark, folder)), MACHINE_KEY, "bus_date", "turnover_sum")
    return levels.withColumnRenamed("mean", "mean_turnover")
