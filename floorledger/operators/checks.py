"""Declarative data checks and the quality report.

A check names a table, a column and a rule, and has a severity. Its failures are the
rows (or, for ``unique``, the repeated values) that break the rule; it passes with none.
Row-level checks of one table are fused into a single aggregation, so each table is
scanned once however many checks it carries. A ``unique`` check groups by its column, and
the same groups tell how often that column is NULL.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.functions.dates import parse_date
from floorledger.schema import GAMES_WARN_LIMIT

REPORT_COLUMNS = ("table_name", "check_name", "column_name", "severity", "failures", "status")


@dataclass(frozen=True)
class Check:
    table_name: str
    check_name: str
    column_name: str
    severity: str = "error"
    bound: float | int | None = None

    def violation(self, within: str = "") -> Column:
        """Row predicate that is true for a failing row (not used for ``unique``).

        ``within`` is a prefix for columns that are fields of a struct.
        """
        c = F.col(within + self.column_name)
        if self.check_name == "not_null":
            return c.isNull()
        if self.check_name == "valid_date":
            return parse_date(c).isNull()
        if self.check_name == "accepted_range_min":
            return F.coalesce(c < F.lit(self.bound), F.lit(False))
        if self.check_name == "accepted_range_max":
            return F.coalesce(c > F.lit(self.bound), F.lit(False))
        raise ValueError(f"not a row-level check: {self.check_name}")


_KEY_TEXT = ("bus_date", "venue_code", "egm_description", "manufacturer", "fp")

RAW_CHECKS = tuple(Check("raw", "not_null", c) for c in _KEY_TEXT) + (Check("raw", "valid_date", "bus_date"),)

STAGING_CHECKS = tuple(Check("staging", "not_null", c) for c in _KEY_TEXT) + (
    Check("staging", "accepted_range_min", "turnover_sum", "error", 0),
    Check("staging", "accepted_range_min", "games_played_sum", "error", 0),
    Check("staging", "accepted_range_max", "games_played_sum", "warn", GAMES_WARN_LIMIT),
)

MART_CHECKS = (
    Check("venue_turnover", "unique", "venue_code"),
    Check("venue_turnover", "not_null", "venue_code"),
    Check("egm_revenue_by_venue", "not_null", "venue_code"),
    Check("egm_revenue_by_venue", "not_null", "egm_description"),
    Check("daily_summary", "unique", "bus_date"),
    Check("daily_summary", "not_null", "bus_date"),
)


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, "PASS").when(severity == "warn", "WARN").otherwise("ERROR")


def _report_rows(checks, counts: DataFrame) -> DataFrame:
    """Turn a one-row DataFrame of counts (column ``c<i>`` per check) into report rows."""
    entries = [
        F.struct(
            F.lit(ch.table_name).alias("table_name"),
            F.lit(ch.check_name).alias("check_name"),
            F.lit(ch.column_name).alias("column_name"),
            F.lit(ch.severity).alias("severity"),
            F.col(f"c{i}").cast("bigint").alias("failures"),
        )
        for i, ch in checks
    ]
    rows = counts.select(F.inline(F.array(*entries)))
    return rows.withColumn("status", _status(F.col("failures"), F.col("severity"))).select(*REPORT_COLUMNS)


def evaluate(table: DataFrame, checks, within: dict[str, str] | None = None) -> DataFrame:
    """Report rows for the given checks, all on one table.

    All row-level checks share one scan and one global aggregation (partial per task,
    one row per task shuffled). Columns that must be unique are grouped with a map-side
    partial count, so a repeated value never gathers its rows in one task. ``within`` gives
    the column prefix of each table name whose rows are held as structs.
    """
    checks = tuple(enumerate(checks))
    within = within or {}
    grouped = {ch.column_name for _, ch in checks if ch.check_name == "unique"}
    by_group = [(i, ch) for i, ch in checks if ch.column_name in grouped and ch.check_name in ("unique", "not_null")]
    row_checks = [c for c in checks if c not in by_group]
    parts = []
    if row_checks:
        counts = table.agg(*[F.count_if(ch.violation(within.get(ch.table_name, ""))).alias(f"c{i}") for i, ch in row_checks])
        parts.append(_report_rows(row_checks, counts))
    for column in sorted(grouped):
        mine = [(i, ch) for i, ch in by_group if ch.column_name == column]
        is_null, n = F.col(column).isNull(), F.col("count")
        failures = {"unique": F.count_if(~is_null & (n > 1)), "not_null": F.coalesce(F.sum(F.when(is_null, n)), F.lit(0))}
        counts = table.groupBy(column).count().agg(*[failures[ch.check_name].alias(f"c{i}") for i, ch in mine])
        parts.append(_report_rows(mine, counts))
    return reduce(DataFrame.unionByName, parts)


def violations(table: DataFrame, check: Check) -> DataFrame:
    """The failing rows of a row-level check, or the repeated values of a unique check."""
    if check.check_name == "unique":
        return (
            table.filter(F.col(check.column_name).isNotNull())
            .groupBy(check.column_name)
            .count()
            .filter(F.col("count") > 1)
        )
    return table.filter(check.violation())


def step_status(report: DataFrame) -> DataFrame:
    """Summarise a report into one row: status, errors, warnings (numbers of checks)."""
    return report.agg(
        F.count_if(F.col("status") == "ERROR").cast("int").alias("errors"),
        F.count_if(F.col("status") == "WARN").cast("int").alias("warnings"),
    ).withColumn(
        "status",
        F.when(F.col("errors") > 0, "ERROR").when(F.col("warnings") > 0, "WARN").otherwise("PASS"),
    )
