"""Report jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

Reports over staging rows type the folder's ``machine_days`` on the fly, exactly as a
full staging refresh would, and let Catalyst prune every column the report does not use.
Mart jobs also write their mart, replacing the earlier version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.operators import analytics, marts, profiling
from floorledger.operators.staging import to_staging
from floorledger.plans.warehouse import Warehouse
from floorledger.session import new_workspace
from floorledger.sources.tables import machine_days


def staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return to_staging(machine_days(spark, folder))


def _write_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    wh = Warehouse(spark, new_workspace(spark, name))
    wh.marts[name].replace(mart)
    return wh.marts[name].read()


def venue_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Total turnover, games and active days per venue; written as the venue mart."""
    return _write_mart(spark, "venue_turnover", marts.venue_turnover(staging_rows(spark, folder)))


def egm_revenue_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, turnover and games per venue, title and manufacturer; written as a mart."""
    return _write_mart(spark, "egm_revenue_by_venue", marts.egm_revenue_by_venue(staging_rows(spark, folder)))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per business day, written as a mart and returned in date order."""
    stored = _write_mart(spark, "daily_summary", marts.daily_summary(staging_rows(spark, folder), ordered=False))
    return stored.orderBy(F.col("bus_date").asc_nulls_last())


def venue_day_totals(spark, folder):
    return analytics.venue_day_totals(staging_rows(spark, folder))


def monthly_venue_summary(spark, folder):
    return analytics.monthly_venue_summary(staging_rows(spark, folder))


def manufacturer_summary(spark, folder):
    return analytics.manufacturer_summary(staging_rows(spark, folder))


def machine_hold_rate(spark, folder):
    return analytics.machine_hold_rate(staging_rows(spark, folder))


def machine_activity_span(spark, folder):
    return analytics.machine_activity_span(staging_rows(spark, folder))


def reporting_gaps(spark, folder):
    return analytics.reporting_gaps(staging_rows(spark, folder))


def late_arrivals(spark, folder):
    return analytics.late_arrivals(staging_rows(spark, folder))


def outlier_rows(spark, folder):
    return analytics.outlier_rows(staging_rows(spark, folder))


def venue_weekday_profile(spark, folder):
    return analytics.venue_weekday_profile(staging_rows(spark, folder))


def machine_churn_by_month(spark, folder):
    return analytics.machine_churn_by_month(staging_rows(spark, folder))


def title_share_by_month(spark, folder):
    return analytics.title_share_by_month(staging_rows(spark, folder))


def top_machines_per_venue(spark, folder):
    return analytics.top_machines_per_venue(staging_rows(spark, folder), k=5)


def rolling_7day_venue_turnover(spark, folder):
    return analytics.rolling_7day_venue_turnover(staging_rows(spark, folder))


def cumulative_venue_turnover(spark, folder):
    return analytics.cumulative_venue_turnover(staging_rows(spark, folder))


def day_over_day_change(spark, folder):
    return analytics.day_over_day_change(staging_rows(spark, folder))


def venue_month_rank(spark, folder):
    return analytics.venue_month_rank(staging_rows(spark, folder))


def rollup_venue_manufacturer(spark, folder):
    return analytics.rollup_venue_manufacturer(staging_rows(spark, folder))


def title_performance(spark, folder):
    return analytics.title_performance(staging_rows(spark, folder))


def mart_reconciliation(spark, folder):
    return analytics.mart_reconciliation(staging_rows(spark, folder))


def key_text_variants(spark, folder):
    return profiling.key_text_variants(machine_days(spark, folder))


def manufacturer_conflicts(spark, folder):
    return profiling.manufacturer_conflicts(machine_days(spark, folder))


def fp_padding_variants(spark, folder):
    return profiling.fp_padding_variants(machine_days(spark, folder))


def raw_column_profile(spark, folder):
    return profiling.raw_column_profile(machine_days(spark, folder))


def date_spelling_collisions(spark, folder):
    return profiling.date_spelling_collisions(machine_days(spark, folder))


def machine_outage_losses(spark, folder):
    return analytics.machine_outage_losses(staging_rows(spark, folder))


def conformed_machine_days(spark, folder):
    return profiling.conformed_machine_days(machine_days(spark, folder))
