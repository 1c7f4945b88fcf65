"""How many machines were active in any periods, from one small summary per business day.

A summary is a Theta sketch of the day's machines. Sketches of several days join into one, and two of
them intersect, so distinct machines are counted for periods of any days without reading rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.operators.staging import to_staging
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import MACHINE_KEY
from floorledger.session import new_workspace
from floorledger.sources.tables import machine_days

#: Sketches keep up to 2 ** 14 machines exactly; beyond that, counts have a standard error of 0.8%.
_LOG_ENTRIES = 14


def summarise_days(staging: DataFrame) -> DataFrame:
    """One row per business day with the sketch of its machines."""
    texts = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in MACHINE_KEY]  # lengths keep the columns apart
    return staging.where("bus_date is not null").groupBy("bus_date").agg(F.theta_sketch_agg(F.concat(*texts), _LOG_ENTRIES).alias("machines"))


def refresh_day_summaries(wh: Warehouse) -> list[str]:
    """Bring the stored summaries up to staging, rebuilding only months that changed."""
    return wh.machine_summaries.follow(wh.staging, summarise_days)


def machines_of(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """The sketch of each period, given as rows of ``period``, ``first_day`` and ``last_day``."""
    days = periods.select("period", F.explode(F.sequence("first_day", "last_day")).alias("bus_date"))
    return days.join(summaries, "bus_date").groupBy("period").agg(F.theta_union_agg("machines", _LOG_ENTRIES).alias("machines"))


def active_in(one: str, other: str) -> list:
    """Estimates of the machines in either or both of two sketches."""
    either, both = F.theta_union(one, other, _LOG_ENTRIES), F.theta_intersection(one, other)
    return [F.theta_sketch_estimate(either).cast("double").alias("either_est"), F.theta_sketch_estimate(both).cast("double").alias("both_est")]


def month_pairs(summaries: DataFrame) -> DataFrame:
    """Machines active in either and in both of any two calendar months that have days."""
    month = F.trunc("bus_date", "month")
    periods = summaries.select(month.alias("period")).distinct().select("period", F.col("period").alias("first_day"), F.last_day("period").alias("last_day"))
    months = machines_of(summaries, periods)
    first = months.select(F.col("period").alias("first_month"), F.col("machines").alias("first_machines"))
    span = months.agg(F.max("period")).first()[0]
    partners = F.explode(F.sequence("first_month", F.lit(span), F.expr("interval 1 month"))).alias("period")
    pairs = first.select("*", partners).join(months, "period")
    return pairs.select("first_month", F.col("period").alias("second_month"), *active_in("first_machines", "machines"))


def machines_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Machines active in either and in both of any two months, from summaries written once per day."""
    wh = Warehouse(spark, new_workspace(spark, "machines_in_any_period"))
    wh.machine_summaries.replace(summarise_days(to_staging(machine_days(spark, folder))))
    return month_pairs(wh.machine_summaries.read())
