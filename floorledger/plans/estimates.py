"""Approximate and model-based reports over staging rows.

Sketches keep per-group state bounded whatever the group's size: a HyperLogLog++
sketch for distinct machines per day and a quantile summary for turnover per venue.
Both merge partial states across tasks, so a day or venue holding a large share of the
rows is never gathered in one place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.operators.staging import to_staging
from floorledger.schema import MACHINE_KEY
from floorledger.sources.tables import machine_days

# Relative standard deviation of the distinct-count sketch; the stated bound is 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy, against a bound of n / 100.
QUANTILE_ACCURACY = 10_000


def machines_per_day(staging: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    machine = F.struct(*[F.col(c) for c in MACHINE_KEY])
    return staging.groupBy("bus_date").agg(F.approx_count_distinct(machine, rsd).cast("double").alias("machines_est"))


def turnover_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("turnover_sum").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = staging.where(F.col("turnover_sum").isNotNull()).groupBy("venue_code").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return agg.select("venue_code", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def anomaly_scores(staging: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Robust z-scores of each machine-day against the machine's own history.

    For turnover, revenue and games, a machine's median and median absolute deviation
    (scaled to a standard deviation) come from quantile sketches per machine; a day's
    score is its largest absolute robust z-score, and ``flagged`` marks scores above the
    threshold. A machine that sends one figure on most days has no median deviation; its mean
    absolute deviation is used then. Machines whose figures never change get NULL scores.
    """
    measures = {"turnover": "turnover_sum", "revenue": "gmp_sum", "games": "games_played_sum"}
    rows = staging.select("bus_date", *MACHINE_KEY, *[F.col(c).cast("double").alias(m) for m, c in measures.items()])
    medians = rows.groupBy(*MACHINE_KEY).agg(
        *[F.percentile_approx(m, 0.5, QUANTILE_ACCURACY).alias(f"{m}_med") for m in measures]
    )
    with_med = rows.join(medians, list(MACHINE_KEY))
    spreads = with_med.groupBy(*MACHINE_KEY).agg(
        *[
            F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, QUANTILE_ACCURACY).alias(f"{m}_mad")
            for m in measures
        ],
        *[F.avg(F.abs(F.col(m) - F.col(f"{m}_med"))).alias(f"{m}_mean_dev") for m in measures],
    )
    scored = with_med.join(spreads, list(MACHINE_KEY))
    zs = {
        m: F.when(F.col(f"{m}_mad") > 0, (F.col(m) - F.col(f"{m}_med")) / (1.4826 * F.col(f"{m}_mad"))).when(
            F.col(f"{m}_mean_dev") > 0, (F.col(m) - F.col(f"{m}_med")) / (1.2533 * F.col(f"{m}_mean_dev"))
        )
        for m in measures
    }
    out = scored.select("bus_date", *MACHINE_KEY, *measures, *[z.alias(f"{m}_z") for m, z in zs.items()])
    score = F.greatest(*[F.abs(F.col(f"{m}_z")) for m in measures])
    return out.withColumn("score", score).withColumn("flagged", F.coalesce(F.col("score") > threshold, F.lit(False)))


def turnover_forecast(staging: DataFrame, horizon: int = 14, half_life: int = 28) -> DataFrame:
    """Daily turnover per venue for the ``horizon`` days after the venue's own last day.

    The forecast for a day is the venue's weighted mean turnover on that weekday over its
    whole history; a day's weight halves every ``half_life`` days. Everything is keyed by
    venue, so a silent venue or a stray date in one never affects the others.
    """
    daily = staging.where("bus_date is not null").groupBy("venue_code", "bus_date").agg(F.sum("turnover_sum").cast("double").alias("turnover"))
    last = daily.groupBy("venue_code").agg(F.max("bus_date").alias("last_day"))
    aged = daily.join(last, "venue_code").withColumn("weight", F.pow(F.lit(0.5), F.datediff("last_day", "bus_date") / half_life))
    known = F.when(F.col("turnover").isNotNull(), F.col("weight"))
    profile = aged.groupBy("venue_code", F.weekday("bus_date").alias("wd"), "last_day").agg(
        F.try_divide(F.sum(F.col("turnover") * F.col("weight")), F.sum(known)).alias("forecast_turnover"), F.count(F.lit(1)).alias("history_days")
    )
    days = last.withColumn("forecast_date", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))))
    days = days.withColumn("wd", F.weekday("forecast_date"))
    out = days.join(profile, ["venue_code", "last_day", "wd"], "left")
    return out.select(
        "venue_code",
        "forecast_date",
        "forecast_turnover",
        F.coalesce("history_days", F.lit(0)).cast("int").alias("history_days"),
    )


def approx_machines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return machines_per_day(to_staging(machine_days(spark, folder)))


def approx_turnover_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return turnover_quantiles(to_staging(machine_days(spark, folder)))


def turnover_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_scores(to_staging(machine_days(spark, folder)))


def venue_turnover_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return turnover_forecast(to_staging(machine_days(spark, folder)))

