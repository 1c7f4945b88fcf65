"""Reports over typed staging rows.

Each function takes staging rows (as produced by ``to_staging``) and returns a report.
Per-day or per-machine figures are aggregated first, so windows only ever run over
pre-aggregated rows: one per venue-day, machine-day or venue-month, never over raw
rows of a large venue or title.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorledger.operators.marts import daily_summary, egm_revenue_by_venue, venue_turnover
from floorledger.schema import GAMES_WARN_LIMIT, MACHINE_KEY


def _month(col="bus_date"):
    return F.trunc(F.col(col), "month").alias("month")


def _sums(turnover="turnover", revenue="revenue", games="games"):
    return [
        F.sum("turnover_sum").alias(turnover),
        F.sum("gmp_sum").alias(revenue),
        F.sum("games_played_sum").alias(games),
    ]


def venue_day_totals(staging: DataFrame) -> DataFrame:
    """Sums per venue and day, and the distinct machines reporting that day."""
    return staging.groupBy("venue_code", "bus_date").agg(
        *_sums(), F.count_distinct("egm_description", "fp").alias("machines")
    )


def monthly_venue_summary(staging: DataFrame) -> DataFrame:
    return staging.groupBy("venue_code", _month()).agg(
        *_sums(),
        F.count_distinct("bus_date").alias("days_active"),
        F.count_distinct("egm_description", "fp").alias("machines"),
    )


def manufacturer_summary(staging: DataFrame) -> DataFrame:
    return staging.groupBy("manufacturer").agg(
        F.count_distinct(*MACHINE_KEY).alias("machines"),
        F.count_distinct("venue_code").alias("venues"),
        *_sums(),
    )


def _ratio(num, den):
    """num / den as a double; NULL when either is NULL or den is zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _per_machine(staging: DataFrame, figures: dict[str, tuple]) -> DataFrame:
    """Figures per machine, each given as (aggregate function, column), and its distinct ``days_reported``.

    The days of a month are bits of one number, so that tasks hold a group per machine and
    month in memory instead of one per machine and day.
    """
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("bus_date") - 1)
    months = staging.groupBy(*MACHINE_KEY, _month()).agg(F.bit_or(day).alias("days"), *[how(column).alias(name) for name, (how, column) in figures.items()])
    days = F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).alias("days_reported")
    return months.groupBy(*MACHINE_KEY).agg(*[how(name).alias(name) for name, (how, _) in figures.items()], days)


def machine_hold_rate(staging: DataFrame) -> DataFrame:
    agg = _per_machine(staging, {"turnover": (F.sum, "turnover_sum"), "revenue": (F.sum, "gmp_sum")})
    return agg.withColumn("hold_rate", _ratio(F.col("revenue"), F.col("turnover")))


def machine_activity_span(staging: DataFrame) -> DataFrame:
    agg = _per_machine(staging, {"first_day": (F.min, "bus_date"), "last_day": (F.max, "bus_date")})
    return agg.withColumn("span_days", (F.datediff("last_day", "first_day") + 1).cast("int"))


def reporting_gaps(staging: DataFrame) -> DataFrame:
    """Runs of unreported days strictly between two reported days of a machine.

    A day reported twice leaves no gap to itself, so repeated days stay in.
    """
    days = staging.select(*MACHINE_KEY, "bus_date").where(F.col("bus_date").isNotNull())
    w = Window.partitionBy(*MACHINE_KEY).orderBy("bus_date")
    prev = days.withColumn("prev_day", F.lag("bus_date").over(w))
    gaps = prev.where(F.datediff("bus_date", "prev_day") > 1)
    return gaps.select(
        *MACHINE_KEY,
        F.date_add("prev_day", 1).alias("gap_start"),
        F.date_sub("bus_date", 1).alias("gap_end"),
        (F.datediff("bus_date", "prev_day") - 1).cast("int").alias("gap_days"),
    )


def late_arrivals(staging: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Rows per load time, how many came more than a day after their business day."""
    lag_days = F.datediff(F.to_date("ingested_at"), F.col("bus_date"))
    return (
        staging.withColumn("lag_days", lag_days)
        .groupBy("ingested_at")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def outlier_rows(staging: DataFrame, limit: int = GAMES_WARN_LIMIT) -> DataFrame:
    return staging.where(F.col("games_played_sum") > limit).select(
        "bus_date", "venue_code", "egm_description", "fp", "games_played_sum", "turnover_sum", "ingested_at"
    )


def venue_weekday_profile(staging: DataFrame) -> DataFrame:
    """Mean daily venue turnover and games per ISO weekday (1 = Monday)."""
    daily = venue_day_totals(staging)
    return (
        daily.withColumn("weekday", (F.weekday("bus_date") + 1).cast("int"))
        .groupBy("venue_code", "weekday")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("turnover").cast("double").alias("avg_turnover"),
            F.avg("games").cast("double").alias("avg_games"),
        )
    )


def machine_churn_by_month(staging: DataFrame) -> DataFrame:
    """Machines first seen, last seen and active in each calendar month of the history.

    First and last months are counted before anything is ordered, so the running sums go
    over one row per month. Months in which no machine came or went are included.
    """
    span = machine_activity_span(staging).select(
        F.trunc("first_day", "month").alias("first_month"),
        F.trunc("last_day", "month").alias("last_month"),
    )
    none = F.lit(0).cast("bigint")
    came = span.groupBy(F.col("first_month").alias("month")).agg(F.count(F.lit(1)).alias("came"), none.alias("went"))
    went = span.groupBy(F.col("last_month").alias("month")).agg(none.alias("came"), F.count(F.lit(1)).alias("went"))
    ends = span.agg(F.min("first_month").alias("low"), F.max("last_month").alias("high")).where("low is not null")
    every = ends.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"), none.alias("came"), none.alias("went"))
    months = came.unionByName(went).unionByName(every).groupBy("month").agg(F.sum("came").alias("new_machines"), F.sum("went").alias("last_seen"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    active = F.sum("new_machines").over(so_far) - F.sum("last_seen").over(so_far) + F.col("last_seen")
    return months.where("month is not null").select("month", "new_machines", "last_seen", active.alias("active"))


def title_share_by_month(staging: DataFrame) -> DataFrame:
    per_title = staging.groupBy(_month(), "egm_description").agg(F.sum("turnover_sum").alias("turnover"))
    month_total = F.sum("turnover").over(Window.partitionBy("month"))
    return per_title.withColumn("share", _ratio(F.col("turnover"), month_total))


def top_machines_per_venue(staging: DataFrame, k: int = 5) -> DataFrame:
    revenue = (
        staging.groupBy(*MACHINE_KEY)
        .agg(F.sum("gmp_sum").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("venue_code").orderBy(F.desc("revenue"), F.asc("egm_description"), F.asc("fp"))
    ranked = revenue.withColumn("rank_no", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank_no") <= k).select("venue_code", "rank_no", "egm_description", "fp", "revenue")


def _venue_days(staging: DataFrame) -> DataFrame:
    return staging.groupBy("venue_code", "bus_date").agg(
        F.sum("turnover_sum").alias("turnover"), F.sum("games_played_sum").alias("games")
    )


def rolling_7day_venue_turnover(staging: DataFrame, days: int = 7) -> DataFrame:
    daily = _venue_days(staging).withColumn("day_no", F.unix_date("bus_date"))
    w = Window.partitionBy("venue_code").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "venue_code",
        "bus_date",
        F.sum("turnover").over(w).alias("turnover_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def cumulative_venue_turnover(staging: DataFrame) -> DataFrame:
    daily = _venue_days(staging)
    w = Window.partitionBy("venue_code").orderBy("bus_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "venue_code",
        "bus_date",
        F.sum("turnover").over(w).alias("cum_turnover"),
        F.sum("games").over(w).alias("cum_games"),
    )


def day_over_day_change(staging: DataFrame) -> DataFrame:
    """Daily figures beside those of the previous calendar day (an equi join on day + 1)."""
    daily = staging.groupBy("bus_date").agg(
        F.sum("turnover_sum").alias("daily_turnover"), F.sum("gmp_sum").alias("daily_revenue")
    )
    prev = daily.select(
        F.date_add("bus_date", 1).alias("bus_date"),
        F.col("daily_turnover").alias("prev_turnover"),
        F.col("daily_revenue").alias("prev_revenue"),
    )
    out = daily.join(prev, "bus_date", "left")
    return out.select(
        "bus_date",
        "daily_turnover",
        "prev_turnover",
        (F.col("daily_turnover") - F.col("prev_turnover")).alias("turnover_change"),
        "daily_revenue",
        "prev_revenue",
        (F.col("daily_revenue") - F.col("prev_revenue")).alias("revenue_change"),
    )


def venue_month_rank(staging: DataFrame) -> DataFrame:
    monthly = (
        staging.groupBy(_month(), "venue_code")
        .agg(F.sum("turnover_sum").alias("turnover"))
        .where(F.col("turnover").isNotNull())
    )
    by_month = Window.partitionBy("month")
    return monthly.select(
        "month",
        "venue_code",
        "turnover",
        F.rank().over(by_month.orderBy(F.desc("turnover"))).cast("int").alias("rank_no"),
        F.count(F.lit(1)).over(by_month).cast("int").alias("venues_in_month"),
    )


def rollup_venue_manufacturer(staging: DataFrame) -> DataFrame:
    """Sums per (venue, manufacturer), per venue and overall, in one grouping-sets pass."""
    agg = staging.rollup("venue_code", "manufacturer").agg(*_sums(), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "venue_manufacturer").when(F.col("gid") == 1, "venue").otherwise("total")
    return agg.select(level.alias("level"), "venue_code", "manufacturer", "turnover", "revenue", "games")


def title_performance(staging: DataFrame) -> DataFrame:
    agg = staging.groupBy("egm_description").agg(
        F.count_distinct("venue_code", "fp").alias("machines"),
        F.count_distinct("venue_code").alias("venues"),
        F.count(F.lit(1)).alias("machine_day_rows"),
        F.sum("turnover_sum").alias("turnover"),
        F.sum("gmp_sum").alias("revenue"),
        F.count("turnover_sum").alias("__n"),
    )
    return agg.withColumn("avg_daily_turnover", _ratio(F.col("turnover"), F.col("__n"))).drop("__n")


def mart_reconciliation(staging: DataFrame) -> DataFrame:
    """Grand totals of staging and of each mart; all present totals must agree."""
    null_money = F.lit(None).cast("decimal(38,6)")
    parts = [
        staging.agg(
            F.lit("staging").alias("source"),
            F.sum("turnover_sum").cast("decimal(38,6)").alias("total_turnover"),
            F.sum("gmp_sum").cast("decimal(38,6)").alias("total_revenue"),
            F.sum("games_played_sum").alias("total_games"),
        ),
        venue_turnover(staging).agg(
            F.lit("venue_turnover").alias("source"),
            F.sum("total_turnover").alias("total_turnover"),
            null_money.alias("total_revenue"),
            F.sum("total_games_played").alias("total_games"),
        ),
        egm_revenue_by_venue(staging).agg(
            F.lit("egm_revenue_by_venue").alias("source"),
            F.sum("total_turnover").alias("total_turnover"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_games_played").alias("total_games"),
        ),
        daily_summary(staging, ordered=False).agg(
            F.lit("daily_summary").alias("source"),
            F.sum("daily_turnover").alias("total_turnover"),
            F.sum("daily_revenue").alias("total_revenue"),
            F.sum("daily_games_played").alias("total_games"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def machine_outage_losses(staging: DataFrame) -> DataFrame:
    """Days without play between two working days of a machine, and the turnover lost.

    A working day has games above 0. Each day of an outage is valued at the machine's mean
    turnover on working days of that weekday, or on all of them if it has none. The days of an
    outage are counted by weekday, not listed, so a long outage stays one row.
    """
    days = staging.groupBy(*MACHINE_KEY, "bus_date").agg(F.sum("games_played_sum").alias("games"), F.sum("turnover_sum").alias("turnover"))
    working = days.where((F.col("games") > 0) & F.col("bus_date").isNotNull())
    machine = Window.partitionBy(*MACHINE_KEY)

    def mean(turnover):
        return F.try_divide(F.sum(turnover).over(machine).cast("double"), F.count(turnover).over(machine))

    weekday = F.weekday("bus_date")
    means = {f"mean_{d}": F.coalesce(mean(F.when(weekday == d, F.col("turnover"))), mean(F.col("turnover"))) for d in range(7)}
    gaps = working.withColumns({"next": F.lead("bus_date").over(machine.orderBy("bus_date")), **means})
    gaps = gaps.withColumn("days", F.datediff("next", "bus_date") - 1).where("days > 0")
    first = F.date_add("bus_date", 1)
    # How often weekday d occurs in so many days from the first one on.
    times = [F.floor((F.col("days") + 6 - F.pmod(F.lit(d) - F.weekday(first), F.lit(7))) / 7) for d in range(7)]
    lost = sum((n * F.col(f"mean_{d}") for d, n in enumerate(times)), F.lit(0.0))
    return gaps.select(*MACHINE_KEY, first.alias("first_day"), F.date_sub("next", 1).alias("last_day"), F.col("days").cast("int"), lost.alias("lost_turnover"))
