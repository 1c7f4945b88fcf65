"""Lasting changes of level in series of daily figures.

A series is split into runs of steady level. The best split has the least sum of squared
distances to the runs' means plus a price per run, which grows with the day-to-day noise of the
series, so that neither single outliers nor noise start a new run.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 14
#: Price of a run, in units of the noise variance times the logarithm of the series' length.
RUN_PRICE = 5.0
#: Splits whose sums differ by less than this share count as equal.
_EQUAL = 1e-9


def run_starts(values: np.ndarray, shortest: int = SHORTEST_RUN, price: float = RUN_PRICE) -> list[int]:
    """Index of each run's first value. Of equally good splits, the one with fewer, then with earlier runs."""
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return [0]
    values = (values - values.mean()) / np.abs(values - values.mean()).max()
    steps = np.diff(values)
    cost = price * float(steps @ steps) / (2 * len(steps)) * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    equal = _EQUAL * squares[-1]
    # Best split of the values from i on, worked out from the end.
    best, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0.0
    lengths = np.arange(n + 1.0)
    for i in range(n - shortest, -1, -1):
        first = i + shortest
        spread = sums[first:] - sums[i]
        spread *= spread
        spread /= lengths[shortest : n + 1 - i]
        totals = squares[first:] - squares[i]
        totals -= spread
        totals += cost
        totals += best[first:]
        ties = (totals <= totals.min() + equal).nonzero()[0]
        end = ties[0] if len(ties) == 1 else ties[runs[first + ties].argmin()]
        best[i], runs[i], following[i] = totals[end], runs[first + end] + 1, first + end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def steady_levels(days: DataFrame, series: tuple[str, ...], day: str, measure: str) -> DataFrame:
    """Runs of steady level of ``measure`` for each series: first_day, last_day, days and mean.

    ``days`` holds one row per series and day, so a series is no longer than its calendar. Rows
    without a measure are left out.
    """

    @F.arrow_udf("array<int>")
    def starts(histories: pa.Array) -> pa.Array:
        return pa.array([run_starts(h.values.to_numpy(zero_copy_only=False)) for h in histories], pa.list_(pa.int32()))

    dated = F.struct(F.col(day).alias("day"), F.col(measure).cast("double").alias("value"))
    histories = days.where(F.col(measure).isNotNull()).groupBy(*series).agg(F.sort_array(F.collect_list(dated)).alias("history"))
    split = histories.withColumn("starts", starts(F.col("history.value")))
    until = lambda i: F.coalesce(F.get("starts", i + 1), F.size("history"))
    runs = split.select(*series, F.explode(F.transform("starts", lambda start, i: F.slice("history", start + 1, until(i) - start))).alias("run"))
    total = F.aggregate("run.value", F.lit(0.0), lambda total, value: total + value)
    return runs.select(
        *series, F.col("run")[0]["day"].alias("first_day"), F.element_at("run", -1)["day"].alias("last_day"),
        F.size("run").alias("days"), (total / F.size("run")).alias("mean"),
    )
