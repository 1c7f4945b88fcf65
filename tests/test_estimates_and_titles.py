"""Misspelt titles against a comparison of all pairs, and machine summaries against exact counts."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from floorledger.operators.similar import near_texts
from floorledger.plans import activity
from floorledger.plans.titles import likely_misspellings
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import STAGING_SCHEMA


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = {"".join(rng.choice("ab日 ") for _ in range(rng.randrange(9))) for _ in range(250)}
    long = "The very long title of a game, " * 9
    texts |= {"", long, long[3:], "x" + long[:-1], long.replace("g", "G", 3), "Copper Comet Cash", "Coper Comet Cahs", "opper Comet Cas"}
    expected = {(*sorted((a, b), key=lambda t: (len(t), t), reverse=True), d) for a in texts for b in texts if a < b and abs(len(a) - len(b)) < 3 and (d := _distance(a, b)) <= 2}
    rows = spark.createDataFrame([(t,) for t in [*texts, "", long]] + [(None,)], "text string")
    found = [tuple(r) for r in near_texts(rows).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_the_rarer_title_is_the_misspelling(spark):
    titles = ["Lucky Star"] * 3 + [" LUCKY STAR"] + ["Luky Star"] * 2 + ["lucky stars"] * 2 + ["Other", None]
    found = likely_misspellings(spark.createDataFrame([(t,) for t in titles], "title string")).collect()
    assert sorted(map(tuple, found)) == [("lucky stars", "lucky star", 1, 2, 4), ("luky star", "lucky star", 1, 2, 4), ("luky star", "lucky stars", 2, 2, 2)]


def test_machines_of_any_days_are_counted_from_summaries(spark, scratch_dir):
    rng = random.Random(8)
    start = dt.date(2025, 1, 1)
    rows = {(start + dt.timedelta(rng.randrange(120)), f"V{rng.randrange(3)}", "G", str(int(rng.triangular(0, 4000)))) for _ in range(30_000)}
    staged = spark.createDataFrame([(d, v, g, None, fp, None, None, None, None) for d, v, g, fp in rows], STAGING_SCHEMA)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.staging.replace(staged.union(staged.where("fp < '2'")))  # repeated rows change nothing
    assert len(activity.refresh_day_summaries(wh)) == 4 and activity.refresh_day_summaries(wh) == []
    summaries = wh.machine_summaries.read()

    def machines(first, last):
        return {r[1:] for r in rows if first <= r[0] <= last}

    for r in activity.month_pairs(summaries).collect():
        one, other = (machines(m, (m + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)) for m in (r.first_month, r.second_month))
        assert abs(r.either_est - len(one | other)) <= 0.05 * len(one | other) >= abs(r.both_est - len(one & other))
    assert activity.month_pairs(summaries).count() == 10
    periods = [("a", dt.date(2025, 1, 10), dt.date(2025, 2, 3)), ("b", dt.date(2025, 4, 2), dt.date(2025, 4, 2))]
    found = activity.machines_of(summaries, spark.createDataFrame(periods, "period string, first_day date, last_day date"))
    for name, estimate in found.select("period", F.theta_sketch_estimate("machines")).collect():
        exact = len(machines(*next(p[1:] for p in periods if p[0] == name)))
        assert abs(estimate - exact) <= 0.05 * exact
