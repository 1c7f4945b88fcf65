"""Level shifts, explained failures and taken-back files against brute force; all rows are made up."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorledger.operators.explanations import outstanding_patterns
from floorledger.operators.levels import run_starts, steady_levels
from floorledger.plans.load import load_pending, seed_raw
from floorledger.plans.take_back import taken_back_rows
from floorledger.schema import RAW_SCHEMA, REQUIRED_COLUMNS
from floorledger.sources import feed


def _best_split(values, shortest, price):
    """Every split with runs of the shortest length or more."""
    n = len(values)
    cost = price * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    splits = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), count):
            bounds = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + cost for a, b in zip(bounds, bounds[1:]))
                splits.append((round(total, 6), len(bounds), bounds[:-1]))
    return min(splits)[2]


def test_levels_equal_all_splits():
    rng = np.random.default_rng(1)
    changed = 0
    for _ in range(150):
        values = rng.integers(0, 4, 13).astype(float) + 6 * (np.arange(13) >= rng.integers(0, 14)) - 9 * (np.arange(13) >= rng.integers(0, 14))
        starts = run_starts(values, 3, 1.0)
        assert starts == _best_split(values, 3, 1.0) == run_starts(values * 7.3, 3, 1.0)
        changed += len(starts) > 1
    assert changed > 30


def test_planted_shifts_are_dated_and_steady_series_stay_whole(spark):
    rng, first = random.Random(2), dt.date(2025, 1, 1)
    level = {"steady": lambda d: 100, "moved": lambda d: 100 if d < 60 else 160, "short": lambda d: 100 * (d > 9), "flat": lambda d: 5}
    length = {"short": 20}
    rows = [(m, first + dt.timedelta(d), float(at(d)) + (rng.gauss(0, 8) if m != "flat" else 0)) for m, at in level.items() for d in range(length.get(m, 150))]
    rows += [("moved", first + dt.timedelta(200), None), ("silent", first, None)]
    rng.shuffle(rows)
    runs = steady_levels(spark.createDataFrame(rows, "machine string, day date, turnover double"), ("machine",), "day", "turnover").collect()
    assert {(r.machine, (r.first_day - first).days, r.days) for r in runs} == {("steady", 0, 150), ("moved", 0, 60), ("moved", 60, 90), ("short", 0, 20), ("flat", 0, 150)}
    assert all(abs(r["mean"] - np.mean([v for m, d, v in rows if m == r.machine and v is not None and r.first_day <= d <= r.last_day])) < 1e-9 for r in runs)


def test_explanations_equal_all_patterns(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        a, b, c = rng.choice("uvwxyz"), rng.choice([None, *"klmnopqrst"]), rng.randrange(12)
        likely = 0.9 if (a, b) == ("u", "k") else 0.5 if c == 3 else 0.01
        rows.append((a, b, c, rng.random() < likely, b is None or rng.random() < 0.02, None))
    columns, names = ("a", "b", "c"), {"bad": 3, "gap": 4, "none": 5}
    expected = set()
    for name, at in names.items():
        total, explaining = sum(bool(r[at]) for r in rows), []
        for size in (1, 2, 3):
            for fixed in itertools.combinations(range(3), size):
                if name == "gap" and 1 in fixed:
                    continue
                for values in {tuple(r[i] for i in fixed) for r in rows}:
                    matched = [r for r in rows if tuple(r[i] for i in fixed) == values]
                    bad = sum(bool(r[at]) for r in matched)
                    pattern = dict(zip(fixed, values))
                    if bad and bad * 5 >= total and bad * len(rows) >= 3 * total * len(matched) and not any(p.items() <= pattern.items() for p in explaining):
                        explaining.append(pattern)
                        expected.add((name, ",".join(columns[i] for i in fixed), *[pattern.get(i) for i in range(3)], bad, len(matched)))
    df = spark.createDataFrame(rows, "a string, b string, c int, bad boolean, gap boolean, none boolean")
    find = lambda df, barred: outstanding_patterns(df, {n: F.col(n) for n in names}, columns, barred, times=3)
    assert {tuple(r) for r in find(df, {"gap": "b"}).collect()} == expected and len(expected) >= 2
    assert ("gap", "b", None, None, None) in {tuple(r)[:5] for r in find(df, {}).collect()}  # NULL is a value
    assert find(df.limit(0), {}).count() == 0


def _feed(spark):
    """Files that add, overwrite and overwrite again; file 4 lacks a column."""
    line = lambda day, fp, turnover: f"2025-12-0{day},V1,Game,Maker,{fp},{turnover},1.00,3"
    sent = {1: [line(1, 1, 10), line(2, 1, 10)], 2: [line(1, 1, 20), line(3, 1, 20), line(4, 1, 20), line(5, 5, "x")], 3: [line(4, 1, 30), line(6, 1, 30)], 4: ["2025-12-01"]}
    header = ",".join(REQUIRED_COLUMNS)
    files = [(i, f"{i}.csv", dt.datetime(2026, 1, i), "bus_date" if i == 4 else header) for i in sent]
    records = [(i, n, r) for i, lines in sent.items() for n, r in enumerate(lines, 1)]
    raw = [(f"2025-12-0{day}", "V1", "Game", None, "1", "5.00", None, "1", dt.datetime(2025, 12, 9)) for day in (3, 7)]
    return (
        spark.createDataFrame(files, "file_id long, file_name string, arrived_at timestamp_ntz, header string"),
        spark.createDataFrame(records, "file_id long, record_no long, record string"), spark.createDataFrame(raw, RAW_SCHEMA),
    )


def _rows(df):
    return sorted(df.collect(), key=str)


def test_changes_of_every_file_are_told_apart(spark):
    files, records, raw = _feed(spark)
    sent = feed.parse_feed_records(files.where("file_id < 4"), records.where("file_id < 4"), keep_context=True)
    found = {(r.file_id, r.bus_date[-1], r.action, r.turnover_sum) for r in taken_back_rows(raw, sent).collect()}
    assert found == {(1, "2", "delete", None), (2, "1", "restore", "10"), (2, "3", "restore", "5.00"), (2, "5", "delete", None), (3, "4", "restore", "20"), (3, "6", "delete", None)}
