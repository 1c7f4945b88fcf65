"""A backlog of files worked out at once ends like one gated run per file; files and rows are made up."""

import datetime as dt
import os

import pytest

from floorledger.plans import backlog
from floorledger.plans.load import load_pending, seed_raw
from floorledger.schema import RAW_SCHEMA, REQUIRED_COLUMNS

FILES = "file_id bigint, file_name string, arrived_at timestamp_ntz, header string"
RECORDS = "file_id bigint, record_no bigint, record string"
HEADER = ",".join(REQUIRED_COLUMNS)


def _landed(spark, lines, days=None, headers=None):
    files = [(i, f"f{i}.csv", dt.datetime(2026, 1, (days or {}).get(i, i)), (headers or {}).get(i, HEADER)) for i in lines]
    rows = [(i, n, x) for i, some in lines.items() for n, x in enumerate(some, 1)]
    return spark.createDataFrame(files, FILES), spark.createDataFrame(rows, RECORDS)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_blocking_rows_are_those_that_stop_the_flow(spark):
    good = ("2025-12-01", "V", "G", "M", "7", "1.00", "-1.00", "2000000", None)
    bad = [{0: "2025-02-30"}, {3: None}, {5: "x"}, {5: "-0.01"}, {6: "x"}, {7: "-1"}, {7: "x"}]
    rows = [good] + [tuple(change.get(i, value) for i, value in enumerate(good)) for change in bad]
    flags = spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).select(backlog.is_blocking()).collect()
    assert [r[0] for r in flags] == [False] + [True] * len(bad)
