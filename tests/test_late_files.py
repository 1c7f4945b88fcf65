"""Loading in any order, odd records and sparse history: expected rows are written by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from floorledger.functions.csvtext import split_fields
from floorledger.functions.dates import parse_date
from floorledger.operators.analytics import machine_churn_by_month
from floorledger.plans.estimates import anomaly_scores, turnover_forecast
from floorledger.plans.load import load_file, load_pending, seed_raw
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import RAW_SCHEMA, REQUIRED_COLUMNS
from floorledger.streaming import summaries

FILES = "file_id bigint, file_name string, arrived_at timestamp_ntz, header string"
RECORDS = "file_id bigint, record_no bigint, record string"


def _landed(spark):
    """Made-up files: 1 and 3 send the same machine-day, 2 sends another."""
    files = [(i, f"f{i}.csv", dt.datetime(2026, 1, i), ",".join(REQUIRED_COLUMNS)) for i in (1, 2, 3)]
    lines = {1: "2025-12-01,V1,Game,Maker,7,1.00,1.00,1", 2: "2025-12-02,V1,Game,Maker,7,2.00,1.00,1", 3: "2025-12-01,V1,Game,Maker,7,3.00,1.00,1"}
    return spark.createDataFrame(files, FILES), spark.createDataFrame([(i, 1, x) for i, x in lines.items()], RECORDS)


def test_a_load_that_was_overtaken_starts_again(spark, scratch_dir):
    files, records = _landed(spark)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    seed_raw(wh, spark.createDataFrame([], RAW_SCHEMA))
    others = [2]

    def overtake():
        if others:
            load_file(wh, files, records, others.pop())

    load_file(wh, files, records, 1, before_commit=overtake)
    assert wh.raw.read().count() == 2


def test_quotes_in_records(spark):
    note = 'He said ""no"", ' * 10_000
    cases = {'a"b,c"d,e': ['a"b', 'c"d', "e"], f'x,"{note}",y': ["x", note.replace('""', '"'), "y"], 'a,,"",b,': ["a", "", "", "b", ""], '"l1\nl2",z': ["l1\nl2", "z"]}
    rows = spark.createDataFrame([(k,) for k in cases], "record string").select("record", split_fields(F.col("record")).alias("fields"))
    assert {r.record: r.fields for r in rows.collect()} == cases


def test_dates_hold_no_bars(spark):
    rows = spark.createDataFrame([("2025|01|02",), ("2025|Jan|2",), ("Jan 2, 2025",)], "t string").select(parse_date(F.col("t")))
    assert [r[0] for r in rows.collect()] == [None, None, dt.date(2025, 1, 2)]


def _staged(spark, rows):
    columns = "bus_date date, venue_code string, egm_description string, fp string, turnover_sum decimal(28,6), gmp_sum decimal(28,6), games_played_sum bigint"
    return spark.createDataFrame(rows, "d string, v string, e string, f string, t double, g double, n long").select(
        *[F.col(a).cast(c.split(" ")[1]).alias(c.split(" ")[0]) for a, c in zip("dveftgn", columns.split(", "))]
    )


def test_months_without_arrivals_are_listed(spark):
    rows = machine_churn_by_month(_staged(spark, [("2025-01-05", "V", "A", "1", 1.0, 1.0, 1), ("2025-03-05", "V", "B", "1", 1.0, 1.0, 1)]))
    assert sorted((r.month.month, r.new_machines, r.last_seen, r.active) for r in rows.collect()) == [(1, 1, 1, 1), (2, 0, 0, 0), (3, 1, 1, 1)]


def test_every_venue_has_a_forecast_and_steady_machines_a_score(spark):
    rows = [(f"2025-01-{d:02d}", "V", "A", "1", 10.0, 1.0, 10 if d < 28 else 4_294_247_914) for d in range(1, 29)] + [("2035-01-01", "W", "A", "1", 5.0, 1.0, 1)]
    staging = _staged(spark, rows)
    forecast = turnover_forecast(staging).where("forecast_turnover is not null").groupBy("venue_code").agg(F.count("*"), F.round(F.avg("forecast_turnover"), 6)).collect()
    assert sorted(map(tuple, forecast)) == [("V", 14, 10.0), ("W", 2, 5.0)]
    assert [r.bus_date.day for r in anomaly_scores(staging).where("flagged").collect()] == [28]


def test_streams_read_directory_tables(spark, scratch_dir):
    day = dt.datetime(2026, 1, 1)
    rows = [(f"2025-12-0{d}", "V1", "Game", "Maker", "7", "1.50", "1.00", "1", day) for d in (1, 2)]
    spark.createDataFrame(rows, RAW_SCHEMA).repartition(2).write.parquet(os.path.join(scratch_dir, "in", "machine_days.parquet"))
    found = summaries.stream_daily_summary(spark, os.path.join(scratch_dir, "in"))
    assert sorted((r.bus_date.day, float(r.daily_turnover)) for r in found.collect()) == [(1, 1.5), (2, 1.5)]
