"""Figures kept current from changes agree with those worked out from whole tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from floorledger.operators.analytics import machine_outage_losses
from floorledger.operators.profiling import conformed_machine_days
from floorledger.operators.staging import to_staging
from floorledger.plans import load, salvage
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import RAW_SCHEMA, REQUIRED_COLUMNS
from floorledger.sources.feed import file_headers
from floorledger.sources.tables import feed_files, feed_records, machine_days

DAY = dt.datetime(2026, 1, 1)


def _raw(spark, *rows):
    """Made-up raw rows: seven fields after the date, and the load time in days."""
    return spark.createDataFrame([(*r[:-1], DAY + dt.timedelta(days=r[-1])) for r in rows], RAW_SCHEMA)


@pytest.fixture(scope="module")
def loaded(spark, small):
    """A warehouse that keeps failure counts, after all files were loaded."""
    wh = load.warehouse_from_folder(spark, small, "changes")
    load.keep_failure_counts(wh)
    load.load_pending(wh, feed_files(spark, small), feed_records(spark, small))
    return wh


def test_restatements_add_up(spark, small, loaded):
    def sums(raw):
        staged = to_staging(raw, strict=False).where("bus_date is not null").groupBy("bus_date")
        return {r[0]: r[1:] for r in staged.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("turnover_sum", "gmp_sum", "games_played_sum")], F.count("*")).collect()}

    before, after = sums(machine_days(spark, small)), sums(loaded.raw.read())
    for r in load.restatements_by_file(spark, small).collect():
        change = (r.turnover_change, r.revenue_change, r.games_change, r.new_rows)
        before[r.bus_date] = tuple(a + b for a, b in zip(before.get(r.bus_date, (0, 0, 0, 0)), change))
    assert before == after


def test_one_bad_record_does_not_block_others(spark, scratch_dir):
    lines = [
        "2025-01-01,V1,A,M,1,1,1,1", "2025-01-01,V1,A,M,1,2,1,1", "2025-01-02,,A,M,1,1,1,1", "2025-01-02,V1,A,,1,1,1,1", "2025-02-30,V1,A,M,1,1,1,1",
        "2025-01-03,V1,A,M,1,x,1,1", "2025-01-03,V1,A,M,1,-1,1,1", "2025-01-04,V1,A,M,1,1,1,1,9", "2025-01-05,V1,A,M,1", "",
    ]  # made up
    files = spark.createDataFrame([(1, "a.csv", DAY, ",".join(REQUIRED_COLUMNS)), (2, "b.csv", DAY, None)], "file_id long, file_name string, arrived_at timestamp_ntz, header string")
    records = spark.createDataFrame([(1, i, x) for i, x in enumerate(lines, 1)] + [(2, 1, "a,b")], "file_id long, record_no long, record string")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    load.seed_raw(wh, spark.createDataFrame([], RAW_SCHEMA))
    salvage.load_usable(wh, files, records)
    aside = {(r.file_id, r.record_no): (r.record, r.reason) for r in wh.quarantine.read().collect()}
    reasons = {1: "repeated_key", 3: "null_key", 4: "null_manufacturer", 5: "invalid_date", 6: "invalid_number", 7: "below_zero", 8: "extra_fields"}
    assert aside == {(1, i): (lines[i - 1], why) for i, why in reasons.items()} | {(2, 1): ("a,b", "missing_columns")}
    assert sorted((r.bus_date, r.turnover_sum) for r in wh.raw.read().collect()) == [("2025-01-01", "2"), ("2025-01-05", None)]
    assert file_headers(files).where("file_id = 2").select("header_ok").first()[0] is False


def test_spellings_are_merged(spark):
    rows = [
        ("2025-01-01", "V1", "Game", "Maker", "7", "1", "1", "1", 0), ("Jan 1, 2025", "v1 ", "GAME", None, "7", "5", "1", None, 1),
        ("2025-01-02", "V1", "Game", None, "7", "2", "1", "1", 0), ("2025-01-01", "V1", "Game", "Maker B", "007", "3", "1", "1", 0),
    ]
    found = conformed_machine_days(_raw(spark, *rows)).collect()
    assert sorted((str(r.bus_date), r.venue_code, r.egm_description, r.manufacturer, r.fp, int(r.turnover_sum), r.games_played_sum, r.source_rows) for r in found) == [
        ("2025-01-01", "V1", "Game", "Maker", "007", 3, 1, 1), ("2025-01-01", "V1", "Game", "Maker", "7", 5, None, 2), ("2025-01-02", "V1", "Game", "Maker", "7", 2, 1, 1),
    ]


def test_outages_are_valued_by_weekday(spark):
    games = {"2025-01-06": (10, 5), "2025-01-07": (20, 5), "2025-01-08": (99, 0), "2025-01-14": (40, 1), "2025-01-20": (None, 1)}
    rows = [(day, "V", "A", "M", "1", turnover and str(turnover), None, str(n), 0) for day, (turnover, n) in games.items()]
    found = machine_outage_losses(to_staging(_raw(spark, *rows))).collect()
    overall = 70 / 3
    # Mondays are worth 10, Tuesdays 30, other days the overall mean.
    assert sorted((str(r.first_day), str(r.last_day), r.days, round(r.lost_turnover, 6)) for r in found) == [
        ("2025-01-08", "2025-01-13", 6, round(10 + 5 * overall, 6)), ("2025-01-15", "2025-01-19", 5, round(5 * overall, 6)),
    ]
