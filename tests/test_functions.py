"""Date, number and CSV-field rules on hand-made texts, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from floorledger.operators import checks
from floorledger.functions.csvtext import header_names, split_fields
from floorledger.functions.dates import parse_date, parse_date_strict
from floorledger.functions.numbers import is_number, parse_games, parse_money

JAN_2 = dt.date(2025, 1, 2)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return {r.s: r.v for r in df.select("s", fn(F.col("s")).alias("v")).collect()}


def test_dates_accept_listed_layouts(spark):
    good = ["2025-1-2", "2025/01/02", "01/02/2025", "20250102", "Jan 2, 2025", "2025-01-02 10:00:00", " JAN 2, 2025 "]
    got = _one_col(spark, good, parse_date)
    assert all(got[g] == JAN_2 for g in good), got


def test_dates_reject_invalid_texts(spark):
    bad = ["2025-02-30", "2025-02-29", "13/02/2025", "2025", "2025-02", "2025-01-02x", "2025-01-02 junk", "0000-01-01", "", "Foo 2, 2025"]
    got = _one_col(spark, bad + [None], parse_date)
    assert all(v is None for v in got.values()), got
    assert _one_col(spark, ["2024-02-29"], parse_date)["2024-02-29"] == dt.date(2024, 2, 29)


def test_strict_date_raises_on_bad_text(spark):
    df = spark.createDataFrame([("2025-02-30",)], "s string")
    try:
        df.select(parse_date_strict(F.col("s"))).collect()
    except Exception as e:
        assert "not a date" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_games_round_half_away_from_zero(spark):
    got = _one_col(spark, ["60.0", "12.5", "-12.5", "12.4999999", "1e3", "4294247914", "1,000", "abc", " 7 "], parse_games)
    assert got == {"60.0": 60, "12.5": 13, "-12.5": -13, "12.4999999": 12, "1e3": 1000, "4294247914": 4294247914,
                   "1,000": None, "abc": None, " 7 ": 7}


def test_money_six_places(spark):
    got = _one_col(spark, ["5", "5.0", "5.000000", "0.0000005", "-0.0000005", "1,234.50", "$12.00", "Infinity", "+.5"], parse_money)
    assert got["5"] == got["5.0"] == got["5.000000"] == Decimal("5.000000")
    assert got["0.0000005"] == Decimal("0.000001") and got["-0.0000005"] == Decimal("-0.000001")
    assert got["1,234.50"] is None and got["$12.00"] is None and got["Infinity"] is None
    assert got["+.5"] == Decimal("0.500000")
    ok = _one_col(spark, ["1e3", "NaN", "12."], is_number)
    assert ok == {"1e3": True, "NaN": False, "12.": True}


def test_csv_fields_quotes_commas_newlines(spark):
    rows = ['a,"b,c",,d', ',x,', '"The ""Big"" Reel",1', 'a,"multi\nline",z']
    got = _one_col(spark, rows, split_fields)
    assert got[rows[0]] == ["a", "b,c", "", "d"]
    assert got[rows[1]] == ["", "x", ""]
    assert got[rows[2]] == ['The "Big" Reel', "1"]
    assert got[rows[3]] == ["a", "multi\nline", "z"]


def test_header_names_trim_and_bom(spark):
    got = _one_col(spark, ["﻿bus_date , venue_code,FP"], header_names)
    assert got["﻿bus_date , venue_code,FP"] == ["bus_date", "venue_code", "FP"]


def test_unique_and_null_failures_come_from_one_grouping(spark):
    table = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    found = checks.evaluate(table, [checks.Check("t", "unique", "v"), checks.Check("t", "not_null", "v", "warn")]).collect()
    assert {(r.check_name, r.failures, r.status) for r in found} == {("unique", 1, "ERROR"), ("not_null", 2, "WARN")}
