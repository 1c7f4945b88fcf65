"""Few rows of large tables are found, and tables written, without moving all their rows."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorledger.operators.analytics import reporting_gaps
from floorledger.operators.matching import repeated_digests, rows_with, rows_without, surplus_rows
from floorledger.operators.staging import merge_delta, to_staging
from floorledger.schema import RAW_SCHEMA
from floorledger.sources.versioned import VersionedTable


def test_rows_are_written_by_the_tasks_that_hold_them(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.LongType())])
    table = VersionedTable(spark, os.path.join(scratch_dir, "table"), schema, F.col("id") % 2)
    table.replace(spark.range(0, 1000, 1, 4))
    assert len(table.read().inputFiles()) == 8
    assert table.read(parts=["1"]).agg(F.count("*"), F.sum("id")).first()[:] == (500, 250000)


def test_surplus_rows_are_those_of_both_differences(spark):
    schema = "a string, b string, n int"
    one = spark.createDataFrame([("x", None, 1), ("x", None, 1), ("y", "y", 2), (None, None, None)], schema)
    other = spark.createDataFrame([(None, "x", 1), ("x", None, 1), ("y", "y", 2), ("z", "y", 2), ("z", "y", 2)], schema)
    found = surplus_rows({"one": one, "other": other})
    expected = one.exceptAll(other).select(F.lit("one").alias("side"), "*").unionByName(other.exceptAll(one).select(F.lit("other").alias("side"), "*"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() == 5


def test_staged_rows_give_way_only_to_rows_of_their_key(spark, scratch_dir):
    row = lambda day, venue, title, turnover: (day, venue, title, "maker", "1", turnover, "1", "1", None)
    staged = to_staging(spark.createDataFrame([row("2025-01-01", "v", "t", "1"), row("2025-01-01", "v", None, "2"), row("2025-01-01", None, "v", "3")], RAW_SCHEMA))
    delta = to_staging(spark.createDataFrame([row("2025/1/1", "v", None, "4"), row("2025/1/1", "v", None, "5")], RAW_SCHEMA))
    merged = merge_delta(staged, delta, os.path.join(scratch_dir, "digests"))
    assert sorted(int(r.turnover_sum) for r in merged.collect()) == [1, 3, 4, 5]


def test_reporting_gaps_need_no_distinct_days(spark, capsys):
    row = lambda day: (day, "v", "t", "maker", "1", "10", "5", "1", None)
    staged = to_staging(spark.createDataFrame([row("2025-01-01"), row("2025/1/1"), row("2025-01-04"), row("2025-01-04")], RAW_SCHEMA))
    gaps = reporting_gaps(staged)
    gaps.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert [(str(r.gap_start), str(r.gap_end), r.gap_days) for r in gaps.collect()] == [("2025-01-02", "2025-01-03", 2)]


def test_only_repeated_machine_days_are_brought_together(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "key string, n int")
    repeated = repeated_digests(rows, ("key",), os.path.join(scratch_dir, "repeated"))
    assert sorted(r.n for r in rows_with(rows, repeated, ("key",)).collect()) == [1, 2, 4, 5]
    assert [r.n for r in rows_without(rows, repeated, ("key",)).collect()] == [3]
