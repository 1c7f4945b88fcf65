"""Figures per machine over all its days; the rows are made up."""

import datetime as dt
from decimal import Decimal

from floorledger.operators.analytics import machine_activity_span, machine_hold_rate
from floorledger.schema import STAGING_SCHEMA


def _staging(spark):
    row = lambda fp, day, turnover, revenue: (day, "V", "Game", "Maker", fp, turnover and Decimal(turnover), revenue and Decimal(revenue), 1, None)
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 31), dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2024, 1, 1), None]
    rows = [row("1", day, "10.00", "-1.50") for day in days]
    return spark.createDataFrame([*rows, row("2", None, None, "1.00"), row("3", days[0], "0.00", None)], STAGING_SCHEMA)


def test_days_count_once_per_machine(spark):
    rates = {r.fp: (r.turnover, r.revenue, r.days_reported, r.hold_rate) for r in machine_hold_rate(_staging(spark)).collect()}
    assert rates == {"1": (60, -9, 4, -0.15), "2": (None, 1, 0, None), "3": (0, None, 1, None)}
    spans = {r.fp: (r.first_day, r.last_day, r.days_reported, r.span_days) for r in machine_activity_span(_staging(spark)).collect()}
    one = dt.date(2025, 1, 1)
    assert spans == {"1": (dt.date(2024, 1, 1), dt.date(2025, 2, 1), 4, 398), "2": (None, None, 0, None), "3": (one, one, 1, 1)}


def test_tasks_hold_no_group_per_day(spark):
    for report in (machine_hold_rate, machine_activity_span):
        plan = report(_staging(spark))._jdf.queryExecution().executedPlan().toString()
        keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
        assert keys and not [k for k in keys if ", bus_date#" in k]
