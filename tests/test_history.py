"""The summary of past moments against summaries of what was known then; rows are made up."""

import datetime as dt
import random
from decimal import Decimal

from floorledger.plans.history import row_versions, summary_as_known, summary_history
from floorledger.schema import RAW_SCHEMA, REQUIRED_COLUMNS

SENT = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", arrived_at timestamp_ntz, file_id bigint"


def _summary(rows):
    """Figures of the rows' business days, as of the rows given."""
    days = {}
    for date, venue, _, _, _, turnover, revenue, games in rows:
        sums = days.setdefault(date, [None, None, None, set()])
        if "x" in (turnover, revenue, games):
            continue
        for i, v in enumerate((turnover, revenue, games)):
            if v is not None:
                sums[i] = (sums[i] or 0) + Decimal(v)
        sums[3].add(venue)
    return {day: (*sums[:3], len(sums[3])) for day, sums in days.items()}


def test_every_state_equals_a_summary_of_what_was_known(spark):
    rng = random.Random(10)
    time = lambda i: dt.datetime(2026, 1, 1 + i)

    def row():
        measures = (rng.choice([None, "5.00", "-2.50"]), rng.choice([None, "1.00"]), rng.choice([None, "3", "x"]))
        return (rng.choice(["2025-12-01", "2025-12-02", "2025-02-30"]), f"V{rng.randrange(3)}", "Game", "M", str(rng.randrange(2)), *measures)

    stored = [(r, time(rng.randrange(3)), -1) for r in {(r[0], r[1], r[4]): r for r in (row() for _ in range(9))}.values()]
    sent = [(r, time(rng.choice([2, 3, 3, 4])), f) for f in range(1, 7) for r in [row()]]
    at = {f: t for _, t, f in sent}
    sent += [(r, at[f], f) for f in at for r in [row()] if (r[0], r[1], r[4]) not in {(s[0], s[1], s[4]) for s, _, g in sent if g == f}]
    history = summary_history(
        row_versions(spark.createDataFrame([(*r, t) for r, t, _ in stored], RAW_SCHEMA), spark.createDataFrame([(*r, t, f) for r, t, f in sent], SENT))
    ).cache()

    expected = {}
    versions = sorted(stored + sent, key=lambda v: v[1:])
    for day in ("2025-12-01", "2025-12-02"):
        times = sorted({t for r, t, _ in versions if r[0] == day})
        for moment, until in zip(times, [*times[1:], None]):
            known = {(r[0], r[1], r[4]): r for r, t, _ in versions if t <= moment and r[0] == day}
            expected[day, moment] = (until, *_summary(known.values())[day])
    found = {(str(r.bus_date), r.known_from): tuple(r)[2:] for r in history.collect()}
    assert found == expected and len(found) > 5

    known = {(r[0], r[1], r[4]): r for r, t, _ in versions if t <= time(3) and r[0] != "2025-02-30"}
    now = {day: figures for day, figures in _summary(known.values()).items() if figures[3]}
    assert {str(r.bus_date): tuple(r)[1:] for r in summary_as_known(history, time(3)).collect()} == now
