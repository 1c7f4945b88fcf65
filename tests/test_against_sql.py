"""Jobs compared with their DuckDB reference SQL on the smallest data folder."""

import decimal
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from floorledger.plans import estimates, reports


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in ("machine_days", "feed_files", "feed_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con


def test_sketch_bounds(spark, small):
    st = reports.staging_rows(spark, small)
    est = {r.bus_date: r.machines_est for r in estimates.machines_per_day(st).collect()}
    per_day = st.groupBy("bus_date").agg(F.count_distinct("venue_code", "egm_description", "fp").alias("n"))
    exact = {r.bus_date: r.n for r in per_day.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantile_rank_bounds(spark, small):
    st = reports.staging_rows(spark, small)
    values = {}
    for r in st.where("turnover_sum IS NOT NULL").select("venue_code", "turnover_sum").collect():
        values.setdefault(r.venue_code, []).append(float(r.turnover_sum))
    for r in estimates.turnover_quantiles(st).collect():
        vs = values[r.venue_code]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n
