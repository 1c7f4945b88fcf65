"""Two hand-made batches loaded through the warehouse: load counts, staging and marts.

The rows are made up for the test: negative revenue, a fractional count, a zero day, a
second manufacturer, an outlier, NULL measures, a correction, an identical re-send, a
late day and a row exactly on the warning limit.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from floorledger.plans.load import load_file, seed_raw
from floorledger.plans.warehouse import Warehouse
from floorledger.schema import RAW_SCHEMA

HEADER = "bus_date,venue_code,egm_description,manufacturer,fp,turnover_sum,gmp_sum,games_played_sum"
BATCH_1 = [
    "2025-01-01,V1,Alpha,M1,001,100.50,10.25,40",
    "2025-01-01,V1,Alpha,M1,002,200.00,-30.00,60.0",
    "2025-01-01,V2,Beta,M2,001,50.25,5.00,12.5",
    "2025-01-02,V1,Alpha,M3,001,0,0,0",
    "2025-01-02,V2,Beta,M2,001,75.00,7.50,4294247914",
    "2025-01-02,V3,Gamma,M2,1,,,",
]
BATCH_2 = [
    "2025-01-01,V1,Alpha,M1,002,250.00,-20.00,70",
    "2025-01-02,V1,Alpha,M3,001,0,0,0",
    "2024-12-31,V2,Beta,M2,001,10.00,1.00,5",
    '2025-01-03,V1,"Delta, Deluxe",M1,003,30.00,3.00,1000000',
]


def landed(spark):
    files = spark.createDataFrame(
        [(1, "b1.csv", dt.datetime(2025, 1, 1), HEADER), (2, "b2.csv", dt.datetime(2025, 1, 2), HEADER),
         (3, "b2-again.csv", dt.datetime(2025, 1, 3), HEADER)],
        "file_id bigint, file_name string, arrived_at timestamp_ntz, header string",
    )
    rows = [(1, i + 1, r) for i, r in enumerate(BATCH_1)] + [(f, i + 1, r) for f in (2, 3) for i, r in enumerate(BATCH_2)]
    records = spark.createDataFrame(rows, "file_id bigint, record_no bigint, record string")
    return files, records


def test_rejected_file_changes_nothing(spark, scratch_dir):
    files, records = landed(spark)
    # Made-up record whose key has an NA token, which rejects the whole file.
    bad = spark.createDataFrame([(9, 1, "2025-01-05,NA,Alpha,M1,001,1,1,1")], "file_id bigint, record_no bigint, record string")
    more_files = files.unionByName(
        spark.createDataFrame([(9, "bad.csv", dt.datetime(2025, 1, 9), HEADER)], files.schema)
    )
    wh = Warehouse(spark, scratch_dir)
    seed_raw(wh, spark.createDataFrame([], RAW_SCHEMA))
    load_file(wh, more_files, records.unionByName(bad), 1)
    version = wh.raw.versions()[-1]
    try:
        load_file(wh, more_files, records.unionByName(bad), 9)
    except ValueError as e:
        assert "null_key" in str(e)
    assert wh.raw.versions()[-1] == version
    assert wh.raw.read().where(F.col("venue_code").isNull()).count() == 0
