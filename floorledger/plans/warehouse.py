"""The layered tables a pipeline run reads and writes.

A warehouse is one root folder holding the raw table, the staging table, the three
marts and the load log, each a ``VersionedTable``. Raw and staging are partitioned by
the calendar month of the business date, which depends only on the natural key, so a
row never moves between partitions and a load rewrites only the months it touches.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorledger.functions.dates import parse_date
from floorledger.operators.checks import REPORT_COLUMNS
from floorledger.schema import RAW_SCHEMA, STAGING_SCHEMA
from floorledger.sources.versioned import VersionedTable

NO_MONTH = "none"

MART_SCHEMAS = {
    "venue_turnover": T.StructType(
        [
            T.StructField("venue_code", T.StringType()),
            T.StructField("total_turnover", T.DecimalType(38, 6)),
            T.StructField("total_games_played", T.LongType()),
            T.StructField("days_active", T.LongType()),
        ]
    ),
    "egm_revenue_by_venue": T.StructType(
        [
            T.StructField("venue_code", T.StringType()),
            T.StructField("egm_description", T.StringType()),
            T.StructField("manufacturer", T.StringType()),
            T.StructField("total_revenue", T.DecimalType(38, 6)),
            T.StructField("total_turnover", T.DecimalType(38, 6)),
            T.StructField("total_games_played", T.LongType()),
        ]
    ),
    "daily_summary": T.StructType(
        [
            T.StructField("bus_date", T.DateType()),
            T.StructField("daily_turnover", T.DecimalType(38, 6)),
            T.StructField("daily_revenue", T.DecimalType(38, 6)),
            T.StructField("daily_games_played", T.LongType()),
            T.StructField("venues_reporting", T.LongType()),
        ]
    ),
}

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("csv_rows", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("total_in_table", T.LongType()),
        T.StructField("missing_columns", T.StringType()),
    ]
)

MACHINE_SUMMARY_SCHEMA = T.StructType([T.StructField("bus_date", T.DateType()), T.StructField("machines", T.BinaryType())])

_COUNTS = ("turnover_count", "revenue_count", "games_count", "active")
MART_TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("mart", "venue_code", "egm_description", "manufacturer")]
    + [T.StructField("bus_date", T.DateType()), T.StructField("n_rows", T.LongType())]
    + [T.StructField(c, T.DecimalType(38, 6)) for c in ("turnover", "revenue")]
    + [T.StructField(c, T.LongType()) for c in ("games", *_COUNTS)]
)

GATE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("step_no", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("errors", T.IntegerType()),
        T.StructField("warnings", T.IntegerType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "failures" else T.StringType()) for c in REPORT_COLUMNS]
)


def raw_month():
    """Partition of a raw row: month of its parsed business date, or ``none``."""
    return F.coalesce(F.date_format(parse_date(F.col("bus_date")), "yyyy-MM"), F.lit(NO_MONTH))


def staging_month():
    return F.coalesce(F.date_format(F.col("bus_date"), "yyyy-MM"), F.lit(NO_MONTH))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, raw_namespace: str = "raw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_namespace = raw_namespace
        # Raw rows know their file, which decides between files that arrived at the same time.
        of_file = T.StructField("file_id", T.LongType())
        self.raw = VersionedTable(spark, f"{self.root}/{raw_namespace}/egm_performance", RAW_SCHEMA, raw_month(), (of_file,))
        self.staging = VersionedTable(
            spark, f"{self.root}/analytics_staging/stg_egm_performance", STAGING_SCHEMA, staging_month()
        )
        self.marts = {
            name: VersionedTable(spark, f"{self.root}/analytics_marts/{name}", schema, staging_month() if "bus_date" in schema.names else None)
            for name, schema in MART_SCHEMAS.items()
        }
        self.quarantine = VersionedTable(spark, f"{self.root}/{raw_namespace}/quarantine", QUARANTINE_SCHEMA)
        self.blocking = VersionedTable(spark, f"{self.root}/{raw_namespace}/blocking", RAW_SCHEMA, raw_month())
        self.gate_log = VersionedTable(spark, f"{self.root}/gate_log", GATE_LOG_SCHEMA)
        self.machine_summaries = VersionedTable(spark, f"{self.root}/analytics_marts/machine_summaries", MACHINE_SUMMARY_SCHEMA, staging_month())
        self.mart_totals = VersionedTable(spark, f"{self.root}/analytics_marts/mart_totals", MART_TOTALS_SCHEMA, F.col("mart"))
        self.unparsed = VersionedTable(spark, f"{self.root}/{raw_namespace}/unparsed", RAW_SCHEMA, raw_month())
