"""Column names, keys, types and fixed values shared by every layer."""

from pyspark.sql import types as T

# The eight columns a landed CSV file must carry, in their canonical order.
REQUIRED_COLUMNS = (
    "bus_date",
    "venue_code",
    "egm_description",
    "manufacturer",
    "fp",
    "turnover_sum",
    "gmp_sum",
    "games_played_sum",
)

# The natural key of a machine-day: business day, venue, game title, floor position.
NATURAL_KEY = ("bus_date", "venue_code", "egm_description", "fp")

# A machine is one title at one floor position of one venue.
MACHINE_KEY = ("venue_code", "egm_description", "fp")

MONEY_COLUMNS = ("turnover_sum", "gmp_sum")
GAMES_COLUMN = "games_played_sum"
MEASURE_COLUMNS = ("turnover_sum", "gmp_sum", "games_played_sum")
TEXT_COLUMNS = ("venue_code", "egm_description", "manufacturer", "fp")

# Field texts a pandas-style CSV reader treats as missing; they load as NULL.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# High-water mark of an empty staging table.
WATERMARK_FLOOR = "1900-01-01 00:00:00"

# Games played above this on one machine-day is flagged as an outlier (warning only).
GAMES_WARN_LIMIT = 1_000_000

MONEY_TYPE = T.DecimalType(28, 6)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in REQUIRED_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampNTZType(), True)]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("bus_date", T.DateType(), True),
        T.StructField("venue_code", T.StringType(), True),
        T.StructField("egm_description", T.StringType(), True),
        T.StructField("manufacturer", T.StringType(), True),
        T.StructField("fp", T.StringType(), True),
        T.StructField("turnover_sum", MONEY_TYPE, True),
        T.StructField("gmp_sum", MONEY_TYPE, True),
        T.StructField("games_played_sum", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

RAW_COLUMNS = tuple(RAW_SCHEMA.fieldNames())
STAGING_COLUMNS = tuple(STAGING_SCHEMA.fieldNames())
