"""DuckDB SQL stating the expected results of the data-check jobs, over ``machine_days``."""

from floorledger.plans.feed_sql import date_of
from floorledger.plans.reports_sql import STAGING_ROWS

_STATUS = "CASE WHEN failures = 0 THEN 'PASS' WHEN severity = 'warn' THEN 'WARN' ELSE 'ERROR' END AS status"

_RAW = f"""
SELECT 'raw' AS table_name, check_name, column_name, 'error' AS severity, failures FROM (
  SELECT 'not_null' AS check_name, 'bus_date' AS column_name, count(*) FILTER (WHERE bus_date IS NULL) AS failures FROM machine_days
  UNION ALL SELECT 'not_null', 'venue_code', count(*) FILTER (WHERE venue_code IS NULL) FROM machine_days
  UNION ALL SELECT 'not_null', 'egm_description', count(*) FILTER (WHERE egm_description IS NULL) FROM machine_days
  UNION ALL SELECT 'not_null', 'manufacturer', count(*) FILTER (WHERE manufacturer IS NULL) FROM machine_days
  UNION ALL SELECT 'not_null', 'fp', count(*) FILTER (WHERE fp IS NULL) FROM machine_days
  UNION ALL SELECT 'valid_date', 'bus_date', count(*) FILTER (WHERE {date_of("bus_date")} IS NULL) FROM machine_days
)
"""

_STAGING = """
SELECT 'staging' AS table_name, check_name, column_name, severity, failures FROM (
  SELECT 'not_null' AS check_name, 'bus_date' AS column_name, 'error' AS severity,
         count(*) FILTER (WHERE bus_date IS NULL) AS failures FROM stg
  UNION ALL SELECT 'not_null', 'venue_code', 'error', count(*) FILTER (WHERE venue_code IS NULL) FROM stg
  UNION ALL SELECT 'not_null', 'egm_description', 'error', count(*) FILTER (WHERE egm_description IS NULL) FROM stg
  UNION ALL SELECT 'not_null', 'manufacturer', 'error', count(*) FILTER (WHERE manufacturer IS NULL) FROM stg
  UNION ALL SELECT 'not_null', 'fp', 'error', count(*) FILTER (WHERE fp IS NULL) FROM stg
  UNION ALL SELECT 'accepted_range_min', 'turnover_sum', 'error', count(*) FILTER (WHERE turnover_sum < 0) FROM stg
  UNION ALL SELECT 'accepted_range_min', 'games_played_sum', 'error', count(*) FILTER (WHERE games_played_sum < 0) FROM stg
  UNION ALL SELECT 'accepted_range_max', 'games_played_sum', 'warn', count(*) FILTER (WHERE games_played_sum > 1000000) FROM stg
)
"""

_MART_CTES = """
, vt AS (SELECT venue_code FROM stg GROUP BY venue_code),
  erv AS (SELECT venue_code, egm_description FROM stg GROUP BY venue_code, egm_description, manufacturer),
  ds AS (SELECT bus_date FROM stg GROUP BY bus_date)
"""

_MARTS = """
SELECT table_name, check_name, column_name, 'error' AS severity, failures FROM (
  SELECT 'venue_turnover' AS table_name, 'unique' AS check_name, 'venue_code' AS column_name,
         (SELECT count(*) FROM (SELECT venue_code FROM vt WHERE venue_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'venue_turnover', 'not_null', 'venue_code', (SELECT count(*) FROM vt WHERE venue_code IS NULL)
  UNION ALL SELECT 'egm_revenue_by_venue', 'not_null', 'venue_code', (SELECT count(*) FROM erv WHERE venue_code IS NULL)
  UNION ALL SELECT 'egm_revenue_by_venue', 'not_null', 'egm_description', (SELECT count(*) FROM erv WHERE egm_description IS NULL)
  UNION ALL SELECT 'daily_summary', 'unique', 'bus_date',
         (SELECT count(*) FROM (SELECT bus_date FROM ds WHERE bus_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'daily_summary', 'not_null', 'bus_date', (SELECT count(*) FROM ds WHERE bus_date IS NULL)
)
"""

RAW_SOURCE_CHECKS = f"SELECT *, {_STATUS} FROM ({_RAW})"

STAGING_CHECKS = STAGING_ROWS + f", s AS ({_STAGING}) SELECT *, {_STATUS} FROM s"

MART_CHECKS = STAGING_ROWS + _MART_CTES + f", m AS ({_MARTS}) SELECT *, {_STATUS} FROM m"

QUALITY_REPORT = (
    STAGING_ROWS
    + _MART_CTES
    + f", r AS ({_RAW}), s AS ({_STAGING}), m AS ({_MARTS}),"
    + " u AS (SELECT * FROM r UNION ALL SELECT * FROM s UNION ALL SELECT * FROM m)"
    + f" SELECT *, {_STATUS} FROM u"
)
