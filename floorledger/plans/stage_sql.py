"""DuckDB SQL stating the expected results of the staging jobs, over ``machine_days``.

The cutoff is the middle of the load-time span, as in the jobs' default.
"""

from floorledger.plans.reports_sql import STAGING_ROWS

_KEY = "bus_date, venue_code, egm_description, fp"

_CUT = """
, cut AS (SELECT make_timestamp(CAST((epoch_us(min(ingested_at)) + epoch_us(max(ingested_at))) // 2 AS BIGINT)) AS t
          FROM machine_days),
  staged AS (SELECT * FROM stg WHERE ingested_at <= (SELECT t FROM cut)),
  mark AS (SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS w FROM staged),
  delta AS (SELECT * FROM stg WHERE ingested_at > (SELECT w FROM mark)),
  inc AS (SELECT * FROM staged ANTI JOIN (SELECT DISTINCT bus_date, venue_code, egm_description, fp FROM delta) d
            USING (bus_date, venue_code, egm_description, fp)
          UNION ALL SELECT * FROM delta)
"""

STAGE_FULL_REFRESH = STAGING_ROWS + "SELECT * FROM stg"

STAGE_INCREMENTAL = STAGING_ROWS + _CUT + "SELECT * FROM inc"

STAGE_WATERMARK = STAGING_ROWS + _CUT + """
SELECT w AS watermark, (SELECT count(*) FROM machine_days WHERE ingested_at > w) AS delta_rows FROM mark
"""

INCREMENTAL_DELTA = STAGING_ROWS + _CUT + "SELECT * FROM stg WHERE ingested_at > (SELECT t FROM cut)"

STAGING_VS_FULL_REFRESH = STAGING_ROWS + _CUT + """
SELECT 'incremental_only' AS side, * FROM (SELECT * FROM inc EXCEPT ALL SELECT * FROM stg)
UNION ALL
SELECT 'full_only', * FROM (SELECT * FROM stg EXCEPT ALL SELECT * FROM inc)
"""

INCREMENTAL_DAILY_SUMMARY = STAGING_ROWS + _CUT + """
SELECT bus_date, sum(turnover_sum) AS daily_turnover, sum(gmp_sum) AS daily_revenue,
       CAST(sum(games_played_sum) AS BIGINT) AS daily_games_played, count(DISTINCT venue_code) AS venues_reporting
FROM inc GROUP BY bus_date
"""

BUILD_MARTS = STAGING_ROWS + """
SELECT 'daily_summary' AS mart, count(DISTINCT bus_date) + max(CASE WHEN bus_date IS NULL THEN 1 ELSE 0 END) AS row_count FROM stg
UNION ALL SELECT 'egm_revenue_by_venue', (SELECT count(*) FROM (SELECT DISTINCT venue_code, egm_description, manufacturer FROM stg))
UNION ALL SELECT 'venue_turnover', (SELECT count(*) FROM (SELECT DISTINCT venue_code FROM stg))
"""
