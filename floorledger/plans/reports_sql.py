"""DuckDB SQL stating the expected results of the report jobs, written independently.

Each constant states in plain SQL what one report returns, over views named after the
input tables (``machine_days``). Tests run these in DuckDB and compare the results with
the Spark jobs. The date rule here uses DuckDB's ``strptime`` per layout, a different
route to the same answers as the Spark expression.
"""

# Typed staging rows: the CTEs ``md_norm`` and ``stg``; every query below starts with it.
STAGING_ROWS = r"""
WITH md_norm AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(bus_date, '^\s+|\s+$', '', 'g'),
      '(?:[Tt]|\s+)\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d{1,9})?)?$', ''), '^\s+|\s+$', '', 'g') AS d0,
    regexp_replace(turnover_sum, '^\s+|\s+$', '', 'g') AS t0,
    regexp_replace(gmp_sum, '^\s+|\s+$', '', 'g') AS r0,
    regexp_replace(games_played_sum, '^\s+|\s+$', '', 'g') AS g0
  FROM machine_days
), md_dates AS (
  SELECT *, CAST(CASE
     WHEN regexp_matches(d0, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(d0, '%Y-%m-%d')
     WHEN regexp_matches(d0, '^\d{4}/\d{1,2}/\d{1,2}$') THEN try_strptime(d0, '%Y/%m/%d')
     WHEN regexp_matches(d0, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(d0, '%m/%d/%Y')
     WHEN regexp_matches(d0, '^\d{8}$') THEN try_strptime(d0, '%Y%m%d')
     WHEN regexp_matches(d0, '^[A-Za-z]{3}\s+\d{1,2},\s*\d{4}$')
       THEN try_strptime(regexp_replace(d0, '\s+', ' ', 'g'), '%b %d, %Y')
  END AS DATE) AS d1
  FROM md_norm
), stg AS (
  SELECT
    CASE WHEN year(d1) >= 1 THEN d1 END AS bus_date,
    venue_code, egm_description, manufacturer, fp,
    CASE WHEN regexp_matches(t0, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(t0 AS DECIMAL(28,6)) END AS turnover_sum,
    CASE WHEN regexp_matches(r0, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(r0 AS DECIMAL(28,6)) END AS gmp_sum,
    CASE WHEN regexp_matches(g0, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN CAST(try_cast(g0 AS DECIMAL(38,0)) AS BIGINT) END AS games_played_sum,
    ingested_at
  FROM md_dates
)
"""

STAGE_FULL_REFRESH = STAGING_ROWS + "SELECT * FROM stg"

VENUE_TURNOVER = STAGING_ROWS + """
SELECT venue_code, sum(turnover_sum) AS total_turnover,
       CAST(sum(games_played_sum) AS BIGINT) AS total_games_played,
       count(DISTINCT bus_date) AS days_active
FROM stg GROUP BY venue_code
"""

EGM_REVENUE_BY_VENUE = STAGING_ROWS + """
SELECT venue_code, egm_description, manufacturer, sum(gmp_sum) AS total_revenue,
       sum(turnover_sum) AS total_turnover, CAST(sum(games_played_sum) AS BIGINT) AS total_games_played
FROM stg GROUP BY venue_code, egm_description, manufacturer
"""

DAILY_SUMMARY = STAGING_ROWS + """
SELECT bus_date, sum(turnover_sum) AS daily_turnover, sum(gmp_sum) AS daily_revenue,
       CAST(sum(games_played_sum) AS BIGINT) AS daily_games_played,
       count(DISTINCT venue_code) AS venues_reporting
FROM stg GROUP BY bus_date ORDER BY bus_date
"""

VENUE_DAY_TOTALS = STAGING_ROWS + """
SELECT venue_code, bus_date, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue,
       CAST(sum(games_played_sum) AS BIGINT) AS games,
       count(DISTINCT (egm_description, fp)) AS machines
FROM stg GROUP BY venue_code, bus_date
"""

MONTHLY_VENUE_SUMMARY = STAGING_ROWS + """
SELECT venue_code, CAST(date_trunc('month', bus_date) AS DATE) AS month,
       sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue, CAST(sum(games_played_sum) AS BIGINT) AS games,
       count(DISTINCT bus_date) AS days_active, count(DISTINCT (egm_description, fp)) AS machines
FROM stg GROUP BY 1, 2
"""

MANUFACTURER_SUMMARY = STAGING_ROWS + """
SELECT manufacturer, count(DISTINCT (venue_code, egm_description, fp)) AS machines,
       count(DISTINCT venue_code) AS venues, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue,
       CAST(sum(games_played_sum) AS BIGINT) AS games
FROM stg GROUP BY manufacturer
"""

MACHINE_HOLD_RATE = STAGING_ROWS + """
SELECT venue_code, egm_description, fp, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue,
       count(DISTINCT bus_date) AS days_reported,
       CASE WHEN sum(turnover_sum) <> 0
            THEN CAST(sum(gmp_sum) AS DOUBLE) / CAST(sum(turnover_sum) AS DOUBLE) END AS hold_rate
FROM stg GROUP BY venue_code, egm_description, fp
"""

MACHINE_ACTIVITY_SPAN = STAGING_ROWS + """
SELECT venue_code, egm_description, fp, min(bus_date) AS first_day, max(bus_date) AS last_day,
       count(DISTINCT bus_date) AS days_reported,
       CAST(date_diff('day', min(bus_date), max(bus_date)) + 1 AS INTEGER) AS span_days
FROM stg GROUP BY venue_code, egm_description, fp
"""

REPORTING_GAPS = STAGING_ROWS + """
, d AS (SELECT DISTINCT venue_code, egm_description, fp, bus_date FROM stg),
  p AS (SELECT *, lag(bus_date) OVER (PARTITION BY venue_code, egm_description, fp ORDER BY bus_date) AS prev
        FROM d)
SELECT venue_code, egm_description, fp, CAST(prev + 1 AS DATE) AS gap_start, CAST(bus_date - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev, bus_date) - 1 AS INTEGER) AS gap_days
FROM p WHERE date_diff('day', prev, bus_date) > 1
"""

LATE_ARRIVALS = STAGING_ROWS + """
SELECT ingested_at, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', bus_date, CAST(ingested_at AS DATE)) > 1) AS late_rows,
       CAST(max(date_diff('day', bus_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_lag_days
FROM stg GROUP BY ingested_at
"""

OUTLIER_ROWS = STAGING_ROWS + """
SELECT bus_date, venue_code, egm_description, fp, games_played_sum, turnover_sum, ingested_at
FROM stg WHERE games_played_sum > 1000000
"""

VENUE_WEEKDAY_PROFILE = STAGING_ROWS + """
, v AS (SELECT venue_code, bus_date, sum(turnover_sum) AS turnover, sum(games_played_sum) AS games
        FROM stg GROUP BY venue_code, bus_date)
SELECT venue_code, CAST(isodow(bus_date) AS INTEGER) AS weekday, count(*) AS days,
       CAST(avg(turnover) AS DOUBLE) AS avg_turnover, CAST(avg(games) AS DOUBLE) AS avg_games
FROM v GROUP BY 1, 2
"""

MACHINE_CHURN_BY_MONTH = STAGING_ROWS + """
, m AS (SELECT CAST(date_trunc('month', min(bus_date)) AS DATE) AS fm,
               CAST(date_trunc('month', max(bus_date)) AS DATE) AS lm
        FROM stg GROUP BY venue_code, egm_description, fp),
  months AS (SELECT CAST(unnest(generate_series(min(fm), max(lm), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT month,
       (SELECT count(*) FROM m WHERE fm = month) AS new_machines,
       (SELECT count(*) FROM m WHERE lm = month) AS last_seen,
       (SELECT count(*) FROM m WHERE fm <= month AND lm >= month) AS active
FROM months
"""

TITLE_SHARE_BY_MONTH = STAGING_ROWS + """
, t AS (SELECT CAST(date_trunc('month', bus_date) AS DATE) AS month, egm_description,
               sum(turnover_sum) AS turnover FROM stg GROUP BY 1, 2),
  mt AS (SELECT month, sum(turnover) AS total FROM t GROUP BY month)
SELECT t.month, egm_description, turnover,
       CASE WHEN total <> 0 THEN CAST(turnover AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM t JOIN mt USING (month)
"""

TOP_MACHINES_PER_VENUE = STAGING_ROWS + """
, r AS (SELECT venue_code, egm_description, fp, sum(gmp_sum) AS revenue
        FROM stg GROUP BY venue_code, egm_description, fp HAVING sum(gmp_sum) IS NOT NULL),
  k AS (SELECT *, row_number() OVER (PARTITION BY venue_code
          ORDER BY revenue DESC, egm_description, fp) AS rank_no FROM r)
SELECT venue_code, CAST(rank_no AS INTEGER) AS rank_no, egm_description, fp, revenue FROM k WHERE rank_no <= 5
"""

ROLLING_7DAY_VENUE_TURNOVER = STAGING_ROWS + """
, v AS (SELECT venue_code, bus_date, sum(turnover_sum) AS turnover FROM stg GROUP BY venue_code, bus_date)
SELECT a.venue_code, a.bus_date, sum(b.turnover) AS turnover_7d, CAST(count(*) AS INTEGER) AS days_in_window
FROM v a JOIN v b ON a.venue_code = b.venue_code AND b.bus_date BETWEEN a.bus_date - 6 AND a.bus_date
GROUP BY a.venue_code, a.bus_date
"""

CUMULATIVE_VENUE_TURNOVER = STAGING_ROWS + """
, v AS (SELECT venue_code, bus_date, sum(turnover_sum) AS t, sum(games_played_sum) AS g
        FROM stg GROUP BY venue_code, bus_date)
SELECT a.venue_code, a.bus_date, sum(b.t) AS cum_turnover, CAST(sum(b.g) AS BIGINT) AS cum_games
FROM v a JOIN v b ON a.venue_code = b.venue_code AND b.bus_date <= a.bus_date
GROUP BY a.venue_code, a.bus_date
"""

DAY_OVER_DAY_CHANGE = STAGING_ROWS + """
, d AS (SELECT bus_date, sum(turnover_sum) AS daily_turnover, sum(gmp_sum) AS daily_revenue
        FROM stg GROUP BY bus_date)
SELECT a.bus_date, a.daily_turnover, p.daily_turnover AS prev_turnover,
       a.daily_turnover - p.daily_turnover AS turnover_change,
       a.daily_revenue, p.daily_revenue AS prev_revenue, a.daily_revenue - p.daily_revenue AS revenue_change
FROM d a LEFT JOIN d p ON p.bus_date = a.bus_date - 1
"""

VENUE_MONTH_RANK = STAGING_ROWS + """
, m AS (SELECT CAST(date_trunc('month', bus_date) AS DATE) AS month, venue_code, sum(turnover_sum) AS turnover
        FROM stg GROUP BY 1, 2 HAVING sum(turnover_sum) IS NOT NULL)
SELECT month, venue_code, turnover,
       CAST(rank() OVER (PARTITION BY month ORDER BY turnover DESC) AS INTEGER) AS rank_no,
       CAST(count(*) OVER (PARTITION BY month) AS INTEGER) AS venues_in_month
FROM m
"""

ROLLUP_VENUE_MANUFACTURER = STAGING_ROWS + """
SELECT 'venue_manufacturer' AS level, venue_code, manufacturer, sum(turnover_sum) AS turnover,
       sum(gmp_sum) AS revenue, CAST(sum(games_played_sum) AS BIGINT) AS games
FROM stg GROUP BY venue_code, manufacturer
UNION ALL
SELECT 'venue', venue_code, NULL, sum(turnover_sum), sum(gmp_sum), CAST(sum(games_played_sum) AS BIGINT)
FROM stg GROUP BY venue_code
UNION ALL
SELECT 'total', NULL, NULL, sum(turnover_sum), sum(gmp_sum), CAST(sum(games_played_sum) AS BIGINT) FROM stg
"""

TITLE_PERFORMANCE = STAGING_ROWS + """
SELECT egm_description, count(DISTINCT (venue_code, fp)) AS machines, count(DISTINCT venue_code) AS venues,
       count(*) AS machine_day_rows, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue,
       CASE WHEN count(turnover_sum) > 0
            THEN CAST(sum(turnover_sum) AS DOUBLE) / count(turnover_sum) END AS avg_daily_turnover
FROM stg GROUP BY egm_description
"""

MART_RECONCILIATION = STAGING_ROWS + """
SELECT 'staging' AS source, CAST(sum(turnover_sum) AS DECIMAL(38,6)) AS total_turnover,
       CAST(sum(gmp_sum) AS DECIMAL(38,6)) AS total_revenue, CAST(sum(games_played_sum) AS BIGINT) AS total_games
FROM stg
UNION ALL SELECT 'venue_turnover', CAST(sum(turnover_sum) AS DECIMAL(38,6)), NULL,
       CAST(sum(games_played_sum) AS BIGINT) FROM stg
UNION ALL SELECT 'egm_revenue_by_venue', CAST(sum(turnover_sum) AS DECIMAL(38,6)),
       CAST(sum(gmp_sum) AS DECIMAL(38,6)), CAST(sum(games_played_sum) AS BIGINT) FROM stg
UNION ALL SELECT 'daily_summary', CAST(sum(turnover_sum) AS DECIMAL(38,6)),
       CAST(sum(gmp_sum) AS DECIMAL(38,6)), CAST(sum(games_played_sum) AS BIGINT) FROM stg
"""

FP_PADDING_VARIANTS = r"""
WITH c AS (SELECT venue_code, fp, count(*) AS row_count,
                  CASE WHEN regexp_matches(fp, '^0+$') THEN '0' ELSE regexp_replace(fp, '^0+', '') END AS stripped
           FROM machine_days GROUP BY venue_code, fp)
SELECT venue_code, fp, stripped, row_count FROM c
WHERE (venue_code, stripped) IN (SELECT venue_code, stripped FROM c GROUP BY 1, 2 HAVING count(*) >= 2)
"""

KEY_TEXT_VARIANTS = r"""
WITH v AS (
  SELECT 'venue_code' AS column_name, venue_code AS variant, count(*) AS row_count
    FROM machine_days WHERE venue_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'egm_description', egm_description, count(*)
    FROM machine_days WHERE egm_description IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'manufacturer', manufacturer, count(*)
    FROM machine_days WHERE manufacturer IS NOT NULL GROUP BY 2
), n AS (
  SELECT *, lower(regexp_replace(nfc_normalize(variant), '^\s+|\s+$', '', 'g')) AS normalized FROM v
)
SELECT column_name, normalized, variant, row_count FROM n
WHERE (column_name, normalized) IN (SELECT column_name, normalized FROM n GROUP BY 1, 2 HAVING count(*) >= 2)
"""

MANUFACTURER_CONFLICTS = r"""
SELECT venue_code, egm_description,
       list_sort(list(DISTINCT manufacturer) FILTER (WHERE manufacturer IS NOT NULL))
         || CASE WHEN bool_or(manufacturer IS NULL) THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END AS manufacturers,
       count(*) AS row_count
FROM machine_days GROUP BY venue_code, egm_description
HAVING count(DISTINCT manufacturer) + CAST(bool_or(manufacturer IS NULL) AS INTEGER) >= 2
"""

DATE_SPELLING_COLLISIONS = STAGING_ROWS + """
, k AS (SELECT CASE WHEN year(d1) >= 1 THEN d1 END AS day, venue_code, egm_description, fp, bus_date AS raw_date
        FROM md_dates)
SELECT day AS bus_date, venue_code, egm_description, fp, count(*) AS spellings, list_sort(list(raw_date)) AS raw_dates
FROM k GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""
