"""DuckDB SQL stating the expected results of the loading jobs, written independently.

Files are applied in (arrived_at, file_id) order. For each key sent by accepted files,
the first sender inserts when the key is not in ``machine_days`` and the last sender
supplies the final values.
"""

from floorledger.plans.feed_sql import _ACCEPTANCE, FEED_BASE

_KEY = "bus_date, venue_code, egm_description, fp"

_ORDERED = FEED_BASE + _ACCEPTANCE + f"""
, ord AS (SELECT f.file_id, f.arrived_at, a.reason, a.data_rows FROM feed_files f JOIN acc a USING (file_id)),
  sent AS (SELECT p.*, o.arrived_at AS arr FROM parsed p JOIN ord o USING (file_id) WHERE o.reason IS NULL),
  stored AS (SELECT DISTINCT {_KEY} FROM machine_days),
  k AS (SELECT s.*,
          row_number() OVER (PARTITION BY s.bus_date, s.venue_code, s.egm_description, s.fp ORDER BY arr, file_id) AS rn_first,
          row_number() OVER (PARTITION BY s.bus_date, s.venue_code, s.egm_description, s.fp ORDER BY arr DESC, file_id DESC) AS rn_last,
          t.fp IS NOT NULL AS was_stored
        FROM sent s LEFT JOIN stored t USING ({_KEY})),
  ins AS (SELECT file_id, count(*) FILTER (WHERE rn_first = 1 AND NOT was_stored) AS inserted FROM k GROUP BY file_id),
  outc AS (SELECT o.file_id, o.arrived_at, o.reason, o.data_rows,
                  CASE WHEN o.reason IS NULL THEN coalesce(i.inserted, 0) END AS inserted
           FROM ord o LEFT JOIN ins i USING (file_id))
"""

LOAD_FEED_SEQUENCE = _ORDERED + """
SELECT file_id, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, reason, data_rows AS csv_rows,
       inserted, CASE WHEN reason IS NULL THEN data_rows - inserted END AS updated,
       CASE WHEN reason IS NULL THEN (SELECT count(*) FROM machine_days)
            + sum(coalesce(inserted, 0)) OVER (ORDER BY arrived_at, file_id ROWS UNBOUNDED PRECEDING) END AS total_in_table
FROM outc
"""

RAW_AFTER_FEED = _ORDERED + f"""
SELECT m.* FROM machine_days m ANTI JOIN (SELECT DISTINCT {_KEY} FROM sent) s USING ({_KEY})
UNION ALL
SELECT bus_date, venue_code, egm_description, manufacturer, fp, turnover_sum, gmp_sum, games_played_sum,
       CAST(arr AS TIMESTAMP) AS ingested_at
FROM k WHERE rn_last = 1
"""

_FIRST_FILE = _ORDERED + """
, first_file AS (SELECT file_id FROM ord WHERE reason IS NULL ORDER BY arrived_at, file_id LIMIT 1),
  one AS (SELECT o.data_rows, o.inserted FROM outc o JOIN first_file USING (file_id))
"""

LOAD_FEED_FILE = _FIRST_FILE + """
SELECT data_rows AS csv_rows, inserted, data_rows - inserted AS updated,
       (SELECT count(*) FROM machine_days) + inserted AS total_in_table FROM one
"""

REPLAY_FEED_FILE = _FIRST_FILE + """
SELECT 1 AS load_round, data_rows AS csv_rows, inserted, data_rows - inserted AS updated,
       (SELECT count(*) FROM machine_days) + inserted AS total_in_table FROM one
UNION ALL
SELECT 2, data_rows, 0, data_rows, (SELECT count(*) FROM machine_days) + inserted FROM one
"""

CORRECTION_AUDIT = FEED_BASE + _ACCEPTANCE + f"""
, sent AS (SELECT p.file_id, f.arrived_at, p.* EXCLUDE (file_id, arrived_at)
           FROM parsed p JOIN acc a USING (file_id) JOIN feed_files f USING (file_id) WHERE a.reason IS NULL),
  versions AS (
    SELECT file_id, arrived_at, {_KEY}, manufacturer, turnover_sum, gmp_sum, games_played_sum FROM sent
    UNION ALL
    SELECT NULL, NULL, {_KEY}, manufacturer, turnover_sum, gmp_sum, games_played_sum
    FROM machine_days m SEMI JOIN (SELECT DISTINCT {_KEY} FROM sent) s USING ({_KEY})),
  w AS (SELECT *,
          row_number() OVER k AS n,
          lag(manufacturer) OVER k AS old_manufacturer, lag(turnover_sum) OVER k AS old_turnover_sum,
          lag(gmp_sum) OVER k AS old_gmp_sum, lag(games_played_sum) OVER k AS old_games_played_sum
        FROM versions
        WINDOW k AS (PARTITION BY {_KEY} ORDER BY arrived_at ASC NULLS FIRST, file_id ASC NULLS FIRST))
SELECT file_id, {_KEY}, old_manufacturer, manufacturer AS new_manufacturer, old_turnover_sum,
       turnover_sum AS new_turnover_sum, old_gmp_sum, gmp_sum AS new_gmp_sum, old_games_played_sum,
       games_played_sum AS new_games_played_sum,
       (manufacturer IS DISTINCT FROM old_manufacturer OR turnover_sum IS DISTINCT FROM old_turnover_sum
        OR gmp_sum IS DISTINCT FROM old_gmp_sum OR games_played_sum IS DISTINCT FROM old_games_played_sum) AS changed
FROM w WHERE file_id IS NOT NULL AND n > 1
"""
