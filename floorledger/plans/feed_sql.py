"""DuckDB SQL stating the expected results of the landed-file jobs, written independently.

Records are split with ``regexp_extract_all`` over the record prefixed by a comma, each
match being a comma followed by a quoted or an unquoted field; the Spark jobs instead
split at commas followed by an even number of quotes. Views: ``feed_files``,
``feed_records`` and ``machine_days``.
"""

_REQUIRED = "['bus_date', 'venue_code', 'egm_description', 'manufacturer', 'fp', 'turnover_sum', 'gmp_sum', 'games_played_sum']"

# Field texts that load as NULL.
_NA = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_NUMBER = r"'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'"


def _fields(text: str) -> str:
    return (
        f"""list_transform(regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1),"""
        """ lambda x: CASE WHEN regexp_matches(x, '^"(?s:.*)"$') THEN replace(x[2:-2], '""', '"') ELSE x END)"""
    )


def date_of(text: str) -> str:
    """DuckDB expression: the business date of a text, NULL when it is not a real date."""
    d0 = (
        rf"regexp_replace(regexp_replace(regexp_replace({text}, '^\s+|\s+$', '', 'g'), "
        rf"'(?:[Tt]|\s+)\d{{1,2}}:\d{{2}}(?::\d{{2}}(?:[.,]\d{{1,9}})?)?$', ''), '^\s+|\s+$', '', 'g')"
    )
    return rf"""(SELECT CASE WHEN year(d) >= 1 THEN d END FROM (SELECT CAST(CASE
     WHEN regexp_matches(d0, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}$') THEN try_strptime(d0, '%Y-%m-%d')
     WHEN regexp_matches(d0, '^\d{{4}}/\d{{1,2}}/\d{{1,2}}$') THEN try_strptime(d0, '%Y/%m/%d')
     WHEN regexp_matches(d0, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN try_strptime(d0, '%m/%d/%Y')
     WHEN regexp_matches(d0, '^\d{{8}}$') THEN try_strptime(d0, '%Y%m%d')
     WHEN regexp_matches(d0, '^[A-Za-z]{{3}}\s+\d{{1,2}},\s*\d{{4}}$')
       THEN try_strptime(regexp_replace(d0, '\s+', ' ', 'g'), '%b %d, %Y')
     END AS DATE) AS d FROM (SELECT {d0} AS d0)))"""


def _na(v: str) -> str:
    return f"CASE WHEN {v} IN ({_NA}) THEN NULL ELSE {v} END"


def _pick(col: str) -> str:
    pos = f"list_position(header_columns, '{col}')"
    return _na(f"CASE WHEN {pos} > 0 THEN fields[{pos}] END") + f" AS {col}"


# Headers, split records, and parsed records of every file: CTEs hdr, recs, allparsed.
FEED_BASE = f"""
WITH hdr AS (
  SELECT file_id, file_name, arrived_at, header_columns,
         list_filter({_REQUIRED}, lambda c: NOT coalesce(list_contains(header_columns, c), false)) AS missing_columns,
         CAST(len(header_columns) AS INTEGER) AS header_fields
  FROM (SELECT *, list_transform({_fields("CASE WHEN starts_with(header, chr(65279)) THEN header[2:] ELSE header END")},
                                 lambda y: regexp_replace(y, '^\\s+|\\s+$', '', 'g')) AS header_columns
        FROM feed_files)
), recs AS (
  SELECT file_id, record_no, {_fields("record")} AS fields
  FROM feed_records WHERE NOT regexp_matches(record, '^[ \\t]*$')
), allparsed AS (
  SELECT r.file_id, r.record_no, h.file_name, h.arrived_at, h.header_fields, len(h.missing_columns) = 0 AS header_ok,
         CAST(len(fields) AS INTEGER) AS n_fields,
         {", ".join(_pick(c) for c in ["bus_date", "venue_code", "egm_description", "manufacturer", "fp", "turnover_sum", "gmp_sum", "games_played_sum"])}
  FROM recs r JOIN hdr h USING (file_id)
), parsed AS (SELECT * FROM allparsed WHERE header_ok)
"""

PARSE_FEED_RECORDS = FEED_BASE + """
SELECT file_id, record_no, bus_date, venue_code, egm_description, manufacturer, fp, turnover_sum, gmp_sum,
       games_played_sum, n_fields FROM parsed
"""

FEED_HEADER_CHECK = FEED_BASE + """
SELECT file_id, header_columns, missing_columns, len(missing_columns) = 0 AS header_ok FROM hdr
"""

FEED_MALFORMED_RECORDS = FEED_BASE + """
SELECT file_id, record_no, n_fields, header_fields,
       CASE WHEN n_fields > header_fields THEN 'long' ELSE 'short' END AS kind
FROM allparsed WHERE n_fields <> header_fields
"""

FEED_NULL_KEYS = FEED_BASE + """
SELECT file_id, record_no,
       list_filter([CASE WHEN bus_date IS NULL THEN 'bus_date' END, CASE WHEN venue_code IS NULL THEN 'venue_code' END,
                    CASE WHEN egm_description IS NULL THEN 'egm_description' END, CASE WHEN fp IS NULL THEN 'fp' END],
                   lambda x: x IS NOT NULL) AS null_columns
FROM parsed WHERE bus_date IS NULL OR venue_code IS NULL OR egm_description IS NULL OR fp IS NULL
"""

FEED_DUPLICATE_KEYS = FEED_BASE + """
SELECT file_id, bus_date, venue_code, egm_description, fp, count(*) AS occurrences
FROM parsed WHERE bus_date IS NOT NULL AND venue_code IS NOT NULL AND egm_description IS NOT NULL AND fp IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

_ACCEPTANCE = """
, stats AS (
  SELECT h.file_id, len(h.missing_columns) = 0 AS header_ok,
         (SELECT count(*) FROM allparsed a WHERE a.file_id = h.file_id) AS data_rows,
         (SELECT count(*) FROM allparsed a WHERE a.file_id = h.file_id AND a.n_fields > a.header_fields) AS long_n,
         (SELECT count(*) FROM allparsed a WHERE a.file_id = h.file_id AND
            (bus_date IS NULL OR venue_code IS NULL OR egm_description IS NULL OR fp IS NULL)) AS null_n,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM allparsed a WHERE a.file_id = h.file_id
            AND bus_date IS NOT NULL AND venue_code IS NOT NULL AND egm_description IS NOT NULL AND fp IS NOT NULL
            GROUP BY bus_date, venue_code, egm_description, fp HAVING count(*) > 1)) AS dup_n
  FROM hdr h
), acc AS (
  SELECT file_id, data_rows,
         CASE WHEN long_n > 0 THEN 'extra_fields' WHEN NOT header_ok THEN 'missing_columns'
              WHEN null_n > 0 THEN 'null_key' WHEN dup_n > 0 THEN 'duplicate_key' END AS reason,
         long_n, null_n, dup_n
  FROM stats
)
"""

FEED_FILE_ACCEPTANCE = FEED_BASE + _ACCEPTANCE + """
SELECT file_id, data_rows, reason IS NULL AS accepted, reason,
       CAST(CASE reason WHEN 'extra_fields' THEN long_n WHEN 'null_key' THEN null_n
            WHEN 'duplicate_key' THEN dup_n ELSE 0 END AS BIGINT) AS bad_records
FROM acc
"""

FEED_LOAD_PREVIEW = FEED_BASE + _ACCEPTANCE + """
, stored AS (SELECT DISTINCT bus_date, venue_code, egm_description, fp FROM machine_days)
SELECT a.file_id, a.data_rows AS csv_rows,
       count(*) FILTER (WHERE p.record_no IS NOT NULL AND s.fp IS NULL) AS would_insert,
       a.data_rows - count(*) FILTER (WHERE p.record_no IS NOT NULL AND s.fp IS NULL) AS would_update,
       (SELECT count(*) FROM machine_days) + count(*) FILTER (WHERE p.record_no IS NOT NULL AND s.fp IS NULL) AS total_after
FROM acc a LEFT JOIN parsed p ON p.file_id = a.file_id
LEFT JOIN stored s ON s.bus_date = p.bus_date AND s.venue_code = p.venue_code
     AND s.egm_description = p.egm_description AND s.fp = p.fp
WHERE a.reason IS NULL
GROUP BY a.file_id, a.data_rows
"""

FEED_FILE_PROFILE = FEED_BASE + f"""
, typed AS (SELECT *, {date_of("bus_date")} AS day FROM parsed)
SELECT h.file_id, count(t.file_id) AS data_rows, min(day) AS min_date, max(day) AS max_date,
       count(t.file_id) FILTER (WHERE day IS NULL) AS invalid_dates,
       count(t.file_id) FILTER (WHERE date_diff('day', day, CAST(t.arrived_at AS DATE)) > 1) AS late_rows,
       coalesce(CAST(sum(CAST(turnover_sum IS NULL AS INTEGER) + CAST(gmp_sum IS NULL AS INTEGER)
                + CAST(games_played_sum IS NULL AS INTEGER)) FILTER (WHERE t.file_id IS NOT NULL) AS BIGINT), 0) AS null_measures,
       count(DISTINCT venue_code) AS venues
FROM (SELECT file_id FROM hdr WHERE len(missing_columns) = 0) h LEFT JOIN typed t USING (file_id) GROUP BY h.file_id
"""

SAFE_CAST_TO_DATE = FEED_BASE + f"""
, t AS (SELECT bus_date AS raw_text FROM machine_days UNION SELECT bus_date FROM parsed)
SELECT raw_text, {date_of("raw_text")} AS parsed FROM t WHERE raw_text IS NOT NULL
"""

CAST_GAMES_PLAYED = FEED_BASE + f"""
, t AS (SELECT games_played_sum AS raw_text FROM machine_days UNION SELECT games_played_sum FROM parsed),
  s AS (SELECT raw_text, regexp_replace(raw_text, '^\\s+|\\s+$', '', 'g') AS v FROM t WHERE raw_text IS NOT NULL)
SELECT raw_text, CASE WHEN regexp_matches(v, {_NUMBER}) THEN CAST(try_cast(v AS DECIMAL(38,0)) AS BIGINT) END AS games,
       regexp_matches(v, {_NUMBER}) AS ok
FROM s
"""

CAST_MONEY = FEED_BASE + f"""
, t AS (SELECT turnover_sum AS raw_text FROM machine_days UNION SELECT gmp_sum FROM machine_days
        UNION SELECT turnover_sum FROM parsed UNION SELECT gmp_sum FROM parsed),
  s AS (SELECT raw_text, regexp_replace(raw_text, '^\\s+|\\s+$', '', 'g') AS v FROM t WHERE raw_text IS NOT NULL)
SELECT raw_text, CASE WHEN regexp_matches(v, {_NUMBER}) THEN try_cast(v AS DECIMAL(28,6)) END AS amount,
       regexp_matches(v, {_NUMBER}) AS ok
FROM s
"""

STREAM_REJECT_QUARANTINE = FEED_BASE + _ACCEPTANCE + """
SELECT r.file_id, f.file_name, r.record_no, r.record, a.reason
FROM feed_records r JOIN acc a USING (file_id) JOIN feed_files f USING (file_id)
WHERE a.reason IS NOT NULL
"""
