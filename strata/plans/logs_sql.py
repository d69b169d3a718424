"""Reference SQL (DuckDB dialect) for the log queries, over views named after
the raw tables.  Tests run these in DuckDB and compare with the Spark jobs."""

# Distinct lines with one trailing CR removed, split into the four parts and
# the stage/message pair; ts is the UTC instant of an accepted time text.
LOG_RECORDS = r"""
WITH lines AS (
  SELECT DISTINCT file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
  FROM crawler_log
),
parts AS (
  SELECT file, line_no, value,
         regexp_matches(value, '(?s)^(.*?)(?:, | -- )(.*?)(?:, | -- )(.*?)(?:, | -- )(.*)$') AS four,
         regexp_extract(value, '(?s)^(.*?)(?:, | -- )(.*?)(?:, | -- )(.*?)(?:, | -- )(.*)$',
                        ['lvl', 'tt', 'cli', 'tail']) AS p
  FROM lines WHERE length(value) > 0
),
pieces AS (
  SELECT file, line_no, value,
         four AND strpos(p.tail, ': ') > 0 AS five,
         p.lvl AS debug_level, p.tt AS time_text, p.cli AS download_id,
         split_part(p.tail, ': ', 1) AS retrieval_stage,
         substr(p.tail, strpos(p.tail, ': ') + 2) AS rest
  FROM parts
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
      THEN try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S')
           - to_minutes(CAST(
               CASE WHEN length(time_text) = 20 THEN 0
                    ELSE (CASE WHEN substr(time_text, 20, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(time_text, 21, 2) AS INTEGER) * 60
                            + coalesce(TRY_CAST(right(replace(substr(time_text, 23), ':', ''), 2) AS INTEGER), 0))
               END AS BIGINT))
    END AS ts
  FROM pieces
),
records AS (
  SELECT file, line_no, value, five, time_text,
         CASE WHEN five AND ts IS NOT NULL THEN debug_level END AS debug_level,
         CASE WHEN five AND ts IS NOT NULL THEN ts END AS ts,
         CASE WHEN five AND ts IS NOT NULL THEN download_id END AS download_id,
         CASE WHEN five AND ts IS NOT NULL THEN retrieval_stage END AS retrieval_stage,
         CASE WHEN five AND ts IS NOT NULL THEN rest END AS rest
  FROM timed
),
valid AS (
  SELECT file, line_no, CAST(ts AS DATE) AS log_date, debug_level, ts, download_id, retrieval_stage, rest
  FROM records WHERE rest IS NOT NULL AND ts IS NOT NULL
),
keyed AS (
  SELECT *,
    CASE WHEN strpos(rest, 'codehub.example/repos/') > 0 THEN
           regexp_replace(split_part(split_part(substr(rest, strpos(rest, 'codehub.example/repos/') + 22),
                                                'codehub.example/repos/', 1), '?', 1), '/+$', '')
    END AS url_part,
    string_split(rest, ' ') AS toks,
    coalesce(list_position(string_split(rest, ' '), 'Repo'), 0) AS repo_pos
  FROM valid
  WHERE strpos(rest, 'Repo') > 0
     OR ((strpos(rest, 'http://') > 0 OR strpos(rest, 'https://') > 0) AND strpos(rest, 'codehub.example/repos') > 0)
),
mentions AS (
  SELECT file, line_no, download_id, ts, debug_level, retrieval_stage, rest, repo FROM (
    SELECT *, nullif(CASE
        WHEN url_part IS NOT NULL THEN
          CASE WHEN strpos(url_part, '/') = 0 THEN url_part
               ELSE split_part(url_part, '/', 1) || '/' || split_part(url_part, '/', 2) END
        WHEN repo_pos = 0 THEN toks[1]
        ELSE toks[repo_pos + 1] END, '') AS repo
    FROM keyed)
  WHERE repo IS NOT NULL
),
http AS (
  SELECT * FROM valid
  WHERE retrieval_stage = 'api_client.rb' AND (strpos(rest, 'http://') > 0 OR strpos(rest, 'https://') > 0)
)
"""

LOG_NONEMPTY_LINES = LOG_RECORDS + "SELECT file, line_no, value FROM lines WHERE length(value) > 0"
LOG_PARSE_STRICT = LOG_RECORDS + (
    "SELECT file, line_no, debug_level, ts, download_id, retrieval_stage, rest FROM records"
)
LOG_LINE_COUNT = LOG_RECORDS + "SELECT CAST(count(*) AS BIGINT) AS n FROM lines WHERE length(value) > 0"
LOG_LEVEL_COUNTS = LOG_RECORDS + "SELECT debug_level, CAST(count(*) AS BIGINT) AS n FROM valid GROUP BY 1"
LOG_STAGE_COUNTS = LOG_RECORDS + "SELECT retrieval_stage, CAST(count(*) AS BIGINT) AS n FROM valid GROUP BY 1"
LOG_STAGE_REPO_ROW_COUNT = LOG_RECORDS + (
    "SELECT CAST(count(*) AS BIGINT) AS n FROM valid WHERE retrieval_stage = 'api_client.rb' "
    "AND (strpos(rest, 'Repo') > 0 OR strpos(rest, 'repos') > 0)"
)
LOG_HTTP_REQUESTS = LOG_RECORDS + (
    "SELECT file, line_no, debug_level, ts, download_id, retrieval_stage, rest FROM http"
)
LOG_REPO_MENTIONS = LOG_RECORDS + "SELECT * FROM mentions"
CLIENT_REQUEST_COUNTS = LOG_RECORDS + (
    "SELECT download_id, CAST(count(*) AS BIGINT) AS n_requests, "
    "CAST(count(*) FILTER (WHERE strpos(rest, 'Failed request') > 0) AS BIGINT) AS n_failed FROM http GROUP BY 1"
)
CLIENT_FAILURE_RATES = LOG_RECORDS + (
    "SELECT download_id, CAST(count(*) AS BIGINT) AS n_requests, "
    "CAST(count(*) FILTER (WHERE strpos(rest, 'Failed request') > 0) AS BIGINT) AS n_failed, "
    "count(*) FILTER (WHERE strpos(rest, 'Failed request') > 0) / count(*) AS failure_rate FROM http GROUP BY 1"
)
LOG_HOURLY_ACTIVITY = LOG_RECORDS + (
    "SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n FROM valid GROUP BY 1"
)
REPO_ACTIVITY_COUNTS = LOG_RECORDS + "SELECT repo, CAST(count(*) AS BIGINT) AS n FROM mentions GROUP BY 1"
CLIENT_DISTINCT_REPOS = LOG_RECORDS + (
    "SELECT 'crawler-13' AS client, CAST(count(DISTINCT repo) FILTER (WHERE download_id = 'crawler-13') AS BIGINT) AS n "
    "FROM mentions"
)
TOP_CLIENT_HTTP = LOG_RECORDS + (
    "SELECT download_id, CAST(count(*) AS BIGINT) AS n FROM http GROUP BY 1 ORDER BY n DESC, download_id LIMIT 1"
)
TOP_CLIENT_FAILED = LOG_RECORDS + (
    "SELECT download_id, CAST(count(*) AS BIGINT) AS n FROM http WHERE strpos(rest, 'Failed request') > 0 "
    "GROUP BY 1 ORDER BY n DESC, download_id LIMIT 1"
)
TOP_REPO = LOG_RECORDS + "SELECT repo, CAST(count(*) AS BIGINT) AS n FROM mentions GROUP BY 1 ORDER BY n DESC, repo LIMIT 1"
LOG_QUARANTINE_REPORT = LOG_RECORDS + """
, reasons AS (
  SELECT CASE WHEN length(l.value) = 0 THEN 'empty'
              WHEN NOT coalesce(t.five, false) THEN 'fields'
              WHEN t.ts IS NULL THEN 'time' ELSE 'ok' END AS reason
  FROM lines l LEFT JOIN timed t USING (file, line_no)
)
SELECT r.reason, CAST(count(x.reason) AS BIGINT) AS n
FROM (VALUES ('empty'), ('fields'), ('time'), ('ok')) r(reason) LEFT JOIN reasons x USING (reason)
GROUP BY 1
"""
FAILED_STATUS_COUNTS = LOG_RECORDS + (
    "SELECT download_id, TRY_CAST(nullif(regexp_extract(rest, 'Status code: ([0-9]+)', 1), '') AS INTEGER) AS status, "
    "CAST(count(*) AS BIGINT) AS n FROM http WHERE strpos(rest, 'Failed request') > 0 GROUP BY 1, 2"
)
DAILY_CLIENT_ACTIVITY = LOG_RECORDS + (
    "SELECT download_id, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_records, "
    "CAST(count(*) FILTER (WHERE retrieval_stage = 'api_client.rb' AND (strpos(rest, 'http://') > 0 OR "
    "strpos(rest, 'https://') > 0) AND strpos(rest, 'Failed request') > 0) AS BIGINT) AS n_failed FROM valid GROUP BY 1, 2"
)
REPO_DAILY_ACTIVITY = LOG_RECORDS + (
    "SELECT repo, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n, "
    "CAST(count(*) FILTER (WHERE strpos(rest, 'Failed') > 0) AS BIGINT) AS n_failed FROM mentions GROUP BY 1, 2"
)
LATE_LINE_REPORT = LOG_RECORDS + """
, days AS (
  SELECT file, ts, try_strptime(nullif(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d') AS day_start
  FROM valid
)
SELECT file, CAST(count(*) AS BIGINT) AS n_late, CAST(max(epoch(day_start) - epoch(ts)) AS BIGINT) AS max_lag_seconds
FROM days WHERE day_start IS NOT NULL AND ts < day_start GROUP BY 1
"""
API_QUOTA_LOW_POINTS = LOG_RECORDS + """
SELECT download_id, date_trunc('hour', ts) AS window_start,
       CAST(min(CAST(regexp_extract(rest, 'Remaining: ([0-9]+)', 1) AS DECIMAL(38,0))) AS BIGINT) AS min_remaining,
       CAST(count(*) AS BIGINT) AS n
FROM valid
WHERE retrieval_stage = 'api_client.rb' AND regexp_matches(rest, 'Remaining: [0-9]')
GROUP BY 1, 2
"""
STREAM_RETRY_SUCCESS = LOG_RECORDS + r"""
, requests AS (
  SELECT file, line_no, download_id, ts, regexp_extract(rest, 'codehub\.example/([^?, ]*)', 1) AS path, strpos(rest, 'Failed request') > 0 AS failed
  FROM valid WHERE retrieval_stage = 'api_client.rb' AND (strpos(rest, 'http://') > 0 OR strpos(rest, 'https://') > 0) AND path <> ''
    AND ts >= try_strptime(regexp_extract(file, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '%Y-%m-%d') - INTERVAL 4 DAY
)
SELECT f.file, f.line_no, f.download_id, f.path, f.ts, min(s.ts) AS success_ts FROM requests f LEFT JOIN requests s
  ON s.path = f.path AND NOT s.failed AND s.ts > f.ts AND s.ts <= f.ts + INTERVAL 6 HOUR
WHERE f.failed GROUP BY ALL
"""
