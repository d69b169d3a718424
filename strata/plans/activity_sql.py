"""Reference SQL (DuckDB dialect) for the activity queries; see logs_sql."""

from strata.plans.logs_sql import LOG_RECORDS

ACTIVITY_CUBE = LOG_RECORDS + """
SELECT CAST(v.ts AS DATE) AS day, v.download_id, v.retrieval_stage, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (v.retrieval_stage = 'api_client.rb' AND strpos(v.rest, 'Failed request') > 0
                             AND (strpos(v.rest, 'http://') > 0 OR strpos(v.rest, 'https://') > 0)) AS BIGINT) AS n_failed,
       CAST(count(DISTINCT m.repo) AS BIGINT) AS n_repos
FROM valid v LEFT JOIN mentions m USING (file, line_no)
GROUP BY CUBE (CAST(v.ts AS DATE), v.download_id, v.retrieval_stage)
HAVING count(*) > 0
"""

LOG_MESSAGE_TEMPLATES = LOG_RECORDS + """
SELECT retrieval_stage, template, CAST(count(*) AS BIGINT) AS n, min(ts) AS first_seen, max(ts) AS last_seen FROM (
  SELECT file, line_no, retrieval_stage, any_value(ts) AS ts,
         string_agg(CASE WHEN 50 * same >= total THEN word ELSE '*' END, ' ' ORDER BY pos) AS template
  FROM (
    SELECT w.*, count(*) OVER (PARTITION BY retrieval_stage, pos, word) AS same, t.total
    FROM (SELECT file, line_no, retrieval_stage, ts, unnest(string_split(rest, ' ')) AS word,
                 generate_subscripts(string_split(rest, ' '), 1) AS pos FROM valid) w
    JOIN (SELECT retrieval_stage, count(*) AS total FROM valid GROUP BY 1) t USING (retrieval_stage))
  GROUP BY file, line_no, retrieval_stage)
GROUP BY retrieval_stage, template
"""
