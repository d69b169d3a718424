"""Reference SQL (DuckDB dialect) for the catalog queries; see logs_sql."""

from strata.plans.logs_sql import LOG_RECORDS

# Catalog lines split at every comma; dates parsed from the whole field; the
# zero date is kept as NULL; \N and empty text become NULL.
CATALOG_ROWS = r"""
, cat_lines AS (
  SELECT file, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
  FROM repo_catalog_csv
),
cat_split AS (
  SELECT file, line_no, string_split(value, ',') AS f FROM cat_lines WHERE length(value) > 0
),
cat_typed AS (
  SELECT file, line_no, f,
    CASE WHEN regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS created_at,
    CASE WHEN regexp_matches(f[9], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(f[9], '%Y-%m-%d %H:%M:%S') END AS updated_at
  FROM cat_split WHERE len(f) >= 9
),
cat_kept AS (
  SELECT file, line_no,
    nullif(nullif(f[1], '\N'), '') AS id, nullif(nullif(f[2], '\N'), '') AS url,
    nullif(nullif(f[3], '\N'), '') AS owner_id, nullif(nullif(f[4], '\N'), '') AS name,
    nullif(nullif(f[5], '\N'), '') AS language, created_at,
    nullif(nullif(f[7], '\N'), '') AS forked_from, nullif(nullif(f[8], '\N'), '') AS deleted, updated_at
  FROM cat_typed
  WHERE (created_at IS NOT NULL OR f[6] = '0000-00-00 00:00:00')
    AND (updated_at IS NOT NULL OR f[9] = '0000-00-00 00:00:00')
),
cat_keyed AS (
  SELECT *,
    CASE WHEN strpos(url, 'codehub.example/repos/') > 0 THEN
      regexp_replace(split_part(split_part(substr(url, strpos(url, 'codehub.example/repos/') + 22),
                                           'codehub.example/repos/', 1), '?', 1), '/+$', '') END AS url_part,
    string_split(url, ' ') AS toks,
    coalesce(list_position(string_split(url, ' '), 'Repo'), 0) AS repo_pos
  FROM cat_kept
),
catalog AS (
  SELECT file, line_no, id, url, owner_id, name, language, created_at, forked_from, deleted, updated_at,
    nullif(CASE
      WHEN url_part IS NOT NULL THEN
        CASE WHEN strpos(url_part, '/') = 0 THEN url_part
             ELSE split_part(url_part, '/', 1) || '/' || split_part(url_part, '/', 2) END
      WHEN repo_pos = 0 THEN toks[1]
      ELSE toks[repo_pos + 1] END, '') AS repo
  FROM cat_keyed
),
current_catalog AS (
  SELECT id, url, owner_id, name, language, created_at, forked_from, deleted, updated_at, repo, file, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, file DESC, line_no DESC) AS rn
        FROM catalog) WHERE rn = 1
),
joined AS (
  SELECT c.repo, c.file AS cat_file, c.line_no AS cat_line_no, c.id, c.name, c.language, c.deleted,
         m.file AS log_file, m.line_no AS log_line_no, m.download_id, m.ts, m.rest
  FROM catalog c JOIN mentions m ON c.repo = m.repo
)
"""

_BASE = LOG_RECORDS + CATALOG_ROWS

CATALOG_LOAD = _BASE + "SELECT * FROM catalog"
CATALOG_LATEST_UPSERT = _BASE + "SELECT * FROM current_catalog"
CATALOG_LOG_JOIN = _BASE + "SELECT * FROM joined"
CATALOG_JOIN_REPORT = _BASE + (
    "SELECT CAST(count(*) AS BIGINT) AS n_joined, "
    "CAST(count(*) FILTER (WHERE strpos(rest, 'Failed') > 0) AS BIGINT) AS n_failed FROM joined"
)
LANGUAGE_ACTIVITY = _BASE + (
    "SELECT language, CAST(count(*) AS BIGINT) AS n_joined, "
    "CAST(count(*) FILTER (WHERE strpos(rest, 'Failed') > 0) AS BIGINT) AS n_failed FROM joined GROUP BY 1"
)
UNKNOWN_REPO_MENTIONS = _BASE + (
    "SELECT repo, CAST(count(*) AS BIGINT) AS n FROM mentions "
    "WHERE repo NOT IN (SELECT repo FROM catalog WHERE repo IS NOT NULL) GROUP BY 1"
)
CATALOG_REPOS_WITHOUT_ACTIVITY = _BASE + (
    "SELECT id, repo, deleted FROM current_catalog "
    "WHERE repo IS NOT NULL AND repo NOT IN (SELECT repo FROM mentions)"
)
CATALOG_FORK_COUNTS = _BASE + (
    "SELECT f.forked_from, s.repo AS source_repo, f.n FROM "
    "(SELECT forked_from, CAST(count(*) AS BIGINT) AS n FROM current_catalog WHERE forked_from IS NOT NULL GROUP BY 1) f "
    "LEFT JOIN current_catalog s ON s.id = f.forked_from"
)
CATALOG_LANGUAGE_COUNTS = _BASE + (
    "SELECT language, CAST(count(*) AS BIGINT) AS n_repos, "
    "CAST(count(*) FILTER (WHERE deleted = '1') AS BIGINT) AS n_deleted FROM current_catalog GROUP BY 1"
)
CATALOG_VERSION_AT_MENTION = _BASE + """
, versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM (
    SELECT id, updated_at AS valid_from, language, deleted, repo FROM catalog WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY file DESC, line_no DESC) = 1)
)
SELECT m.file, m.line_no, m.download_id, m.ts, m.repo, v.id, v.language, v.deleted, v.valid_from
FROM mentions m LEFT JOIN versions v
  ON m.repo = v.repo AND (v.valid_from IS NULL OR v.valid_from <= m.ts) AND (v.valid_to IS NULL OR v.valid_to > m.ts)
QUALIFY row_number() OVER (PARTITION BY m.file, m.line_no ORDER BY v.valid_from DESC NULLS LAST, v.id DESC) = 1
"""
