"""Reference SQL (DuckDB dialect) for the sparse matrix queries."""

CELLS = r"""
WITH m_lines AS (
  SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
  FROM matrix_tsv
),
m_typed AS (
  SELECT CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS i,
         CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS j,
         CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS v
  FROM m_lines WHERE len(f) >= 3
),
cells AS (
  SELECT i, j, max(v) AS v FROM m_typed
  WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND i >= 0 AND j >= 0 AND i < 2147483648 AND j < 2147483648
  GROUP BY i, j HAVING max(v) <> 0
),
row_norms AS (SELECT i AS idx, sqrt(CAST(sum(CAST(v AS HUGEINT) * v) AS DOUBLE)) AS norm FROM cells GROUP BY 1),
col_norms AS (SELECT j AS idx, sqrt(CAST(sum(CAST(v AS HUGEINT) * v) AS DOUBLE)) AS norm FROM cells GROUP BY 1),
square AS (
  SELECT a.i, b.j, sum(CAST(a.v AS HUGEINT) * b.v) AS v FROM cells a JOIN cells b ON a.j = b.i
  GROUP BY a.i, b.j HAVING sum(CAST(a.v AS HUGEINT) * b.v) <> 0
),
row_dots AS (
  SELECT a.i, b.i AS j, sum(CAST(a.v AS HUGEINT) * b.v) AS dot FROM cells a JOIN cells b ON a.j = b.j
  GROUP BY a.i, b.i HAVING sum(CAST(a.v AS HUGEINT) * b.v) <> 0
),
row_cos AS (
  SELECT d.i, d.j, greatest(-1.0, least(1.0, CAST(d.dot AS DOUBLE) / (ni.norm * nj.norm))) AS cosine
  FROM row_dots d JOIN row_norms ni ON ni.idx = d.i JOIN row_norms nj ON nj.idx = d.j
),
row_col_cos AS (
  SELECT s.i, s.j, greatest(-1.0, least(1.0, CAST(s.v AS DOUBLE) / (ni.norm * nj.norm))) AS cosine
  FROM square s JOIN row_norms ni ON ni.idx = s.i JOIN col_norms nj ON nj.idx = s.j
)
"""

MATRIX_LOAD = CELLS + "SELECT i, j, v FROM cells"
MATRIX_NORMS = CELLS + "SELECT idx, norm FROM row_norms"
MATRIX_SQUARE_JOB = CELLS + "SELECT i, j, CAST(v AS BIGINT) AS v FROM square"
MATRIX_ROW_COSINE = CELLS + "SELECT i, j, cosine FROM row_cos"
MATRIX_ROW_COL_COSINE = CELLS + "SELECT i, j, cosine FROM row_col_cos"
MATRIX_COSINE_JOB = CELLS + (
    "SELECT i, j, cosine FROM row_cos WHERE i % 2 = 0 UNION ALL SELECT i, j, cosine FROM row_col_cos WHERE i % 2 = 1"
)
