"""Reference SQL (DuckDB dialect) for the measurement queries."""

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

POINTS = r"""
WITH f_lines AS (
  SELECT file, line_no,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM measurement_csv WHERE line_no <> 1
),
f_typed AS (
  SELECT file, line_no, f[7] AS label,
         list_transform(f[1:6], lambda x: CASE WHEN regexp_matches(trim(x), '""" + _NUM + r"""')
                                                THEN CAST(trim(x) AS DOUBLE) END) AS features
  FROM f_lines WHERE len(f) = 7
),
points AS (
  SELECT file, line_no, features, label FROM f_typed
  WHERE list_count(features) = 6
),
header AS (
  SELECT string_split(any_value(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END), ',') AS h
  FROM measurement_csv WHERE line_no = 1
)
"""

FEATURE_LOAD = POINTS + "SELECT * FROM points"
FEATURE_SUMMARY = POINTS + """
SELECT trim(h[k]) AS name, CAST(count(*) AS BIGINT) AS n, avg(features[k]) AS mean,
       stddev_samp(features[k]) AS stddev, min(features[k]) AS min, max(features[k]) AS max
FROM points, header, range(1, 7) r(k)
GROUP BY k, h[k]
"""
KMEANS_INIT = POINTS + """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || file || ':' || CAST(line_no AS VARCHAR)), file, line_no) - 1 AS INTEGER)
         AS cluster, features AS centroid, file, line_no
FROM points
ORDER BY md5('42:' || file || ':' || CAST(line_no AS VARCHAR)), file, line_no
LIMIT 5
"""
