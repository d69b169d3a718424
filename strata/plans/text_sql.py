"""Reference SQL (DuckDB dialect) for the sentence and word-pair queries."""

SENTENCES = r"""
WITH s_lines AS (
  SELECT file, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                                     chr(9)) AS f
  FROM sentence_tsv
),
sentences AS (SELECT file, line_no, f[1] AS sentence_id, f[2] AS sentence FROM s_lines WHERE len(f) >= 2),
toks AS (
  SELECT file, line_no,
         list_filter(string_split(lower(regexp_replace(sentence, '[^a-zA-Z0-9 ]', ' ', 'g')), ' '), lambda w: w <> '') AS t
  FROM sentences
)
"""

SENTENCE_LOAD = SENTENCES + "SELECT * FROM sentences"
TEXT_TOKENS = SENTENCES + (
    "SELECT file, line_no, CAST(i - 1 AS INTEGER) AS pos, t[i] AS token "
    "FROM toks, unnest(range(1, len(t) + 1)) u(i)"
)
TOKEN_COUNTS = SENTENCES + "SELECT tok AS token, CAST(count(*) AS BIGINT) AS n FROM toks, unnest(t) u(tok) GROUP BY 1"
BIGRAM_COUNTS = SENTENCES + (
    "SELECT t[i] || ' ' || t[i + 1] AS pair, CAST(count(*) AS BIGINT) AS n "
    "FROM toks, unnest(range(1, len(t))) u(i) GROUP BY 1"
)
ANCHORED_PAIR_COUNTS = SENTENCES + (
    "SELECT t[1] || ' ' || t[i] AS pair, CAST(count(*) AS BIGINT) AS n "
    "FROM toks, unnest(range(2, len(t) + 1)) u(i) GROUP BY 1"
)
TOP_BIGRAMS = SENTENCES + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, pair) AS INTEGER) AS rank, pair, n FROM (
  SELECT t[i] || ' ' || t[i + 1] AS pair, CAST(count(*) AS BIGINT) AS n
  FROM toks, unnest(range(1, len(t))) u(i) GROUP BY 1) ORDER BY n DESC, pair LIMIT 100
"""
SENTENCE_SEARCH = SENTENCES + """
, long AS (SELECT file, line_no, len(t) AS l, t FROM toks WHERE len(t) > 0),
hits AS (SELECT file, line_no, l, w, count(*) AS f FROM long, unnest(t) u(w) WHERE w IN ('mika', 'neka', 'ruka') GROUP BY ALL),
held AS (SELECT w, count(*) AS d FROM hits GROUP BY w),
scored AS (
  SELECT file, line_no, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM hits JOIN held USING (w), (SELECT count(*) AS n, avg(l) AS a FROM long) GROUP BY file, line_no)
SELECT CAST(row_number() OVER (ORDER BY score DESC, file, line_no) AS INTEGER) AS rank, file, line_no, score, sentence
FROM scored JOIN sentences USING (file, line_no) ORDER BY rank LIMIT 100
"""
