"""Reference SQL (DuckDB) for the tutorial jobs, used by the tests."""

SURVEY_ROWS_SQL = r"""
WITH parts AS (
  SELECT line_no, list_transform(string_split(line, ';'), lambda x: replace(x, '"', '')) AS f FROM marketing_lines
)
SELECT line_no,
       CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS age,
       f[2] AS job, f[3] AS marital, f[4] AS education,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS balance
FROM parts WHERE len(f) >= 6 AND f[1] <> 'age'
"""

COUNTS_BELOW_SQL = (
    "WITH s AS (" + SURVEY_ROWS_SQL + ") SELECT age, CAST(count(*) AS BIGINT) AS value FROM s "
    "WHERE age IS NOT NULL AND age < 30 GROUP BY age ORDER BY age"
)

COUNTS_FOR_CATEGORY_SQL = (
    "WITH s AS (" + SURVEY_ROWS_SQL + ") SELECT age, CAST(count(*) AS BIGINT) AS value FROM s "
    "WHERE age IS NOT NULL AND marital = 'single' GROUP BY age ORDER BY age"
)
