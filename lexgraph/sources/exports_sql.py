"""Reference SQL (DuckDB) for the export readers, over views ``rank_lines``
and ``index_lines``."""

RANK_LINE_RE = r"(?s)\((.*),([^,]*)\)"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INDEX_LINE_RE = r"(?s)([^\t]+)\t(.*)"

RANK_CTES = f"""
parsed_ranks AS (
  SELECT file, line,
         regexp_extract(line, '{RANK_LINE_RE}', 1) AS title,
         regexp_extract(line, '{RANK_LINE_RE}', 2) AS rank_text,
         regexp_full_match(line, '{RANK_LINE_RE}')
           AND regexp_full_match(regexp_extract(line, '{RANK_LINE_RE}', 2), '{DECIMAL_RE}') AS valid
  FROM rank_lines WHERE line <> ''
),
rank_rows AS (
  SELECT title, min(CAST(rank_text AS DOUBLE)) AS rank,
         arg_min(rank_text, (CAST(rank_text AS DOUBLE), rank_text)) AS rank_text
  FROM parsed_ranks WHERE valid GROUP BY title
)
"""

INDEX_CTES = f"""
parsed_index AS (
  SELECT file, line, regexp_full_match(line, '{INDEX_LINE_RE}') AS valid,
         regexp_extract(line, '{INDEX_LINE_RE}', 1) AS word,
         regexp_extract(line, '{INDEX_LINE_RE}', 2) AS rest
  FROM index_lines WHERE line <> ''
),
index_postings AS (
  SELECT DISTINCT word, title FROM (
    SELECT word, unnest(string_split(rest, '#')) AS title FROM parsed_index WHERE valid
  ) WHERE title <> ''
)
"""

READ_RANKS_TEXT = f"WITH {RANK_CTES} SELECT title, rank FROM rank_rows"

QUARANTINE_RANK_LINES = f"WITH {RANK_CTES} SELECT file, line FROM parsed_ranks WHERE NOT valid"

READ_INDEX_TEXT = f"WITH {INDEX_CTES} SELECT word, title FROM index_postings"

QUARANTINE_INDEX_LINES = f"WITH {INDEX_CTES} SELECT file, line FROM parsed_index WHERE NOT valid"

TABLE_TO_CELLS = f"""
WITH {RANK_CTES}
SELECT title AS row_key, 'pagerank_table' AS family, 'title' AS qualifier, title AS value FROM rank_rows
UNION ALL
SELECT title, 'pagerank_table', 'rank', rank_text FROM rank_rows
"""

LOAD_SERVING_TABLES_JOB = f"""
WITH {RANK_CTES}, {INDEX_CTES},
idx AS (SELECT word, array_to_string(list_sort(list(title)), '#') || '#' AS titles FROM index_postings GROUP BY word)
SELECT 'pagerank_table' AS table_name, title AS row_key, 'title' AS qualifier, title AS value FROM rank_rows
UNION ALL SELECT 'pagerank_table', title, 'rank', rank_text FROM rank_rows
UNION ALL SELECT 'inverted_table', word, 'word', word FROM idx
UNION ALL SELECT 'inverted_table', word, 'title', titles FROM idx
"""

UNRANKED_INDEX_TITLES = f"""
WITH {RANK_CTES}, {INDEX_CTES}
SELECT title, CAST(count(DISTINCT word) AS BIGINT) AS n_words FROM index_postings
WHERE title NOT IN (SELECT title FROM rank_rows) GROUP BY title
"""

RANK_CELL_LOOKUP = f"""
WITH {RANK_CTES}
SELECT title AS row_key, 'rank' AS qualifier, rank_text AS value FROM rank_rows
WHERE title IN (SELECT row_key FROM serving_reads WHERE table_name = 'pagerank_table')
"""

INDEX_CELL_LOOKUP = f"""
WITH {INDEX_CTES}
SELECT word AS row_key, 'title' AS qualifier, array_to_string(list_sort(list(title)), '#') || '#' AS value
FROM index_postings
WHERE word IN (SELECT row_key FROM serving_reads WHERE table_name = 'inverted_table') GROUP BY word
"""
