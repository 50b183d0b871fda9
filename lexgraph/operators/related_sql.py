"""Reference SQL (DuckDB) for related pages, over a view ``wiki_dump``."""

from lexgraph.operators.corpus_sql import DUMP_CTES

RELATED_PAGES = f"""
WITH {DUMP_CTES},
linkers AS (SELECT DISTINCT dst AS title, src FROM edges),
sizes AS (SELECT title, count(*) AS n FROM linkers GROUP BY title),
pairs AS (
  SELECT a.title, b.title AS related_title, CAST(count(*) AS BIGINT) AS n_common
  FROM linkers a JOIN linkers b ON a.src = b.src AND a.title <> b.title GROUP BY a.title, b.title
),
likeness AS (
  SELECT p.title, p.related_title, p.n_common, n_common / CAST(s.n + t.n - n_common AS DOUBLE) AS similarity
  FROM pairs p JOIN sizes s ON s.title = p.title JOIN sizes t ON t.title = p.related_title
)
SELECT title, CAST(position AS INTEGER) AS position, related_title, n_common, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, n_common DESC, related_title) AS position FROM likeness)
WHERE position <= 10
"""
