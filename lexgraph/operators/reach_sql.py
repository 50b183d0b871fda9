"""Reference SQL (DuckDB) for what links reach, over views ``wiki_dump`` and ``rank_lines``.

The pairs of pages of which one leads to the other are written out, which only suits small graphs.
"""

from lexgraph.operators.corpus_sql import DUMP_CTES
from lexgraph.sources.exports_sql import RANK_CTES

CLICK_DISTANCE = f"""
WITH RECURSIVE {DUMP_CTES}, {RANK_CTES},
ways AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges),
first AS MATERIALIZED (SELECT title FROM rank_rows WHERE title IN (SELECT title FROM titles) ORDER BY rank DESC, title LIMIT 1),
reached AS (
  SELECT title, 0 AS clicks FROM first
  UNION
  SELECT dst, clicks + 1 FROM reached JOIN ways ON src = title WHERE clicks < (SELECT count(*) FROM titles)
)
SELECT t.title, CAST(min(clicks) AS BIGINT) AS clicks FROM titles t LEFT JOIN reached r ON r.title = t.title GROUP BY t.title
"""

LINK_COMPONENTS = f"""
WITH RECURSIVE {DUMP_CTES},
ways AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges),
leads AS (SELECT title AS a, title AS b FROM titles UNION SELECT a, dst FROM leads JOIN ways ON src = b),
groups AS MATERIALIZED (
  SELECT x.a AS title, min(x.b) AS component FROM leads x JOIN leads y ON x.a = y.b AND x.b = y.a GROUP BY x.a
),
sizes AS (SELECT component, count(*) AS n FROM groups GROUP BY component),
left_by AS (
  SELECT DISTINCT s.component FROM ways JOIN groups s ON s.title = src JOIN groups d ON d.title = dst WHERE s.component <> d.component
)
SELECT title, component, CAST(n AS BIGINT) AS n_pages, component NOT IN (SELECT component FROM left_by) AS closed
FROM groups JOIN sizes USING (component)
"""
