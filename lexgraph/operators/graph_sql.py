"""Reference SQL (DuckDB) for the link-graph operators, over a view ``wiki_dump``."""

from lexgraph.operators.corpus_sql import DUMP_CTES

RESOLVE_LINKS = f"WITH {DUMP_CTES} SELECT src, dst FROM edges"

DANGLING_PAGES = f"WITH {DUMP_CTES} SELECT title FROM titles WHERE title NOT IN (SELECT src FROM edges)"

BACKLINKS = f"""
WITH {DUMP_CTES}
SELECT dst AS title, list_sort(list(src)) AS sources, CAST(count(*) AS BIGINT) AS n_sources
FROM edges GROUP BY dst
"""

ADJACENCY = f"""
WITH {DUMP_CTES}
SELECT t.title,
       coalesce(a.targets, []::VARCHAR[]) AS targets,
       CAST(coalesce(a.out_degree, 0) AS BIGINT) AS out_degree
FROM titles t LEFT JOIN
  (SELECT src, list_sort(list(dst)) AS targets, count(*) AS out_degree FROM edges GROUP BY src) a
  ON a.src = t.title
"""

LINK_HEALTH = f"""
WITH {DUMP_CTES},
marked AS (SELECT l.src, l.dst, l.dst IN (SELECT title FROM titles) AS ok FROM links l),
s AS (
  SELECT src,
         count(*) AS n_links,
         count(CASE WHEN ok THEN 1 END) AS n_resolved,
         count(CASE WHEN src = dst THEN 1 END) AS n_self,
         count(DISTINCT CASE WHEN ok THEN dst END) AS n_distinct_targets
  FROM marked GROUP BY src
)
SELECT t.title,
       CAST(coalesce(n_links, 0) AS BIGINT) AS n_links,
       CAST(coalesce(n_resolved, 0) AS BIGINT) AS n_resolved,
       CAST(coalesce(n_links, 0) - coalesce(n_resolved, 0) AS BIGINT) AS n_dead,
       CAST(coalesce(n_self, 0) AS BIGINT) AS n_self,
       CAST(coalesce(n_distinct_targets, 0) AS BIGINT) AS n_distinct_targets
FROM titles t LEFT JOIN s ON s.src = t.title
"""

INLINK_COUNTS = f"""
WITH {DUMP_CTES},
s AS (SELECT dst, count(*) AS n_inlinks, count(DISTINCT src) AS n_linking_pages FROM edges GROUP BY dst),
c AS (
  SELECT t.title, CAST(coalesce(n_inlinks, 0) AS BIGINT) AS n_inlinks,
         CAST(coalesce(n_linking_pages, 0) AS BIGINT) AS n_linking_pages
  FROM titles t LEFT JOIN s ON s.dst = t.title
)
SELECT CAST(row_number() OVER (ORDER BY n_inlinks DESC, title) AS BIGINT) AS position, title, n_inlinks, n_linking_pages
FROM c
"""

DEAD_LINK_TARGETS = f"""
WITH {DUMP_CTES}
SELECT dst AS target, CAST(count(*) AS BIGINT) AS n_links, CAST(count(DISTINCT src) AS BIGINT) AS n_linking_pages
FROM links WHERE dst NOT IN (SELECT title FROM titles) GROUP BY dst
"""

# Upper case gives a single letter here for every character, so the one that has none is named.
_CAPITAL = "CASE WHEN starts_with({0}, 'ß') THEN {0} ELSE upper(substr({0}, 1, 1)) || substr({0}, 2) END"

REPAIR_LINKS = f"""
WITH {DUMP_CTES},
dead AS (
  SELECT src, dst, split_part(dst, '|', 1) AS short, split_part(split_part(dst, '|', 1), '#', 1) AS base, count(*) AS n
  FROM links WHERE dst NOT IN (SELECT title FROM titles) GROUP BY src, dst
)
SELECT src, dst, coalesce(a.title, b.title, c.title, d.title) AS target, CAST(n AS BIGINT) AS n_links
FROM dead
LEFT JOIN titles a ON a.title = short LEFT JOIN titles b ON b.title = base
LEFT JOIN titles c ON c.title = {_CAPITAL.format("short")} LEFT JOIN titles d ON d.title = {_CAPITAL.format("base")}
"""
