"""Reference SQL (DuckDB) for search, over views ``search_log``, ``wiki_dump``,
``index_lines`` and ``rank_lines``."""

from lexgraph.operators.rank_sql import RANK_CTES, STEPS
from lexgraph.sources.exports_sql import INDEX_CTES
from lexgraph.sources.exports_sql import RANK_CTES as EXPORT_RANK_CTES

QUERY_CTES = """
queries AS (SELECT query_id, any_value(query) AS query FROM search_log GROUP BY query_id),
query_words AS (
  SELECT DISTINCT query_id, word FROM (
    SELECT query_id, unnest(string_split(query, ' ')) AS word FROM queries WHERE query IS NOT NULL
  ) WHERE word <> ''
)
"""

SEARCH = f"""
WITH {RANK_CTES}, {QUERY_CTES},
hits AS (SELECT DISTINCT q.query_id, p.title FROM query_words q JOIN postings p USING (word))
SELECT h.query_id,
       CAST(row_number() OVER (PARTITION BY h.query_id ORDER BY r.rank DESC NULLS LAST, h.title) AS INTEGER) AS position,
       h.title, r.rank
FROM hits h LEFT JOIN r{STEPS} r ON r.title = h.title
"""

SEARCH_HIT_COUNTS = f"""
WITH {RANK_CTES}, {QUERY_CTES},
vocab AS (SELECT DISTINCT word FROM postings),
nw AS (SELECT query_id, count(*) AS n FROM query_words GROUP BY query_id),
nk AS (SELECT query_id, count(*) AS n FROM query_words WHERE word IN (SELECT word FROM vocab) GROUP BY query_id),
nh AS (SELECT query_id, count(DISTINCT title) AS n FROM query_words JOIN postings USING (word) GROUP BY query_id)
SELECT q.query_id, q.query,
       CAST(coalesce(nw.n, 0) AS BIGINT) AS n_words,
       CAST(coalesce(nk.n, 0) AS BIGINT) AS n_known,
       CAST(coalesce(nh.n, 0) AS BIGINT) AS n_hits
FROM queries q LEFT JOIN nw USING (query_id) LEFT JOIN nk USING (query_id) LEFT JOIN nh USING (query_id)
"""

ZERO_HIT_QUERIES = f"""
WITH {RANK_CTES}, {QUERY_CTES},
hit AS (SELECT DISTINCT query_id FROM query_words JOIN postings USING (word)),
words AS (SELECT DISTINCT query_id FROM query_words)
SELECT q.query_id, q.query,
       CASE WHEN q.query_id IN (SELECT query_id FROM words) THEN 'unknown_words' ELSE 'blank' END AS reason
FROM queries q WHERE q.query_id NOT IN (SELECT query_id FROM hit)
"""

POPULAR_QUERIES = """
SELECT CAST(row_number() OVER (ORDER BY n_queries DESC, query) AS INTEGER) AS position, query, n_queries, n_sessions
FROM (
  SELECT query, CAST(count(DISTINCT query_id) AS BIGINT) AS n_queries,
         CAST(count(DISTINCT session_id) AS BIGINT) AS n_sessions
  FROM search_log WHERE query IS NOT NULL GROUP BY query
)
ORDER BY n_queries DESC, query LIMIT 100
"""

LOOKUP_POSTINGS = f"""
WITH {INDEX_CTES}, {QUERY_CTES}
SELECT q.query_id, q.word, p.title FROM query_words q JOIN index_postings p USING (word)
"""

ATTACH_RANKS = f"""
WITH {INDEX_CTES}, {EXPORT_RANK_CTES}, {QUERY_CTES},
m AS (SELECT DISTINCT q.query_id, p.title FROM query_words q JOIN index_postings p USING (word))
SELECT m.query_id, m.title, r.rank FROM m LEFT JOIN rank_rows r USING (title)
"""

BATCH_SEARCH_JOB = f"""
WITH {INDEX_CTES}, {EXPORT_RANK_CTES}, {QUERY_CTES},
m AS (SELECT DISTINCT q.query_id, p.title FROM query_words q JOIN index_postings p USING (word))
SELECT m.query_id,
       CAST(row_number() OVER (PARTITION BY m.query_id ORDER BY r.rank DESC NULLS LAST, m.title) AS INTEGER) AS position,
       m.title, r.rank
FROM m LEFT JOIN rank_rows r USING (title)
"""

SEARCH_REFRESHED_TABLES_JOB = f"""
WITH {RANK_CTES}, {QUERY_CTES},
pieces AS (
  SELECT DISTINCT word, piece AS title
  FROM (SELECT word, unnest(string_split(title, '#')) AS piece FROM postings) WHERE piece <> ''
),
hits AS (SELECT DISTINCT q.query_id, p.title FROM query_words q JOIN pieces p USING (word))
SELECT h.query_id,
       CAST(row_number() OVER (PARTITION BY h.query_id ORDER BY r.rank DESC NULLS LAST, h.title) AS INTEGER) AS position,
       h.title, r.rank
FROM hits h LEFT JOIN r{STEPS} r ON r.title = h.title
"""

SEARCH_SESSIONS = """
WITH queries AS (SELECT query_id, session_id, min(asked_at) AS asked_at FROM search_log GROUP BY query_id, session_id),
marked AS (
  SELECT *, coalesce(asked_at > lag(asked_at) OVER (PARTITION BY session_id ORDER BY asked_at) + INTERVAL 6 HOUR, true) AS opens FROM queries
),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY session_id ORDER BY asked_at ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT session_id, min(asked_at) AS visit_start, max(asked_at) AS visit_end, CAST(count(*) AS BIGINT) AS n_queries
FROM numbered GROUP BY session_id, visit
"""
