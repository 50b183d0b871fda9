"""Reference SQL (DuckDB) for phrase and relevance search, over views ``search_log``,
``wiki_dump`` and ``rank_lines``."""

from lexgraph.operators.corpus_sql import DUMP_CTES
from lexgraph.operators.search_sql import QUERY_CTES
from lexgraph.sources.exports_sql import RANK_CTES

# A phrase stands in a text if the text's words, joined and enclosed by spaces, hold its own.
PHRASE_SEARCH = f"""
WITH {DUMP_CTES}, {QUERY_CTES}, {RANK_CTES},
phrases AS (
  SELECT query_id, ' ' || trim(regexp_replace(query, ' +', ' ', 'g'), ' ') || ' ' AS phrase
  FROM queries WHERE query_id IN (SELECT query_id FROM query_words)
),
texts AS (SELECT title, ' ' || array_to_string(regexp_extract_all(index_text, '[A-Za-z]+'), ' ') || ' ' AS words FROM text_records),
hits AS (SELECT DISTINCT query_id, title FROM phrases JOIN texts ON contains(words, phrase))
SELECT h.query_id,
       CAST(row_number() OVER (PARTITION BY h.query_id ORDER BY r.rank DESC NULLS LAST, h.title) AS INTEGER) AS position,
       h.title, r.rank
FROM hits h LEFT JOIN rank_rows r ON r.title = h.title
"""

RELEVANCE_SEARCH = f"""
WITH {DUMP_CTES}, {QUERY_CTES},
tf AS (SELECT word, title, count(*) AS tf FROM tokens GROUP BY word, title),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
lengths AS (SELECT title, sum(tf) AS len FROM tf GROUP BY title),
size AS (SELECT (SELECT count(*) FROM titles) AS n, (SELECT sum(len) FROM lengths) / (SELECT count(*) FROM titles) AS mean),
scores AS (
  SELECT query_id, title,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM query_words JOIN tf USING (word) JOIN df USING (word) JOIN lengths USING (title), size
  GROUP BY query_id, title
)
SELECT query_id, CAST(position AS INTEGER) AS position, title, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, title) AS position FROM scores)
WHERE position <= 10
"""
