"""Reference SQL (DuckDB) for suggestions and completions, over views ``search_log`` and ``wiki_dump``."""

import string

from lexgraph.operators.corpus_sql import DUMP_CTES
from lexgraph.operators.search_sql import QUERY_CTES

_FOLD = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

SUGGEST_WORDS = f"""
WITH {DUMP_CTES}, {QUERY_CTES},
df AS (SELECT word, CAST(count(*) AS BIGINT) AS df FROM postings GROUP BY word),
unknown AS (SELECT word, CAST(count(*) AS BIGINT) AS n_queries FROM query_words WHERE word NOT IN (SELECT word FROM df) GROUP BY word),
-- DuckDB counts bytes, so every other character becomes one letter that no indexed word has.
folded AS (SELECT word, n_queries, regexp_replace(translate(word, {_FOLD}), '[^ -~]', '#', 'g') AS low FROM unknown),
near AS (
  SELECT u.word, d.word AS suggestion, d.df, levenshtein(u.low, translate(d.word, {_FOLD})) AS distance
  FROM folded u JOIN df d ON levenshtein(u.low, translate(d.word, {_FOLD})) <= 2
),
best AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY distance, df DESC, suggestion) AS place FROM near)
SELECT u.word, u.n_queries, b.suggestion, CAST(b.distance AS INTEGER) AS distance, b.df
FROM unknown u LEFT JOIN (SELECT * FROM best WHERE place = 1) b ON b.word = u.word
"""

COMPLETE_WORDS = f"""
WITH {DUMP_CTES}, {QUERY_CTES},
df AS (SELECT word, CAST(count(*) AS BIGINT) AS df FROM postings GROUP BY word),
typed AS (SELECT DISTINCT substr(word, 1, CAST(n AS INTEGER)) AS prefix FROM (SELECT word, unnest(range(1, length(word) + 1)) AS n FROM query_words)),
found AS (SELECT prefix, word, df, row_number() OVER (PARTITION BY prefix ORDER BY df DESC, word) AS position FROM typed JOIN df ON starts_with(word, prefix))
SELECT prefix, CAST(position AS INTEGER) AS position, word, df FROM found WHERE position <= 10
"""
