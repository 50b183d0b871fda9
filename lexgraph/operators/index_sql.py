"""Reference SQL (DuckDB) for the index operators, over views ``wiki_dump``
and ``index_lines``."""

from lexgraph.operators.corpus_sql import DUMP_CTES
from lexgraph.sources.exports_sql import INDEX_CTES

BUILD_POSTINGS = f"WITH {DUMP_CTES} SELECT word, title FROM postings"

INVERTED_INDEX = f"WITH {DUMP_CTES} SELECT word, list_sort(list(title)) AS titles FROM postings GROUP BY word"

DOCUMENT_FREQUENCY = f"WITH {DUMP_CTES} SELECT word, CAST(count(*) AS BIGINT) AS df FROM postings GROUP BY word"

SHARD_TERMS = f"""
WITH {DUMP_CTES}
SELECT word,
       CAST(CASE WHEN lower(substr(word, 1, 1)) BETWEEN 'a' AND 'g' THEN 0 ELSE 1 END AS INTEGER) AS shard,
       CAST(count(*) AS BIGINT) AS n_titles
FROM postings GROUP BY word
"""

ORDER_TERMS = f"""
WITH {DUMP_CTES}
SELECT CAST(row_number() OVER (ORDER BY lower(word), word) AS BIGINT) AS position, word, n_titles
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n_titles FROM postings GROUP BY word)
"""

WRITE_INDEX_TEXT = f"""
WITH {DUMP_CTES},
idx AS (
  SELECT word, CASE WHEN lower(substr(word, 1, 1)) BETWEEN 'a' AND 'g' THEN 0 ELSE 1 END AS shard,
         word || chr(9) || array_to_string(list_sort(list(title)), '#') || '#' AS line
  FROM postings GROUP BY word
)
SELECT CAST(shard AS INTEGER) AS shard,
       CAST(row_number() OVER (PARTITION BY shard ORDER BY lower(word), word) AS BIGINT) AS line_no, line
FROM idx
"""

BUILD_INDEX_JOB = f"""
WITH {DUMP_CTES}
SELECT word, list_sort(list(title)) AS titles,
       CAST(CASE WHEN lower(substr(word, 1, 1)) BETWEEN 'a' AND 'g' THEN 0 ELSE 1 END AS INTEGER) AS shard
FROM postings GROUP BY word
"""

TERM_FREQUENCY = f"WITH {DUMP_CTES} SELECT word, title, CAST(count(*) AS BIGINT) AS tf FROM tokens GROUP BY word, title"

TERM_WEIGHT = f"""
WITH {DUMP_CTES},
tf AS (SELECT word, title, count(*) AS tf FROM tokens GROUP BY word, title)
SELECT word, title, CAST(tf AS DOUBLE) / sum(tf) OVER (PARTITION BY title) AS weight FROM tf
"""

TOP_TERMS_BY_DF = f"""
WITH {DUMP_CTES}
SELECT CAST(row_number() OVER (ORDER BY df DESC, word) AS INTEGER) AS position, word, df
FROM (SELECT word, CAST(count(*) AS BIGINT) AS df FROM postings GROUP BY word)
ORDER BY df DESC, word LIMIT 100
"""

# Offsets: cut the text into letter and non-letter runs; a run starts at the
# summed length of the runs before it.
POSITIONAL_INDEX = f"""
WITH {DUMP_CTES},
runs AS (
  SELECT title, regexp_extract_all(index_text, '[A-Za-z]+|[^A-Za-z]+') AS r FROM text_records
),
numbered AS (
  SELECT title, r, unnest(range(1, len(r) + 1)) AS i FROM runs
),
occ AS (
  SELECT title, r[i] AS word,
         CAST(list_sum(list_transform(r[1:i - 1], lambda x: length(x))) AS BIGINT) AS off
  FROM numbered WHERE regexp_matches(r[i], '^[A-Za-z]')
)
SELECT word, title, list_sort(list(DISTINCT coalesce(off, 0))) AS offsets FROM occ GROUP BY word, title
"""

INDEX_SHARD_SIZES = f"""
WITH {DUMP_CTES},
lines AS (
  SELECT CASE WHEN lower(substr(word, 1, 1)) BETWEEN 'a' AND 'g' THEN 0 ELSE 1 END AS shard,
         count(*) AS n_postings,
         octet_length(encode(word || chr(9) || array_to_string(list_sort(list(title)), '#') || '#' || chr(10))) AS n_bytes
  FROM postings GROUP BY word
)
SELECT CAST(shard AS INTEGER) AS shard, CAST(count(*) AS BIGINT) AS n_words,
       CAST(sum(n_postings) AS BIGINT) AS n_postings, CAST(sum(n_bytes) AS BIGINT) AS n_bytes
FROM lines GROUP BY shard
"""

UPDATE_INDEX_JOB = f"""
WITH {DUMP_CTES}, {INDEX_CTES},
updated AS (
  SELECT word, title FROM postings
  UNION SELECT word, title FROM index_postings WHERE title NOT IN (SELECT title FROM titles)
)
SELECT word, list_sort(list(title)) AS titles,
       CAST(CASE WHEN lower(substr(word, 1, 1)) BETWEEN 'a' AND 'g' THEN 0 ELSE 1 END AS INTEGER) AS shard
FROM updated GROUP BY word
"""
