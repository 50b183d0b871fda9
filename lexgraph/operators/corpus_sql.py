"""Reference SQL (DuckDB) for the corpus operators, over a view ``wiki_dump``.

Each constant states what its query returns; tests compare the Spark result
with it.  ``DUMP_CTES`` is the shared prefix that parses pages and records.
"""

# Regular expressions in RE2 syntax (DuckDB): page, title, text element, body,
# word and link.
PAGE_RE = r"(?s)<page>(.*?)</page>"
TITLE_RE = r"(?s)<title>(.*?)</title>"
TEXT_RE = r"(?s)<text(.*?)</text>"
BODY_RE = r"(?s)<text[^>]*>(.*?)</text"
WORD_RE = r"[A-Za-z]+"
LINK_RE = r"\[\[([^\]]*(?:\][^\]]+)*)\]\]"

DUMP_CTES = f"""
raw_pages AS (
  SELECT file, unnest(regexp_extract_all(line, '{PAGE_RE}', 1)) AS page FROM wiki_dump
),
pages AS (
  SELECT * FROM (
    SELECT file,
           regexp_extract_all(page, '{TITLE_RE}', 1)[-1] AS title,
           array_to_string(regexp_extract_all(page, '{TEXT_RE}', 1), ' ') AS index_text,
           regexp_extract(page, '{BODY_RE}', 1) AS body
    FROM raw_pages)
  WHERE title IS NOT NULL AND title <> ''
),
text_records AS (SELECT DISTINCT title, index_text FROM pages),
link_records AS (SELECT DISTINCT title, body FROM pages),
titles AS (SELECT DISTINCT title FROM pages),
tokens AS (
  SELECT title, unnest(regexp_extract_all(index_text, '{WORD_RE}')) AS word FROM text_records
),
postings AS (SELECT DISTINCT word, title FROM tokens),
links AS (
  SELECT title AS src, unnest(regexp_extract_all(body, '{LINK_RE}', 1)) AS dst FROM link_records
),
edges AS (SELECT src, dst FROM links WHERE dst IN (SELECT title FROM titles))
"""

EXTRACT_PAGES = f"WITH {DUMP_CTES} SELECT file, title, index_text, body FROM pages"

TOKENIZE = f"WITH {DUMP_CTES} SELECT title, word FROM tokens"

EXTRACT_LINKS = f"WITH {DUMP_CTES} SELECT src, dst FROM links"

PAGES_PER_FILE = f"""
WITH {DUMP_CTES}
SELECT f.file, CAST(count(p.file) AS BIGINT) AS n_pages
FROM (SELECT DISTINCT file FROM wiki_dump) f LEFT JOIN pages p ON p.file = f.file
GROUP BY f.file
"""

UNPARSED_DUMP_LINES = f"""
WITH numbered AS (SELECT row_number() OVER () AS rid, file, line FROM wiki_dump),
found AS (
  SELECT rid, regexp_extract_all(page, '{TITLE_RE}', 1)[-1] AS title
  FROM (SELECT rid, unnest(regexp_extract_all(line, '{PAGE_RE}', 1)) AS page FROM numbered)
),
per_line AS (
  SELECT n.rid, n.file, n.line,
         count(f.rid) AS n_pages,
         count(CASE WHEN f.title IS NOT NULL AND f.title <> '' THEN 1 END) AS n_titled
  FROM numbered n LEFT JOIN found f ON f.rid = n.rid
  GROUP BY n.rid, n.file, n.line
)
SELECT file, line,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
            WHEN n_pages = 0 THEN 'no_page' ELSE 'no_title' END AS reason
FROM per_line
WHERE n_titled = 0
"""

DUPLICATE_TITLES = f"""
WITH {DUMP_CTES}
SELECT r.title, r.n_records, f.n_files FROM
  (SELECT title, CAST(count(*) AS BIGINT) AS n_records FROM text_records GROUP BY title HAVING count(*) >= 2) r
  JOIN (SELECT title, CAST(count(DISTINCT file) AS BIGINT) AS n_files FROM pages GROUP BY title) f USING (title)
"""

PAGE_LENGTHS = f"""
WITH {DUMP_CTES}
SELECT t.title,
       CAST(coalesce(s.n_tokens, 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(s.n_words, 0) AS BIGINT) AS n_words
FROM titles t LEFT JOIN
  (SELECT title, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM tokens GROUP BY title) s USING (title)
"""
