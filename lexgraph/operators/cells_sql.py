"""Reference SQL (DuckDB) for the cell-table operators, over a view ``cell_writes``.

``arg_max_null`` keeps the value of the winning version even when it is NULL:
a put without a value is still the newest version of its cell.
"""

CELL_CTES = """
log AS (SELECT DISTINCT * FROM cell_writes),
newest AS (
  SELECT table_name, row_key, family, qualifier,
         arg_max(ts, (ts, seq)) AS ts, arg_max_null(value, (ts, seq)) AS value
  FROM log WHERE op = 'put' GROUP BY table_name, row_key, family, qualifier
),
deletes AS (SELECT table_name, row_key, max(ts) AS deleted_ts FROM log WHERE op = 'delete' GROUP BY table_name, row_key),
current AS (
  SELECT n.* FROM newest n LEFT JOIN deletes d USING (table_name, row_key)
  WHERE d.deleted_ts IS NULL OR n.ts > d.deleted_ts
),
typed AS (
  SELECT table_name, row_key AS rowkey,
         CASE WHEN regexp_full_match(trim(gt), '[+-]?[0-9]+') THEN TRY_CAST(trim(gt) AS INTEGER) END AS grade,
         name
  FROM (
    SELECT table_name, row_key,
           max(CASE WHEN family = 'grade' AND qualifier =
                    CASE table_name WHEN 'grades_math' THEN 'math' WHEN 'grades_eng' THEN 'eng' END
               THEN value END) AS gt,
           max(CASE WHEN family = 'grade' AND qualifier = 'name' THEN value END) AS name
    FROM current GROUP BY table_name, row_key
  )
),
scores AS (
  SELECT m.name, m.grade AS math, e.grade AS eng
  FROM (SELECT * FROM typed WHERE table_name = 'grades_math') m
  JOIN (SELECT * FROM typed WHERE table_name = 'grades_eng') e ON m.name = e.name
)
"""

SCAN_CELLS = f"""
WITH {CELL_CTES}
SELECT CAST(row_number() OVER (ORDER BY table_name, row_key, family NULLS FIRST, qualifier NULLS FIRST) AS BIGINT) AS position,
       table_name, row_key, family, qualifier, ts, value
FROM current
"""

CELLS_CURRENT = f"WITH {CELL_CTES} SELECT table_name, row_key, family, qualifier, ts, value FROM current"

CELLS_TO_TABLE = f"WITH {CELL_CTES} SELECT table_name, rowkey, grade, name FROM typed"

LOOKUP_ROWS = f"""
WITH {CELL_CTES}
SELECT c.table_name, c.row_key, c.family, c.qualifier, c.ts, c.value FROM current c
WHERE (c.table_name, c.row_key) IN (SELECT (table_name, row_key) FROM log WHERE qualifier = 'note')
"""

DELETE_ROWS = f"""
WITH {CELL_CTES}
SELECT n.table_name, n.row_key, n.family, n.qualifier, n.ts, n.value FROM newest n
WHERE (n.table_name, n.row_key) NOT IN (SELECT (table_name, row_key) FROM deletes)
"""

UPSERT_CELLS = """
WITH log AS (SELECT DISTINCT * FROM cell_writes WHERE op = 'put'),
stored AS (
  SELECT table_name, row_key, family, qualifier,
         arg_max(ts, (ts, seq)) AS ts, 0 AS is_change, arg_max(seq, (ts, seq)) AS seq,
         arg_max_null(value, (ts, seq)) AS value
  FROM log WHERE seq % 2 = 0 GROUP BY ALL
),
changes AS (SELECT table_name, row_key, family, qualifier, ts, 1 AS is_change, seq, value FROM log WHERE seq % 2 = 1),
both_sides AS (SELECT * FROM stored UNION ALL SELECT * FROM changes)
SELECT table_name, row_key, family, qualifier,
       arg_max(ts, (ts, is_change, seq)) AS ts, arg_max_null(value, (ts, is_change, seq)) AS value
FROM both_sides GROUP BY table_name, row_key, family, qualifier
"""

JOIN_SCORES = f"WITH {CELL_CTES} SELECT name, math, eng FROM scores"

SCORE_REPORT_JOB = f"""
WITH {CELL_CTES}
SELECT name, math, eng, (CAST(math AS DOUBLE) + CAST(eng AS DOUBLE)) / 2 AS avg FROM scores
"""
