"""Reference SQL (DuckDB) for PageRank and its reports, over a view ``wiki_dump``.

The ten steps are unrolled as materialized CTEs r1 ... r10.  Each step's row
carries its own rank, the previous rank and the dangling mass it started from.
"""

from lexgraph.operators.corpus_sql import DUMP_CTES

STEPS = 10

_GRAPH = f"""{DUMP_CTES},
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
w AS (SELECT e.src, e.dst, CAST(count(*) AS DOUBLE) / any_value(deg.d) AS w
      FROM edges e JOIN deg USING (src) GROUP BY e.src, e.dst),
nodes AS (SELECT t.title, coalesce(deg.d, 0) AS out_degree FROM titles t LEFT JOIN deg ON deg.src = t.title),
nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM nodes),
r0 AS MATERIALIZED (SELECT title, out_degree, CAST(1.0 AS DOUBLE) AS rank, CAST(1.0 AS DOUBLE) AS prev,
                           CAST(0.0 AS DOUBLE) AS mass FROM nodes)"""


def _step(i: int) -> str:
    p = f"r{i - 1}"
    return f"""r{i} AS MATERIALIZED (
  SELECT nd.title, nd.out_degree,
         0.85 * coalesce(inf.inflow, 0) + 0.85 * m.mass / (SELECT n FROM nn) + 0.15 AS rank,
         pr.rank AS prev, m.mass AS mass
  FROM nodes nd
  JOIN {p} pr ON pr.title = nd.title
  CROSS JOIN (SELECT coalesce(sum(rank), 0) AS mass FROM {p} WHERE out_degree = 0) m
  LEFT JOIN (SELECT w.dst, sum(x.rank * w.w) AS inflow FROM w JOIN {p} x ON x.title = w.src GROUP BY w.dst) inf
    ON inf.dst = nd.title
)"""


RANK_CTES = _GRAPH + ",\n" + ",\n".join(_step(i) for i in range(1, STEPS + 1))

PAGERANK = f"WITH {RANK_CTES} SELECT title, rank FROM r{STEPS}"

PAGERANK_STEP = f"WITH {RANK_CTES} SELECT title, rank FROM r1"

RANK_CONTRIBUTIONS = f"WITH {_GRAPH} SELECT dst AS title, sum(w) AS inflow FROM w GROUP BY dst"

RANK_CONVERGENCE = f"WITH {RANK_CTES} " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS iteration, sum(abs(rank - prev)) AS l1_delta FROM r{i}"
    for i in range(1, STEPS + 1)
)

DANGLING_MASS = f"WITH {RANK_CTES} " + " UNION ALL ".join(
    f"SELECT CAST({i - 1} AS INTEGER) AS iteration, CAST(any_value(mass) AS DOUBLE) AS mass FROM r{i}"
    for i in range(1, STEPS + 1)
)

RANK_SUMMARY = f"""WITH {RANK_CTES}
SELECT CAST(count(*) AS BIGINT) AS n_pages, sum(rank) AS total_rank FROM r{STEPS}"""

ORDER_RANKS = f"""WITH {RANK_CTES}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS BIGINT) AS position, title, rank FROM r{STEPS}"""
