"""PageRank over the resolved link graph.

With n nodes, out_degree(u) the resolved links leaving u (repeats count) and D_i
the summed rank of nodes without out-links::

    r_0(v)   = 1.0
    r_i+1(v) = d * sum over edges u->v of r_i(u) / out_degree(u)  +  d * D_i / n + (1 - d)

Ranks sum to n.  Exactly ``iterations`` steps run; the change per step is
reported but never stops the loop.

Plan.  Repeated edges are folded into one weighted edge (src, dst, w =
count / out_degree(src)) and the weighted edges are hash-partitioned by src once.
The node state (title, out_degree, rank) is hash-partitioned by title with the
same bucket count, so each step is: a join of edges and state that needs no
exchange, one partially aggregated shuffle of contributions keyed by dst (hub
pages are combined map-side before the shuffle), and a co-partitioned left join
back onto the state.  Both are merge joins, since a broadcast would pass the ranks
through the driver in every step.  Edges and every step's state are written as bucketed
tables in the shared folder: that cuts the lineage, keeps the hash
partitioning visible to the planner, survives lost executors and lets an
interrupted run resume.  D_i and the L1 change are two scalars observed while
each step is written; a stored step keeps rank and prev, so a resumed run
rebuilds the trace of its completed steps from the tables.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from lexgraph.functions.ordering import with_position
from lexgraph.session import list_dirs, new_run_dir, path_exists

DAMPING = 0.85
ITERATIONS = 10

TRACE_SCHEMA = StructType(
    [
        StructField("iteration", IntegerType(), False),
        StructField("l1_delta", DoubleType(), False),
        StructField("dangling_mass", DoubleType(), False),
    ]
)


@dataclass
class RankRun:
    """The result of a ranking run.

    ranks: (title, rank) after the last step.  trace: one row per step i >= 1
    with l1_delta = sum |r_i - r_i-1| and dangling_mass = D_i-1, the dangling
    rank that step i spread over all nodes.  steps: the number of steps done."""

    ranks: DataFrame
    trace: DataFrame
    n_pages: int
    steps: int


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def rank_graph(titles: DataFrame, edges: DataFrame, partitions: int | None = None):
    """Weighted edges (src, dst, w) partitioned by src, and the initial node
    state (title, out_degree, rank = 1.0, prev = 1.0) partitioned by title."""
    p = _partitions(titles.sparkSession, partitions)
    pairs = edges.repartition(p, "src").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    degree = pairs.groupBy("src").agg(F.sum("n").alias("out_degree"))
    weights = pairs.join(degree, "src").select(
        "src", "dst", (F.col("n") / F.col("out_degree")).alias("w")
    )
    state = (
        titles.select("title")
        .join(degree.withColumnRenamed("src", "title"), "title", "left")
        .select(
            "title",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.lit(1.0).alias("rank"),
            F.lit(1.0).alias("prev"),
        )
        .repartition(p, "title")
    )
    return weights, state


def inflow(weights: DataFrame, state: DataFrame) -> DataFrame:
    """(title, inflow): rank received over in-links, sum of r(u) * w(u, v)."""
    ranks = state.select(F.col("title").alias("src"), "rank")
    contrib = weights.join(ranks.hint("merge"), "src").select("dst", (F.col("rank") * F.col("w")).alias("c"))
    return contrib.groupBy(F.col("dst").alias("title")).agg(F.sum("c").alias("inflow"))


def step(weights: DataFrame, state: DataFrame, base: float, damping: float = DAMPING) -> DataFrame:
    """One ranking step; the previous rank is kept in ``prev`` for the L1 change."""
    got = inflow(weights, state)
    return state.join(got.hint("merge"), "title", "left").select(
        "title",
        "out_degree",
        (F.lit(damping) * F.coalesce("inflow", F.lit(0.0)) + F.lit(base)).alias("rank"),
        F.col("rank").alias("prev"),
    )


def _stats(state: DataFrame) -> tuple[float, float]:
    """(L1 change, dangling mass) of a stored state: sum |rank - prev| and the
    summed rank of nodes without out-links."""
    row = state.agg(
        F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev"))), F.lit(0.0)).alias("delta"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("mass"),
    ).first()
    return float(row["delta"]), float(row["mass"])


def _step_trace(state: DataFrame) -> DataFrame:
    """The trace row of a stored step: its L1 change, and the dangling mass it
    spread, which is the summed ``prev`` of nodes without out-links."""
    return state.agg(
        F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev"))), F.lit(0.0)).alias("l1_delta"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("prev"))), F.lit(0.0)).alias("dangling_mass"),
    )


def _table_name(run_dir: str, part: str) -> str:
    digest = hashlib.sha1(run_dir.encode()).hexdigest()[:12]
    return f"pagerank_{digest}_{part}"


def _save_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a Parquet table bucketed by ``key`` and read it back.

    A bucketed scan reports hash partitioning on ``key``, so joins and
    aggregates on it need no exchange; a checkpoint under adaptive execution
    would report unknown partitioning and force a shuffle every step."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return spark.table(name)


def _open_bucketed(spark: SparkSession, name: str, path: str, key: str, buckets: int, schema: str) -> DataFrame:
    """Register an existing bucketed table folder under ``name`` (after a
    restart).  The table is external: dropping an earlier registration of the
    name leaves every folder in place."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)


_WEIGHTS_SCHEMA = "src STRING, dst STRING, w DOUBLE"
_STATE_SCHEMA = "title STRING, out_degree BIGINT, rank DOUBLE, prev DOUBLE"


def pagerank(
    titles: DataFrame,
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    partitions: int | None = None,
    run_dir: str | None = None,
    stop_after: int | None = None,
) -> RankRun:
    """Run PageRank for exactly ``iterations`` steps from rank 1.0.

    The graph and the node state after every step are written as bucketed
    tables under ``run_dir`` (a fresh folder in the shared folder if not
    given).  A new call with the same ``run_dir`` resumes after the last
    completed step, and recomputes nothing once all steps are done.
    ``stop_after`` ends the call after that step, as an interruption would."""
    spark = titles.sparkSession
    run_dir = run_dir or new_run_dir(spark, "pagerank")
    if not stored_graph(spark, run_dir):
        p = _partitions(spark, partitions)
        # Every write goes to a fresh attempt folder and nothing is overwritten: an
        # attempt counts once it holds _SUCCESS, and a partial one is ignored.
        graph_dir = _new_attempt(f"{run_dir}/graph")
        w, s = rank_graph(titles, edges, p)
        _save_bucketed(w, _table_name(run_dir, "weights"), f"{graph_dir}/weights", "src", p)
        _save_bucketed(s, _table_name(run_dir, "nodes"), f"{graph_dir}/nodes", "title", p)
        spark.createDataFrame([(p,)], "buckets int").write.parquet(f"{graph_dir}/buckets")
    return resume(spark, run_dir, iterations, damping, stop_after)


def stored_graph(spark: SparkSession, run_dir: str) -> str | None:
    """The folder of the run's complete graph, if it was stored."""
    return _complete_attempt(spark, f"{run_dir}/graph", ("weights", "nodes", "buckets"))


def resume(
    spark: SparkSession,
    run_dir: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    stop_after: int | None = None,
) -> RankRun:
    """Take the steps that a run with a stored graph still lacks.

    The catalog only holds the run's tables while it goes on; their files stay."""
    graph_dir = stored_graph(spark, run_dir)
    p = int(spark.read.parquet(f"{graph_dir}/buckets").first()["buckets"])
    weights = _open_bucketed(spark, _table_name(run_dir, "weights"), f"{graph_dir}/weights", "src", p, _WEIGHTS_SCHEMA)
    nodes = _open_bucketed(spark, _table_name(run_dir, "nodes"), f"{graph_dir}/nodes", "title", p, _STATE_SCHEMA)
    n = nodes.count()
    done_at = _completed_steps(spark, run_dir)
    start = 0
    while start + 1 in done_at:
        start += 1
    trace: list[tuple[int, float, float]] = []
    if start:
        # Each stored step holds rank and prev, so its trace row is rebuilt
        # from the table itself; nothing else needs to survive a restart.
        stored = [
            _open_bucketed(spark, _table_name(run_dir, f"step{k}"), done_at[k], "title", p, _STATE_SCHEMA)
            for k in range(1, start + 1)
        ]
        rows = [_step_trace(t).select(F.lit(k).alias("iteration"), "*") for k, t in enumerate(stored, 1)]
        union = rows[0]
        for r in rows[1:]:
            union = union.unionByName(r)
        trace = [(r["iteration"], r["l1_delta"], r["dangling_mass"]) for r in union.collect()]
        state, folder = stored[-1], done_at[start]
    else:
        state, folder = nodes, f"{graph_dir}/nodes"
    _, mass = _stats(state)
    last = iterations if stop_after is None else min(iterations, stop_after)
    for i in range(start, last):
        base = damping * mass / n + (1.0 - damping)
        # The step's L1 change and its own dangling mass are gathered while
        # the step is written: no second pass over the state.
        seen = Observation(f"pagerank-step-{i + 1}")
        stepped = step(weights, state, base, damping).observe(
            seen,
            F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
            F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("mass"),
        )
        folder = _new_attempt(f"{run_dir}/step={i + 1}")
        state = _save_bucketed(stepped, _table_name(run_dir, f"step{i + 1}"), folder, "title", p)
        got = seen.get
        trace.append((i + 1, float(got["delta"] or 0.0), mass))
        mass = float(got["mass"] or 0.0)
    for part in ("weights", "nodes", *(f"step{k}" for k in range(1, max(start, last) + 1))):
        spark.sql(f"DROP TABLE IF EXISTS {_table_name(run_dir, part)}")
    trace_df = spark.createDataFrame(sorted(trace), TRACE_SCHEMA)
    return RankRun(spark.read.parquet(folder).select("title", "rank"), trace_df, n, max(start, last))


def _new_attempt(folder: str) -> str:
    return f"{folder}/attempt={uuid.uuid4().hex[:12]}"


def _complete_attempt(spark: SparkSession, folder: str, parts: tuple[str, ...] = ()) -> str | None:
    """An attempt folder under ``folder`` that holds _SUCCESS (or, with
    ``parts``, whose named sub-folders all do), if any."""
    for name in sorted(list_dirs(spark, folder)):
        attempt = f"{folder}/{name}"
        markers = [f"{attempt}/{part}/_SUCCESS" for part in parts] or [f"{attempt}/_SUCCESS"]
        if name.startswith("attempt=") and all(path_exists(spark, m) for m in markers):
            return attempt
    return None


def _completed_steps(spark: SparkSession, run_dir: str) -> dict[int, str]:
    """Completed step number -> the folder of its complete attempt."""
    steps = {}
    for name in list_dirs(spark, run_dir):
        if name.startswith("step="):
            attempt = _complete_attempt(spark, f"{run_dir}/{name}")
            if attempt:
                steps[int(name.split("=", 1)[1])] = attempt
    return steps


def rank_contributions(weights: DataFrame) -> DataFrame:
    """Rank each page receives in the first step, when every rank is 1.0."""
    return weights.groupBy(F.col("dst").alias("title")).agg(F.sum("w").alias("inflow"))


def rank_convergence(trace: DataFrame) -> DataFrame:
    """(iteration, l1_delta) for steps 1..N."""
    return trace.select(F.col("iteration").cast("int"), F.col("l1_delta").cast("double"))


def dangling_mass(trace: DataFrame) -> DataFrame:
    """(iteration, mass): rank held by dangling pages before each step, 0..N-1."""
    return trace.select(
        (F.col("iteration") - 1).cast("int").alias("iteration"),
        F.col("dangling_mass").cast("double").alias("mass"),
    )


def rank_summary(ranks: DataFrame) -> DataFrame:
    """One row: page count and summed rank (which equals the page count)."""
    return ranks.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pages"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).cast("double").alias("total_rank"),
    )


def order_ranks(ranks: DataFrame) -> DataFrame:
    """All pages from best to worst rank, ties by title, numbered."""
    return with_position(ranks, [F.desc("rank"), F.asc("title")]).select("position", "title", "rank")


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new rank per title found in either, with new - old."""
    o = old.select("title", F.col("rank").alias("old_rank"))
    n = new.select("title", F.col("rank").alias("new_rank"))
    return o.join(n, "title", "full_outer").select(
        "title", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("change")
    )


QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def approx_rank_quantiles(ranks: DataFrame, probabilities=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate rank percentiles: each answer is an observed rank whose rank
    error is at most n / accuracy."""
    ps = [float(p) for p in probabilities]
    qs = ranks.agg(F.percentile_approx("rank", ps, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("q"))
    return qs.select(F.explode(pairs).alias("pq")).select(
        F.col("pq.p").cast("double").alias("p"), F.col("pq.q").cast("double").alias("q")
    )
