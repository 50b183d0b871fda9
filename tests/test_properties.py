"""Laws the results must obey, checked on small random inputs built here."""

import random
import uuid

import numpy as np
import pytest

from lexgraph.operators import rank, search
from lexgraph.session import shared_dir


def _graph(seed, n=40, m=150):
    rng = random.Random(seed)
    titles = [f"P{i}" for i in range(n)]
    edges = [(rng.choice(titles[: n - 5]), rng.choice(titles)) for _ in range(m)]
    edges += [("P0", "P0"), ("P1", "P2"), ("P1", "P2")]
    return titles, edges


def _frames(spark, titles, edges):
    t = spark.createDataFrame([(x,) for x in titles], "title string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return t, e


def _brute_force(titles, edges, iterations=10, d=0.85):
    ix = {t: i for i, t in enumerate(titles)}
    n = len(titles)
    out = np.zeros(n)
    for s, _ in edges:
        out[ix[s]] += 1
    r = np.ones(n)
    for _ in range(iterations):
        inflow = np.zeros(n)
        for s, t in edges:
            inflow[ix[t]] += r[ix[s]] / out[ix[s]]
        dangling = r[out == 0].sum()
        r = d * inflow + d * dangling / n + (1 - d)
    return {t: r[i] for t, i in ix.items()}


@pytest.fixture(scope="module")
def random_run(spark):
    titles, edges = _graph(7)
    t, e = _frames(spark, titles, edges)
    return titles, edges, rank.pagerank(t, e)


def test_ranks_match_brute_force_and_sum_to_n(random_run):
    titles, edges, run = random_run
    got = {r["title"]: r["rank"] for r in run.ranks.collect()}
    assert got == pytest.approx(_brute_force(titles, edges), abs=1e-9)
    assert sum(got.values()) == pytest.approx(len(titles))
    assert min(got.values()) >= 0.15 - 1e-12


def test_each_change_shrinks_by_the_damping(random_run):
    _, _, run = random_run
    deltas = [r["l1_delta"] for r in run.trace.orderBy("iteration").collect()]
    assert len(deltas) == 10
    for before, after in zip(deltas, deltas[1:]):
        assert after <= 0.85 * before + 1e-9


def test_partition_count_does_not_change_ranks(spark, random_run):
    titles, edges, run = random_run
    t, e = _frames(spark, titles, edges)
    other = rank.pagerank(t, e, partitions=3)
    a = {r["title"]: r["rank"] for r in run.ranks.collect()}
    b = {r["title"]: r["rank"] for r in other.ranks.collect()}
    assert a == pytest.approx(b, abs=1e-12)


def test_interrupted_run_resumes_to_the_same_ranks(spark, random_run):
    titles, edges, run = random_run
    t, e = _frames(spark, titles, edges)
    run_dir = f"{shared_dir(spark)}/resume-{uuid.uuid4().hex[:8]}"
    first = rank.pagerank(t, e, run_dir=run_dir, stop_after=4)
    assert first.steps == 4
    resumed = rank.pagerank(t, e, run_dir=run_dir)
    assert resumed.steps == 10
    a = {r["title"]: r["rank"] for r in run.ranks.collect()}
    b = {r["title"]: r["rank"] for r in resumed.ranks.collect()}
    assert a == pytest.approx(b, abs=1e-12)
    assert [r["iteration"] for r in resumed.trace.orderBy("iteration").collect()] == list(range(1, 11))


def test_search_is_the_union_of_its_words(spark):
    rng = random.Random(3)
    words = ["a", "b", "c", "d"]
    postings = spark.createDataFrame(
        sorted({(rng.choice(words), f"T{rng.randrange(30)}") for _ in range(80)}), "word string, title string"
    )
    ranks = spark.createDataFrame([(f"T{i}", float(rng.randrange(5))) for i in range(25)], "title string, rank double")
    queries = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "b"), (4, "b a a")], "query_id bigint, query string")
    hits = search.search(queries, postings, ranks).collect()
    by_query = {}
    for r in hits:
        by_query.setdefault(r["query_id"], []).append((r["position"], r["title"], r["rank"]))
    titles = {q: {t for _, t, _ in v} for q, v in by_query.items()}
    assert titles[1] == titles[2] | titles[3] == titles[4]
    ordered = [t for _, t, _ in sorted(by_query[1])]
    assert ordered == [t for _, t, _ in sorted(by_query[4])]
    keys = [(-(rk if rk is not None else -1e300), t) for _, t, rk in sorted(by_query[1])]
    assert keys == sorted(keys)


def exports_rank(line):
    return float(line[line.rindex(",") + 1 : -1])
