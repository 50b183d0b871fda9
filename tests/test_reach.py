"""Clicks, groups, cores and related pages of small made-up graphs against plain searches."""

import random

import pytest

from lexgraph.operators import reach, related


def _graph(spark, edges, pages=()):
    titles = sorted({t for edge in edges for t in edge} | set(pages))
    return spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame(edges, "src string, dst string")


def _reached(start, edges):
    steps, newest = {start: 0}, [start]
    while newest:
        newest = list(dict.fromkeys(b for a in newest for x, b in edges if x == a and b not in steps))
        steps |= {b: 1 + max(steps.values()) for b in newest}
    return steps


@pytest.fixture(params=["random", "chain", "none"])
def edges(request):
    rng = random.Random(3)
    if request.param == "none":
        return []
    if request.param == "chain":
        circles = [(f"p{i}", f"p{i + 1}") for i in range(25)] + [(f"p{i + 2}", f"p{i}") for i in range(3, 25, 6)]
        return [*circles, ("p1", "p1"), ("p0", "p1")]
    pages = [f"p{i}" for i in range(60)]
    edges = [(rng.choice(pages), rng.choice(pages)) for _ in range(95)]
    return [*edges, *edges[:9], ("É", "p1"), ("p1", "É")]


def test_groups_are_the_pages_that_reach_each_other(spark, edges):
    titles, links = _graph(spark, edges, ["alone"])
    found = {r.title: (r.component, r.n_pages, r.closed) for r in reach.link_components(titles, links).collect()}
    leads = {t: set(_reached(t, edges)) for t in found}
    groups = {t: {u for u in leads[t] if t in leads[u]} for t in leads}
    expected = {t: (min(g), len(g), all(b in g for a, b in edges if a in g)) for t, g in groups.items()}
    assert found == expected and "alone" in found


def test_clicks_are_the_fewest(spark, edges):
    titles, links = _graph(spark, edges, ["p1", "alone"])
    ranks = spark.createDataFrame([("p1", 2.0), ("p7", 2.0), ("gone", 9.0), ("p3", 1.0)], "title string, rank double")
    found = {r.title: r.clicks for r in reach.click_distance(titles, links, ranks).collect()}
    steps = _reached("p1", edges)
    assert found == {t: steps.get(t) for t in found}
    assert all(r.clicks is None for r in reach.click_distance(titles, links, ranks.limit(0)).collect())


def test_cores_are_what_peeling_leaves(spark, edges):
    titles, links = _graph(spark, edges, ["alone"])
    near = {t: {b if a == t else a for a, b in edges if t in (a, b) and a != b} for t in {r.title for r in titles.collect()}}
    expected, left, k = {}, {t: set(n) for t, n in near.items()}, 0
    while left:
        low = [t for t in left if len(left[t]) <= k]
        k += not low
        for t in low:
            expected[t] = k
            for other in left.pop(t):
                left.get(other, set()).discard(t)
    found = {r.title: (r.n_neighbours, r.core) for r in reach.link_cores(titles, links).collect()}
    assert found == {t: (len(near[t]), expected[t]) for t in near}


def _related(edges, k):
    linkers = {t: {a for a, b in edges if b == t} for _, t in edges}
    out = []
    for t, own in linkers.items():
        rows = [(-len(own & other) / len(own | other), -len(own & other), u) for u, other in linkers.items() if u != t and own & other]
        out += [(t, i, u, -common, -like) for i, (like, common, u) in enumerate(sorted(rows)[:k], 1)]
    return sorted(out)


def test_related_pages_are_those_with_the_most_similar_linkers(spark, edges):
    found = related.related_pages(_graph(spark, edges)[1], 4)
    assert sorted(tuple(r) for r in found.collect()) == _related(edges, 4)


def test_a_page_with_thousands_of_links_does_not_make_all_pairs(spark):
    rng = random.Random(2)
    edges = [("list", f"p{i}") for i in range(3000)] + [(f"q{rng.randrange(900)}", f"p{rng.randrange(3000)}") for _ in range(900)]
    links = _graph(spark, edges)[1].distinct()
    pairs = related._candidates(links.selectExpr("dst as title", "src").checkpoint(), 3)
    assert pairs.count() < 100_000
    few = [e for e in edges if e[1] < "p12"]
    assert sorted(tuple(r) for r in related.related_pages(_graph(spark, few)[1], 3).collect()) == _related(few, 3)


def test_cores_look_again_only_at_pages_next_to_one_that_fell(spark, monkeypatch):
    # A chain falls page by page from its end: each page has two neighbours, the last one has one.
    edges = [(f"p{i}", f"p{i + 1}") for i in range(5)] + [(a, b) for a in ("p0", "k1", "k2") for b in ("k1", "k2", "k3")]
    looked_at, broadcast = [], reach.broadcast_if_small
    monkeypatch.setattr(reach, "broadcast_if_small", lambda df: looked_at.append(df.count()) or broadcast(df))
    found = {r.title: r.core for r in reach.link_cores(*_graph(spark, edges)).collect()}
    assert found == {"p0": 3, "k1": 3, "k2": 3, "k3": 3} | {f"p{i}": 1 for i in range(1, 6)}
    assert max(looked_at) <= 2
