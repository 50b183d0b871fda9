"""The four-page dump: index, graph, ranks and search worked out by hand."""

import pytest
from pyspark.sql import functions as F

from lexgraph.operators import corpus, graph, index, rank, search
from tests.conftest import lines_df

FOUR_PAGES = [
    '<page><title>A</title><text xml:space="preserve">apple Apple [[B]] [[B]] [[C]]</text></page>',
    '<page><title>B</title><text xml:space="preserve">apple hat [[C]] [[Nope]]</text></page>',
    '<page><title>C</title><text xml:space="preserve">hat hat [[A]] [[C]]</text></page>',
    '<page><title>D</title><text xml:space="preserve">zoo [[A|x]]</text></page>',
]


@pytest.fixture(scope="module")
def dump(spark):
    lines = lines_df(spark, *FOUR_PAGES)
    pages = corpus.extract_pages(lines)
    records = corpus.page_records(pages)
    titles = corpus.page_titles(pages)
    edges = graph.resolve_links(corpus.extract_links(corpus.link_records(records)), titles)
    return pages, records, titles, edges


def test_dead_link_targets(dump):
    _, records, titles, _ = dump
    dead = graph.dead_link_targets(titles, corpus.extract_links(corpus.link_records(records))).collect()
    assert sorted(map(tuple, dead)) == [("A|x", 1, 1), ("Nope", 1, 1)]


def test_edges_and_degrees(spark, dump):
    _, _, titles, edges = dump
    assert sorted(map(tuple, edges.collect())) == sorted(
        [("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "C")]
    )
    degrees = {r["title"]: r["out_degree"] for r in graph.adjacency(titles, edges).collect()}
    assert degrees == {"A": 3, "B": 1, "C": 2, "D": 0}
    assert [r["title"] for r in graph.dangling_pages(titles, edges).collect()] == ["D"]


def test_ranks_after_one_and_ten_steps(dump):
    _, _, titles, edges = dump
    one = {r["title"]: r["rank"] for r in rank.pagerank(titles, edges, iterations=1).ranks.collect()}
    assert one == pytest.approx({"A": 0.7875, "B": 0.929167, "C": 1.920833, "D": 0.3625}, abs=1e-6)
    run = rank.pagerank(titles, edges)
    ten = {r["title"]: r["rank"] for r in run.ranks.collect()}
    assert ten == pytest.approx({"A": 1.037470, "B": 0.778848, "C": 1.993206, "D": 0.190476}, abs=1e-6)
    deltas = {r["iteration"]: r["l1_delta"] for r in run.trace.collect()}
    assert sorted(deltas) == list(range(1, 11))
    assert deltas[1] == pytest.approx(1.841667, abs=1e-6)
    assert deltas[10] == pytest.approx(0.001666, abs=1e-6)
    assert sum(ten.values()) == pytest.approx(4.0)


@pytest.mark.parametrize(
    "query, hits",
    [("apple", ["A", "B"]), ("Apple", ["A"]), ("apple hat", ["C", "A", "B"]), ("zoo unknown", ["D"]),
     ("APPLE", []), ("", []), (None, [])],
)
def test_search(spark, dump, query, hits):
    _, records, titles, edges = dump
    ranks = rank.pagerank(titles, edges).ranks
    queries = spark.createDataFrame([(1, query)], "query_id bigint, query string")
    got = search.search(queries, index.build_postings(records), ranks).orderBy("position").collect()
    assert [r["title"] for r in got] == hits
    assert [r["position"] for r in got] == list(range(1, len(hits) + 1))


def test_scores(spark):
    from lexgraph.operators import cells

    # Student names and grades are made up for the test.

    math = spark.createDataFrame(
        [("r1", 90, "Ann"), ("r2", 70, "Bo"), ("r3", 50, "Cy"), ("r4", 60, "Di")], "rowkey string, math int, name string"
    )
    eng = spark.createDataFrame(
        [("k1", 81, "Ann"), ("k2", 60, "Bo"), ("k3", 80, "Bo"), ("k4", None, "Di"), ("k5", 99, "Ed")],
        "rowkey string, eng int, name string",
    )
    got = sorted(map(tuple, cells.with_average(cells.join_scores(math, eng)).collect()), key=repr)
    assert got == sorted(
        [("Ann", 90, 81, 85.5), ("Bo", 70, 60, 65.0), ("Bo", 70, 80, 75.0), ("Di", 60, None, None)], key=repr
    )


def test_no_python_in_plans(dump):
    _, records, titles, edges = dump
    plan = index.inverted_index(index.build_postings(records))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    plan = graph.link_health(titles, F.broadcast(edges))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_a_ranking_step_broadcasts_nothing(dump):
    _, _, titles, edges = dump
    weights, state = (table.localCheckpoint() for table in rank.rank_graph(titles, edges))
    stepped = rank.step(weights, state, 0.15)
    assert stepped.count() == titles.count()
    stepped.collect()
    plan = stepped._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]


def test_postings_are_shuffled_by_title_only(spark):
    # Made-up pages: one title on two records that share a word, and one record twice.
    rows = [("T", "to be"), ("T", "be it"), ("U", "be"), ("U", "be"), ("V", "1 2")]
    postings = index.build_postings(spark.createDataFrame(rows, "title string, index_text string"))
    assert sorted(map(tuple, postings.collect())) == [("be", "T"), ("be", "U"), ("it", "T"), ("to", "T")]
    plan = postings._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(title" in plan and "hashpartitioning(word" not in plan


def test_word_statistics_never_shuffle_or_sort_words(spark):
    # Made-up pages: a title on two records, and one of them twice.
    rows = [("T", "to be to"), ("T", "to be to"), ("T", "be"), ("U", "1 2")]
    records = spark.createDataFrame(rows, "title string, index_text string")
    tf = index.term_frequency(records, with_lengths=True)
    weights, places = index.term_weight(tf), index.positional_index(records)
    lengths = index.page_lengths(records, records.select("title").distinct())
    assert sorted(map(tuple, tf.collect())) == [("be", "T", 2, 4), ("to", "T", 2, 4)]
    assert sorted(map(tuple, weights.collect())) == [("be", "T", 0.5), ("to", "T", 0.5)]
    assert sorted(map(tuple, places.collect())) == [("be", "T", [0, 3]), ("to", "T", [0, 6])]
    assert sorted(map(tuple, lengths.collect())) == [("T", 4, 2), ("U", 0, 0)]
    for found in (tf, weights, places, lengths):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(title" in plan and "hashpartitioning(word" not in plan and "word#" not in "".join(x for x in plan.splitlines() if "Aggregate" in x or "Sort " in x)


def test_dead_links_mean_the_page_without_label_section_or_small_letter(spark):
    titles = spark.createDataFrame([("Apple",), ("C# notes",), ("ßa",)], "title string")
    targets = ["apple", "Apple|fruit", "apple#Uses|x", "C# notes|x", "pear", "", "|x", "ßa#b", "Apple", "apple"]
    links = spark.createDataFrame([("S", target) for target in targets], "src string, dst string")
    found = {r.dst: (r.target, r.n_links) for r in graph.repair_links(titles, links).collect()}
    assert found == {
        "apple": ("Apple", 2),
        "Apple|fruit": ("Apple", 1),
        "apple#Uses|x": ("Apple", 1),
        "C# notes|x": ("C# notes", 1),
        "ßa#b": ("ßa", 1),
        "pear": (None, 1),
        "": (None, 1),
        "|x": (None, 1),
    }
