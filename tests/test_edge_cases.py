"""Parsing, indexing, ranking and search on small inputs with odd rows."""

import pytest
from pyspark.sql import functions as F

from lexgraph.operators import corpus, graph, index, rank, search
from lexgraph.sources import exports
from tests.conftest import lines_df


def _page(title, text, attrs=' xml:space="preserve"'):
    return f"<page><title>{title}</title><text{attrs}>{text}</text></page>"


def _records(spark, *lines):
    return corpus.page_records(corpus.extract_pages(lines_df(spark, *lines)))


def _postings(spark, *lines):
    return {(r["word"], r["title"]) for r in index.build_postings(_records(spark, *lines)).collect()}


def test_non_page_lines_and_empty_text(spark):
    lines = ["<siteinfo/>", "", "<mediawiki>", "<page><title>E</title><text /></page>", _page("F", "[[E]]")]
    pages = corpus.extract_pages(lines_df(spark, *lines))
    got = {r["title"]: (r["index_text"], r["body"]) for r in pages.collect()}
    assert set(got) == {"E", "F"}
    assert got["E"] == ("", "")
    titles = corpus.page_titles(pages)
    edges = graph.resolve_links(corpus.extract_links(corpus.link_records(corpus.page_records(pages))), titles)
    assert [r["title"] for r in graph.dangling_pages(titles, edges).collect()] == ["E"]
    bad = {r["line"]: r["reason"] for r in corpus.unparsed_dump_lines(lines_df(spark, *lines)).collect()}
    assert bad == {"<siteinfo/>": "no_page", "": "blank", "<mediawiki>": "no_page"}


def test_pages_without_a_title_are_dropped(spark):
    lines = [
        "<page><text>x</text></page>",
        "<page><title></title><text>y</text></page>",
        "<page><title>First</title><title>Last</title><text>z</text></page>",
    ]
    pages = corpus.extract_pages(lines_df(spark, *lines))
    assert [r["title"] for r in pages.collect()] == ["Last"]
    reasons = {r["line"]: r["reason"] for r in corpus.unparsed_dump_lines(lines_df(spark, *lines)).collect()}
    assert reasons == {lines[0]: "no_title", lines[1]: "no_title"}


def test_two_pages_on_one_line_both_credited(spark):
    got = _postings(spark, _page("A", "x", attrs="") + _page("B", "x y", attrs=""))
    assert got == {("x", "A"), ("x", "B"), ("y", "B")}
    per_file = corpus.pages_per_file(lines_df(spark, _page("A", "x") + _page("B", "x"), "<x/>"))
    assert [tuple(r) for r in per_file.collect()] == [("dump.xml", 2)]


def test_page_split_over_two_lines_is_not_a_page(spark):
    pages = corpus.extract_pages(lines_df(spark, "<page><title>S</title><text>a", "b</text></page>"))
    assert pages.count() == 0


def test_text_attributes_are_indexed_but_titles_are_not(spark):
    got = _postings(spark, _page("Title", "word"))
    assert {w for w, _ in got} == {"xml", "space", "preserve", "word"}
    body_only = index.build_postings(
        _records(spark, _page("Title", "word")).withColumn("index_text", F.col("body"))
    ).collect()
    assert [r["word"] for r in body_only] == ["word"]


def test_words_are_ascii_letter_runs(spark):
    words = corpus.tokenize(_records(spark, _page("T", "Brasília don't R2D2 &amp;", attrs="")))
    assert sorted(r["word"] for r in words.collect()) == sorted(["Bras", "lia", "don", "t", "R", "D", "amp"])


def test_links_are_taken_verbatim(spark):
    records = _records(
        spark,
        _page("A", "[[B]] [[B|b]] [[B#s]] [[b]]"),
        _page("B", "[[a]b]] [[]] [[[D]]] [[open"),
        _page("C", "[[File:x|see [[C]] ok]]"),
    )
    links = corpus.extract_links(corpus.link_records(records))
    got = sorted(tuple(r) for r in links.collect())
    assert got == sorted(
        [("A", "B"), ("A", "B|b"), ("A", "B#s"), ("A", "b"), ("B", "a]b"), ("B", ""), ("B", "[D"),
         ("C", "File:x|see [[C")]
    )
    titles = corpus.page_titles(corpus.extract_pages(lines_df(spark, _page("A", ""), _page("B", ""))))
    assert [tuple(r) for r in graph.resolve_links(links, titles).collect()] == [("A", "B")]


def test_long_link_does_not_overflow(spark):
    body = "[[" + "x]" * 20000 + "]]"
    links = corpus.extract_links(_records(spark, _page("L", body)))
    got = links.collect()
    assert len(got) == 1 and len(got[0]["dst"]) == 2 * 20000 - 1


def test_repeated_title_is_one_node(spark):
    lines = [_page("B", "one"), _page("B", "two"), _page("A", "[[B]]")]
    pages = corpus.extract_pages(lines_df(spark, *lines))
    titles = corpus.page_titles(pages)
    edges = graph.resolve_links(corpus.extract_links(corpus.link_records(corpus.page_records(pages))), titles)
    assert titles.count() == 2
    assert [tuple(r) for r in edges.collect()] == [("A", "B")]
    ranks = {r["title"]: r["rank"] for r in rank.pagerank(titles, edges).ranks.collect()}
    assert sum(ranks.values()) == pytest.approx(2.0)


def test_rank_lines_split_at_the_last_comma(spark):
    lines = lines_df(
        spark,
        "(10,000 BC,1.5)", "(a,,b,0.5)", "(C (x),1.2E7)", "", "(T)", "T,1.5", "(T,n/a)", "(T,)", "(U,2.0",
        file="part-00000",
    )
    got = {r["title"]: r["rank"] for r in exports.read_ranks_text(lines).collect()}
    assert got == {"10,000 BC": 1.5, "a,,b": 0.5, "C (x)": 12000000.0}
    bad = sorted(r["line"] for r in exports.quarantine_rank_lines(lines).collect())
    assert bad == sorted(["(T)", "T,1.5", "(T,n/a)", "(T,)", "(U,2.0"])


def test_index_lines_with_hash_titles_and_bad_lines(spark):
    lines = lines_df(
        spark, "x\tC#1#A#", "x\tB##A#", "y\tZ#", "", "z no tab", "\tempty#", file="part-00000"
    )
    got = sorted(tuple(r) for r in exports.read_index_text(lines).collect())
    assert got == [("x", "1"), ("x", "A"), ("x", "B"), ("x", "C"), ("y", "Z")]
    bad = sorted(r["line"] for r in exports.quarantine_index_lines(lines).collect())
    assert bad == sorted(["z no tab", "\tempty#"])


def test_title_with_hash_is_searchable(spark):
    records = _records(spark, _page("C#", "sharp"))
    ranks = spark.createDataFrame([("C#", 1.0)], "title string, rank double")
    queries = spark.createDataFrame([(1, "sharp")], "query_id bigint, query string")
    hits = search.search(queries, index.build_postings(records), ranks).collect()
    assert [r["title"] for r in hits] == ["C#"]


def test_unknown_words_and_blank_queries(spark):
    postings = spark.createDataFrame([("a", "P"), ("a", "Q"), ("b", "R")], "word string, title string")
    ranks = spark.createDataFrame([("P", 2.0), ("Q", 3.0)], "title string, rank double")
    queries = spark.createDataFrame(
        [(1, "a  zzz"), (2, ""), (3, None), (4, "b"), (5, " a\tb "), (6, "don't")], "query_id bigint, query string"
    )
    hits = search.search(queries, postings, ranks).orderBy("query_id", "position").collect()
    assert [(r["query_id"], r["position"], r["title"], r["rank"]) for r in hits] == [
        (1, 1, "Q", 3.0), (1, 2, "P", 2.0), (4, 1, "R", None)
    ]
    zero = {r["query_id"]: r["reason"] for r in search.zero_hit_queries(queries, postings).collect()}
    assert zero == {2: "blank", 3: "blank", 5: "unknown_words", 6: "unknown_words"}
    counts = {r["query_id"]: (r["n_words"], r["n_known"], r["n_hits"])
              for r in search.search_hit_counts(queries, postings).collect()}
    assert counts == {1: (2, 1, 2), 2: (0, 0, 0), 3: (0, 0, 0), 4: (1, 1, 1), 5: (1, 0, 0), 6: (1, 0, 0)}


def test_unranked_hits_come_last(spark):
    postings = spark.createDataFrame([("w", "Z"), ("w", "A"), ("w", "M")], "word string, title string")
    ranks = spark.createDataFrame([("M", 0.5)], "title string, rank double")
    queries = spark.createDataFrame([(7, "w")], "query_id bigint, query string")
    hits = search.search(queries, postings, ranks).orderBy("position").collect()
    assert [(r["title"], r["rank"]) for r in hits] == [("M", 0.5), ("A", None), ("Z", None)]


def test_titles_sort_in_utf8_byte_order(spark):
    high, private = "\U00010000", "～"
    postings = spark.createDataFrame([("w", high), ("w", private), ("w", "a")], "word string, title string")
    row = index.inverted_index(postings).collect()[0]
    assert row["titles"] == ["a", private, high]


def test_offsets_and_weights(spark):
    records = spark.createDataFrame([("T", "to be, or not to be")], "title string, index_text string")
    got = {r["word"]: r["offsets"] for r in index.positional_index(records).collect()}
    assert got == {"to": [0, 14], "be": [3, 17], "or": [7], "not": [10]}
    weights = {r["word"]: r["weight"] for r in index.term_weight(index.term_frequency(records)).collect()}
    assert weights["to"] == pytest.approx(2 / 6)
    assert sum(weights.values()) == pytest.approx(1.0)


def test_offsets_count_code_points(spark):
    records = spark.createDataFrame(
        [("T", "ß\U0001F600 ab"), ("T", "ab cd"), ("U", "")], "title string, index_text string"
    )
    got = {(r["word"], r["title"]): r["offsets"] for r in index.positional_index(records).collect()}
    assert got == {("ab", "T"): [0, 3], ("cd", "T"): [3]}


def test_hit_counts_read_the_postings_once(spark, capsys):
    queries = spark.createDataFrame([(1, "a b x"), (2, "a b x"), (3, None), (4, " ")], "query_id bigint, query string")
    postings = spark.createDataFrame([("a", "P"), ("b", "P"), ("b", "Q"), ("c", "R")], "word string, title string")
    counts = search.search_hit_counts(queries, postings)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in counts.collect()) == [(1, 3, 2, 2), (2, 3, 2, 2), (3, 0, 0, 0), (4, 0, 0, 0)]
    capsys.readouterr()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    search.search_hit_counts(queries, postings).explain()
    spark.conf.unset("spark.sql.adaptive.enabled")
    assert capsys.readouterr().out.count("ExistingRDD[word") == 1
