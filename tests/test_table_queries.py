"""Queries without reference SQL, checked over $TEST_DATA_DIR/sf0.001 (and the
small odd-rows copy in $TEST_DATA_DIR/odd, where present) against
exact computations: estimates within their error bounds, derived reports
against brute force, exports by round trip."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexgraph.operators import corpus, index
from lexgraph.plans import tables
from lexgraph.sources import exports
from lexgraph.sources.lines import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="module")
def ranks(spark, sf_dir):
    return {r["title"]: r["rank"] for r in tables.pagerank(spark, sf_dir).collect()}


def test_document_frequency_estimate_within_bound(spark, sf_dir):
    exact = {r["word"]: r["df"] for r in tables.document_frequency(spark, sf_dir).collect()}
    est = {r["word"]: r["df_estimate"] for r in tables.approx_document_frequency(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for word, df in exact.items():
        bound = 1 if df < 50 else 0.02 * df
        assert abs(est[word] - df) <= bound, word


def test_distinct_words_per_file_within_bound(spark, sf_dir):
    pages = corpus.extract_pages(read_table(spark, sf_dir, "wiki_dump"))
    words = F.explode(F.regexp_extract_all("index_text", F.lit("[A-Za-z]+"), 0))
    exact = {
        r["file"]: r["n"]
        for r in pages.select("file", words.alias("w")).groupBy("file").agg(F.count_distinct("w").alias("n")).collect()
    }
    est = {r["file"]: r["n_words"] for r in tables.approx_distinct_words_per_file(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n, f


def test_rank_quantiles_within_one_percent(spark, sf_dir, ranks):
    values = sorted(ranks.values())
    n = len(values)
    got = {r["p"]: r["q"] for r in tables.approx_rank_quantiles(spark, sf_dir).collect()}
    assert sorted(got) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999]
    for p, q in got.items():
        assert q in values
        frac = sum(1 for v in values if v <= q) / n
        lower = sum(1 for v in values if v < q) / n
        assert lower - 0.01 <= p <= frac + 0.01


def test_rank_changes_against_brute_force(spark, sf_dir, ranks):
    old = {r["title"]: r["rank"] for r in tables.read_ranks_text(spark, sf_dir).collect()}
    got = {r["title"]: (r["old_rank"], r["new_rank"], r["change"]) for r in tables.rank_changes(spark, sf_dir).collect()}
    assert set(got) == set(old) | set(ranks)
    for title, (o, nw, ch) in got.items():
        assert o == old.get(title)
        assert nw == (None if title not in ranks else pytest.approx(ranks[title], rel=1e-9))
        assert ch == (None if o is None or nw is None else pytest.approx(nw - o))


def test_rank_export_reads_back(spark, sf_dir, ranks):
    lines = tables.write_ranks_text(spark, sf_dir).collect()
    assert len(lines) == len(ranks)
    assert {r["part"] for r in lines} <= set(range(32))
    back = exports.read_ranks_text(spark.createDataFrame([("p", r["line"]) for r in lines], "file string, line string"))
    assert {r["title"]: r["rank"] for r in back.collect()} == pytest.approx(ranks, rel=1e-9)
    by_part = {}
    for r in lines:
        by_part.setdefault(r["part"], []).append(float(r["line"][r["line"].rindex(",") + 1 : -1]))
    parts = sorted(by_part)
    for a, b in zip(parts, parts[1:]):
        assert min(by_part[a]) >= max(by_part[b])


def test_refresh_serving_cells(spark, sf_dir, ranks):
    got = tables.refresh_serving_from_dump(spark, sf_dir).collect()
    rank_cells = {(r["row_key"], r["qualifier"]): r["value"] for r in got if r["table_name"] == "pagerank_table"}
    index_cells = {(r["row_key"], r["qualifier"]): r["value"] for r in got if r["table_name"] == "inverted_table"}
    assert {k for k, q in rank_cells if q == "rank"} == set(ranks)
    for title, rk in ranks.items():
        assert float(rank_cells[(title, "rank")]) == pytest.approx(rk, rel=1e-9)
        assert rank_cells[(title, "title")] == title
    idx = {r["word"]: r["titles"] for r in tables.inverted_index(spark, sf_dir).collect()}
    assert {k for k, q in index_cells if q == "title"} == set(idx)
    for word, titles in idx.items():
        assert index_cells[(word, "title")] == "#".join(titles) + "#"
        assert set(titles) <= set(ranks)


def test_postings_have_no_duplicates(spark, sf_dir):
    postings = tables.build_postings(spark, sf_dir)
    assert postings.count() == postings.distinct().count()
    assert index.document_frequency(postings).agg(F.sum("df")).first()[0] == postings.count()
