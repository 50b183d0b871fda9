"""Jobs that are run again: after an interruption, over earlier results, with newer exports."""

import os
import random

from pyspark.sql import functions as F

from lexgraph.plans import jobs
from lexgraph.session import complete_attempts, new_run_dir, shared_dir
from tests.conftest import lines_df


def _page(title, text):
    return f"<page><title>{title}</title><text>{text}</text></page>"


def _dump(spark):
    return lines_df(spark, _page("A", "apple [[B]]"), _page("B", "hat [[A]] [[C]]"), _page("C", "apple hat"))


def _checkpoints(spark):
    root = shared_dir(spark).removeprefix("file:")
    return {os.path.join(d, name) for d, names, _ in os.walk(root) for name in names if name.startswith("rdd-")}


def test_a_ranking_run_continues_without_parsing_and_gets_past_a_broken_export(spark):
    out = new_run_dir(spark, "ranks")
    jobs.rank_pages_job(_dump(spark), out, run_dir=f"{out}/state", stop_after=10)
    spark.range(3).write.parquet(f"{out}/trace/attempt=0/_temporary/0")
    before = _checkpoints(spark)
    ranks = jobs.rank_pages_job(_dump(spark), out, run_dir=f"{out}/state")
    again = jobs.rank_pages_job(_dump(spark), out, run_dir=f"{out}/state")
    assert _checkpoints(spark) == before
    assert {tuple(r) for r in ranks.collect()} == {tuple(r) for r in again.collect()}
    for export in ("text", "report", "trace"):
        assert len(complete_attempts(spark, f"{out}/{export}")) == 1
    assert spark.read.text(complete_attempts(spark, f"{out}/text")[0]).count() == 3


def test_a_second_build_into_the_same_folder_replaces_the_index(spark):
    out = new_run_dir(spark, "index")
    jobs.build_index_job(_dump(spark), out, "built_twice")
    second = jobs.build_index_job(lines_df(spark, _page("Z", "zoo")), out, "built_twice")
    assert [(r.word, r.titles) for r in second.collect()] == [("zoo", ["Z"])]
    assert [(r.word, r.titles) for r in spark.table("built_twice").collect()] == [("zoo", ["Z"])]


def test_a_reload_replaces_both_tables_and_reports_every_key(spark):
    location = new_run_dir(spark, "serving")
    jobs.refresh_serving_from_dump(_dump(spark), "reloaded", location)
    ranks = lines_df(spark, "(A,2.5)", "(New,1.5)", "(broken", "")
    index = lines_df(spark, "hat\tNew#", "new\tNew#A#", "no tab")
    kept = jobs.load_serving_tables_job(ranks, index, "reloaded", location)
    assert kept.where("row_key = 'apple'").count() == 2
    rows = jobs.reload_serving_tables_job(ranks, index, "reloaded", location).collect()
    assert {(r.row_key, r.change, r.value) for r in rows} == {
        ("A", "kept", "2.5"),
        ("A", "removed", None),  # the word of that name
        ("B", "removed", None),
        ("C", "removed", None),
        ("New", "added", "1.5"),
        ("apple", "removed", None),
        ("hat", "kept", "New#"),
        ("new", "added", "A#New#"),
    }
    assert {tuple(r) for r in jobs.serving_postings(spark, "reloaded").collect()} == {("hat", "New"), ("new", "New"), ("new", "A")}
    assert spark.table("reloaded.rank_quarantine").count() == spark.table("reloaded.index_quarantine").count() == 1


def test_updating_an_index_twice_changes_nothing_more(spark):
    out = new_run_dir(spark, "update")
    stored = lines_df(spark, "apple\tA#Old#", "gone\tA#")
    changed = lines_df(spark, _page("A", "hat"))
    once = jobs.update_index_job(stored, changed, out, "updated_once")
    rows = {(r.word, tuple(r.titles)) for r in once.collect()}
    assert rows == {("apple", ("Old",)), ("hat", ("A",))}
    export = once.select(F.lit("f").alias("file"), F.concat("word", F.lit("\t"), F.array_join("titles", "#"), F.lit("#")).alias("line"))
    twice = jobs.update_index_job(export, changed, out, "updated_twice")
    assert {(r.word, tuple(r.titles)) for r in twice.collect()} == rows


def test_repeated_query_texts_all_get_the_answer(spark):
    log = spark.createDataFrame([(1, "hat"), (2, "hat"), (2, "hat"), (3, None), (4, "zzz")], "query_id bigint, query string")
    jobs.refresh_serving_from_dump(_dump(spark), "searched", new_run_dir(spark, "searched"))
    hits = jobs.search_serving_tables(log, "searched").collect()
    assert sorted((r.query_id, r.title) for r in hits) == [(1, "B"), (1, "C"), (2, "B"), (2, "C")]


def test_a_load_that_stopped_before_its_last_view_is_done_again(spark):
    location = new_run_dir(spark, "stopped")
    exports = lines_df(spark, "(A,2.5)"), lines_df(spark, "hat\tA#")
    jobs.load_serving_tables_job(*exports, "stopped", location)
    spark.sql(f"DROP VIEW stopped.{jobs.POSTING_TABLE}")
    jobs.load_serving_tables_job(*exports, "stopped", location)
    assert [tuple(r) for r in jobs.serving_postings(spark, "stopped").collect()] == [("hat", "A")]


def test_searches_read_the_updated_index_with_the_old_ranks(spark):
    location = new_run_dir(spark, "served")
    index = lines_df(spark, "apple\tA#Old#")
    jobs.load_serving_tables_job(lines_df(spark, "(A,2.5)", "(Old,1.0)"), index, "served", location)
    updated = jobs.update_index_job(index, lines_df(spark, _page("A", "hat")), f"{location}-update", "served_index")
    jobs.serve_index(updated, "served", location)
    log = spark.createDataFrame([(1, "hat"), (2, "apple")], "query_id bigint, query string")
    hits = jobs.search_serving_tables(log, "served").collect()
    assert sorted((r.query_id, r.title, r["rank"]) for r in hits) == [(1, "A", 2.5), (2, "Old", 1.0)]


def test_a_ranking_run_leaves_no_tables_behind(spark):
    before = {t.name for t in spark.catalog.listTables()}
    ranks = jobs.rank_pages_job(_dump(spark), new_run_dir(spark, "ranks"))
    assert {t.name for t in spark.catalog.listTables()} == before and ranks.count() == 3


def test_lists_of_titles_become_cells_without_a_shuffle(spark, capsys):
    idx = spark.createDataFrame([("a", ["P", "Q#R"]), ("b", ["P"])], "word string, titles array<string>")
    cells = jobs.index_cells(idx)
    assert {(r.row_key, r.value) for r in cells.collect() if r.qualifier == "title"} == {("a", "P#Q#R#"), ("b", "P#")}
    capsys.readouterr()
    cells.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_served_lists_of_the_same_titles_take_little_space(spark):
    rng = random.Random(5)
    titles = sorted(f"{rng.getrandbits(64):016x}" for _ in range(5000))  # made up for the test
    idx = spark.createDataFrame([(f"w{i}", titles) for i in range(20)], "word string, titles array<string>").coalesce(1)
    ranks = spark.createDataFrame([(titles[0], "1.0")], "title string, rank_text string")
    location = new_run_dir(spark, "serving").removeprefix("file:")
    jobs._serve(ranks, idx, "serving_space", location)
    assert jobs.serving_postings(spark, "serving_space").where("word = 'w7'").count() == 5000
    files = [os.path.join(d, name) for d, _, names in os.walk(location) if d.endswith(jobs.INDEX_TABLE) for name in names]
    assert 0 < sum(map(os.path.getsize, files)) < 20 * 5000 * 17 / 4
