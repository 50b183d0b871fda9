"""Every query over a folder of Parquet tables.

Each function takes a session and the folder holding ``wiki_dump``,
``rank_lines``, ``index_lines``, ``search_log`` and ``cell_writes`` (as
``<name>.parquet``) and returns the query's result as a DataFrame.  Jobs that
write files or tables put them in a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexgraph.functions.ordering import with_position
from lexgraph.operators import cells as cell_ops
from lexgraph.operators import corpus, graph, index, rank, reach, related, retrieval, search, typing_help
from lexgraph.plans import jobs, sinks
from lexgraph.session import new_run_dir, shared_dir, stored
from lexgraph.sources import exports
from lexgraph.sources.lines import read_table

# ---------------------------------------------------------------- dump parsing


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_dump").select("file", "line")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return corpus.extract_pages(_lines(spark, root))


def _text_records(spark: SparkSession, root: str) -> DataFrame:
    return corpus.text_records(_pages(spark, root))


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return index.build_postings(corpus.extract_pages(_lines(spark, root)))


def _graph(spark: SparkSession, root: str):
    return jobs.rank_graph_of(_lines(spark, root))


def _links(spark: SparkSession, root: str) -> DataFrame:
    return corpus.content_links(corpus.page_contents(_pages(spark, root)))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return corpus.tokenize(_text_records(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root)


def pages_per_file(spark: SparkSession, root: str) -> DataFrame:
    return corpus.pages_per_file(_lines(spark, root))


def unparsed_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return corpus.unparsed_dump_lines(_lines(spark, root))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return corpus.duplicate_titles(_pages(spark, root))


def page_lengths(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return index.page_lengths(pages, corpus.page_titles(pages))


# ---------------------------------------------------------------- index


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    return _postings(spark, root)


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return index.inverted_index(_postings(spark, root))


def order_terms(spark: SparkSession, root: str) -> DataFrame:
    return index.order_terms(_postings(spark, root))


def index_shard_sizes(spark: SparkSession, root: str) -> DataFrame:
    return index.index_shard_sizes(_postings(spark, root))


def shard_terms(spark: SparkSession, root: str) -> DataFrame:
    return index.shard_terms(_postings(spark, root))


def write_index_text(spark: SparkSession, root: str) -> DataFrame:
    idx = stored(index.inverted_index(_postings(spark, root)), "index")
    return sinks.write_index_text(idx, f"{new_run_dir(spark, 'index-text')}/text")


def positional_index(spark: SparkSession, root: str) -> DataFrame:
    return index.positional_index(_pages(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return index.term_frequency(_pages(spark, root))


def term_weight(spark: SparkSession, root: str) -> DataFrame:
    return index.term_weight(index.term_frequency(_pages(spark, root), with_lengths=True))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return index.document_frequency(_postings(spark, root))


def top_terms_by_df(spark: SparkSession, root: str) -> DataFrame:
    return index.top_terms_by_df(index.document_frequency(_postings(spark, root)))


def approx_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return index.approx_document_frequency(_pages(spark, root))


def approx_distinct_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    return index.approx_distinct_words_per_file(_pages(spark, root))


def build_index_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "index")
    return jobs.build_index_job(_lines(spark, root), run, table="inverted_index")


# ---------------------------------------------------------------- graph


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    return _graph(spark, root)[1]


def dangling_pages(spark: SparkSession, root: str) -> DataFrame:
    titles, edges = _graph(spark, root)
    return graph.dangling_pages(titles, edges)


def backlinks(spark: SparkSession, root: str) -> DataFrame:
    return graph.backlinks(_graph(spark, root)[1])


def adjacency(spark: SparkSession, root: str) -> DataFrame:
    titles, edges = _graph(spark, root)
    return graph.adjacency(titles, edges)


def link_health(spark: SparkSession, root: str) -> DataFrame:
    contents = jobs.link_contents(_lines(spark, root))
    return graph.link_health(corpus.page_titles(contents), corpus.content_links(contents))


def dead_link_targets(spark: SparkSession, root: str) -> DataFrame:
    contents = jobs.link_contents(_lines(spark, root))
    return graph.dead_link_targets(corpus.page_titles(contents), corpus.content_links(contents))


def repair_links(spark: SparkSession, root: str) -> DataFrame:
    """The page that each dead link means despite its label, section or lower-case first letter."""
    contents = jobs.link_contents(_lines(spark, root))
    return graph.repair_links(corpus.page_titles(contents), corpus.content_links(contents))


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten pages linked from most nearly the same pages as each page."""
    return related.related_pages(_graph(spark, root)[1])


def click_distance(spark: SparkSession, root: str) -> DataFrame:
    """The fewest clicks from the page with the best exported rank to every page."""
    return reach.click_distance(*_graph(spark, root), exports.read_ranks_text(_rank_lines(spark, root)))


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of pages that can all reach each other, for every page."""
    return reach.link_components(*_graph(spark, root))


def link_cores(spark: SparkSession, root: str) -> DataFrame:
    """How deep every page sits in the densely linked core."""
    return reach.link_cores(*_graph(spark, root))


def inlink_counts(spark: SparkSession, root: str) -> DataFrame:
    titles, edges = _graph(spark, root)
    counts = graph.inlink_counts(titles, edges)
    ordered = with_position(counts, [F.desc("n_inlinks"), F.asc("title")])
    return ordered.select("position", "title", "n_inlinks", "n_linking_pages")


# ---------------------------------------------------------------- ranking


def _run(spark: SparkSession, root: str) -> rank.RankRun:
    titles, edges = _graph(spark, root)
    return rank.pagerank(titles, edges)


def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    titles, edges = _graph(spark, root)
    weights, _ = rank.rank_graph(titles, edges)
    return rank.rank_contributions(weights)


def pagerank_step(spark: SparkSession, root: str) -> DataFrame:
    titles, edges = _graph(spark, root)
    return rank.pagerank(titles, edges, iterations=1).ranks


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).ranks


def dangling_mass(spark: SparkSession, root: str) -> DataFrame:
    return rank.dangling_mass(_run(spark, root).trace)


def rank_convergence(spark: SparkSession, root: str) -> DataFrame:
    return rank.rank_convergence(_run(spark, root).trace)


def rank_summary(spark: SparkSession, root: str) -> DataFrame:
    return rank.rank_summary(_run(spark, root).ranks)


def order_ranks(spark: SparkSession, root: str) -> DataFrame:
    return rank.order_ranks(_run(spark, root).ranks)


def write_ranks_text(spark: SparkSession, root: str) -> DataFrame:
    return sinks.write_ranks_text(_run(spark, root).ranks, f"{new_run_dir(spark, 'ranks-text')}/text")


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    old = exports.read_ranks_text(read_table(spark, root, "rank_lines"))
    return rank.rank_changes(old, _run(spark, root).ranks)


def approx_rank_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rank.approx_rank_quantiles(_run(spark, root).ranks)


def rank_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rank_pages_job(_lines(spark, root), new_run_dir(spark, "ranks"))


def rank_pages_restart(spark: SparkSession, root: str) -> DataFrame:
    """A ranking run interrupted after step 4, resumed to the end, then resumed
    once more (which recomputes nothing)."""
    lines = _lines(spark, root)
    out_dir = new_run_dir(spark, "ranks")
    state = f"{out_dir}/state"
    jobs.rank_pages_job(lines, out_dir, run_dir=state, stop_after=4)
    jobs.rank_pages_job(lines, out_dir, run_dir=state)
    return jobs.rank_pages_job(lines, out_dir, run_dir=state)


# ---------------------------------------------------------------- exports and search


def _index_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_lines").select("file", "line")


def _rank_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rank_lines").select("file", "line")


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return search.distinct_queries(read_table(spark, root, "search_log"))


def read_index_text(spark: SparkSession, root: str) -> DataFrame:
    return exports.read_index_text(_index_lines(spark, root))


def read_ranks_text(spark: SparkSession, root: str) -> DataFrame:
    return exports.read_ranks_text(_rank_lines(spark, root))


def quarantine_rank_lines(spark: SparkSession, root: str) -> DataFrame:
    return exports.quarantine_rank_lines(_rank_lines(spark, root))


def quarantine_index_lines(spark: SparkSession, root: str) -> DataFrame:
    return exports.quarantine_index_lines(_index_lines(spark, root))


def lookup_postings(spark: SparkSession, root: str) -> DataFrame:
    words = search.split_queries(_queries(spark, root))
    return search.lookup_postings(words, exports.read_index_text(_index_lines(spark, root)))


def attach_ranks(spark: SparkSession, root: str) -> DataFrame:
    words = search.split_queries(_queries(spark, root))
    matches = search.lookup_postings(words, exports.read_index_text(_index_lines(spark, root)))
    return search.attach_ranks(matches, exports.read_ranks_text(_rank_lines(spark, root)))


def unranked_index_titles(spark: SparkSession, root: str) -> DataFrame:
    return search.unranked_index_titles(
        exports.read_index_text(_index_lines(spark, root)), exports.read_ranks_text(_rank_lines(spark, root))
    )


def search_dump(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged query over the dump's own index and ranks."""
    shared_dir(spark)
    contents = stored(corpus.page_contents(_pages(spark, root)), "contents")
    ranks = rank.pagerank(*jobs.graph_of(contents)).ranks
    return search.search(_queries(spark, root), index.postings_of(contents), ranks)


def search_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return search.search_hit_counts(_queries(spark, root), _postings(spark, root))


def zero_hit_queries(spark: SparkSession, root: str) -> DataFrame:
    return search.zero_hit_queries(_queries(spark, root), _postings(spark, root))


def popular_queries(spark: SparkSession, root: str) -> DataFrame:
    return search.popular_queries(read_table(spark, root, "search_log"))


def phrase_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged query as an exact phrase over the pages of the dump."""
    shared_dir(spark)
    ranks = exports.read_ranks_text(_rank_lines(spark, root))
    pages = _pages(spark, root)
    return search.each_text_once(
        _queries(spark, root), lambda texts: search.order_hits(search.attach_ranks(retrieval.phrase_hits(texts, pages), ranks))
    )


def relevance_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten pages that say most about each logged query's words."""
    shared_dir(spark)
    tf = stored(index.term_frequency(_pages(spark, root)), "term-frequency")
    n_pages = corpus.page_titles(_pages(spark, root)).count()
    return search.each_text_once(_queries(spark, root), lambda texts: retrieval.relevance_search(texts, tf, n_pages))


def suggest_query_words(spark: SparkSession, root: str) -> DataFrame:
    """The closest indexed word for each query word that the dump's index doesn't know."""
    shared_dir(spark)
    return typing_help.suggest_words(_queries(spark, root), index.document_frequency(_postings(spark, root)))


def complete_query_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest indexed words for each beginning of a query word."""
    shared_dir(spark)
    return typing_help.complete_words(_queries(spark, root), index.document_frequency(_postings(spark, root)))


def _serving(spark: SparkSession, root: str) -> tuple[str, str]:
    """A catalog database for one input folder, stored under the shared folder."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"serving_{digest}", f"{shared_dir(spark)}/serving/{digest}"


def load_serving_tables_job(spark: SparkSession, root: str) -> DataFrame:
    database, location = _serving(spark, root)
    return jobs.load_serving_tables_job(_rank_lines(spark, root), _index_lines(spark, root), database, location)


def batch_search_job(spark: SparkSession, root: str) -> DataFrame:
    database, location = _serving(spark, root)
    return jobs.batch_search_job(
        read_table(spark, root, "search_log"), _rank_lines(spark, root), _index_lines(spark, root), database, location
    )


def refresh_serving_from_dump(spark: SparkSession, root: str) -> DataFrame:
    database, location = _serving(spark, root)
    return jobs.refresh_serving_from_dump(_lines(spark, root), f"{database}_fresh", f"{location}-fresh")


def search_refreshed_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both serving tables from the dump and answer every logged query from them."""
    refresh_serving_from_dump(spark, root)
    return jobs.search_serving_tables(read_table(spark, root, "search_log"), f"{_serving(spark, root)[0]}_fresh")


def reload_serving_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports over serving tables built from the dump, and report the changes."""
    database, location = _serving(spark, root)
    jobs.refresh_serving_from_dump(_lines(spark, root), f"{database}_reload", f"{location}-reload")
    return jobs.reload_serving_tables_job(
        _rank_lines(spark, root), _index_lines(spark, root), f"{database}_reload", f"{location}-reload"
    )


def _cell_lookup(spark: SparkSession, root: str, table: str, qualifier: str) -> DataFrame:
    load_serving_tables_job(spark, root)
    reads = read_table(spark, root, "serving_reads")
    return jobs.lookup_cells(spark, _serving(spark, root)[0], reads, table, qualifier)


def rank_cell_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The rank cell of every title that the logged reads ask for."""
    return _cell_lookup(spark, root, jobs.RANK_TABLE, "rank")


def index_cell_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The list of titles of every word that the logged reads ask for."""
    return _cell_lookup(spark, root, jobs.INDEX_TABLE, "title")


def update_index_job(spark: SparkSession, root: str) -> DataFrame:
    """The exported index brought up to date with the pages of the dump, and served in its place."""
    database, location = (f"{name}_updated" for name in _serving(spark, root))
    jobs.load_serving_tables_job(_rank_lines(spark, root), _index_lines(spark, root), database, location)
    updated = jobs.update_index_job(_index_lines(spark, root), _lines(spark, root), new_run_dir(spark, "index-update"), "updated_index")
    jobs.serve_index(updated, database, location)
    return updated


# ---------------------------------------------------------------- grade tables


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_writes")


def scan_cells(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.scan_cells(_log(spark, root))


def cells_to_table(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.cells_to_table(cell_ops.current_cells(_log(spark, root)))


def table_to_cells(spark: SparkSession, root: str) -> DataFrame:
    rows = exports.read_rank_rows(_rank_lines(spark, root))
    return jobs.rank_cells(rows).select("row_key", "family", "qualifier", "value")


def lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    keys = log.where(F.col("qualifier") == "note").select("table_name", "row_key")
    return cell_ops.lookup_rows(cell_ops.current_cells(log), keys)


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    snapshot = cell_ops.newest_puts(log).select(*cell_ops.CELL_COLUMNS)
    return cell_ops.delete_rows(snapshot, log.where(F.col("op") == "delete"))


def upsert_cells(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    stored = cell_ops.newest_puts(log.where(F.col("seq") % 2 == 0))
    changes = log.where((F.col("op") == "put") & (F.col("seq") % 2 == 1))
    merged = cell_ops.upsert_cells(stored, changes)
    path = f"{new_run_dir(spark, 'cells')}/snapshot"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def join_scores(spark: SparkSession, root: str) -> DataFrame:
    math, eng = cell_ops.grade_views(cell_ops.current_cells(_log(spark, root)))
    joined = cell_ops.join_scores(math, eng)
    database, location = _serving(spark, root)
    jobs.ensure_database(spark, database, location)
    return sinks.publish_table(joined, f"{database}.scores", f"{location}/scores")


def score_report_job(spark: SparkSession, root: str) -> DataFrame:
    database, location = _serving(spark, root)
    jobs.ensure_database(spark, database, location)
    return jobs.score_report_job(_log(spark, root), f"{database}.score_report", f"{location}/score_report")
