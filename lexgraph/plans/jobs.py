"""End-to-end jobs: build the index, rank the pages, load and refresh the
serving tables, answer a batch of queries and publish the score report.

Every job takes its inputs as DataFrames and its outputs as folders or table
names, writes its results, and returns the main result as a DataFrame read back
from what it wrote.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexgraph.functions.text import rank_text, shard_of, titles_cell
from lexgraph.operators import cells as cell_ops
from lexgraph.operators import corpus, graph, index, rank, search
from lexgraph.plans.sinks import export_index_text, point_table, publish_table, write_ranks_text
from lexgraph.session import shared_dir, stored, written_once
from lexgraph.sources import exports

log = logging.getLogger(__name__)

RANK_TABLE = "pagerank_table"
INDEX_TABLE = "inverted_table"
POSTING_TABLE = "posting_cells"
STORE = "serving_store"
SERVING_COLUMNS = ["table_name", "row_key", "qualifier", "value"]


def build_index(lines: DataFrame) -> DataFrame:
    """(word, titles, shard) from dump lines."""
    postings = index.build_postings(corpus.extract_pages(lines))
    inv = index.inverted_index(postings)
    return inv.select("word", "titles", shard_of("word").alias("shard"))


def build_index_job(lines: DataFrame, out_dir: str, table: str = "inverted_index") -> DataFrame:
    """Build the inverted index from dump lines and publish it as ``table``.

    Each build has a new folder under ``out_dir``, with the index in ``table``, its two text
    shards in ``text`` and the page count per dump file in ``pages_per_file``.  The table is
    pointed at the new index only when all three are complete, so it always agrees with the
    export beside it, and a build that was interrupted can simply be run again."""
    spark = lines.sparkSession
    build = f"{out_dir}/build={uuid.uuid4().hex[:12]}"
    build_index(lines).write.parquet(f"{build}/table")
    export_index_text(spark.read.parquet(f"{build}/table"), f"{build}/text")
    corpus.pages_per_file(lines).write.parquet(f"{build}/pages_per_file")
    return point_table(spark, table, f"{build}/table")


def update_index_job(index_lines: DataFrame, changed_lines: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Bring an index export up to date with a dump of changed pages; publish it as ``table``.

    Pages of the dump lose their old postings and get their present ones; all others keep
    theirs.  Malformed export lines are set aside in ``<table>_quarantine``."""
    publish_table(exports.quarantine_index_lines(index_lines), f"{table}_quarantine", f"{out_dir}/quarantine")
    contents = stored(corpus.page_contents(corpus.extract_pages(changed_lines)).select("title", "words"), "contents")
    postings = index.updated_postings(exports.read_index_text(index_lines), contents, index.postings_of(contents))
    updated = index.inverted_index(postings).select("word", "titles", shard_of("word").alias("shard"))
    return publish_table(updated, table, f"{out_dir}/table")


def graph_of(contents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(titles, edges) of the link graph of page contents."""
    titles = contents.select("title").distinct()
    return titles, graph.resolve_links(corpus.content_links(contents), titles)


def link_contents(lines: DataFrame) -> DataFrame:
    """The titles and links of dump lines, parsed once.

    The compact table, which holds no page text, is checkpointed in the shared folder.
    Titles, links and everything built on them then read the checkpoint instead of parsing
    the dump again."""
    shared_dir(lines.sparkSession)
    contents = corpus.page_contents(corpus.extract_pages(lines))
    return contents.select("title", "body_digest", "targets").distinct().checkpoint()


def rank_graph_of(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(titles, edges) of the link graph of dump lines."""
    return graph_of(link_contents(lines))


def rank_pages_job(lines: DataFrame, out_dir: str, run_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Rank every dump page with ten damped steps and export the ranks.

    ``out_dir/text`` gets 32 descending '(title,rank)' part files, ``out_dir/report`` the
    run's totals (node count, total rank, L1 change per step) and ``out_dir/trace`` its steps,
    each in an attempt folder of its own.

    With ``run_dir`` the graph and each completed step are kept.  A rerun then continues
    after the last one without parsing the dump again, and writes only the exports that are
    not complete.  ``stop_after`` interrupts the run after that step, and then nothing is
    exported."""
    spark = lines.sparkSession
    if run_dir and rank.stored_graph(spark, run_dir):
        run = rank.resume(spark, run_dir, stop_after=stop_after)
    else:
        run = rank.pagerank(*rank_graph_of(lines), run_dir=run_dir, stop_after=stop_after)
    if run.steps < rank.ITERATIONS:
        return run.ranks

    def report(path: str) -> None:
        summary = rank.rank_summary(run.ranks).first()
        totals = {
            "n_pages": int(summary["n_pages"]),
            "total_rank": float(summary["total_rank"]),
            "l1_delta": [float(r["l1_delta"]) for r in run.trace.orderBy("iteration").collect()],
        }
        log.info("ranking run: %s", json.dumps(totals))
        spark.createDataFrame([(json.dumps(totals),)], "value string").coalesce(1).write.text(path)

    written_once(spark, f"{out_dir}/text", lambda path: write_ranks_text(run.ranks, path))
    written_once(spark, f"{out_dir}/report", report)
    written_once(spark, f"{out_dir}/trace", run.trace.coalesce(1).write.parquet)
    return run.ranks


def rank_cells(rows: DataFrame) -> DataFrame:
    """Rank table cells: per title, 'title' = the title, 'rank' = the rank text."""
    named = rows.select("title", F.col("rank_text").alias("rank"))
    return cell_ops.table_to_cells(named, "title", RANK_TABLE, ["title", "rank"])


def index_cells(idx: DataFrame) -> DataFrame:
    """Index table cells: per word, 'word' = the word, 'title' = its titles,
    ascending, each followed by '#'."""
    per_word = idx.select("word", titles_cell("titles").alias("title"))
    return cell_ops.table_to_cells(per_word, "word", INDEX_TABLE, ["word", "title"])


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the catalog database ``database`` stored at ``location`` if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def _serve(ranks: DataFrame, idx: DataFrame, database: str, location: str) -> DataFrame:
    """Store both serving tables in a new folder, then switch readers to it in one step.

    The tables are views of one store, itself a view of the folder; replacing that one view
    changes them together.  Beside the index table, whose cells hold a word's whole list of
    titles, the store keeps one cell for each word and title, which the search reads.  These are
    cut from the stored lists, so postings are shuffled only to make the lists."""
    spark = ranks.sparkSession
    ensure_database(spark, database, location)
    folder = f"{location}/version={uuid.uuid4().hex[:12]}"
    lists = index_cells(idx)
    rank_cells(ranks).write.parquet(f"{folder}/table_name={RANK_TABLE}")
    # Lists of many words hold the same titles, often further apart than the default codec looks back.
    lists.write.option("compression", "zstd").parquet(f"{folder}/table_name={INDEX_TABLE}")
    lists = spark.read.schema(lists.schema).parquet(f"{folder}/table_name={INDEX_TABLE}").where("qualifier = 'title'")
    pieces = lists.select("row_key", "family", "qualifier", F.explode(F.split("value", "#")).alias("value")).where("value <> ''")
    pieces.write.parquet(f"{folder}/table_name={POSTING_TABLE}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{STORE} AS SELECT * FROM parquet.`{folder}`")
    for table in (RANK_TABLE, INDEX_TABLE, POSTING_TABLE):
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{table} AS "
            f"SELECT row_key, family, qualifier, value FROM {database}.{STORE} WHERE table_name = '{table}'"
        )
    return serving_cells(spark, database)


def serving_cells(spark: SparkSession, database: str) -> DataFrame:
    """The cells of both serving tables."""
    cells = spark.table(f"{database}.{STORE}").where(F.col("table_name").isin(RANK_TABLE, INDEX_TABLE))
    return cells.select(*SERVING_COLUMNS)


def load_serving_tables_job(
    rank_lines: DataFrame, index_lines: DataFrame, database: str, location: str, rebuild: bool = False
) -> DataFrame:
    """Bulk-load the rank and index exports into the cell tables
    ``database.pagerank_table`` and ``database.inverted_table``.

    Both tables are reused if they exist, unless ``rebuild`` asks for the exports to be
    loaded again.  Blank lines are skipped; malformed lines are written to the tables
    ``rank_quarantine`` and ``index_quarantine``.  Returns the cells of both."""
    spark = rank_lines.sparkSession
    ensure_database(spark, database, location)
    if not rebuild and all(spark.catalog.tableExists(f"{database}.{t}") for t in (RANK_TABLE, INDEX_TABLE, POSTING_TABLE)):
        return serving_cells(spark, database)
    publish_table(exports.quarantine_rank_lines(rank_lines), f"{database}.rank_quarantine", f"{location}/rank_quarantine")
    publish_table(exports.quarantine_index_lines(index_lines), f"{database}.index_quarantine", f"{location}/index_quarantine")
    idx = index.inverted_index(exports.read_index_text(index_lines))
    return _serve(exports.read_rank_rows(rank_lines), idx, database, location)


def serve_index(idx: DataFrame, database: str, location: str) -> DataFrame:
    """Put the index ``idx`` (word, ascending titles) in place of the one that searches read; the ranks stay."""
    ranks = idx.sparkSession.table(f"{database}.{RANK_TABLE}").where(F.col("qualifier") == "rank")
    ranks = ranks.select(F.col("row_key").alias("title"), F.col("value").alias("rank_text"))
    return _serve(ranks, idx, database, location)


def serving_postings(spark: SparkSession, database: str) -> DataFrame:
    """(word, title) postings of the loaded index, one row for each."""
    return spark.table(f"{database}.{POSTING_TABLE}").select(F.col("row_key").alias("word"), F.col("value").alias("title"))


def serving_ranks(spark: SparkSession, database: str) -> DataFrame:
    """(title, rank) read from the rank cell table."""
    cells = spark.table(f"{database}.{RANK_TABLE}").where(F.col("qualifier") == "rank")
    return cells.select(F.col("row_key").alias("title"), F.col("value").cast("double").alias("rank"))


def search_serving_tables(log_rows: DataFrame, database: str) -> DataFrame:
    """Answer every logged query from the loaded serving tables."""
    spark = log_rows.sparkSession
    queries = search.distinct_queries(log_rows)
    return search.search(queries, serving_postings(spark, database), serving_ranks(spark, database))


def batch_search_job(
    log_rows: DataFrame, rank_lines: DataFrame, index_lines: DataFrame, database: str, location: str
) -> DataFrame:
    """Load both exports into the serving tables, then answer every logged query
    against them: per query the union of its words' pages, best rank first."""
    load_serving_tables_job(rank_lines, index_lines, database, location)
    return search_serving_tables(log_rows, database)


def reload_serving_tables_job(rank_lines: DataFrame, index_lines: DataFrame, database: str, location: str) -> DataFrame:
    """Load newer exports over existing serving tables and report what changed.

    One row for each word and title found before or after: whether the reload added, kept or
    removed it, and its cell now (the word's titles or the title's rank)."""
    main = ((F.col("table_name") == RANK_TABLE) & (F.col("qualifier") == "rank")) | (
        (F.col("table_name") == INDEX_TABLE) & (F.col("qualifier") == "title")
    )
    # This frame stays on the folder that the tables read now; nothing deletes it.
    before = serving_cells(rank_lines.sparkSession, database).where(main)
    before = before.select("table_name", "row_key", F.lit(True).alias("old"))
    after = load_serving_tables_job(rank_lines, index_lines, database, location, rebuild=True).where(main)
    after = after.select("table_name", "row_key", "value", F.lit(True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("kept")
    both = before.join(after, ["table_name", "row_key"], "full_outer")
    return both.select("table_name", "row_key", change.alias("change"), "value")


def lookup_cells(spark: SparkSession, database: str, reads: DataFrame, table: str, qualifier: str) -> DataFrame:
    """The ``qualifier`` cell of every row of ``table`` that the batch ``reads`` asks for."""
    keys = reads.where(F.col("table_name") == table).select("row_key").distinct()
    cells = spark.table(f"{database}.{table}").where(F.col("qualifier") == qualifier)
    return cells.join(keys, "row_key", "left_semi").select("row_key", "qualifier", "value")


def score_report_job(log_rows: DataFrame, table: str, path: str) -> DataFrame:
    """Map both grade tables from their cells, pair math and English rows on
    name, add the average and publish the result as ``table``, replacing any
    earlier one."""
    math, eng = cell_ops.grade_views(cell_ops.current_cells(log_rows))
    report = cell_ops.with_average(cell_ops.join_scores(math, eng))
    return publish_table(report.select("name", "math", "eng", "avg"), table, path, rebuild=True)


def refresh_serving_from_dump(lines: DataFrame, database: str, location: str) -> DataFrame:
    """Rebuild both serving tables from one dump snapshot.

    The pages are parsed once, into a stored table without their text.  The index and
    the ranks are both computed from it, and readers are switched to them together when
    both are complete."""
    shared_dir(lines.sparkSession)
    contents = stored(corpus.page_contents(corpus.extract_pages(lines)), "contents")
    ranks = rank.pagerank(*graph_of(contents)).ranks.select("title", rank_text("rank").alias("rank_text"))
    return _serve(ranks, index.inverted_index(index.postings_of(contents)), database, location)
