"""Keyword search: OR the words of each query, order the hits by rank.

A whole batch of queries is one plan.  Query words are split, de-duplicated and
joined to the postings on the exact word; the distinct hit titles are joined to
the ranks; positions are numbered per query with the distributed numbering of
``with_position``, so one query matching every page is still spread over all
tasks.  Joins on a popular word or a popular title are skewed by nature and are
left to adaptive execution's skew-join split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.ordering import with_position
from lexgraph.functions.text import query_words


def distinct_queries(log: DataFrame) -> DataFrame:
    """One row per query_id; rows with equal query_id are copies."""
    return log.groupBy("query_id").agg(F.first("query", ignorenulls=False).alias("query"))


def split_queries(queries: DataFrame) -> DataFrame:
    """(query_id, word) for every distinct word of every query."""
    return queries.select("query_id", F.explode(query_words("query")).alias("word")).distinct()


def lookup_postings(words: DataFrame, postings: DataFrame) -> DataFrame:
    """(query_id, word, title) for every posting of every query word."""
    return words.join(postings, "word").select("query_id", "word", "title")


def attach_ranks(matches: DataFrame, ranks: DataFrame) -> DataFrame:
    """Distinct (query_id, title) matches with the title's rank, NULL if unranked."""
    hits = matches.select("query_id", "title").distinct()
    return hits.join(ranks.select("title", "rank"), "title", "left").select("query_id", "title", "rank")


def order_hits(ranked: DataFrame) -> DataFrame:
    """Number the hits of each query by rank descending (NULL last), then title."""
    out = with_position(
        ranked, [F.desc_nulls_last("rank"), F.asc("title")], within=["query_id"]
    )
    return out.select("query_id", F.col("position").cast("int").alias("position"), "title", "rank")


def each_text_once(queries: DataFrame, answer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``answer`` for all queries.

    Many queries repeat the text of others.  Each text is answered once, for the smallest of
    its ids, and the answer then goes to all of them."""
    texts = queries.where(F.col("query").isNotNull()).groupBy("query").agg(F.min("query_id").alias("first_id"))
    answers = answer(texts.withColumnRenamed("first_id", "query_id")).withColumnRenamed("query_id", "first_id")
    asked = queries.join(texts, "query").select("query_id", "first_id")
    return asked.join(answers, "first_id").drop("first_id")


def search(queries: DataFrame, postings: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per query, the union of its words' pages, best rank first."""
    return each_text_once(queries, lambda texts: order_hits(attach_ranks(lookup_postings(split_queries(texts), postings), ranks)))


def search_hit_counts(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Per query: distinct words, words known to the index and distinct hit titles.

    Many queries repeat the text of others, so hits are counted once for each text."""
    words = queries.select("query").distinct().select("query", F.explode(query_words("query")).alias("word"))
    hits = words.join(postings, "word").groupBy("query")
    counts = hits.agg(F.count_distinct("word").alias("n_known"), F.count_distinct("title").alias("n_hits"))
    return queries.join(counts, "query", "left").select(
        "query_id",
        "query",
        F.size(query_words("query")).cast("bigint").alias("n_words"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_known", "n_hits")],
    )


def zero_hit_queries(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Queries without hits: 'blank' when they have no words, else 'unknown_words'."""
    vocabulary = postings.select("word").distinct()
    known = split_queries(queries).join(vocabulary, "word", "left_semi").select("query_id").distinct()
    missed = queries.join(known, "query_id", "left_anti")
    reason = F.when(F.size(query_words("query")) == 0, F.lit("blank")).otherwise(F.lit("unknown_words"))
    return missed.select("query_id", "query", reason.alias("reason"))


def popular_queries(log: DataFrame, k: int = 100) -> DataFrame:
    """The k query texts asked under the most distinct query ids, with their
    sessions; texts are compared exactly and NULL is left out."""
    per_text = (
        log.where(F.col("query").isNotNull())
        .select("query", "query_id", "session_id").distinct()
        .groupBy("query").agg(
            F.count_distinct("query_id").alias("n_queries"),
            F.count_distinct("session_id").alias("n_sessions"),
        )
    )
    top = per_text.orderBy(F.desc("n_queries"), F.asc("query")).limit(k)
    return with_position(top, [F.desc("n_queries"), F.asc("query")], partitions=1).select(
        F.col("position").cast("int").alias("position"), "query",
        F.col("n_queries").cast("bigint"), F.col("n_sessions").cast("bigint"),
    )


def unranked_index_titles(postings: DataFrame, ranks: DataFrame) -> DataFrame:
    """Posting titles without a rank, with the number of words that list them."""
    missing = postings.join(ranks.select("title"), "title", "left_anti")
    return missing.groupBy("title").agg(F.count_distinct("word").cast("bigint").alias("n_words"))
