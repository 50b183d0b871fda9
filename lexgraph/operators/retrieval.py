"""Search by exact phrase, and by how much a page says about the words of a query.

Both answer a whole batch of queries as one plan and return hits per query; the occurrence
and posting tables are cut down to the words that are asked before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexgraph.functions.joins import best_of_each, broadcast_if_small
from lexgraph.functions.patterns import WORD
from lexgraph.operators.search import split_queries

SATURATION = 1.2  # how soon further occurrences of a word add little
LENGTH_SHARE = 0.75  # how much a long page has to say more
ROUNDING = 1e-5  # scores are rounded to 6 decimals, so bounds leave some room


def phrase_hits(queries: DataFrame, pages: DataFrame) -> DataFrame:
    """(query_id, title) for every page that holds a query's words side by side in their order.

    Words are counted over the runs of ASCII letters of one record's ``index_text``; what stands
    between them doesn't matter.  The rarest word of a phrase leads: each of its occurrences gives
    one place where the phrase may begin, and the other words are looked up at their distance from
    there.  So a phrase costs as much as its rarest word, however common the others are."""
    words = F.filter(F.split("query", " "), lambda word: word != "")
    phrases = queries.select("query_id", words.alias("words"))
    # A piece with anything but letters is no word of any page.
    phrases = phrases.where((F.size("words") > 0) & F.forall("words", lambda word: word.rlike(rf"\A{WORD}\z")))
    parts = phrases.select("query_id", F.size("words").alias("n"), F.posexplode("words").alias("offset", "word")).checkpoint()

    asked = broadcast_if_small(parts.select("word").distinct())
    texts = pages.select("title", F.sha2("index_text", 256).alias("record"), F.regexp_extract_all("index_text", F.lit(WORD), 0).alias("words"))
    places = texts.select("title", "record", F.posexplode("words").alias("place", "word"))
    found = places.join(asked, "word", "left_semi").distinct().checkpoint()  # repeated lines give equal records

    known = parts.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("seen")), "word")
    lead = known.groupBy("query_id", "n").agg(F.min(F.struct("seen", "offset", "word")).alias("lead"), F.count(F.lit(1)).alias("known"))
    lead = lead.where("known = n").select("query_id", "n", "lead.offset", "lead.word")
    starts = lead.join(found, "word").select("query_id", "n", "title", "record", (F.col("place") - F.col("offset")).alias("start"))
    expected = starts.join(parts.select("query_id", "offset", "word"), "query_id").withColumn("place", F.col("start") + F.col("offset"))
    there = expected.join(found, ["title", "record", "place", "word"], "left_semi")
    whole = there.groupBy("query_id", "n", "title", "record", "start").agg(F.count(F.lit(1)).alias("met")).where("met = n")
    return whole.select("query_id", "title").distinct()


def relevance_search(queries: DataFrame, tf: DataFrame, n_pages: int, k: int = 10) -> DataFrame:
    """Per query, the ``k`` pages with the greatest BM25 score over its words: position, title, score.

    ``tf`` (word, title, tf) is the stored term frequency table of a collection of ``n_pages``.

    Common words add little, so most of their postings can't reach the best pages.  The best
    pages for each single word give every query a score that its k-th hit has at least.  Words that
    together can't reach it don't bring in pages: they are looked up only for pages
    that hold one of the query's other words."""
    asked = split_queries(queries).checkpoint()
    words = broadcast_if_small(asked.select("word").distinct())
    lengths = tf.groupBy("title").agg(F.sum("tf").alias("len"))
    mean = (tf.agg(F.sum("tf")).first()[0] or 0) / max(n_pages, 1)
    postings = tf.join(words, "word", "left_semi")
    df = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (n_pages - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damped = F.col("tf") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("len") / F.lit(mean))
    score = rarity * (SATURATION + 1) * F.col("tf") / damped
    scored = postings.join(df, "word").join(lengths, "title").select("word", "title", score.alias("score")).checkpoint()

    best = best_of_each(scored, ["word"], [F.desc("score"), F.asc("title")], k)
    single = asked.join(best, "word").groupBy("query_id", "title").agg(F.max("score").alias("score"))
    reached = best_of_each(single, ["query_id"], [F.desc("score"), F.asc("title")], k).where(F.col("position") == k)
    bounds = asked.join(scored.groupBy("word").agg(F.max("score").alias("most")), "word")
    bounds = bounds.join(reached.select("query_id", F.col("score").alias("reached")), "query_id", "left")
    upto = Window.partitionBy("query_id").orderBy("most", "word")
    leads = F.sum("most").over(upto) >= F.coalesce("reached", F.lit(0.0)) - ROUNDING
    marked = bounds.select("query_id", "word", leads.alias("leads")).checkpoint()

    first = marked.where("leads").join(scored, "word").select("query_id", "title", "score").checkpoint()
    others = first.select("query_id", "title").distinct().join(marked.where("not leads"), "query_id")
    more = others.join(scored, ["word", "title"]).select("query_id", "title", "score")
    total = first.unionByName(more).groupBy("query_id", "title").agg(F.round(F.sum("score"), 6).alias("score"))
    hits = best_of_each(total, ["query_id"], [F.desc("score"), F.asc("title")], k)
    return hits.select("query_id", "position", "title", "score")
