"""Help with typing a query: the closest indexed word for an unknown one, and completions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.joins import best_of_each, broadcast_if_small
from lexgraph.operators.search import split_queries

DISTANCE = 2
FORM_LENGTH = 12


def _folded(word: str) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def shortened_forms(word: Column, length: int = FORM_LENGTH) -> Column:
    """The first ``length`` characters of a word with none, any one or any two of them left out.

    Words at most two insertions, deletions or replacements apart share such a form: the
    characters that both beginnings keep are all but two of either.  A word has at most 79 forms,
    however long it is."""
    start = word.substr(1, length)
    size = F.char_length(start)

    def without(i: Column, j: Column) -> Column:
        """``start`` without its i-th and j-th character; 0 leaves out none."""
        before = start.substr(F.lit(1), F.greatest(i - 1, F.lit(0)))
        between = start.substr(i + 1, F.greatest(j - i - 1, F.lit(0)))
        return F.concat(before, between, start.substr(j + 1, F.lit(length)))

    pairs = F.transform(F.sequence(F.lit(0), size), lambda i: F.transform(F.sequence(i, size), lambda j: without(i, j)))
    return F.array_distinct(F.flatten(pairs))


def suggest_words(queries: DataFrame, df: DataFrame) -> DataFrame:
    """For each query word that is not indexed, the indexed word at the least edit distance.

    Returns word, n_queries, suggestion, distance and df.  Upper and lower case of A-Z count as equal,
    and words more than ``DISTANCE`` apart are no suggestions.  Ties go to the word in more pages, then
    to the first in binary order.

    Only words that share a shortened form are compared, and case variants of an indexed
    word are one candidate, the best of them."""
    df = df.checkpoint()
    asked = split_queries(queries).groupBy("word").agg(F.count(F.lit(1)).alias("n_queries"))
    unknown = asked.join(df, "word", "left_anti").withColumn("folded", _folded("word")).checkpoint()
    best = F.min(F.struct((-F.col("df")).alias("order"), "word", "df"))
    indexed = df.groupBy(_folded("word").alias("known")).agg(best.alias("best")).select("known", "best.word", "best.df")

    typed = unknown.select("folded").distinct()
    forms = typed.select("folded", F.explode(shortened_forms(F.col("folded"))).alias("form"))
    near = indexed.select("known", F.explode(shortened_forms(F.col("known"))).alias("form")).join(forms, "form")
    near = near.where(F.abs(F.char_length("known") - F.char_length("folded")) <= DISTANCE).select("folded", "known").distinct()
    near = near.withColumn("distance", F.levenshtein("folded", "known", DISTANCE)).where("distance >= 0")
    order = F.struct("distance", (-F.col("df")).alias("order"), F.col("word").alias("suggestion"), "df")
    chosen = near.join(indexed, "known").groupBy("folded").agg(F.min(order).alias("best"))
    return unknown.join(chosen, "folded", "left").select("word", "n_queries", "best.suggestion", "best.distance", "best.df")


def complete_words(queries: DataFrame, df: DataFrame, k: int = 10) -> DataFrame:
    """For each beginning of a query word, the ``k`` indexed words in most pages that start with it.

    Returns prefix, position, word and df; ties go to the first word in binary order.  Beginnings are
    made only as long as both a query word and an indexed word can be."""
    words = split_queries(queries).select("word").distinct().checkpoint()
    df = df.checkpoint()
    longest = min((table.agg(F.max(F.char_length("word"))).first()[0] or 0) for table in (words, df))

    def beginnings(table: DataFrame) -> DataFrame:
        ends = F.sequence(F.lit(1), F.least(F.char_length("word"), F.lit(max(longest, 1))))
        return table.select("*", F.explode(F.transform(ends, lambda end: F.col("word").substr(F.lit(1), end))).alias("prefix"))

    typed = beginnings(words).select("prefix").distinct().checkpoint()
    found = beginnings(df).join(broadcast_if_small(typed), "prefix", "left_semi")
    best = best_of_each(found, ["prefix"], [F.desc("df"), F.asc("word")], k)
    return best.select("prefix", "position", "word", "df")
