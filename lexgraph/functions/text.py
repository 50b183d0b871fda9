"""Scalar column expressions: shards, term order, query words, rank text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shard_of(word: Column | str) -> Column:
    """Alphabetical volume of a word: 0 for a first letter a-g in either case, else 1."""
    first = F.lower(F.substring(F.col(word) if isinstance(word, str) else word, 1, 1))
    return F.when(first.between("a", "g"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def term_order(word: str = "word") -> list[Column]:
    """Dictionary order of index words: lower-cased word, then the word in binary
    order, which puts upper case first among case variants (APPLE, Apple, apple)."""
    return [F.lower(F.col(word)), F.col(word)]


def query_words(query: Column | str) -> Column:
    """The distinct words of a typed query: the pieces between space characters,
    empty pieces dropped.  Tabs and punctuation stay inside words.  A NULL query
    has no words."""
    q = F.col(query) if isinstance(query, str) else query
    return F.coalesce(
        F.array_distinct(F.array_remove(F.split(q, " "), "")),
        F.array().cast("array<string>"),
    )


def rank_text(rank: Column | str) -> Column:
    """A rank as text: the JVM's shortest round-trip decimal, in E notation from
    10^7 up (1.2E7), the form the rank export uses."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return r.cast("double").cast("string")


def titles_cell(titles: Column | str) -> Column:
    """A sorted title array in the index export's cell form: each title followed by '#'."""
    t = F.col(titles) if isinstance(titles, str) else titles
    return F.concat(F.array_join(t, "#"), F.lit("#"))
