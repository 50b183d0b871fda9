"""Inverted index and term statistics.

The long ``postings`` table (word, title) is the scalable form of the index: it
is what search joins against.  The array form ``inverted_index`` exists for the
text export and for readers that want one row per word; a very common word's
array is as long as the page list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.ordering import with_position
from lexgraph.functions.patterns import WORD
from lexgraph.functions.text import shard_of, term_order

_WORD = re.compile(WORD)


def build_postings(records: DataFrame) -> DataFrame:
    """Distinct (word, title) pairs: the word occurs in some record of the title.

    Records may repeat, so pages can be given as they are parsed; page text is not shuffled."""
    words = F.array_distinct(F.regexp_extract_all("index_text", F.lit(WORD), 0))
    return postings_of(records.select("title", words.alias("words")))


def postings_of(contents: DataFrame) -> DataFrame:
    """Distinct (word, title) pairs from the word list of every page.

    The lists of a title's records meet in one row, where repeats are dropped.  So a title is
    shuffled once for each of its records, not once for each of their words."""
    lists = contents.select("title", F.array_join("words", " ").alias("words"))
    lists = lists.groupBy("title").agg(F.collect_set("words").alias("lists"))
    words = F.array_remove(F.array_distinct(F.split(F.array_join("lists", " "), " ")), "")
    return lists.select(F.explode(words).alias("word"), "title")


def updated_postings(stored: DataFrame, changed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored postings with those of the ``changed`` titles replaced by ``fresh`` ones.

    A changed title without fresh postings leaves the index; other titles keep theirs.  Stored
    postings may repeat.  Fresh ones are distinct and of changed titles only, so they need no shuffle."""
    kept = stored.join(changed.select("title"), "title", "left_anti")
    return kept.select("word", "title").distinct().unionByName(fresh.select("word", "title"))


def inverted_index(postings: DataFrame) -> DataFrame:
    """Per word, its distinct titles ascending in binary (UTF-8 byte) order."""
    return postings.groupBy("word").agg(F.sort_array(F.collect_set("title")).alias("titles"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """Per word, the number of distinct titles that contain it."""
    return postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def shard_terms(postings: DataFrame) -> DataFrame:
    """Each index word with its alphabetical volume and the number of its titles."""
    return document_frequency(postings).select("word", shard_of("word").alias("shard"), F.col("df").alias("n_titles"))


def order_terms(postings: DataFrame) -> DataFrame:
    """Index words in dictionary order (upper case first among case variants),
    numbered over the whole index."""
    counted = document_frequency(postings).withColumnRenamed("df", "n_titles")
    return with_position(counted, term_order("word")).select("position", "word", "n_titles")


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of each title; the offsets in its texts are code points."""
    for batch in batches:
        for title, texts in zip(batch.column("title"), batch.column("texts")):
            places: dict[str, list[int]] = {}
            for text in texts.as_py():
                for found in _WORD.finditer(text):
                    places.setdefault(found[0], []).append(found.start())
            if places:
                ends = np.cumsum([0, *map(len, places.values())])
                offsets = pa.array(list(chain.from_iterable(places.values())), pa.int64())
                columns = {
                    "title": pa.repeat(title, len(places)),
                    "word": pa.array(places),
                    "offsets": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), offsets),
                    "n_tokens": pa.repeat(pa.scalar(int(ends[-1])), len(places)),
                }
                yield pa.RecordBatch.from_pydict(columns)


def word_places(records: DataFrame) -> DataFrame:
    """Per word and title, the offsets of all its occurrences and the title's word count, n_tokens.

    Repeated records count once.  The texts of a title meet in one row, so its words are counted
    there and need no shuffle, and a task holds one title's words at a time."""
    texts = records.groupBy("title").agg(F.collect_set("index_text").alias("texts"))
    return texts.mapInArrow(_word_places, "title string, word string, offsets array<bigint>, n_tokens bigint")


def term_frequency(text_records: DataFrame, with_lengths: bool = False) -> DataFrame:
    """Occurrences of each word in each title, over the title's distinct records.

    ``with_lengths`` adds the title's word count, n_tokens."""
    tf = word_places(text_records).select("word", "title", F.size("offsets").cast("bigint").alias("tf"), "n_tokens")
    return tf if with_lengths else tf.drop("n_tokens")


def page_lengths(text_records: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title, its word occurrences and distinct words; 0 and 0 without letters."""
    texts = text_records.groupBy("title").agg(F.array_join(F.collect_set("index_text"), " ").alias("text"))
    words = texts.select("title", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"))
    sizes = words.select("title", F.size("words").alias("n_tokens"), F.size(F.array_distinct("words")).alias("n_words"))
    return titles.join(sizes, "title", "left").select(
        "title",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
    )


def term_weight(tf: DataFrame) -> DataFrame:
    """Term frequency divided by the title's word count; weights of a title sum to 1.

    The word count is the column n_tokens, or is summed up if ``tf`` lacks it."""
    if "n_tokens" not in tf.columns:
        tf = tf.join(tf.groupBy("title").agg(F.sum("tf").alias("n_tokens")), "title")
    return tf.select("word", "title", (F.col("tf") / F.col("n_tokens")).cast("double").alias("weight"))


def positional_index(text_records: DataFrame) -> DataFrame:
    """Per (word, title), the ascending distinct code-point offsets of the word."""
    return word_places(text_records).select("word", "title", F.sort_array(F.array_distinct("offsets")).alias("offsets"))


def top_terms_by_df(df: DataFrame, k: int = 100) -> DataFrame:
    """The k words in the most pages, ties by word; a distributed top-k."""
    top = df.orderBy(F.desc("df"), F.asc("word")).limit(k)
    return with_position(top, [F.desc("df"), F.asc("word")], partitions=1).select(
        F.col("position").cast("int").alias("position"), "word", "df"
    )


def approx_document_frequency(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per word, an estimate of its distinct titles from mergeable HLL sketches.

    Sketches stay exact lists for small counts and reach about 0.4% relative
    error at lg_k = 16, so the estimate needs no (word, title) de-duplication."""
    words = F.explode(F.array_distinct(F.regexp_extract_all("index_text", F.lit(r"[A-Za-z]+"), 0)))
    pairs = records.select(words.alias("word"), "title")
    return pairs.groupBy("word").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title", lg_k)).cast("bigint").alias("df_estimate")
    )


def approx_distinct_words_per_file(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per dump file, an estimate of the distinct words over its pages."""
    words = F.explode(F.array_distinct(F.regexp_extract_all("index_text", F.lit(r"[A-Za-z]+"), 0)))
    pairs = pages.select("file", words.alias("word"))
    return pairs.groupBy("file").agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words"))


def index_shard_sizes(postings: DataFrame) -> DataFrame:
    """Per alphabetical volume of the text export: its words (lines), postings
    and bytes.  A line is the word, a tab, each title followed by '#', and a
    newline, so its UTF-8 size is computed from the postings without building
    a single title list."""
    per_word = postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.sum(F.octet_length("title") + F.lit(1)).alias("title_bytes"),
    )
    line_bytes = F.octet_length("word") + F.lit(2) + F.col("title_bytes")
    per_shard = per_word.groupBy(shard_of("word").alias("shard")).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("n_postings").alias("n_postings"),
        F.sum(line_bytes).alias("n_bytes"),
    )
    return per_shard.select(
        "shard", *[F.col(c).cast("bigint").alias(c) for c in ("n_words", "n_postings", "n_bytes")]
    )
