"""From dump lines to pages, records, words and links.

A page is a whole ``<page>...</page>`` element inside one line; its identity is
its title.  The same title may come on several records (different texts) and a
line may repeat, so operators that count occurrences work on *records*, the
distinct (title, index_text, body) triples.  ``text_records`` hash-partitions
indexed texts by title once; every later per-title step (tokens, term counts, offsets)
then runs inside those partitions without another shuffle of the text.  Links are taken
where the dump is read, so page bodies are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.patterns import BODY, LINK, PAGE, TEXT_ELEMENT, TITLE, WORD


def _last_title(page: Column) -> Column:
    return F.try_element_at(F.regexp_extract_all(page, F.lit(TITLE), 1), F.lit(-1))


def _titled_pages(line: Column) -> Column:
    """Number of pages in a line that carry a non-empty title."""
    pages = F.regexp_extract_all(line, F.lit(PAGE), 1)
    titles = F.transform(pages, _last_title)
    return F.size(F.filter(titles, lambda t: t.isNotNull() & (t != "")))


def extract_pages(lines: DataFrame) -> DataFrame:
    """One row per titled page element found in a line: file, title, index_text, body.

    title is the page's last ``<title>``; pages without one or with an empty one
    are dropped.  index_text joins every text element with its attributes by a
    space; body is the content of the first text element ('' if none)."""
    pages = lines.select("file", F.explode(F.regexp_extract_all("line", F.lit(PAGE), 1)).alias("page"))
    out = pages.select(
        "file",
        _last_title(F.col("page")).alias("title"),
        F.array_join(F.regexp_extract_all("page", F.lit(TEXT_ELEMENT), 1), " ").alias("index_text"),
        F.regexp_extract("page", BODY, 1).alias("body"),
    )
    return out.where(F.col("title").isNotNull() & (F.col("title") != ""))


def page_records(pages: DataFrame) -> DataFrame:
    """Distinct (title, index_text, body) records, hash-partitioned by title.

    Exact repeated lines collapse here.  This is the one shuffle of page text;
    per-title operators downstream reuse its partitioning."""
    return pages.select("title", "index_text", "body").repartition("title").distinct()


def text_records(pages: DataFrame) -> DataFrame:
    """Distinct (title, index_text), hash-partitioned by title: the unit that word counts are
    taken over.  Given pages, only their indexed text is shuffled."""
    return pages.select("title", "index_text").repartition("title").distinct()


def link_records(records: DataFrame) -> DataFrame:
    """Distinct (title, body): the unit that links are taken over."""
    return records.select("title", "body").distinct()


def page_titles(pages: DataFrame) -> DataFrame:
    """The distinct page titles: the nodes of the link graph."""
    return pages.select("title").distinct()


def tokenize(records: DataFrame, text_col: str = "index_text") -> DataFrame:
    """One row per word occurrence: each maximal run of ASCII letters in the text.

    Case is kept; digits, apostrophes, non-ASCII letters and entity markup end a
    word.  Feed distinct records to count each record once."""
    words = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), 0))
    return records.select("title", words.alias("word"))


def extract_links(records: DataFrame, text_col: str = "body") -> DataFrame:
    """One row per ``[[...]]`` link of a page body: src (the page title) and dst
    (the target text verbatim: pipes, sections and case are not normalised)."""
    links = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LINK), 1))
    return records.select(F.col("title").alias("src"), links.alias("dst"))


def page_contents(pages: DataFrame) -> DataFrame:
    """(title, words, body_digest, targets): what the index and the link graph need of
    every page, without its text.

    words are the distinct words of the index text; targets the verbatim targets of the
    body's links, in order and with repeats.  The digest tells records of one title apart."""
    return pages.select(
        "title",
        F.array_distinct(F.regexp_extract_all("index_text", F.lit(WORD), 0)).alias("words"),
        F.sha2("body", 256).alias("body_digest"),
        F.regexp_extract_all("body", F.lit(LINK), 1).alias("targets"),
    )


def content_links(contents: DataFrame) -> DataFrame:
    """One row per link (src, dst), each distinct record of a title counted once."""
    records = contents.select("title", "body_digest", "targets").distinct()
    return records.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))


def pages_per_file(lines: DataFrame) -> DataFrame:
    """Titled page elements per dump file, 0 for files that yield none."""
    return lines.groupBy("file").agg(F.sum(_titled_pages(F.col("line"))).cast("bigint").alias("n_pages"))


def unparsed_dump_lines(lines: DataFrame) -> DataFrame:
    """Dump lines that yield no page, with the reason: 'blank', 'no_page' (no whole
    page element) or 'no_title' (only pages without a non-empty title)."""
    n_pages = F.size(F.regexp_extract_all("line", F.lit(PAGE), 1))
    reason = (
        F.when(F.col("line").rlike(r"\A\s*\z"), F.lit("blank"))
        .when(n_pages == 0, F.lit("no_page"))
        .when(_titled_pages(F.col("line")) == 0, F.lit("no_title"))
    )
    return lines.select("file", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_titles(pages: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct (title, index_text) records, with the
    number of such records and the number of files among all occurrences."""
    marked = pages.select("title", F.sha2("index_text", 256).alias("text"), "file")
    counts = marked.groupBy("title").agg(F.count_distinct("text").alias("n_records"), F.count_distinct("file").alias("n_files"))
    return counts.where("n_records >= 2")
