"""The link graph: resolved edges, degrees and link hygiene.

Nodes are distinct page titles.  Links are resolved with a semi-join on the
exact title; hub pages that receive a large share of all links make that join
skewed on ``dst``, which adaptive execution splits (skew-join handling).  Counts
per (src, dst) are pre-aggregated before any shuffle keyed by dst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_links(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Links whose target is exactly a page title; repeats and self-links stay.

    Repeats are counted before the links are shuffled by target and written out afterwards."""
    nodes = titles.select(F.col("title").alias("dst"))
    found = edge_counts(links).join(nodes, "dst", "left_semi")
    return found.select("src", "dst", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).select("src", "dst")


def edge_counts(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) with the number of links between them."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """(title, out_degree) for pages with at least one resolved link."""
    return edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("out_degree"))


def dangling_pages(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Titles that are the source of no resolved edge."""
    return titles.join(edges.select(F.col("src").alias("title")), "title", "left_anti")


def _sorted_repeated(values: str, counts: str):
    """Expand (value, count) pairs into a sorted list with repeats."""
    pairs = F.sort_array(F.collect_list(F.struct(values, counts)))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p[values], p[counts].cast("int"))))


def backlinks(edges: DataFrame) -> DataFrame:
    """Per linked page, the sources of its in-links (repeats kept, ascending)."""
    pairs = edge_counts(edges)
    out = pairs.groupBy(F.col("dst").alias("title")).agg(
        _sorted_repeated("src", "n").alias("sources"), F.sum("n").alias("n_sources")
    )
    return out.select("title", "sources", F.col("n_sources").cast("bigint").alias("n_sources"))


def adjacency(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Every page with its resolved targets (repeats kept, ascending) and out-degree."""
    pairs = edge_counts(edges)
    targets = pairs.groupBy(F.col("src").alias("title")).agg(
        _sorted_repeated("dst", "n").alias("targets"), F.sum("n").alias("out_degree")
    )
    return titles.join(targets, "title", "left").select(
        "title",
        F.coalesce("targets", F.array().cast("array<string>")).alias("targets"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def link_health(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Per page: links written, resolved, dead, self-links and distinct resolved targets."""
    nodes = titles.select(F.col("title").alias("dst"), F.lit(True).alias("exists"))
    per_pair = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    marked = per_pair.join(nodes, "dst", "left")
    resolved = F.col("exists").isNotNull()
    stats = marked.groupBy(F.col("src").alias("title")).agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(resolved, F.col("n")).otherwise(0)).alias("n_resolved"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)).alias("n_self"),
        F.count(F.when(resolved, F.lit(1))).alias("n_distinct_targets"),
    )
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return titles.join(stats, "title", "left").select(
        "title",
        z("n_links").alias("n_links"),
        z("n_resolved").alias("n_resolved"),
        (z("n_links") - z("n_resolved")).alias("n_dead"),
        z("n_self").alias("n_self"),
        z("n_distinct_targets").alias("n_distinct_targets"),
    )


def inlink_counts(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Per page: in-links (repeats counted) and distinct linking pages, 0 if none."""
    per_pair = edge_counts(edges)
    stats = per_pair.groupBy(F.col("dst").alias("title")).agg(
        F.sum("n").alias("n_inlinks"), F.count(F.lit(1)).alias("n_linking_pages")
    )
    return titles.join(stats, "title", "left").select(
        "title",
        F.coalesce("n_inlinks", F.lit(0)).cast("bigint").alias("n_inlinks"),
        F.coalesce("n_linking_pages", F.lit(0)).cast("bigint").alias("n_linking_pages"),
    )


def dead_link_targets(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Link targets that name no page, with the links written to each and the
    pages writing them.  Targets are verbatim, so piped, section and case-variant
    links of existing pages show up here: the fixable causes of lost rank.

    Links are counted per (src, dst) before the anti-join, so a target written
    many times by one page travels once."""
    nodes = titles.select(F.col("title").alias("dst"))
    per_pair = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    dead = per_pair.join(nodes, "dst", "left_anti")
    out = dead.groupBy(F.col("dst").alias("target")).agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_linking_pages")
    )
    return out.select(
        "target", F.col("n_links").cast("bigint").alias("n_links"),
        F.col("n_linking_pages").cast("bigint").alias("n_linking_pages"),
    )


def _capitalised(text: Column) -> Column:
    """The text with its first character in upper case, if that is a single letter."""
    first = F.upper(text.substr(1, 1))
    return F.when(F.char_length(first) == 1, F.concat(first, F.substring(text, 2, 2**31 - 1))).otherwise(text)


def repair_links(titles: DataFrame, links: DataFrame) -> DataFrame:
    """The page that each dead link means, NULL if none is found: src, dst, target and n_links.

    A link's target may carry a label after '|' and a section after '#', and wiki links may begin
    in lower case.  The first of these that is a page counts: the target without its label,
    without its section too, and both again with a capital.  Every different target is
    looked up once, however many pages write it."""
    dead = edge_counts(links).join(titles.select(F.col("title").alias("dst")), "dst", "left_anti")
    short = F.substring_index("dst", "|", 1)
    base = F.substring_index(short, "#", 1)
    meant = dead.select("dst").distinct().select("dst", F.posexplode(F.array(short, base, _capitalised(short), _capitalised(base))).alias("turn", "title"))
    found = meant.join(titles, "title").groupBy("dst").agg(F.min(F.struct("turn", "title"))["title"].alias("target"))
    return dead.join(found, "dst", "left").select("src", "dst", "target", F.col("n").alias("n_links"))
