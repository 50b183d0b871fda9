"""Pages that are linked from nearly the same pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.joins import best_of_each
from lexgraph.functions.ordering import with_position

PAIRED = 256  # all pairs are made of the pages that a linker names, if these are no more
PAIRS = 2_000_000  # about as many pairs are made by one task


def _candidates(known: DataFrame, k: int) -> DataFrame:
    """Pairs (a, b) of pages, a's best ``k`` among them, without all pairs of a long list's pages.

    Pairs with a single linker in common are as similar as their pages have few linkers, so each
    linker offers only its ``k + 1`` pages with the fewest.  Pairs with more in common share a
    linker that is not the longest list of either page; only through these are pairs made."""
    for name, key in (("n", "title"), ("length", "src")):
        if name not in known.columns:
            known = known.join(known.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key)
    few = best_of_each(known, ["src"], [F.asc("n"), F.asc("title")], k + 1).select("src", F.col("title").alias("b"))
    single = known.select("src", F.col("title").alias("a")).join(few, "src")
    longest = known.groupBy("title").agg(F.max(F.struct("length", "src"))["src"].alias("longest"))
    shorter = known.join(longest, "title").where("src <> longest").select("src", "title")
    several = shorter.withColumnRenamed("title", "a").join(shorter.withColumnRenamed("title", "b"), "src")
    return single.unionByName(several).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _common_in_short(short: DataFrame) -> DataFrame:
    """(a, b, n_common) for all pages that share a linker, counted while the pairs are made."""
    total = short.agg(F.sum("length")).first()[0] or 0
    spread = short.select("src", "title").repartition(1 + total // PAIRS, "src")
    pairs = spread.withColumnRenamed("title", "a").join(spread.withColumnRenamed("title", "b"), "src").where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))


def _common_in_long(long: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """(a, b, n_common) over long lists, for ``pairs`` and for the best pairs that only these give.

    The lists that name the one page are looked up among those that name the other."""
    listed = long.select("title").distinct().checkpoint()
    asked = pairs.select("a", "b").join(listed.toDF("a"), "a", "left_semi").join(listed.toDF("b"), "b", "left_semi")
    asked = asked.select("a", "b").unionByName(_candidates(long, k)).distinct()
    sizes = long.groupBy("title").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    sized = asked.join(sizes.toDF("a", "m_a"), "a").join(sizes.toDF("b", "m_b"), "b")
    fewer = F.col("m_a") <= F.col("m_b")
    ends = sized.select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("small"), F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("large"))
    links = long.select("title", "src")
    common = ends.join(links.toDF("small", "src"), "small").join(links.toDF("large", "src"), ["large", "src"], "left_semi")
    return common.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))


def related_pages(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each page, the ``k`` others whose linking pages are most nearly the same as its own.

    similarity is the number of common linkers, n_common, divided by that of all linkers of the two.
    Ties go to the greater n_common, then to the first title.  Pages without a common linker are
    not related.

    Pages are numbered in the order of their titles, so pairs are short rows."""
    links = edges.select(F.col("dst").alias("name"), "src").distinct().checkpoint()
    sizes = links.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    pages = with_position(sizes, ["name"], name="title").select("title", "name", "n").checkpoint()
    lists = links.groupBy("src").agg(F.count(F.lit(1)).alias("length"))
    known = links.join(pages, "name").join(lists, "src").select("src", "title", "n", "length").checkpoint()

    counted = _common_in_short(known.where(F.col("length") <= PAIRED))
    long = known.where(F.col("length") > PAIRED)
    if not long.isEmpty():
        counted = counted.unionByName(_common_in_long(long, counted, k)).groupBy("a", "b").agg(F.sum("n_common").alias("n_common"))
    sized = counted.join(pages.select(F.col("title").alias("a"), F.col("n").alias("n_a")), "a")
    sized = sized.join(pages.select(F.col("title").alias("b"), F.col("n").alias("n_b")), "b")
    likeness = F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("title"), F.col("b").alias("other")), F.struct(F.col("b").alias("title"), F.col("a").alias("other"))))
    ways = sized.select(ways.alias("way"), "n_common", likeness.alias("similarity")).select("way.*", "n_common", "similarity")
    best = best_of_each(ways, ["title"], [F.desc("similarity"), F.desc("n_common"), F.asc("other")], k)
    named = best.join(pages.select("title", "name"), "title").join(pages.select(F.col("title").alias("other"), F.col("name").alias("related_title")), "other")
    return named.select(F.col("name").alias("title"), "position", "related_title", "n_common", "similarity")
