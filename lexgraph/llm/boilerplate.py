"""Removal of lines that many sites share, such as licence lines and page footers.

Every line hash gets a HyperLogLog sketch of the sites it appears on.  Sketches merge
map-side, so a line found in a third of all documents costs no more than others.  Only
lines whose estimate is near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
LONG = 50  # words of a passage that sites hardly share by chance
LONG_MIN_SITES = 5
MARGIN = 0.2  # of the threshold: more than six standard errors of the sketch
SKETCH_BITS = 10
SALTS = 32


def _key(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line)))


def _is_long(line: Column) -> Column:
    return F.size(F.split(F.trim(line), r"\s+")) >= LONG


def _lines(docs: DataFrame) -> DataFrame:
    """The distinct lines of every document, blank ones left out."""
    line = F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), line)
    return lines.filter(F.trim("line") != "").select("doc_id", "site", _key(F.col("line")).alias("key"), _is_long(F.col("line")).alias("long"))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``key`` of every line that at least ``min_sites`` sites share, or ``LONG_MIN_SITES`` if it
    is long and they are fewer, and ``keeper``, the smallest id among its documents."""
    lines = _lines(docs)
    least = F.when(F.col("long"), min(LONG_MIN_SITES, min_sites)).otherwise(min_sites)
    spread = (
        lines.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min("doc_id").alias("keeper"),
            F.bool_or("long").alias("long"),
        )
        .filter((F.col("n") >= least) & (F.col("sites") >= least * (1 - MARGIN)))
        .checkpoint()
    )
    sure = F.col("sites") >= least * (1 + MARGIN)
    near = spread.filter(~sure).select("key")
    exact = lines.join(near, "key", "left_semi").select("key", "long", "site").distinct().groupBy("key", "long").count()
    passed = exact.filter(F.col("count") >= least).select("key")
    return spread.filter(sure).unionByName(spread.join(passed, "key", "left_semi")).select("key", "keeper")


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove lines that at least ``min_sites`` sites share from all documents but the first.
    For lines of ``LONG`` words or more, ``LONG_MIN_SITES`` are enough.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the site.  All its rows and columns
    are kept; ``text`` loses the lines, and the new column ``removed_lines`` counts them.
    The document with the smallest id keeps such a line, so that no passage is lost whole.

    Lines are compared without spaces at their ends; blank lines are never removed.  A null
    or empty text stays as it is, and rows without an id keep their lines.  Rows without a
    source count as one site.  Repeated rows are cleaned alike.
    """
    found = widespread_lines(docs, min_sites).checkpoint()
    # A common line is dealt over several tasks, each with its own copy of the small table.
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dropped = (
        _lines(docs)
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .join(salted, ["key", "salt"])
        .filter("doc_id > keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("__dropped"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__dropped", _key(line)))
    touched = F.col("__dropped").isNotNull()
    cleaned = {
        "removed_lines": F.when(touched, F.size(lines) - F.size(kept)).otherwise(0),
        "text": F.when(touched, F.array_join(kept, "\n")).otherwise(F.col("text")),
    }
    return docs.join(dropped, "doc_id", "left").withColumns(cleaned).drop("__dropped")
