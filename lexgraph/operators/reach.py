"""What can be reached over the link graph: clicks from a page, groups that reach each other, cores.

Every step joins the edges with what changed in the step before and is stored in the shared
folder, so a lost executor costs one step and plans stay short however many steps it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexgraph.functions.joins import broadcast_if_small
from lexgraph.session import new_run_dir

SHRINKS = 0.9  # trimming goes on while it leaves less than this share of the edges


def steps_from(start: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, steps) for every page that edges lead to from one of the pages in ``start``.

    Only pages reached for the first time are followed further."""
    spark = start.sparkSession
    folder, step = new_run_dir(spark, "reached"), 0
    start.select("title").distinct().write.parquet(f"{folder}/steps=0")
    while True:
        reached = spark.read.schema("title string, steps bigint").parquet(folder)
        newest = reached.where(F.col("steps") == step)
        if newest.isEmpty():
            return reached
        step += 1
        linked = newest.join(edges, F.col("title") == F.col("src")).select(F.col("dst").alias("title")).distinct()
        linked.join(reached, "title", "left_anti").write.parquet(f"{folder}/steps={step}")


def click_distance(titles: DataFrame, edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """The fewest clicks from the best-ranked page to every page, NULL where no path leads.

    Equal ranks go to the first title; a rank without a page doesn't count."""
    start = ranks.join(titles, "title", "left_semi").orderBy(F.desc("rank"), "title").limit(1)
    clicks = steps_from(start, edges.distinct().checkpoint())
    return titles.join(clicks, "title", "left").select("title", F.col("steps").alias("clicks"))


def _trimmed(edges: DataFrame) -> DataFrame:
    """Drop edges of pages that no edge enters or none leaves: they are on no circle."""
    count = edges.count()
    while count:
        entered, left = edges.select("dst").distinct(), edges.select("src").distinct()
        edges = edges.join(entered.toDF("src"), "src", "left_semi").join(left.toDF("dst"), "dst", "left_semi").checkpoint()
        before, count = count, edges.count()
        if count > SHRINKS * before:
            break
    return edges


def _colours(edges: DataFrame) -> DataFrame:
    """(title, colour): of all pages that lead to a page, itself included, the first in a scattered order."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    # In a scattered order a long chain falls into parts instead of losing one page a round.
    colours = ends.select("title", F.struct(F.xxhash64("title").alias("turn"), "title").alias("colour"), F.lit(True).alias("new")).checkpoint()
    while not (changed := colours.where("new")).isEmpty():
        passed = edges.join(changed.select(F.col("title").alias("src"), "colour"), "src")
        passed = passed.groupBy(F.col("dst").alias("title")).agg(F.min("colour").alias("passed"))
        new = F.coalesce(F.col("passed") < F.col("colour"), F.lit(False))
        colours = colours.join(passed, "title", "left").select("title", F.when(new, F.col("passed")).otherwise(F.col("colour")).alias("colour"), new.alias("new")).checkpoint()
    return colours.select("title", F.col("colour.title").alias("colour"))


def link_components(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """The group of pages that can all reach each other, for every page.

    component is the group's first title, n_pages its size, and closed tells whether no edge leaves
    it.  A colour spreads forwards from each page that no earlier one leads to.  The pages of a
    colour that lead back to its origin are a group; all others go into the next round.
    """
    links = edges.where("src <> dst").distinct().checkpoint()
    rest, groups = _trimmed(links), None
    while not rest.isEmpty():
        colours = _colours(rest).checkpoint()
        inner = rest.join(colours.toDF("src", "colour"), "src").join(colours.toDF("dst", "other"), "dst").where("colour = other")
        back = inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")).checkpoint()
        origins = colours.where("title = colour").select("title")
        found = colours.join(steps_from(origins, back), "title", "left_semi").checkpoint()
        groups = found if groups is None else groups.unionByName(found).checkpoint()
        settled = found.select("title")
        rest = rest.join(settled.toDF("src"), "src", "left_anti").join(settled.toDF("dst"), "dst", "left_anti")
        rest = _trimmed(rest.checkpoint())
    own = titles.select("title", F.col("title").alias("colour"))
    homes = own if groups is None else titles.join(groups, "title", "left").select("title", F.coalesce("colour", "title").alias("colour"))
    homes = homes.checkpoint()
    leaving = links.join(homes.toDF("src", "colour"), "src").join(homes.toDF("dst", "other"), "dst").where("colour <> other")
    size = homes.groupBy("colour").agg(F.min("title").alias("component"), F.count(F.lit(1)).alias("n_pages"))
    marked = size.join(leaving.select("colour", F.lit(True).alias("leaves")).distinct(), "colour", "left")
    return homes.join(marked, "colour").select("title", "component", "n_pages", F.col("leaves").isNull().alias("closed"))


def link_cores(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """How deep every page sits in the densely linked core: n_neighbours and core.

    core is the greatest k for which a set of pages holds this one and gives each of its pages k
    neighbours within.  Every page starts with its number of neighbours and then takes the
    greatest k such that k neighbours have k or more, until nothing changes.  After the first
    round only pages with a neighbour that fell below them are looked at again, since all others
    keep their k.  Neighbours are counted by value first, so a hub's neighbours are never
    gathered in one row."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    named = both.where("src <> dst").distinct().checkpoint()
    pages = named.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("n_neighbours"))
    pages = pages.withColumn("page", F.monotonically_increasing_id()).checkpoint()  # numbers are shorter than titles
    numbers = pages.select("title", "page")
    links = named.join(numbers.toDF("src", "page"), "src").join(numbers.toDF("dst", "other"), "dst").select("page", "other").checkpoint()
    cores, asked = pages.select("page", F.col("n_neighbours").alias("core")), links
    while True:
        values = asked.join(cores.select(F.col("page").alias("other"), "core"), "other").groupBy("page", "core").agg(F.count(F.lit(1)).alias("n"))
        upto = Window.partitionBy("page").orderBy(F.desc("core"))
        values = values.select("page", F.least("core", F.sum("n").over(upto)).alias("reached"))
        depth = values.groupBy("page").agg(F.max("reached").alias("depth"))
        fell = F.coalesce(F.col("depth") < F.col("core"), F.lit(False))
        cores = cores.select("page", "core").join(depth, "page", "left")
        cores = cores.select("page", F.when(fell, F.col("depth")).otherwise(F.col("core")).alias("core"), fell.alias("fell")).checkpoint()
        fallen = broadcast_if_small(cores.where("fell").select(F.col("page").alias("other"), F.col("core").alias("low")))
        passed = links.join(fallen, "other").groupBy("page").agg(F.min("low").alias("low"))
        touched = passed.join(cores, "page").where("low < core").select("page").checkpoint()
        if touched.isEmpty():
            break
        asked = links.join(broadcast_if_small(touched), "page", "left_semi")
    known = pages.join(cores, "page").select("title", "n_neighbours", "core")
    none = F.lit(0).cast("bigint")
    return titles.join(known, "title", "left").select("title", F.coalesce("n_neighbours", none).alias("n_neighbours"), F.coalesce("core", none).alias("core"))
