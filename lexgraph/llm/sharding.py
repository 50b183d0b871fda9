"""Even shards by longest-processing-time scheduling.

Equal texts must stay together, so the unit of work is a group of equal texts and its
size the bytes of all its rows.  Groups go, largest first, to the shard with the least
bytes so far.  Only sizes decide, so the schedule runs over the table of distinct sizes
and their counts, whose length is bounded by the range of sizes and not by the number
of documents; every group then looks up its own shard by its place among those of its
size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.ordering import with_position


def _share_out(loads: list[int], size: int, count: int) -> list[int]:
    """How many of ``count`` groups of equal ``size`` each shard gets, by the least load first."""
    given = [0] * len(loads)
    if count > 4 * len(loads):
        # Shard i takes its groups at the loads loads[i], loads[i] + size, ...  All that are
        # taken below a common level come before the others, so the heap can start from there.
        def taken(level: int) -> list[int]:
            return [max(0, -(-(level - load) // size)) for load in loads]

        low, high = min(loads), max(loads) + size * count
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if sum(taken(middle)) <= count else (low, middle - 1)
        given = taken(low)
    heap = [(load + size * n, shard) for shard, (load, n) in enumerate(zip(loads, given, strict=True))]
    heapq.heapify(heap)
    for _ in range(count - sum(given)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        given[shard] += 1
    return given


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> Iterator[tuple[int, list[int]]]:
    """For each ``(size, count)``, largest size first, where each shard's groups end in the
    count: shard ``i`` gets those from the ``i``-th number up to the next."""
    loads = [0] * shards
    for size, count in sizes:
        given = _share_out(loads, size, count)
        loads = [load + size * n for load, n in zip(loads, given, strict=True)]
        ends, upto = [], 0
        for n in given:
            upto += n
            ends.append(upto)
        yield size, ends


def into_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal all rows of ``docs`` (``doc_id``, ``text``) into shards of nearly equal bytes.

    Returns ``doc_id``; ``size``, the UTF-8 bytes of the text plus one; ``text_crc32``;
    ``shard``, from 0; and ``slot``, the row's place in its shard, from 0 without gaps.
    Rows of equal text share a shard.  A null text counts as an empty one.  Repeated rows
    and rows without an id have slots of their own.  Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    groups = with_position(
        rows.groupBy("digest").agg(F.sum("size").alias("load")), ["digest"], name="place", within=["load"]
    )
    sizes = groups.groupBy("load").count().orderBy(F.desc("load")).toLocalIterator()
    plan = spark.createDataFrame(
        list(schedule(((r["load"], r["count"]) for r in sizes), shards)), "load bigint, ends array<bigint>"
    )
    placed = groups.join(plan, "load").select(
        "digest", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard")
    )
    dealt = rows.join(placed, "digest").drop("digest")
    slots = with_position(dealt, ["doc_id", "text_crc32"], name="slot", within=["shard"])
    return slots.withColumn("slot", F.col("slot") - 1)
