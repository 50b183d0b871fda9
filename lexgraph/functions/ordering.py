"""Distributed row numbering.

A window without a partition, or one whose partition is a single huge group,
moves all rows into one task.  ``with_position`` numbers rows in a global order
without doing that: it range-partitions the rows on the order, sorts each
partition, checkpoints the result, counts rows per partition (one small row
per partition and group) and adds to every row the number of rows that precede
its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexgraph.functions.joins import broadcast_if_small

_PART = "__part"
_ROW = "__row"


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    within: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, restarting for each value of ``within``.

    ``order`` must be a total order (end it with a key) so that positions are
    deterministic.  Rows of one ``within`` group may span many partitions, so a
    group as large as the whole table is still spread over all tasks.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_cols(within), *_cols(order)]
    # Range bounds come from a sample whose rows arrive in shuffle order, so two
    # evaluations of the same plan may cut the partitions differently.  The
    # numbered rows are checkpointed once and both the counts and the final
    # positions are read from that single copy.
    ranked = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint()
    )
    group = [*within]
    stats = ranked.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias("__first")
    )
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        _PART,
        *group,
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    # One row per partition and group.  Unless there are many groups, the numbered rows stay where they are.
    offsets = broadcast_if_small(offsets, 100_000) if group else F.broadcast(offsets)
    out = ranked.join(offsets, [_PART, *group])
    pos = F.col("__before") + (F.col(_ROW) - F.col("__first")) + F.lit(1)
    return out.withColumn(name, pos.cast("bigint")).drop(_PART, _ROW, "__first", "__before")
