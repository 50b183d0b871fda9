"""Broadcasts behind a check of the table's size, and the best few rows of every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` short rows; larger tables are shuffled.

    The table is counted, so pass one that is stored or cheap to compute."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def best_of_each(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    The planner cuts every group down to ``k`` rows in each task before the shuffle, so a group
    that holds a large share of all rows costs no more than others."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(name, place).where(F.col(name) <= k)
