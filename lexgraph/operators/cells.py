"""Versioned wide-column tables kept as cells.

A cell is (table_name, row_key, family, qualifier, ts, value); a mutation log
adds ``op`` ('put' or 'delete', a delete masking the whole row at version ts)
and ``seq``, the write order.  Every operator here reduces versions with
``max(struct(...))`` aggregates, which are idempotent: exact repeated log rows
need no separate de-duplication, and partial aggregation collapses a hot row key
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.ordering import with_position

CELL = ["table_name", "row_key", "family", "qualifier"]
ROW = ["table_name", "row_key"]
CELL_COLUMNS = [*CELL, "ts", "value"]


def newest_puts(log: DataFrame) -> DataFrame:
    """The put with the greatest ts per cell, ties to the greater seq."""
    puts = log.where(F.col("op") == "put")
    best = puts.groupBy(*CELL).agg(F.max(F.struct("ts", "seq", "value")).alias("v"))
    return best.select(*CELL, "v.ts", "v.seq", "v.value")


def row_deletes(log: DataFrame) -> DataFrame:
    """The newest delete version per row."""
    return log.where(F.col("op") == "delete").groupBy(*ROW).agg(F.max("ts").alias("deleted_ts"))


def current_cells(log: DataFrame) -> DataFrame:
    """The newest surviving version of every cell.

    A put survives when its ts is greater than every delete of its row; since
    survival only grows with ts, the newest put of a cell survives exactly when
    any of its puts does."""
    cells = newest_puts(log).join(row_deletes(log), ROW, "left")
    alive = F.col("deleted_ts").isNull() | (F.col("ts") > F.col("deleted_ts"))
    return cells.where(alive).select(*CELL_COLUMNS)


def scan_cells(log: DataFrame) -> DataFrame:
    """Current cells in key order (binary order, NULL family or qualifier
    first), numbered."""
    return with_position(current_cells(log), CELL).select("position", *CELL_COLUMNS)


def _grade_int(value):
    text = F.trim(value)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def cells_to_table(cells: DataFrame) -> DataFrame:
    """One typed row per (table_name, row_key): the grade cell of the table
    (grade:math or grade:eng) as an integer or NULL, and grade:name verbatim."""
    grade_q = F.when(F.col("table_name") == "grades_math", F.lit("math")).when(
        F.col("table_name") == "grades_eng", F.lit("eng")
    )
    is_grade = (F.col("family") == "grade") & (F.col("qualifier") == grade_q)
    is_name = (F.col("family") == "grade") & (F.col("qualifier") == "name")
    rows = cells.groupBy(*ROW).agg(
        F.max(F.when(is_grade, F.col("value"))).alias("grade_text"),
        F.max(F.when(is_name, F.col("value"))).alias("name"),
    )
    return rows.select(
        "table_name", F.col("row_key").alias("rowkey"), _grade_int(F.col("grade_text")).alias("grade"), "name"
    )


def table_to_cells(df: DataFrame, key: str, family: str, columns: list[str]) -> DataFrame:
    """One string cell per row and column: (row_key, family, qualifier, value).
    NULL values give no cell."""
    cells = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("c"),
    )
    return cells.select("row_key", F.lit(family).alias("family"), "c.qualifier", "c.value").where(
        F.col("value").isNotNull()
    )


def lookup_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the given (table_name, row_key) keys: a batched multi-get."""
    return cells.join(keys.select(*ROW).distinct(), ROW, "left_semi")


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """The cells of every row not named by a key."""
    return cells.join(keys.select(*ROW), ROW, "left_anti")


def upsert_cells(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into stored cells: per cell the greatest ts wins, a change
    beats a stored version of equal ts, and among changes the greater seq wins.
    Untouched cells stay as stored.  Both inputs carry CELL, ts, seq, value."""
    both = stored.select(*CELL, "ts", F.lit(0).alias("is_change"), "seq", "value").unionByName(
        changes.select(*CELL, "ts", F.lit(1).alias("is_change"), "seq", "value")
    )
    best = both.groupBy(*CELL).agg(F.max(F.struct("ts", "is_change", "seq", "value")).alias("v"))
    return best.select(*CELL, "v.ts", "v.value")


def join_scores(math: DataFrame, eng: DataFrame) -> DataFrame:
    """Math and English rows paired on identical non-NULL names."""
    m = math.where(F.col("name").isNotNull()).select("name", "math")
    e = eng.where(F.col("name").isNotNull()).select("name", "eng")
    return m.join(e, "name").select("name", "math", "eng")


def with_average(df: DataFrame, cols=("math", "eng"), name: str = "avg") -> DataFrame:
    """Add the mean of the columns as a double; NULL if any is NULL."""
    total = None
    for c in cols:
        total = F.col(c).cast("double") if total is None else total + F.col(c).cast("double")
    return df.withColumn(name, total / F.lit(float(len(cols))))


def grade_views(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The math and English typed views: (rowkey, math, name), (rowkey, eng, name)."""
    table = cells_to_table(cells)
    math = table.where(F.col("table_name") == "grades_math").select("rowkey", F.col("grade").alias("math"), "name")
    eng = table.where(F.col("table_name") == "grades_eng").select("rowkey", F.col("grade").alias("eng"), "name")
    return math, eng
