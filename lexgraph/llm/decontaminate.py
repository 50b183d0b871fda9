"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

A pattern is a window of 13 consecutive words of a benchmark item; an item of
fewer words is one shorter pattern.  Per pattern length, a shift table says for a
block of words how far the search may jump because no pattern can end sooner.
Where the shift is zero, the block selects a bucket of patterns that end with it,
and the words are compared directly.  Thousands of places in the texts of a batch
are searched side by side, so that each step is one array operation.

The benchmark reaches the executors in blocks of bounded size, each searched in
one pass over the documents; the documents are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.text import LETTERED, Words, mix, pieces, words

WINDOW = 13
SHARE = 20  # one hit word in so many makes a document contaminated
BLOCK_BYTES = 16 << 20
_BLOCK = 3  # words looked at before jumping
_LANE = 256  # places searched in one go from one starting point
_U = np.uint64

_MATCHES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64()), ("item_id", pa.string())]))),
    ]
)
_MATCHES_SQL = "struct<n_words: bigint, runs: array<struct<from: bigint, to: bigint, item_id: string>>>"


class Table(NamedTuple):
    """The search tables of all patterns of ``size`` words."""

    size: int
    block: int
    shift: np.ndarray  # by block hash
    suffix: np.ndarray  # sorted block hash at the patterns' ends
    start: np.ndarray  # the pattern's first word among all benchmark words, in order of suffix


def _block_hash(key: np.ndarray, at: np.ndarray, block: int) -> np.ndarray:
    """A hash of the ``block`` words that end at each place."""
    value = key[at]
    for j in range(1, block):
        value = value * _U(0x9E3779B97F4A7C15) + key[at - j]
    return mix(value)


def build_tables(items: Words, window: int = WINDOW) -> list[Table]:
    """Shift and suffix tables for every pattern length that occurs."""
    count = np.diff(items.first)
    tables = []
    for size in np.unique(np.minimum(count[count > 0], window)):
        rows = np.flatnonzero(np.minimum(count, window) == size)
        reps = count[rows] - size + 1
        start = np.repeat(items.first[rows], reps) + np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
        block = int(min(_BLOCK, size))
        slots = 1 << max(12, int(8 * len(start)).bit_length())
        shift = np.full(slots, size - block + 1, dtype=np.int32)
        for end in range(block - 1, size):
            slot = (_block_hash(items.key, start + end, block) & _U(slots - 1)).astype(np.int64)
            np.minimum.at(shift, slot, np.int32(size - 1 - end))
        suffix = _block_hash(items.key, start + size - 1, block)
        order = np.argsort(suffix, kind="stable")
        tables.append(Table(int(size), block, shift, suffix[order], start[order]))
    return tables


def _scan(table: Table, found: Words) -> np.ndarray:
    """Places where a pattern may end: those where the shift table allows no jump."""
    first_end, last = found.first[:-1] + table.size - 1, found.first[1:]
    lanes = np.maximum(0, -(-(last - first_end) // _LANE))
    at = np.repeat(first_end, lanes) + _LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    stop = np.minimum(at + _LANE, np.repeat(last, lanes))
    stops = []
    while len(at):
        slot = _block_hash(found.key, at, table.block) & _U(len(table.shift) - 1)
        jump = table.shift[slot.astype(np.int64)]
        stops.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate(stops) if stops else np.empty(0, np.int64)


def _occurrences(table: Table, items: Words, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of all occurrences: in the texts, and in the benchmark."""
    end = _scan(table, found)
    suffix = _block_hash(found.key, end, table.block)
    low, high = np.searchsorted(table.suffix, suffix, "left"), np.searchsorted(table.suffix, suffix, "right")
    many = high - low
    here = np.repeat(end, many) - table.size + 1
    there = table.start[np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
    for j in range(table.size):
        same = found.key[here + j] == items.key[there + j]
        here, there = here[same], there[same]
    return here, there


def _runs(table: Table, items: Words, found: Words) -> list[tuple[int, int, int]]:
    """Merged occurrences as (item, first word, word after the last), compared word for word."""
    here, there = _occurrences(table, items, found)
    item = np.searchsorted(items.first, there, "right") - 1
    order = np.lexsort((here, here - there, item))
    here, there, item = here[order], there[order], item[order]
    follows = (np.diff(here) <= table.size) & (np.diff(here - there) == 0) & (np.diff(item) == 0)
    follows &= np.diff(np.searchsorted(found.first, here, "right")) == 0
    edges = np.flatnonzero(np.r_[True, ~follows, True]) if len(here) else [0]
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        start, end, offset = int(here[a]), int(here[b - 1]) + table.size, int(there[a] - here[a])
        if all(found.word(i) == items.word(i + offset) for i in range(start, end)):
            out.append((int(item[a]), start, end))
    return out


def find_items(texts: pa.Array, item_ids: list[str], items: Words, tables: list[Table]) -> pa.Array:
    """Per text its number of words and the runs of words it shares with each item."""
    parts = []
    for part in pieces(texts):
        found = words(part, LETTERED)
        runs = sorted((s, e, i) for table in tables for i, s, e in _runs(table, items, found))
        start = np.array([r[0] for r in runs], dtype=np.int64)
        row = np.searchsorted(found.first, start, "right") - 1
        # Empty texts share their first word's place with the next text, hence "right".
        base = found.first[row]
        run = pa.StructArray.from_arrays(
            [
                pa.array(start - base),
                pa.array(np.array([r[1] for r in runs], dtype=np.int64) - base),
                pa.array([item_ids[r[2]] for r in runs], pa.string()),
            ],
            fields=list(_MATCHES.field("runs").type.value_type),
        )
        edges = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
        parts.append(
            pa.StructArray.from_arrays(
                [pa.array(np.diff(found.first), pa.int64()), pa.ListArray.from_arrays(edges, run)],
                fields=list(_MATCHES),
            )
        )
    return pa.concat_arrays(parts) if parts else pa.array([], _MATCHES)


def _matcher(spark, block: pa.Table, window: int):
    """A column function that searches texts for one block of benchmark items."""
    texts = block["text"].combine_chunks()
    shared = spark.sparkContext.broadcast((block["item_id"].to_pylist(), texts))
    state: dict = {}

    def match(column: pa.Array) -> pa.Array:
        if not state:
            ids, item_texts = shared.value
            items = words(item_texts, LETTERED)
            state.update(item_ids=ids, items=items, tables=build_tables(items, window))
        return find_items(column, **state)

    match.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(match, _MATCHES_SQL).asNondeterministic()


def _covered(runs: Column) -> Column:
    """The number of words inside at least one run."""

    def extend(so_far: Column, run: Column) -> Column:
        new = F.greatest(F.lit(0), run["to"] - F.greatest(run["from"], so_far["upto"]))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["upto"], run["to"]).alias("upto"))

    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    return F.aggregate(F.array_sort(runs), zero, extend, lambda so_far: so_far["n"])


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "contamination",
    window: int = WINDOW,
    share: int = SHARE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to every row of ``docs`` a struct column ``name`` about benchmark text in it.

    Fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``items``, the sorted ids of the items with occurring windows; ``contaminated``,
    whether at least one word in ``share`` is hit.  ``docs`` needs a ``text`` column
    and ``benchmark`` the columns ``item_id`` and ``text``.

    A null or empty text has no words and is clean.  An item without words matches
    nothing, and one without an id is reported under an empty id.  Repeated rows each
    get their own result; repeated items count once.  All columns of ``docs`` are kept.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    parts = []
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        if k:
            # One pass for each block: its tables are gone before the next are built.
            docs = docs.checkpoint()
        parts.append(f"__{name}_{k}")
        docs = docs.withColumn(parts[-1], _matcher(spark, block.toArrow(), window)("text"))
    runs = F.concat(*[F.col(p)["runs"] for p in parts])
    n_words = F.col(parts[0])["n_words"]
    n_hit = _covered(runs)
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(runs, lambda r: r["item_id"]))).alias("items"),
        ((n_hit > 0) & (share * n_hit >= n_words)).alias("contaminated"),
    )
    return docs.withColumn(name, result).drop(*parts)
