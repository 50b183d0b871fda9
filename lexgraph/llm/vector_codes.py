"""Compression of vectors into short codes, one entry number for each part of a vector.

A vector is cut into equal parts, and every part position has a codebook of up to 256 entries.
Components are whole numbers, so that sums don't depend on the order in which tasks add them.

Entries are looked up in a lexicographic trie over the distinct parts of a batch.  A node
stands for a common prefix of dimensions and holds the distances of that prefix to all entries,
which its children share and only add their own dimension to.  The trie is walked depth first,
one run of leaves at a time, with all nodes of a level side by side; the leaves take the nearest
entry and weigh it with the number of vectors that hold the part.  Training thus sends a few
sums for each entry from every task, never the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.columns import arrow_function

SCALE = 256
LIMIT = 1 << 27  # of a component after scaling; squared distances then fit into 64 bits
_LEAVES = 4096  # of the trie, walked at a time


class Codebooks(NamedTuple):
    """``entries[p, e]`` is entry ``e`` of part position ``p``."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def _components(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, which have no nulls and one length, as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


def _parts(rows: np.ndarray, position: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct parts at a position in lexicographic order, and which one each row holds."""
    part = rows[:, position * size : (position + 1) * size]
    order = np.lexsort(part.T[::-1])
    new = np.r_[True, (part[order[1:]] != part[order[:-1]]).any(axis=1)]
    own = np.empty(len(part), dtype=np.int64)
    own[order] = np.cumsum(new) - 1
    return part[order[new]], own


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each of the sorted distinct ``parts`` and its squared distance.

    Equal distances go to the first entry."""
    chosen, distance = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    for at in range(0, len(parts), _LEAVES):
        leaves = parts[at : at + _LEAVES]
        new = np.zeros(len(leaves), dtype=bool)  # whether a leaf opens a new node of the level
        new[0] = True
        sums, node = np.zeros((1, len(entries)), dtype=np.int64), np.zeros(len(leaves), dtype=np.int64)
        for dimension in range(parts.shape[1]):
            new[1:] |= leaves[1:, dimension] != leaves[:-1, dimension]
            first = np.flatnonzero(new)
            sums = sums[node[first]] + (leaves[first, dimension, None] - entries[:, dimension]) ** 2
            node = np.cumsum(new) - 1
        best = sums.argmin(axis=1)
        chosen[at : at + _LEAVES], distance[at : at + _LEAVES] = best[node], sums[np.arange(len(sums)), best][node]
    return chosen, distance


def encode(rows: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """The code of every row and the sum of its squared distances."""
    positions, _, size = books.entries.shape
    codes, error = np.empty((len(rows), positions), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
    for position in range(positions if len(rows) else 0):
        parts, own = _parts(rows, position, size)
        chosen, distance = nearest(parts, books.entries[position])
        codes[:, position], error = chosen[own], error + distance[own]
    return codes, error


def entry_sums(rows: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry is nearest to, and their componentwise sums."""
    positions, many, size = books.entries.shape
    count, total = np.zeros((positions, many), dtype=np.int64), np.zeros(books.entries.shape, dtype=np.int64)
    for position in range(positions if len(rows) else 0):
        parts, own = _parts(rows, position, size)
        chosen, _ = nearest(parts, books.entries[position])
        weight = np.bincount(own, minlength=len(parts))
        np.add.at(count[position], chosen, weight)
        np.add.at(total[position], chosen, parts * weight[:, None])
    return count, total


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there and has only finite components."""
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & good)


def _improved(vectors: DataFrame, column: str, books: Codebooks) -> Codebooks:
    """Move every entry to the floor of the mean of its parts; entries without parts stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = None, None
        for batch in batches:
            n, sums = entry_sums(_components(batch.column(0)), shared.value)
            count, total = (n, sums) if count is None else (count + n, total + sums)
        if count is not None:
            both = np.concatenate([count[:, :, None], total], axis=2).reshape(-1)
            filled = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict({"at": pa.array(filled), "value": pa.array(both[filled])})

    sums = vectors.select(column).mapInArrow(run, "at bigint, value bigint")
    positions, many, size = books.entries.shape
    whole = np.zeros(positions * many * (size + 1), dtype=object)
    # One number for each component of the codebooks, whatever the number of vectors.
    for row in sums.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        whole[row["at"]] = int(row["value"])
    whole = whole.reshape(positions, many, size + 1)
    entries = books.entries.copy()
    for position, entry in np.argwhere(whole[:, :, 0] > 0):
        count, *total = whole[position, entry]
        entries[position, entry] = [x // count for x in total]
    return Codebooks(entries)


def fit(vectors: DataFrame, id_column: str, column: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Learn codebooks from all usable vectors of ``column``.

    A codebook starts as the parts of the ``entries`` vectors with the smallest ids (a missing id
    comes last, equal ids are put in order of their vectors), or of all vectors if they are
    fewer, and is improved ``rounds`` times.  The vector with the smallest id sets the length;
    ones of another length teach nothing.  Returns None if no vector is usable.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so there can be 1 to 256 entries")
    kept = usable(vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector")), "vector")
    order = F.col("id").asc_nulls_last(), F.col("vector")
    first = kept.orderBy(*order).limit(1).collect()
    if not first:
        return None
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.filter(F.size("vector") == length)
    seeds = np.array([row["vector"] for row in kept.orderBy(*order).limit(entries).collect()], dtype=np.float64)
    seeds = np.clip(np.floor(seeds * SCALE), -LIMIT, LIMIT).astype(np.int64)
    books = Codebooks(seeds.reshape(len(seeds), parts, length // parts).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = _improved(kept, "vector", books)
    return books


def with_codes(vectors: DataFrame, column: str, books: Codebooks | None, name: str = "coded") -> DataFrame:
    """Add the struct ``name`` with the ``code`` of every vector, a byte for each part, and its
    ``error``, the sum of the squared distances to the entries.

    Components are scaled by 256 and rounded down; beyond plus or minus 2^27 they count as that.
    Rows without a usable vector of the codebooks' length are left out, the others keep all
    their columns; an earlier column ``name`` is replaced.  Repeated rows each get their code.
    """
    if books is None:
        nothing = F.lit(None).cast("struct<code: binary, error: bigint>")
        return vectors.limit(0).withColumn(name, nothing)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @arrow_function("struct<code: binary, error: bigint>")
    def code(column: pa.Array) -> pa.Array:
        codes, error = encode(_components(column), shared.value)
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)], names=["code", "error"])

    return usable(vectors, column).filter(F.size(column) == books.length).withColumn(name, code(column))


def with_decoded(coded: DataFrame, code: str, books: Codebooks, name: str = "decoded") -> DataFrame:
    """Add the vector that the codes in column ``code`` stand for; a null code gives null."""
    shared = coded.sparkSession.sparkContext.broadcast(books)

    @arrow_function("array<double>")
    def decode(column: pa.Array) -> pa.Array:
        entries, kind = shared.value.entries, pa.list_(pa.float64())
        rows = [None if x is None else entries[np.arange(len(entries)), np.frombuffer(x, np.uint8)].reshape(-1) / SCALE for x in column.to_pylist()]
        return pa.array(rows, kind)

    return coded.withColumn(name, decode(code))
