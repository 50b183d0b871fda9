"""Near-duplicate documents by MinHash, banding and exact confirmation.

1. Every text becomes its set of 5-word shingles, and the set a signature of 96
   minima under universal hash functions.  Documents with equal sets form a class,
   and only the class's smallest id goes on.
2. The signature is cut into 24 bands of 4 minima.  Two sets of similarity 0.75
   share none of them with a probability of about 0.0001.
3. Within the documents that share a band, each is paired with one hub.  Pairs with
   similar signatures are confirmed on the full sets of both texts.
4. Where documents that share a band are still in different components, those outside
   the band's main component are compared with all the others, block by block, on their
   signatures and then on their full sets.  Only links that join two components leave a
   block, so no group is turned into all its pairs.
   Together with the bands, signatures lose about 1 in 10,000 links of similarity 0.75.
5. Large-star and small-star steps turn the links into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.columns import arrow_function
from lexgraph.llm.components import components
from lexgraph.llm.text import mix, pieces, shingle_sets, words

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 24, 4
SLACK = 0.2  # signatures may underrate a similarity by so much: 4.5 standard errors
BLOCK = 512  # documents compared with as many others at a time
VOLUME = 1 << 20  # shingles of these documents, about, at most
SPOKES = 256  # texts compared with one copy of another text
_U = np.uint64

_rng = np.random.default_rng(20)
_FACTOR = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * _U(2) + _U(1)
_TERM = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def signatures(sets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of minima for each set; an empty set has the largest values."""
    out = np.full((len(edges) - 1, BANDS * ROWS), 0xFFFFFFFF, dtype=np.uint32)
    full = np.flatnonzero(np.diff(edges))
    if len(full):
        for i in range(BANDS * ROWS):
            hashed = ((sets * _FACTOR[i] + _TERM[i]) >> _U(32)).astype(np.uint32)
            out[full, i] = np.minimum.reduceat(hashed, edges[full])
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]
    ).cast(pa.binary())


@arrow_function("struct<n: bigint, digest: binary, signature: binary>")
def _sketch(texts: pa.Array) -> pa.Array:
    """Size and digest of each text's shingle set, and its signature."""
    n, digests, minima = [np.empty(0, np.int64)], [], [np.empty((0, BANDS * ROWS), np.uint32)]
    for part in pieces(texts, 1 << 17):
        sets, edges = shingle_sets(words(part), SHINGLE)
        n.append(np.diff(edges))
        digests += [
            hashlib.blake2b(sets[a:b], digest_size=16).digest() for a, b in zip(edges[:-1], edges[1:], strict=True)
        ]
        minima.append(signatures(sets, edges))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n)), pa.array(digests, pa.binary()), _binary(np.concatenate(minima))],
        names=["n", "digest", "signature"],
    )


def _minima(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(x, np.uint32) for x in column.to_pylist()]).reshape(-1, BANDS * ROWS)


@arrow_function("array<bigint>")
def _bands(column: pa.Array) -> pa.Array:
    """A key for each band: equal for two documents only if the band's minima are."""
    rows = _minima(column).astype(np.uint64).reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        key = mix(key + rows[:, :, i] * _U(0x9E3779B97F4A7C15))
    edges = np.arange(len(rows) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(key.reshape(-1).view(np.int64)))


@arrow_function("double")
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal minima, an estimate of the similarity of two sets."""
    return pa.array((_minima(a) == _minima(b)).mean(axis=1) if len(a) else [], pa.float64())


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of whole groups from rows that arrive sorted by ``keys``."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        last = table.slice(table.num_rows - 1).select(keys).to_pylist()
        same = np.logical_and.reduce([table.column(key).to_numpy() == last[0][key] for key in keys]) if last else np.empty(0, bool)
        start = int(np.argmax(same)) if last else 0
        if start:
            yield table.slice(0, start)
        held = table.slice(start)
    if held is not None and held.num_rows:
        yield held


class _Block(NamedTuple):
    """Documents that meet in a task: those that ask, and those they are compared with."""

    rows: pa.Table
    minima: np.ndarray
    home: np.ndarray  # the component of each row
    asks: np.ndarray

    def similar(self, one: int) -> np.ndarray:
        """The rows that look similar to a row that asks and lie in another component.

        Two documents may share several bands; they are compared in the first of them."""
        rest = np.flatnonzero(~self.asks & (self.home != self.home[one]))
        equal = self.minima[rest] == self.minima[one]
        first = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
        return rest[(equal.mean(axis=1) >= PERCENT / 100 - SLACK) & (first == self.rows.column("number")[one].as_py())]


_BLOCK_KEYS = ["band", "block", "turn"]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for table in _groups(batches, _BLOCK_KEYS):
        key = np.stack([table.column(name).to_numpy() for name in _BLOCK_KEYS])
        edges = np.r_[0, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, table.num_rows].tolist()
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            rows = table.slice(start, end - start)
            home, asks = (rows.column(name).to_numpy().copy() for name in ("component", "asks"))
            yield _Block(rows, _minima(rows.column("signature")), home, asks)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block that look similar to one of another component."""
    for block in _blocks(batches):
        found = np.zeros(len(block.home), dtype=bool)
        for one in np.flatnonzero(block.asks):
            near = block.similar(one)
            found[near] = True
            found[one] = len(near) > 0
        if found.any():
            yield from block.rows.filter(pa.array(found)).combine_chunks().to_batches()


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the components of each block, by the full shingle sets of its texts."""
    for block in _blocks(batches):
        sets = []
        for part in pieces(block.rows.column("text").combine_chunks(), 1 << 17):
            flat, edges = shingle_sets(words(part), SHINGLE)
            sets += [flat[a:b].copy() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        ids, u, v = block.rows.column("id").to_numpy(), [], []
        for one in np.flatnonzero(block.asks):
            near = block.similar(one)
            if not len(near):
                continue
            size, own = np.array([len(sets[i]) for i in near]), sets[one]
            flat = np.concatenate([sets[i] for i in near])
            both = np.add.reduceat(own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat, np.cumsum(size) - size, dtype=np.int64)
            for other in near[100 * both >= PERCENT * (size + len(own) - both)]:
                # One edge is enough for two components, which are one from then on.
                if block.home[other] != block.home[one]:
                    u.append(ids[one])
                    v.append(ids[other])
                    block.home[block.home == block.home[other]] = block.home[one]
        yield pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges between hubs and the texts that follow them, by their full shingle sets."""
    hub, held = None, []
    for batch in batches:
        at, keys = 0, list(zip(batch.column("hub").to_pylist(), batch.column("part").to_pylist(), strict=True))
        ids, u, v = batch.column("id").to_pylist(), [], []
        for part in pieces(batch.column("text"), 1 << 17):
            sets, edges = shingle_sets(words(part), SHINGLE)
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True), at):
                if ids[i] == keys[i][0]:
                    held = [*held, sets[a:b].copy()] if keys[i] == hub else [sets[a:b].copy()]
                    hub = keys[i]
                elif any(_similar(one, sets[a:b]) for one in held):
                    u.append(ids[i])
                    v.append(keys[i][0])
            at += len(part)
        yield pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both > 0 and 100 * both >= PERCENT * (len(one) + len(two) - both)


def _selected(ids: DataFrame, bits: int = 24) -> Column:
    """A test for ``id`` that every given id passes and few others do.

    The bitmap behind it has a fixed size, so it can be sent to every executor however
    many ids there are.  It only saves shuffling texts that no pair needs.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << bits))
    parts = (
        ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    # Buckets are numbered from 1 for positive places, and from 0 for place 0 alone.
    maps = np.zeros(((1 << bits) // (4096 * 8) + 2, 4096), dtype=np.uint8)
    for row in parts:
        maps[row.part] |= np.frombuffer(row.bits, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(maps)

    @arrow_function("boolean")
    def among(part: pa.Array, bit: pa.Array) -> pa.Array:
        part, bit = part.to_numpy(), bit.to_numpy()
        return pa.array((shared.value[part, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1)

    return among(F.bitmap_bucket_number(place), F.bitmap_bit_position(place))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the pairs ``(hub, id)`` whose texts are linked, as edges.

    A hub's text meets up to ``SPOKES`` others at a time, so a text with very many pairs is
    neither copied for each of them nor compared in a single task."""
    needed = texts.filter(_selected(pairs.select(F.explode(F.array("hub", "id")).alias("id"))))
    parts = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / SPOKES))
    spokes = pairs.join(pairs.groupBy("hub").agg(F.count("*").alias("n")), "hub").select("hub", parts.alias("part"), "id")
    hubs = spokes.select("hub", "part").distinct().withColumn("id", F.col("hub"))
    together = hubs.unionByName(spokes).join(needed, "id").select("hub", "part", "id", "text")
    ordered = together.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("hub") != F.col("id"))
    return ordered.mapInArrow(_linked, "u bigint, v bigint")


def _shared_bands(bands: DataFrame) -> DataFrame:
    """The rows whose band belongs to several documents, with one of these as the band's ``hub``."""
    turn = F.struct(F.xxhash64("id").alias("turn"), F.col("id"))
    hubs = bands.groupBy("band").agg(F.min(turn)["id"].alias("hub"), F.count("*").alias("many")).filter("many > 1")
    return bands.join(hubs.drop("many"), "band")


def _rest_links(bands: DataFrame, signed: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Edges between documents that share a band and are still in different components.

    The documents outside a band's main component are dealt into turns and all documents of
    the band into blocks, neither with too many texts nor too much text; every turn meets every
    block once.  Pairs are neither written nor shuffled: first signatures meet, then the texts
    of the documents that looked similar to another."""
    home = bands.join(found.select(F.col("u").alias("id"), "v"), "id", "left")
    home = home.select("band", "number", "id", "n", F.coalesce("v", "id").alias("component"))

    def deals(many: Column, volume: Column) -> Column:
        return F.greatest(F.ceil(many / BLOCK), F.ceil(volume / VOLUME))

    main = F.max(F.struct("many", "volume", "component"))
    open_bands = (
        home.groupBy("band", "component")
        .agg(F.count("*").alias("many"), F.sum("n").alias("volume"))
        .groupBy("band")
        .agg(F.sum("many").alias("many"), F.sum("volume").alias("volume"), main.alias("main"), F.count("*").alias("k"))
        .filter("k > 1 and many > 2")
        .select(
            "band",
            F.col("main.component").alias("main"),
            deals(F.col("many"), F.col("volume")).alias("blocks"),
            deals(F.col("many") - F.col("main.many"), F.col("volume") - F.col("main.volume")).alias("turns"),
        )
    )
    members = home.drop("n").join(open_bands, "band").join(signed.select("id", "signature"), "id")

    def dealt(many: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(many))

    def every(many: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(many) - 1))

    columns = ["band", "number", "id", "component", "signature"]
    asking = members.filter("component <> main").select(*columns, F.lit(True).alias("asks"), dealt("turns").alias("turn"), every("blocks").alias("block"))
    others = members.select(*columns, F.lit(False).alias("asks"), dealt("blocks").alias("block"), every("turns").alias("turn"))

    def meet(rows: DataFrame) -> DataFrame:
        return rows.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS)

    met = meet(asking.unionByName(others))
    near = met.mapInArrow(_candidates, met.schema).checkpoint()
    return meet(near.join(texts.filter(_selected(near)), "id")).mapInArrow(_links_in_blocks, "u bigint, v bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every row of ``docs``, which needs ``doc_id`` and ``text``.

    Returns ``doc_id``; ``n_shingles``, the size of its set of 5-word shingles;
    ``component_id``, the smallest id that links of similarity 0.75 or more reach from
    it; and ``kept``, whether it is that document itself.

    A text of fewer than five words is one shingle.  A null, empty or blank text has none
    and is linked with nothing.  A row without an id has a group without an id and is
    kept.  Repeated rows each get a row; they share their id and are kept alike.  Other
    columns of ``docs`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketches = texts.select("id", _sketch("text").alias("s")).select("id", "s.*").checkpoint()
    full = sketches.filter("n > 0 and id is not null")
    head = F.min("id").alias("head"), F.first("signature").alias("signature"), F.first("n").alias("n")
    classes = full.groupBy("digest").agg(*head).checkpoint()
    signed = classes.select(F.col("head").alias("id"), "signature", "n")
    # Most bands belong to a single document; the others are few enough to store.
    bands = _shared_bands(signed.select("id", "n", F.posexplode(_bands("signature")).alias("number", "band"))).checkpoint()

    hubs = signed.select(F.col("id").alias("hub"), F.col("signature").alias("other"))
    likely = bands.filter("id <> hub").select("hub", "id").distinct().join(hubs, "hub").join(signed.drop("n"), "id").filter(_alike("other", "signature") >= PERCENT / 100 - SLACK)
    links = _confirm(likely.select("hub", "id").checkpoint(), texts).checkpoint()
    found = components(links)
    groups = components(found.unionByName(_rest_links(bands, signed, found, texts))).select(F.col("u").alias("head"), F.col("v").alias("group"))

    heads = classes.select("digest", "head").join(groups, "head", "left")
    heads = heads.select("digest", F.coalesce("group", "head").alias("group"))
    named = sketches.join(heads, "digest", "left")
    component = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("group")).otherwise(F.col("id"))
    return named.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
