"""SimHash fingerprints, and the search for all fingerprints within a Hamming radius.

Every different word of a text votes on each of 128 bits with its hash, with the root of its
count as weight; the majority sets the bit.  Texts that share most of their words then differ in
few bits, and common words don't decide alone.

For the search, the bits are cut into six blocks.  Two fingerprints within the radius differ so
little in at least one of them that trying all small changes of that block finds it.  Only the
fingerprints that are asked for are changed; all others have one entry for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.text import mix, pieces, words

BITS = 128
RADIUS = 17  # measured to hold the pairs of texts that share three quarters of their 5-word shingles
_U = np.uint64
_PARTS = 64
_BLOCKS = [(half, shift, bits) for half in (0, 1) for shift, bits in ((0, 21), (21, 21), (42, 22))]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Two 64-bit halves for each text.  Without words all bits are 0."""
    out = [np.zeros((0, 2), np.uint64)]
    for part in pieces(texts, 1 << 19):
        found = words(part)
        order = np.lexsort((found.key, row := found.row()))
        votes, row = found.key[order], row[order]
        new = np.r_[True, (votes[1:] != votes[:-1]) | (row[1:] != row[:-1])][: len(votes)]
        at, many = np.flatnonzero(new), np.bincount(row[new], minlength=len(part))
        votes, weight = votes[at], np.rint(64 * np.sqrt(np.diff(np.r_[at, len(row)]))).astype(np.int64)
        bits = np.unpackbits(np.stack([votes, mix(votes + _U(1))], 1).view(np.uint8), axis=1)
        start = np.cumsum(many) - many
        result = np.zeros((len(part), BITS), dtype=np.uint8)
        full = many > 0
        if full.any():
            ayes = np.add.reduceat(bits * weight[:, None], start[full], axis=0)
            result[full] = 2 * ayes > np.add.reduceat(weight, start[full])[:, None]
        out.append(np.packbits(result, axis=1).view(np.uint64))
    return np.concatenate(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity from 0 to 1 of texts with the given fingerprints, from their differing bits:
    1 for equal ones, 0 where no more bits agree than by chance."""
    apart = np.bitwise_count(a ^ b).sum(axis=1)
    return np.clip(np.cos(np.pi * apart / BITS), 0, 1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its edited text and with the row behind it.

    Every run of rows ends with a row marked as a guest, which is only looked at."""
    held = None
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            rows = pa.Table.from_batches([batch.slice(start, 2000)])
            rows = pa.concat_tables([held, rows]) if held else rows
            held = rows.slice(rows.num_rows - 1)
            texts = [text or "" for text in rows["text"].to_pylist()]
            edited = []
            for text, other in zip(texts[:-1], texts[1:], strict=True):
                half = len(text) // 2
                edited.append(text[: len(text) - half] + other[:half])
            own, new = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
            table = pa.table(
                {
                    "doc_id": rows["doc_id"].slice(0, len(edited)),
                    "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    "high": pa.array(own[:-1, 0].view(np.int64)),
                    "low": pa.array(own[:-1, 1].view(np.int64)),
                    "edited_high": pa.array(new[:, 0].view(np.int64)),
                    "edited_low": pa.array(new[:, 1].view(np.int64)),
                    "near_edited": pa.array(likeness(own[:-1], new)),
                    "near_next": pa.array(likeness(own[:-1], own[1:])),
                }
            )
            hosts = pa.array(~rows["guest"].to_numpy()[: len(edited)])
            yield from table.filter(hosts).combine_chunks().to_batches()


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and the next text by descending ``doc_id``.

    The edited text has its second half replaced by as much of the next text's start; the
    last document is followed by the first.  ``docs`` needs a numeric ``doc_id`` and ``text``;
    other columns are not read.  A null text is an empty one.  Rows without an id come last,
    and rows with equal ids follow each other in any order.

    The rows are cut into ranges of ids.  The first row of every range also goes, as a guest,
    to the end of the range before it, so each text is shuffled once and no task needs more
    than its own ranges.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    parts = max(_PARTS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    edges = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    place = F.size(F.filter(edges, lambda edge: edge < key))
    # One row for each range: its largest id, and the range that comes before it.
    tops = sorted((r["top"], r["part"]) for r in rows.groupBy(place.alias("part")).agg(F.max(key).alias("top")).collect())
    if not tops:
        tops = [(0, 0)]
    before = {top: tops[(i + 1) % len(tops)][1] for i, (top, _) in enumerate(tops)}
    host = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[key]
    seats = F.array(F.struct(place.alias("part"), F.lit(False).alias("guest")))
    guests = F.array(F.struct(host.cast("int").alias("part"), F.lit(True).alias("guest")))
    seated = rows.select("*", F.explode(F.when(host.isNull(), seats).otherwise(F.concat(seats, guests))).alias("seat"))
    ordered = (
        seated.select("doc_id", "text", "seat.*")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"))
    )
    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, high bigint, low bigint, "
        "edited_high bigint, edited_low bigint, near_edited double, near_next double"
    )
    return ordered.mapInArrow(_compare, schema)


def hexadecimal(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (high, low)]))


def _blocks(high: Column, low: Column) -> list[Column]:
    return [F.shiftrightunsigned((high, low)[half], shift).bitwiseAND((1 << bits) - 1) for half, shift, bits in _BLOCKS]


def count_near(queries: DataFrame, rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For every distinct fingerprint of ``queries``, the number of ``rows`` within ``radius``.

    Both have the columns ``high`` and ``low``.  Equal fingerprints are counted together
    first, so a large group of copies is one entry for each block.
    """
    # Blocks that all differ in their share of bits or more are further apart than the radius.
    shares = [(radius + 1 + i) // len(_BLOCKS) for i in range(len(_BLOCKS))]
    flips = [
        (i, sum(1 << bit for bit in flipped))
        for i, (share, (_, _, bits)) in enumerate(zip(shares, _BLOCKS, strict=True))
        for many in range(share)
        for flipped in combinations(range(bits), many)
    ]
    changes = F.broadcast(queries.sparkSession.createDataFrame(flips, "block int, flip bigint"))
    own = F.array(*_blocks(F.col("high"), F.col("low")))
    entries = rows.groupBy("high", "low").agg(F.count("*").alias("n")).select("*", F.posexplode(own).alias("block", "bits"))
    asked = queries.select("high", "low").distinct().crossJoin(changes)
    asked = asked.select("block", own[F.col("block")].bitwiseXOR(F.col("flip")).alias("bits"), F.col("high").alias("h"), F.col("low").alias("l"))
    high, low = F.col("high").bitwiseXOR(F.col("h")), F.col("low").bitwiseXOR(F.col("l"))
    # Of all blocks that find a pair, the first one counts.
    first = F.coalesce(*[F.when(F.bit_count(part) < share, i) for i, (part, share) in enumerate(zip(_blocks(high, low), shares, strict=True))])
    near = asked.join(entries, ["block", "bits"]).filter((F.bit_count(high) + F.bit_count(low) <= radius) & (first == F.col("block")))
    return near.groupBy(F.col("h").alias("high"), F.col("l").alias("low")).agg(F.sum("n").alias("n_near"))
