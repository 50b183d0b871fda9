"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every group of rows, say a source, is a tree whose nodes have up to 16 children; the roots of
all groups are the leaves of one more tree.  A node's digest is that of its children's.

The trees are kept as a log to which builders append nodes in the order in which they are
complete: children before their parent (postorder).  A builder is one task on an aligned span
of 4,096 leaves, that is three levels, so builders need nothing of each other.  Their roots are
the leaves of the next tier of builders, until one root is left.  Where a node stands in its
builder's log follows from the sizes of the subtrees before it, so a proof finds all siblings
by arithmetic, without an index.

Digests are lower-case hexadecimal SHA-256; the log stores their 32 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexgraph.functions.ordering import with_position
from lexgraph.session import new_run_dir

FAN = 16
LEVELS = 3
SPAN = FAN**LEVELS
_STEP = pa.struct([("place", pa.int32()), ("others", pa.string())])


def digest_of(columns: Sequence[Column]) -> Column:
    """The digest of some values in a row: each as ``-`` if it is null, else as the bytes of its text,
    ``:`` and the text, so that no two rows of values are written alike."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height_of(leaves: int, alone: bool) -> int:
    """The levels above the leaves that a builder adds: all of them, unless its tree ends earlier."""
    height = 0
    while height < LEVELS and (leaves > 1 or not alone):
        leaves, height = -(-leaves // FAN), height + 1
    return height


def log_positions(level: int, nodes: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where nodes of a level stand in the log of a builder with so many leaves.

    By the time a node is complete, so are all nodes up to its own level over the leaves up to its
    last one, and the higher nodes that ended before that leaf."""
    end = np.minimum((nodes + 1) * FAN**level, leaves)
    below = sum(-(-end // FAN**i) for i in range(level + 1))
    return below + sum((end - 1) // FAN**i for i in range(level + 1, height + 1)) - 1


def write_log(digests: list[str], alone: bool) -> bytes:
    """All nodes over the given leaves in the order in which they are complete."""
    height, level, count = height_of(len(digests), alone), digests, len(digests)
    levels = [level]
    for _ in range(height):
        level = [hashlib.sha256("".join(level[i : i + FAN]).encode()).hexdigest() for i in range(0, len(level), FAN)]
        levels.append(level)
    log = np.empty((sum(map(len, levels)), 32), dtype=np.uint8)
    for i, level in enumerate(levels):
        log[log_positions(i, np.arange(len(level)), count, height)] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
    return log.tobytes()


def read_paths(log: bytes, leaves: int, alone: bool, asked: list[int]) -> list[list[tuple[int, str]]]:
    """For each asked leaf its place among its siblings and the siblings' digests, level by level."""
    height = height_of(leaves, alone)
    text, paths = log.hex(), [[] for _ in asked]
    for level in range(height):
        nodes = -(-leaves // FAN**level)
        at = log_positions(level, np.arange(nodes), leaves, height).tolist()
        runs: dict[int, str] = {}
        for path, leaf in zip(paths, asked, strict=True):
            run, place = divmod(leaf // FAN**level, FAN)
            if run not in runs:
                runs[run] = "".join(text[64 * i : 64 * i + 64] for i in at[run * FAN : run * FAN + FAN])
            path.append((place, runs[run][: 64 * place] + runs[run][64 * place + 64 :]))
    return paths


class Forest(NamedTuple):
    """The log of some trees in tiers of builders, and the root of each tree.

    A tier has the columns ``tree``, ``span`` (the builder's number in the tree), ``leaves`` and
    ``log``; ``roots`` has ``tree`` and ``digest``."""

    tiers: list[DataFrame]
    roots: DataFrame


def _span() -> Column:
    return F.expr(f"place div {SPAN}").alias("span")


def _alone(span: int, leaves: int) -> bool:
    return span == 0 and leaves < SPAN


def _build(key: tuple, rows: pa.Table) -> pa.Table:
    tree, span = (x.as_py() for x in key)
    digests = rows.sort_by("place").column("digest").to_pylist()
    log = write_log(digests, _alone(span, len(digests)))
    return pa.table({"tree": [tree], "span": pa.array([span], pa.int64()), "leaves": pa.array([len(digests)], pa.int64()), "log": [log]})


def grow(leaves: DataFrame) -> Forest:
    """Build the trees over ``leaves``: the column ``tree``, ``place`` (from 0 without gaps in each tree)
    and ``digest``.  Every tier is written to the shared folder and read from there."""
    folder, tiers = new_run_dir(leaves.sparkSession, "manifest"), []
    while True:
        built = leaves.select("tree", "place", "digest").groupBy("tree", _span()).applyInArrow(_build, "tree string, span bigint, leaves bigint, log binary")
        built.write.parquet(f"{folder}/tier={len(tiers)}")
        tiers.append(leaves.sparkSession.read.parquet(f"{folder}/tier={len(tiers)}"))
        root = F.lower(F.hex(F.substring("log", -32, 32)))
        leaves = tiers[-1].select("tree", F.col("span").alias("place"), root.alias("digest"))
        if tiers[-1].filter("span > 0").isEmpty():
            return Forest(tiers, leaves.drop("place"))


def _extend(nodes: DataFrame, builders: DataFrame) -> DataFrame:
    """Add to every node its ``path``: its steps within its builder, then the ``path`` of the builder."""

    def run(key: tuple, rows: pa.Table, log: pa.Table) -> pa.Table:
        (builder,) = log.to_pylist()
        alone = _alone(key[1].as_py(), builder["leaves"])
        asked = [place % SPAN for place in rows.column("place").to_pylist()]
        above = [(step["place"], step["others"]) for step in builder["path"]]
        paths = [own + above for own in read_paths(builder["log"], builder["leaves"], alone, asked)]
        steps = [step for path in paths for step in path]
        place, others = (pa.array([step[i] for step in steps], field.type) for i, field in enumerate(_STEP))
        ends = pa.array(np.cumsum([0] + [len(path) for path in paths]), pa.int32())
        column = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([place, others], fields=list(_STEP)))
        return rows.append_column("path", column)

    kind = StructType([*nodes.schema.fields, *builders.select("path").schema.fields])
    return nodes.groupBy("tree", _span()).cogroup(builders.groupBy("tree", "span")).applyInArrow(run, kind)


def paths(leaves: DataFrame, forest: Forest, above: DataFrame) -> DataFrame:
    """Add to every leaf (``tree``, ``place`` and any other columns) its ``path`` to the root.

    ``above`` has for each ``tree`` the ``path`` that goes on from its root.  A step of a path is the
    node's ``place`` among its siblings and the siblings' digests, ``others``, in a row."""
    higher = above.withColumn("span", F.lit(0).cast("bigint"))
    for below, tier in zip([None, *forest.tiers[:-1]][::-1], forest.tiers[::-1], strict=True):
        builders = tier.join(higher, ["tree", "span"])
        if below is None:
            return _extend(leaves, builders)
        nodes = below.select("tree", F.col("span").alias("place"))
        higher = _extend(nodes, builders).withColumnRenamed("place", "span")
    raise ValueError("a forest has at least one tier")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""

    def parent(digest: Column, step: Column) -> Column:
        before = step["place"] * 64
        return F.sha2(F.concat(step["others"].substr(F.lit(1), before), digest, step["others"].substr(before + 1, F.lit(64 * FAN))), 256)

    return F.aggregate(path, leaf, parent)


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the leaves of every tree from 0."""
    return with_position(leaves, order, name="place", within=["tree"]).withColumn("place", F.col("place") - 1)


def with_proofs(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path``, the proof that the digest in column ``leaf`` belongs to the root.

    Rows with equal ``group`` make up a tree, in the ``order`` of some columns, equal ones in that of
    their digests; the trees are put in order of the group, nulls first, then by UTF-8 bytes.  ``fold``
    checks a proof.  A null in ``order`` comes first.  Repeated rows are leaves of their own.
    All rows and columns are kept; columns named like the new ones are replaced.  No rows
    give no roots.
    """
    # One text for each group, also for the missing one, in the order of the groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = rows.drop("subroot", "root", "path")
    keys = [f"order{i}" for i in range(len(order))]
    sorted_by = [F.col(column).alias(key) for column, key in zip(order, keys, strict=True)]
    packed = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"), *sorted_by)
    placed = _placed(packed, [*keys, "digest"]).select("tree", "place", "digest", "row")
    groups = grow(placed)
    whole_leaves = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    whole_leaves = _placed(whole_leaves, ["group"])
    whole = grow(whole_leaves)
    root = whole.roots.first()
    end = F.array().cast("array<struct<place: int, others: string>>")
    of_groups = paths(whole_leaves, whole, whole.roots.select("tree", end.alias("path"))).checkpoint()
    of_groups = of_groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
    # Roots are joined while rows are short, before they get their paths.
    proven = paths(placed.drop("digest").join(of_groups.drop("path"), "tree"), groups, of_groups.drop("subroot"))
    return proven.select("row.*", "subroot", F.lit(root and root["digest"]).alias("root"), "path")
