"""The Merkle manifest against a tree built level by level.  The rows are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexgraph.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root over some digests and, for each of them, its siblings from the bottom up."""
    proofs, homes = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, home in enumerate(homes):
            run = home // 16 * 16
            proofs[i] += "".join(nodes[j] for j in range(run, min(run + 16, len(nodes))) if j != home)
        nodes, homes = [_hash("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], [home // 16 for home in homes]
    return nodes[0], proofs


@pytest.mark.parametrize("alone", [True, False])
@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 3000, 4096])
def test_positions_are_those_of_an_append_log(leaves, alone):
    height, log = manifest.height_of(leaves, alone), []

    def visit(level, node):
        if level:
            for child in range(node * 16, min(node * 16 + 16, -(-leaves // 16 ** (level - 1)))):
                visit(level - 1, child)
        log.append((level, node))

    visit(height, 0)
    for level in range(height + 1):
        nodes = np.arange(-(-leaves // 16**level))
        at = manifest.log_positions(level, nodes, leaves, height)
        assert [log[i] for i in at] == [(level, node) for node in nodes]


def test_proofs_are_those_of_the_plain_tree(spark):
    sizes = {None: 3, "": 1, "b": 4097, "é": 4096, "z": 40, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i, group, _hash(f"{group} {i}")) for group, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").withColumn("path", F.lit(1)).repartition(5)
    found = manifest.with_proofs(table, "source", ["doc_id"], "leaf")
    others = F.array_join(F.transform("path", lambda step: step["others"]), "")
    found = found.select("doc_id", "source", "subroot", "root", others.alias("others"), manifest.fold(F.col("leaf"), F.col("path")).alias("folded"))
    trees = {g: _tree([leaf for _, group, leaf in rows if group == g]) for g in sizes}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = _tree([trees[g][0] for g in order])
    result = found.collect()
    assert len(result) == len(rows)
    for row in result:
        subroot, proofs = trees[row.source]
        assert (row.subroot, row.root, row.folded) == (subroot, root, root)
        assert row.others == proofs[row.doc_id] + upper[order.index(row.source)]


def test_odd_rows_have_leaves_and_a_changed_row_is_noticed(spark):
    rows = [(None, "a", None), (1, "a", "x"), (1, "a", "x"), (1, "a", ""), (2, None, "Y" * 300_000)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    leaf = manifest.digest_of([F.col("doc_id"), F.col("text")])
    found = manifest.with_proofs(table.withColumn("leaf", leaf), "source", ["doc_id"], "leaf")
    changed = manifest.digest_of([F.col("doc_id"), F.lower("text")])
    checked = found.select("text", "leaf", "root", manifest.fold(changed, F.col("path")).alias("folded")).collect()
    assert len(checked) == len(rows)
    assert {r.leaf for r in checked if r.text == "x"} == {_hash("1:11:x")} and {r.leaf for r in checked if r.text is None} == {_hash("--")}
    assert all((r.folded == r.root) == (r.text != "Y" * 300_000) for r in checked)
    assert manifest.with_proofs(table.limit(0).withColumn("leaf", leaf), "source", ["doc_id"], "leaf").count() == 0
