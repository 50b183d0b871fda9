"""Near-duplicate groups against all pairs, and components.  The texts are made up."""

import random

from lexgraph.llm.components import components
from lexgraph.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _expected(rows):
    sets = {i: _shingles(text) for i, text in rows}
    home = {i: i for i in sets}

    def find(i):
        return i if home[i] == i else find(home[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                home[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.randint(40, 300))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 45)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \n", "one two", "ONE  two", "one two three", "long " * 30_000, "long " * 20_000]
    rows += [(len(rows) + i, text) for i, text in enumerate(odd)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "one two")], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 as component_id", "'x' as digest")
    found = near_duplicates(docs).collect()
    expected = _expected(rows)
    assert len(found) == len(rows) + 2
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == expected[row.doc_id]


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (2, 1), (1, 2)]
    found = {r.u: r.v for r in components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {**{i: 1 for i in range(2, 31)}, **{i: 100 for i in range(101, 130)}}


def test_unrelated_texts_that_share_a_long_passage_stay_apart(spark):
    rng = random.Random(6)
    passage, rows = " ".join(f"shared{i}" for i in range(90)), []
    for group in range(150):
        own = [f"own{group}_{i}" for i in range(60)]
        for _ in range(1 + group % 3):
            own[rng.randrange(60)] = f"changed{len(rows)}"
            rows.append((len(rows), f"{passage} {' '.join(own)}"))
    base = [f"word{i}" for i in range(60)]
    rows += [(len(rows) + i, " ".join([*base, f"end{i}"])) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = _expected(rows)
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == expected
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
