"""Vector codes against a plain search through all entries.  The vectors are made up."""

import math

import numpy as np
import pytest

from lexgraph.llm import vector_codes


def _expected(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in kept]
    size = len(whole[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def choose(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            homes = [choose(v[p], book)[1] for v in cut]
            own = [[v[p] for v, home in zip(cut, homes, strict=True) if home == e] for e in range(len(book))]
            books[p] = [[sum(x) // len(x) for x in zip(*some, strict=True)] if some else old for some, old in zip(own, book, strict=True)]
    best = [[choose(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, sorted((i, bytes(e for _, e in b), sum(d for d, _ in b)) for (i, _), b in zip(whole, best, strict=True))


@pytest.fixture()
def rows():
    rng = np.random.default_rng(6)
    values = np.round(rng.normal(size=(150, 12)) * 0.1, 2)
    values[40:70] = values[40]
    values[:, 3] = 0
    rows = [(i, row.tolist()) for i, row in enumerate(values)]
    return [*rows, rows[9], (-1, None), (-2, []), (-3, [None] * 12), (-4, [float("nan")] * 12), (-5, [float("-inf")] * 12)]


def test_codes_equal_those_of_a_plain_search(spark, rows):
    vectors = spark.createDataFrame([(*row, 5) for row in rows], "vec_id bigint, v array<float>, coded int").repartition(3)
    books = vector_codes.fit(vectors, "vec_id", "v", parts=4, entries=9, rounds=2)
    expected_books, expected = _expected([(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], 4, 9, 2)
    assert books.entries.tolist() == expected_books
    found = vector_codes.with_codes(vectors, "v", books)
    assert sorted((r.vec_id, bytes(r.coded.code), r.coded.error) for r in found.collect()) == expected
    for row in vector_codes.with_decoded(found, "coded.code", books).collect():
        gap = np.array(row.decoded) * 256 - np.floor(np.array(row.v) * 256)
        assert round((gap**2).sum()) == row.coded.error


def test_odd_vectors_have_defined_codes(spark):
    vectors = spark.createDataFrame([(None, [0.5, 1e30]), (2, [0.0, -1e30]), (2, [0.0, 0.0]), (3, [1.0])], "id bigint, v array<double>")
    books = vector_codes.fit(vectors, "id", "v", parts=2)
    assert books.entries.shape == (2, 3, 1)
    found = vector_codes.with_codes(vectors, "v", books).collect()
    assert sorted(r.coded.error for r in found) == [0, 0, 0]  # the vector of another length has no code
    assert vector_codes.fit(vectors.limit(0), "id", "v") is None
    assert vector_codes.with_codes(vectors, "v", None).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit(vectors, "id", "v", parts=16)
