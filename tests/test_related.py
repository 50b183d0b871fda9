"""Related pages against a comparison of all pairs, on made-up links."""

import random

import pytest

from lexgraph.operators import related


@pytest.mark.parametrize("paired", [0, 6, 256])
def test_short_and_long_lists_give_the_pairs_of_a_full_comparison(spark, monkeypatch, paired):
    monkeypatch.setattr(related, "PAIRED", paired)
    draw = random.Random(3)
    edges = {(f"S{s}", f"T{min(draw.randrange(25), draw.randrange(25))}") for s in range(18) for _ in range(draw.choice([2, 5, 14]))}
    linkers = {}
    for src, dst in edges:
        linkers.setdefault(dst, set()).add(src)
    expected = set()
    for title, own in linkers.items():
        others = [(len(own & its) / len(own | its), len(own & its), other) for other, its in linkers.items() if other != title and own & its]
        others.sort(key=lambda o: (-o[0], -o[1], o[2]))
        expected |= {(title, place, other, common, share) for place, (share, common, other) in enumerate(others[:3], 1)}
    found = related.related_pages(spark.createDataFrame(sorted(edges), "src string, dst string"), k=3)
    assert {tuple(row) for row in found.collect()} == expected
