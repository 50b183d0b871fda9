"""Shards, boilerplate, fingerprints, page texts and the language model on small made-up rows."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexgraph.llm import fingerprints, language_model
from lexgraph.llm.boilerplate import without_boilerplate
from lexgraph.llm.html_text import visible_text, with_visible_text
from lexgraph.llm.sharding import into_shards, schedule

ODD = [None, "", " ", "one", "one", "two words", "É tab\tline\nend", "word " * 20_000]


@pytest.fixture()
def docs(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, size int").coalesce(1)


def test_schedule_gives_each_group_to_the_least_loaded_shard():
    sizes = [(900, 1), (40, 7), (7, 500), (3, 2), (1, 90)]
    loads = [0] * 5
    for size, count in sizes:
        for _ in range(count):
            loads[loads.index(min(loads))] += size
    given, planned = [0] * 5, dict(schedule(sizes, 5))
    for size, ends in planned.items():
        given = [g + size * (b - a) for g, a, b in zip(given, [0, *ends], ends, strict=False)]
    assert sorted(given) == sorted(loads) and [ends[-1] for ends in planned.values()] == [n for _, n in sizes]


def test_shards_keep_equal_texts_together_and_have_no_gaps(docs):
    rows = into_shards(docs, 3).collect()
    assert len(rows) == len(ODD) + 1
    assert len({r.shard for r in rows if r.doc_id in (3, 4)}) == 1
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r["size"] == len((ODD[r.doc_id] or "").encode()) + 1 for r in rows)
    assert into_shards(docs.limit(0), 3).count() == 0


def test_only_lines_of_many_sites_go_and_the_first_document_keeps_them(spark):
    rows = [(i, f"own {i}\n footer \n\nmiddle", f"s{i}") for i in range(12)]
    rows += [(i, f"few\nown {i}", f"s{i % 9}") for i in range(20, 60)]
    rows += [(70, None, "s1"), (71, "", None), (None, "footer", "s2"), (3, rows[3][1], "s3")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "0 as sites")
    found = without_boilerplate(table).collect()
    assert len(found) == len(rows)
    for row in found:
        before = next(text for i, text, _ in rows if i == row.doc_id)
        gone = row.doc_id is not None and 0 < row.doc_id < 12
        assert row.text == (f"own {row.doc_id}\n" if gone else before) and row.removed_lines == 2 * gone
    assert without_boilerplate(table.limit(0)).count() == 0


def test_long_passages_go_from_fewer_sites_than_short_lines(spark):
    passage, rare = (" ".join(f"{name}{i}" for i in range(60)) for name in ("passage", "rare"))
    rows = [(i, f"own {i}\nshort\n{passage}" + (f"\n{rare}" if i < 4 else ""), f"s{i}") for i in range(5)]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    for row in found:
        assert row.text == (rows[row.doc_id][1].replace(f"\n{passage}", "") if row.doc_id else rows[0][1])


def test_edited_text_takes_the_start_of_the_next_lower_id(docs):
    rows = fingerprints.with_neighbours(docs.filter("doc_id <> 3")).collect()
    ids = sorted({r.doc_id for r in rows}, reverse=True)
    texts = {i: ODD[i] or "" for i in ids}
    assert len(rows) == len(ids)
    for row in rows:
        own, other = texts[row.doc_id], texts[ids[(ids.index(row.doc_id) + 1) % len(ids)]]
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(own)
        assert (row.near_edited == 1) if edited == own else 0 <= row.near_edited <= 1
    assert fingerprints.with_neighbours(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [6, fingerprints.RADIUS])
def test_search_finds_every_fingerprint_within_the_radius(spark, radius):
    base, rng = (0x0123456789ABCDEF, -5), np.random.default_rng(3)
    rows = [base, base] + [(base[0] ^ ((1 << k) - 1), base[1]) for k in range(1, 24)] + [(base[0], base[1] ^ (0b111 << 40))]
    for k in range(1, 24):
        bits = sum(1 << int(bit) for bit in rng.choice(126, k, replace=False))
        rows.append((base[0] ^ (bits >> 63), base[1] ^ (bits % 2**63)))
    table = spark.createDataFrame(rows, "high bigint, low bigint")
    found = {(r.high, r.low): r.n_near for r in fingerprints.count_near(table, table, radius).collect()}
    for a in set(rows):
        assert found[a] == sum(((a[0] ^ b[0]).bit_count() + ((a[1] ^ b[1]) % 2**64).bit_count()) <= radius for b in rows)


def test_edited_copies_are_within_the_radius():
    rng = np.random.default_rng(4)
    apart = []
    for _ in range(100):
        text = [f"w{i}" for i in rng.zipf(1.3, 300) % 5000]
        edited = list(text)
        for i in rng.choice(300, 8, replace=False):  # leaves about three quarters of the 5-word shingles
            edited[i] = f"new{i}"
        a, b = fingerprints.fingerprints(pa.array([" ".join(text), " ".join(edited)]))
        apart.append(np.bitwise_count(a ^ b).sum())
    assert np.mean(np.array(apart) <= fingerprints.RADIUS) >= 0.95


def test_page_layout(spark):
    page = (
        "<title>no</title><p>A &amp; b<p>c<ul><li>one<ul><li>in</ul><li>two</ul><ol><li>a<li>b</ol>"
        "<table><tr><th>Name<th>N<tr><td>longer<td>1</table><div hidden>no<p>no</div><!-- no -->end<br>of page"
    )
    lines = ["A & b", "", "c", "", "- one", "  - in", "- two", "", "1. a", "2. b", "", "Name    N", "longer  1", "", "end", "of page"]
    assert visible_text(page) == "\n".join(lines)
    assert visible_text("<p>open <b>tags </i> < 3") == "open tags < 3"
    assert visible_text("<div>" * 30_000 + "deep") == "deep"
    odd = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "a  b", 1)], "page_id int, html string, rows int")
    assert [r.text for r in with_visible_text(odd).collect()] == ["", "", "a b"]


def test_language_model_counts_and_is_a_distribution(spark, docs):
    model = language_model.fit(docs)
    chances = [r.chance for r in model.vocabulary.collect()]
    assert math.isclose(sum(chances) + model.unknown, 1, rel_tol=1e-9)
    tokens = Counter(w for text in [*ODD, ODD[3]] for w in [*(text or "").encode().lower().split(), None])
    new = spark.createDataFrame([(1, "one strange\tONE"), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score(new, model).collect()}
    assert (found[1].n_tokens, found[1].n_known, found[2].n_tokens) == (4, 3, 1)
    counts, total = [tokens[b"one"], 0, tokens[b"one"], tokens[None]], sum(tokens.values())
    assert math.isclose(found[1].base_score, sum(math.log10((c + 1) / (total + len(tokens) + 1)) for c in counts))
    assert found[1].score < found[2].score < 0
    assert language_model.score(new, language_model.fit(docs.limit(0))).count() == 2


def test_language_model_expects_words_after_those_they_followed(spark):
    texts = ["red fox runs home", "blue bird flies south", "red fox runs south", "blue bird flies home"] * 10
    model = language_model.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    asked = spark.createDataFrame([(1, "red fox runs home"), (2, "home fox red runs")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score(asked, model).collect()}
    assert found[1].score > found[2].score + 2
    assert math.isclose(found[1].base_score, found[2].base_score)


def test_gibbs_sweeps_seat_customers_as_often_as_the_exact_distribution():
    n, parent, others, discount = 7, 0.2, 3.0, 0.6
    ways = {1: others * parent}  # the weight of all seatings with so many tables
    for i in range(1, n):
        ways = {
            t: ways.get(t, 0) * (i - discount * t) + ways.get(t - 1, 0) * (others + discount * (t - 1)) * parent for t in range(1, i + 2)
        }
    exact = sum(t * w for t, w in ways.items()) / sum(ways.values())
    many = np.ones(20_000)
    found = language_model.seat(np.full(20_000, n), parent * many, others * many, discount, np.random.default_rng(1))
    assert abs(found.mean() - exact) < 0.03
    assert language_model.seat(np.array([0, 1, 5000]), many[:3] * 0.01, many[:3], 0.6, np.random.default_rng(1))[:2].tolist() == [0, 1]
