"""Benchmark search against a brute-force search.  All texts are made up for the tests."""

import random
import re

from lexgraph.llm.decontaminate import with_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def _expected(text, items, window=13):
    found, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(found) - n + 1):
                if found[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    ids.add(str(item_id) if item_id is not None else "")
    return len(found), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(found)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Cé", "d9", "É"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([14, 15, 20, 40]))) for i in range(12)]
    items += [(12, "one Two three"), (13, "!?"), (14, None), (None, "lonely"), (15, "Two three"), (12, "one Two three")]
    docs = []
    for i in range(60):
        _, item = rng.choice(items[:12])
        cut = item[rng.randint(0, 8) :].upper() if rng.random() < 0.3 else item
        docs.append((i, text(rng.randint(0, 400)) + " " + cut + " " + text(rng.randint(0, 30))))
    docs += [(60, None), (61, ""), (62, "ONE-two three lonely"), (62, "ONE-two three lonely"), (None, "two; three")]
    docs += [(63, "x " * 50_000 + items[0][1])]
    table = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as n_words", "'x' as item_id")
    bench = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "2 as doc_id")
    for block_bytes in (1 << 20, 400):
        rows = with_contamination(table, bench, block_bytes=block_bytes).collect()
        assert len(rows) == len(docs)
        for row in rows:
            c = row.contamination
            assert (c.n_words, c.n_hit, c["items"], c.contaminated) == _expected(row.text, items), row.doc_id


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert with_contamination(docs.limit(0), bench).count() == 0
    row = with_contamination(docs, bench.limit(0)).first()
    assert row.contamination.n_hit == 0 and row.contamination.n_words == 2
