"""Phrase and relevance search, suggestions and completions against plain searches on made-up rows."""

import math
import random
import re
from collections import Counter

from lexgraph.operators import index, retrieval, typing_help
from lexgraph.operators.corpus import text_records

PAGES = [
    ("Hamlet", "to be, or not to be: that is"),
    ("Hamlet", "to be or"),
    ("Bees", "be 2 to be&amp;be to to be"),
    ("Empty", ""),
    ("Case", "To Be"),
]


def _queries(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "query_id bigint, query string")


def test_phrases_stand_side_by_side_in_order(spark):
    texts = ["to be", "be or", "to not", "be  be ", "to to be", "be", "be,", "", None, " ", "or not to be that", "amp be", "unknown be", "is to"]
    pages = spark.createDataFrame([*PAGES, PAGES[0]], "title string, index_text string")
    found = {(r.query_id, r.title) for r in retrieval.phrase_hits(_queries(spark, *texts), pages).collect()}
    expected = set()
    for i, text in enumerate(texts):
        asked = [word for word in (text or "").split(" ") if word]
        for title, content in PAGES:
            words = re.findall("[A-Za-z]+", content)
            if asked and any(words[at : at + len(asked)] == asked for at in range(len(words))):
                expected.add((i, title))
    assert found == expected and (0, "Bees") in found and (4, "Bees") in found


def test_relevance_finds_the_best_of_all_pages(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdef" for b in "uvwxyz"]
    pages = [(f"T{i}", " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.randint(0, 60)))) for i in range(200)]
    texts = [" ".join(rng.sample(words, rng.randint(1, 12))) for _ in range(25)] + ["au au", "none", None, "fz"]
    tf = index.term_frequency(text_records(spark.createDataFrame(pages, "title string, index_text string"))).checkpoint()
    found = {(r.query_id, r.position): (r.title, r.score) for r in retrieval.relevance_search(_queries(spark, *texts), tf, len(pages), 3).collect()}
    counts = {title: Counter(text.split()) for title, text in pages}
    mean, df = sum(c.total() for c in counts.values()) / len(pages), Counter(w for c in counts.values() for w in c)
    for i, text in enumerate(texts):
        scores = []
        for title, c in counts.items():
            parts = [
                math.log(1 + (len(pages) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                for w in set((text or "").split()) & set(c)
            ]
            if parts:
                scores.append((-round(sum(parts), 6), title))
        best = [(title, -score) for score, title in sorted(scores)[:3]]
        got = [found[i, at] for at in range(1, 4) if (i, at) in found]
        assert [t for t, _ in got] == [t for t, _ in best]
        assert all(abs(a - b) < 2e-6 for (_, a), (_, b) in zip(got, best, strict=True))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _fold(word):
    return "".join(c.lower() if c.isascii() else c for c in word)


def test_suggestions_are_the_closest_words(spark):
    rng = random.Random(9)
    indexed = {"".join(rng.choices("abCd", k=rng.randint(1, 7))): rng.randint(1, 4) for _ in range(150)}
    indexed |= {"Apple": 2, "APPLE": 2, "x" * 3000: 1, "abcdefghijklmnopqrst": 1}
    typed = ["".join(rng.choices("abcdE", k=rng.randint(1, 9))) for _ in range(80)]
    typed += ["apple", "aple,", "é", "äpplé", "x" * 2998 + "é", "x" * 2997, "abcdefghijklmnopqr", "bcdefghijklmnopqrstu", "\U0001f600pple"]
    df = spark.createDataFrame(list(indexed.items()), "word string, df bigint")
    found = {r.word: (r.n_queries, r.suggestion, r.distance, r.df) for r in typing_help.suggest_words(_queries(spark, *typed, f"apple {typed[0]}"), df).collect()}
    asked = Counter([*typed, "apple", typed[0]])
    assert set(found) == set(typed) - set(indexed)
    for word, row in found.items():
        near = [w for w in indexed if abs(len(w) - len(word)) <= 2]
        best = min(((_distance(_fold(word), _fold(w)), -indexed[w], w) for w in near), default=(9,))
        assert row == (asked[word], best[2], best[0], -best[1]) if best[0] <= 2 else row == (asked[word], None, None, None)


def test_completions_are_the_commonest_words(spark):
    indexed = {"a": 1, "an": 5, "and": 5, "ant": 7, "And": 9, "b": 1, "z" * 40: 2}
    df = spark.createDataFrame(list(indexed.items()), "word string, df bigint")
    typed = ["an ant", "andy é", "", None, "z" * 50]
    found = {(r.prefix, r.position): (r.word, r.df) for r in typing_help.complete_words(_queries(spark, *typed), df, 2).collect()}
    beginnings = {word[:n] for text in typed for word in (text or "").split() for n in range(1, len(word) + 1)}
    expected = {}
    for start in beginnings:
        words = sorted((w for w in indexed if w.startswith(start)), key=lambda w: (-indexed[w], w))
        expected |= {(start, i): (w, indexed[w]) for i, w in enumerate(words[:2], 1)}
    assert found == expected
    assert typing_help.complete_words(_queries(spark, *typed), df.limit(0)).count() == 0
