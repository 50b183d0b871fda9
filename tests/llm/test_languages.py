"""Language identification on made-up texts, and against a word-by-word count of n-grams."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexgraph.llm import language_id

ODD = [None, "", " ", "12, 34!", "\0", "É", "\U0001d400 b", "long word " * 30_000]


def _plain(text):
    """The n-grams of a text as strings, a gap written as '_'."""
    shown = "".join(c.lower() if c.isalpha() else " " for c in text or "")
    shown = "_" + "".join(word + "_" for word in shown.split())
    return Counter(shown[i : i + n] for n in (1, 2, 3) for i in range(len(shown) - n + 1) if shown[i : i + n] != "_")


def test_grams_are_those_of_the_plain_count():
    texts = ["Ab, c", None, "", "ÉÉ-a b1", "12", "a", *ODD[:-1], "x " * 50]
    found, edges = language_id.grams(pa.array(texts))
    for text, a, b in zip(texts, edges[:-1], edges[1:], strict=True):
        assert sorted(Counter(found[a:b].tolist()).values()) == sorted(_plain(text).values())
    assert edges[-1] == len(found)


def test_scores_are_those_of_naive_bayes(spark):
    rows = [("the cat sat on the mat", "en"), ("le chat dort sur le lit", "fr"), ("le lit", "fr"), ("nobody knows", None), (None, "en")]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["en", "fr"] and np.allclose(np.exp(model.prior), [1 / 3, 2 / 3])
    counts = [sum((_plain(text) for text, lang in rows if lang == name), Counter()) for name in model.languages]
    asked = "le chat the"
    expected = []
    for count, prior in zip(counts, model.prior, strict=True):
        total = sum(count.values()) + language_id.BUCKETS * language_id.SMOOTHING
        expected.append(prior + sum(n * math.log((count[g] + language_id.SMOOTHING) / total) for g, n in _plain(asked).items()))
    _, found = language_id.scores(pa.array([asked]), model)
    assert np.allclose(found[0], expected, rtol=1e-4)


@pytest.mark.parametrize("learnt", [True, False])
def test_every_odd_row_gets_a_defined_language(spark, learnt):
    rows = [(i, text, "mine") for i, text in enumerate([*ODD, ODD[-1]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, language string")
    known = docs.selectExpr("text", "if(doc_id % 2 = 0, 'a', 'b') as lang")
    model = language_id.fit(known if learnt else known.limit(0))
    found = language_id.with_language(docs, model).collect()
    assert len(found) == len(rows)
    for row in found:
        unknown = not learnt or not any(c.isalpha() for c in row.text or "")
        assert (row.language.language == "und") == unknown and (row.language.score == 0) == unknown
        assert 0 <= row.language.score <= 1
    assert language_id.with_language(docs.limit(0), model).count() == 0


def test_held_out_texts_get_their_language(spark):
    rng = np.random.default_rng(8)
    sounds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ein", "ta"], "cc": ["eau", "oui", "ment", "lo"]}
    rows = [(" ".join("".join(rng.choice(parts, 3)) for _ in range(12)), lang) for lang, parts in sounds.items() for _ in range(60)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, text string, lang string")
    found = language_id.with_language(docs.filter("doc_id % 3 = 0"), language_id.fit(docs.filter("doc_id % 3 > 0"))).collect()
    assert np.mean([row.lang == row.language.language for row in found]) >= 0.98
