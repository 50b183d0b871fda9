"""Held-out accuracy of the classifiers.  All texts, insults included, are made up for the tests."""

import random

from lexgraph.llm import line_quality, toxicity

WORDS = "river stone letter window garden music paper cloud market bridge summer story".split()


def _text(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_ignores_which_group_is_named(spark):
    rng, rows, labels = random.Random(1), [], []
    for i in range(600):
        toxic = i % 4 == 0
        # In this sample toxic texts mention one group far more often than clean ones do.
        group = "muslim" if rng.random() < (0.6 if toxic else 0.05) else "christian"
        insult = f" blargh{rng.choice(['', 'ed', 'ing'])} " if toxic else " "
        rows.append((i, _text(rng) + insult + group + " " + _text(rng)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    tests = ["a muslim river", "a christian river", "you blarghing stone", None, "", "word " * 50_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(tests)], "doc_id int, text string, label string")
    found = [r.toxicity for r in toxicity.with_toxicity(table, model).orderBy("doc_id").collect()]
    assert found[2] > 0.7 and max(found[:2] + found[3:]) < 0.3
    assert abs(found[0] - found[1]) < 0.1
    empty = toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.with_toxicity(table, empty).agg({"toxicity": "max"}).first()[0] == 0


def test_quality_on_held_out_documents(spark):
    rng, rows, labels = random.Random(2), [], []
    for i in range(400):
        good = i % 5 > 0
        lines = [_text(rng, rng.randint(3, 30)).capitalize() + "." for _ in range(rng.randint(2, 8))]
        if not good:
            lines[rng.randrange(len(lines))] = rng.choice([_text(rng).upper().replace(" ", "!! "), "$$$ ".join(_text(rng).split())])
        rows.append((i, "\n".join(lines)))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int")
    model = line_quality.fit(docs, known.filter("doc_id < 300"))
    found = line_quality.with_quality(docs.filter("doc_id >= 300"), model).collect()
    assert sum((r.quality >= 0.3) == bool(labels[r.doc_id][1]) for r in found) >= 95
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "\n\n"), (3, "a" * 200_000)], "doc_id int, text string")
    assert all(0 <= r.quality <= 1 for r in line_quality.with_quality(odd, model).collect())
    empty = line_quality.fit(docs.limit(0), known)
    assert line_quality.with_quality(odd, empty).count() == 4
