"""The corpus pipeline over a small made-up corpus with one planted case for each stage."""

import os
import random

import pytest

import corpus_pipeline
from lexgraph.llm.pieces import with_decoded
from lexgraph.session import new_run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(autouse=True)
def _tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def _run(spark, docs, labels, benchmark):
    folder = new_run_dir(spark, "tables")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    ids = corpus_pipeline.run(spark, folder)
    model = os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.PIECE_MODEL)
    return {row.doc_id: row.decoded for row in with_decoded(ids, model, "ids").collect()}


def test_each_stage_finds_its_planted_case(spark):
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    texts = {i: " ".join(rng.choices(words, k=80)) for i in range(200)}
    toxic, labels = {i for i in texts if i % 4 == 1}, []
    for i in texts:
        if i in toxic:
            texts[i] += " nastyword"
        if i < 160:
            labels.append((i, 1, int(i in toxic)))
    footer, question = "a footer that all sites share", " ".join(rng.choices(words, k=30))
    expected = {i: text for i, text in texts.items() if i not in toxic}
    shared = list(expected)[:14]
    for place, i in enumerate(shared):
        texts[i] += f"\n{footer}"
        expected[i] = texts[i] if place == 0 else expected[i]
    copy, tested = 500, 501
    texts[copy] = texts[2].replace(footer, "")[:-30]
    texts[tested] = f"before {question} after"
    docs = [(i, text, "en", f"site{i % 40}", len(text)) for i, text in texts.items()]
    docs += [(600, None, None, None, None), (601, "", "en", "site1", 0)]
    found = _run(spark, docs, labels, [("q1", question), (None, None)])
    assert {i: text.strip() for i, text in found.items()} == {**{i: t.strip() for i, t in expected.items()}, 600: "", 601: ""}


def test_an_empty_corpus_gives_no_ids(spark):
    assert _run(spark, [], [], []) == {}
