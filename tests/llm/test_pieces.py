"""Segmentations against all possible ones, and exact round trips.  The texts are made up."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from lexgraph.llm import pieces

ODD = ["", None, " ", "  two  spaces ", "tab\tand\nline\r\n", "▁mark ▁", "é漢字😀\u0000x", "a" * 300, "word " * 3000]


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    with open(model_path, "rb") as file:
        return pieces.load(file.read())


def _all_scores(text, vocabulary):
    """The scores of all segmentations of a text whose characters are all pieces."""
    spelt = {}
    for i in range(259, len(vocabulary.scores)):
        spelt[vocabulary.text[vocabulary.ends[i] : vocabulary.ends[i + 1]].tobytes().decode()] = vocabulary.scores[i]
    text = " " + text
    scores = []
    for cuts in itertools.product([False, True], repeat=len(text) - 1):
        at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
        parts = [text[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        if all(p in spelt for p in parts):
            scores.append(sum(spelt[p] for p in parts))
    return sorted(scores, reverse=True)


def _changed(ids, edits):
    for edit in sorted(edits, key=lambda e: -e["at"]):
        ids = ids[: edit["at"]] + edit["ids"] + ids[edit["at"] + edit["drop"] :]
    return ids


@pytest.mark.parametrize("text", ["the thing", "an other hat", "in in in", "a", "banana bread"])
def test_best_segmentations_are_the_best_of_all(vocabulary, text):
    found = pieces.encode_texts(pa.array([text]), vocabulary, 6).to_pylist()[0]
    expected = _all_scores(text, vocabulary)[:6]
    assert np.allclose([found["score"], *(x["score"] for x in found["others"])], expected)
    every = [found["ids"], *(_changed(found["ids"], x["edits"]) for x in found["others"])]
    assert len({tuple(ids) for ids in every}) == len(every)
    assert np.allclose([vocabulary.scores[ids].sum() for ids in every], expected)
    assert set(pieces.decode_ids(pa.array(every), vocabulary).to_pylist()) == {text}


def test_round_trip_of_odd_texts_and_repeated_rows(spark, model_path):
    rows = [(i, text, i) for i, text in enumerate([*ODD, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    coded = pieces.with_pieces(docs, model_path)
    back = pieces.with_decoded(coded.withColumn("best", coded["pieces.ids"]), model_path, "best").collect()
    assert len(back) == len(rows)
    assert all(row.decoded == (row.text or "") and row.ids == row.doc_id for row in back)
    assert all(len(row.pieces.ids) == 0 for row in back if not row.text)
    assert pieces.with_pieces(docs.limit(0), model_path).count() == 0


@pytest.mark.parametrize("word", ["a" * 100_000, "abcab" * 20_000])
def test_one_very_long_word_ends_soon(vocabulary, word):
    found = pieces.encode_texts(pa.array([word]), vocabulary).to_pylist()[0]
    assert found["exact"] and len(found["others"]) == pieces.BEST - 1
    scores = [found["score"], *(x["score"] for x in found["others"])]
    assert scores == sorted(scores, reverse=True)
