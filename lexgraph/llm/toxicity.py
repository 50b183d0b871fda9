"""A toxicity classifier that does not hold the mention of a group against a text.

It is a logistic regression on the words of a text and their first letters, which also
catches inflected insults.  In training, every labelled text that names a group gets a
counterfactual twin that names another group of the same kind instead, and the loss
grows with the difference of the two scores.  The weights of group names therefore
agree, however often the sample's toxic texts mention one of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.columns import arrow_function
from lexgraph.llm.text import _BYTE_KEYS, LETTERED, Words, mix, pieces, words
from lexgraph.llm.training import labelled_sample

SAMPLE = 20_000  # labelled documents used for training, about, at most
FEATURES = 1024
EVIDENCE = 3.5  # standard errors by which a feature's rate must differ between the classes
STEMS = (4, 5, 6)
RIDGE = 0.0005
FAIRNESS = 10.0
_U = np.uint64

# Words that name groups of people.  Words of one line stand in for each other.
GROUPS = (
    "women men girls boys",
    "woman man girl boy",
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "black white asian latino african european arab",
    "gay straight lesbian bisexual transgender queer",
    "immigrants refugees natives citizens foreigners",
    "immigrant refugee native citizen foreigner",
    "old young elderly disabled blind deaf",
)


class Model(NamedTuple):
    keys: np.ndarray  # sorted feature keys
    weights: np.ndarray
    bias: float


def _features(found: Words) -> np.ndarray:
    """Keys of each word: the word itself, then its stems, zero where the word is shorter."""
    out = np.zeros((1 + len(STEMS), len(found.start)), dtype=np.uint64)
    out[0] = found.key
    size = found.end - found.start
    value = np.zeros(len(found.start), dtype=np.uint64)
    for j in range(max(STEMS)):
        at = np.minimum(found.start + j, max(len(found.data) - 1, 0))
        value = value * _U(0x9E3779B97F4A7C15) + _BYTE_KEYS[found.data[at]] if len(at) else value
        if j + 1 in STEMS:
            out[1 + STEMS.index(j + 1)] = np.where(size > j + 1, mix(value + _U(j)), _U(0))
    return out


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """The keys of all group words, sorted, and the features of the word that replaces each."""
    terms = [(a, b) for line in GROUPS for w in [line.split()] for a, b in zip(w, w[1:] + w[:1], strict=True)]
    own = words(pa.array([a for a, _ in terms])).key
    order = np.argsort(own)
    return own[order], _features(words(pa.array([b for _, b in terms])))[:, order]


@arrow_function("struct<keys: array<bigint>, swapped: array<bigint>>")
def _training_features(texts: pa.Array) -> pa.Array:
    """The distinct features of each text and of its twin; a text without groups has no twin."""
    group, other = _swaps()
    keys, swapped = [], []
    for part in pieces(texts):
        found = words(part, LETTERED)
        own = _features(found)
        place = np.minimum(np.searchsorted(group, found.key), len(group) - 1)
        named = group[place] == found.key
        twin = np.where(named, other[:, place], own)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            keys.append(np.setdiff1d(own[:, a:b], _U(0)).view(np.int64))
            swapped.append(np.setdiff1d(twin[:, a:b], _U(0)).view(np.int64) if named[a:b].any() else None)
    kind = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(keys, kind), pa.array(swapped, kind)], names=["keys", "swapped"])


def _telling(rows: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """The features whose rate among toxic texts differs most surely from that among clean ones."""
    counts = rows.select("label", F.explode("keys").alias("key")).groupBy("key").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")
    )
    rate = (F.col("t") + F.col("c")) / (toxic + clean)
    spread = F.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean) + 1e-12)
    evidence = F.abs(F.col("t") / toxic - F.col("c") / clean) / spread
    best = counts.filter("t + c >= 3").select("key", evidence.alias("z")).filter(F.col("z") >= EVIDENCE)
    best = best.orderBy(F.desc("z"), "key").limit(FEATURES)
    return np.sort(np.array([r["key"] for r in best.collect()], dtype=np.int64))


def _chosen(features: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sample over the given features: 0/1 rows, labels, repeats, and the gaps to the twins."""

    @arrow_function("array<int>")
    def among(column: pa.Array) -> pa.Array:
        rows = [x and np.flatnonzero(np.isin(keys, x, assume_unique=True)).tolist() for x in column.to_pylist()]
        return pa.array(rows, pa.list_(pa.int32()))

    short = features.select("label", among("keys").alias("keys"), among("swapped").alias("swapped"))
    rows = short.groupBy("label", "keys", "swapped").count().collect()
    x, gaps = np.zeros((len(rows), len(keys)), dtype=np.float32), []
    for i, row in enumerate(rows):
        x[i, row["keys"]] = 1
        if row["swapped"] is not None:
            gaps.append(x[i].copy())
            gaps[-1][row["swapped"]] -= 1
    labels, repeats = np.array([(r["label"], r["count"]) for r in rows], dtype=float).T
    return x, labels, repeats, np.array(gaps)


def _minimise(x: np.ndarray, y: np.ndarray, n: np.ndarray, gaps: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights and bias by gradient descent on the log loss, a ridge and the squared score
    gaps between twins."""
    toxic = (n * y).sum()
    at = np.r_[np.zeros(x.shape[1]), np.log(toxic / (n.sum() - toxic))]
    first, second = np.zeros(len(at)), np.zeros(len(at))
    for step in range(1, steps + 1):
        weights = at[:-1].astype(np.float32)
        error = n * (1 / (1 + np.exp(-(x @ weights + at[-1]))) - y) / toxic
        slope = np.r_[error.astype(np.float32) @ x + RIDGE * at[:-1], error.sum()]
        if len(gaps):
            slope[:-1] += FAIRNESS * (gaps @ weights) @ gaps / len(gaps)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at = at - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return at


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on the documents with a ``toxic`` label of 0 or 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` the columns ``doc_id`` and ``toxic``.
    About ``sample`` labelled documents are used at most, with their whole texts.  Without
    labels of both kinds the model gives every text the score 0.
    """
    rows = labelled_sample(docs, labels, "toxic", sample)
    rows = rows.select("label", _training_features("text").alias("f")).select("label", "f.*").checkpoint()
    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    none = Model(np.empty(0, np.uint64), np.empty(0), -np.inf)
    if not total.get(0) or not total.get(1):
        return none
    keys = _telling(rows, total[1], total[0])
    if not len(keys):
        return none
    at = _minimise(*_chosen(rows, keys))
    order = np.argsort(keys.view(np.uint64))
    return Model(keys.view(np.uint64)[order], at[:-1][order], float(at[-1]))


def with_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """Add ``name``, the probability that the whole ``text`` is toxic, to every row of ``docs``.

    A null or empty text has the score of a text without any telling word.  All rows and
    columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_function("double")
    def score(texts: pa.Array) -> pa.Array:
        keys, weights, bias = shared.value
        parts = [np.empty(0)]
        for part in pieces(texts):
            found = words(part, LETTERED)
            sums = np.full(len(part), bias)
            if len(keys):
                features = _features(found)
                place = np.minimum(np.searchsorted(keys, features), len(keys) - 1)
                hit = keys[place] == features
                # A feature counts once for each text, however often it occurs.
                row = np.broadcast_to(found.row(), features.shape)[hit]
                once = np.unique(row * len(keys) + place[hit])
                sums += np.bincount(once // len(keys), weights[once % len(keys)], len(part))
            parts.append(1 / (1 + np.exp(-sums)))
        return pa.array(np.concatenate(parts))

    return docs.withColumn(name, score("text"))
