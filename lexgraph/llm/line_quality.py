"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field scores a line by features of itself and of the
lines around it, and each change between good and bad from one line to the next.  The
forward-backward algorithm gives the probability that a line is good; weighted by the
lines' lengths, these make the quality of the document.

Only documents are labelled.  All lines of a good document are good; a bad one has at
least one bad line.  Training starts with all its lines bad and then takes back those that
the field itself finds good.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexgraph.llm.columns import arrow_function
from lexgraph.llm.text import LOWER, SPACED, pieces, utf8, words
from lexgraph.llm.training import labelled_sample

SAMPLE = 3000  # labelled documents used for training, about, at most
_byte = np.arange(256)
_UPPER = (_byte >= 0x41) & (_byte <= 0x5A)
_DIGIT = (_byte >= 0x30) & (_byte <= 0x39)
_MARK = (_byte > 0x20) & (_byte < 0x7F) & ~_UPPER & ~_DIGIT & ~((_byte >= 0x61) & (_byte <= 0x7A))
_PLAIN = np.isin(_byte, [ord(c) for c in ".,;:?'\"-()"])


class Lines(NamedTuple):
    features: np.ndarray
    size: np.ndarray
    first: np.ndarray  # where each text's lines start


class Model(NamedTuple):
    weights: np.ndarray
    moves: np.ndarray  # score of going from one state to another; state 1 is good
    slope: float
    level: float
    prior: float


def lines(texts: pa.Array) -> Lines:
    """The non-empty lines of a run of texts with their features."""
    data, offsets = utf8(texts)
    inside = np.r_[False, data != 0x0A, False]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    first = np.searchsorted(start, offsets)
    size = end - start
    found = words(texts, SPACED)
    at = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
    count = np.maximum(at[1] - at[0], 1)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(kind[data])]
        return (sums[end] - sums[start]) / np.maximum(size, 1)

    line = np.repeat(np.arange(len(start)), at[1] - at[0])
    within = found.key[np.concatenate([np.arange(a, b) for a, b in zip(*at, strict=True)] or [[]]).astype(np.int64)]
    order = np.lexsort((within, line))
    fresh = np.r_[True, (np.diff(within[order].view(np.int64)) != 0) | (np.diff(line[order]) != 0)][: len(order)]
    distinct = np.bincount(line[order], fresh, len(start)) / count
    own = np.stack(
        [
            np.log1p(size) / 5,
            share(_UPPER) * 5,
            share(_DIGIT) * 10,
            share(_MARK & ~_PLAIN) * 10,
            share(_PLAIN) * 10,
            (distinct < 0.5) * np.log1p(count) / 3,
            distinct,
            size / count / 10,
            LOWER[data[start]] == data[start] if len(start) else np.zeros(0),
        ],
        axis=1,
    )
    own = np.minimum(own, 5)
    blank = np.zeros((1, own.shape[1]))
    before, after = np.vstack([blank, own])[:-1], np.vstack([own, blank])[1:]
    heads, tails = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[heads], after[tails] = 0, 0
    return Lines(np.hstack([own, before, after, np.ones((len(own), 1))]), size, first)


def _marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts side by side: each line's probability of being good, and
    the expected number of each move."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, count = first[:-1][order], count[order]
    own = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    own /= own.sum(axis=1, keepdims=True)
    step = np.exp(moves)
    forward, backward = own.copy(), np.ones_like(own)
    longest = int(count[0]) if len(count) else 0
    live = np.searchsorted(-count, -np.arange(1, longest + 2), "right")
    for t in range(1, longest):
        at = start[: live[t]] + t
        forward[at] = (forward[at - 1] @ step) * own[at]
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = start[: live[t]] + t
        ahead = own[at] * backward[at]
        pair = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = ahead @ step.T
        backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def _train(found: Lines, good: np.ndarray, weights: np.ndarray, moves: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent on the likelihood of the lines' states."""
    inner = np.ones(len(good), dtype=bool)
    inner[found.first[:-1][np.diff(found.first) > 0]] = False
    to = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[to - 1], good[to]), 1)
    first, second = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for i in range(1, steps + 1):
        chance, expected = _marginals(found.features @ weights, found.first, moves)
        slope = np.r_[(good - chance) @ found.features, (seen - expected).ravel()] / len(good)
        slope -= 1e-4 * np.r_[weights, moves.ravel()]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
        weights, moves = weights + move[:-4], moves + move[-4:].reshape(2, 2)
    return weights, moves


def _quality(found: Lines, chance: np.ndarray) -> np.ndarray:
    """The lines' probabilities of being good, weighted by their lengths; NaN without lines."""
    row = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    total = np.bincount(row, found.size, len(found.first) - 1)
    with np.errstate(invalid="ignore"):
        return np.bincount(row, found.size * chance, len(found.first) - 1) / total


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on the documents whose ``quality`` label is 0 or 1.

    About ``sample`` of them are used at most, with their whole texts.  Without labels of
    both kinds the model gives every text the same score.
    """
    rows = labelled_sample(docs, labels, "quality", sample).select("label", "text").toArrow()
    label = rows["label"].to_numpy()
    prior = float(label.mean()) if len(label) else 0.5
    parts = [lines(part) for chunk in rows["text"].chunks for part in pieces(chunk)]
    if prior in (0.0, 1.0) or not parts or not sum(len(p.size) for p in parts):
        return Model(np.zeros(28), np.zeros((2, 2)), 0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3))), prior)
    counts = np.concatenate([np.diff(p.first) for p in parts])
    found = Lines(
        np.concatenate([p.features for p in parts]), np.concatenate([p.size for p in parts]), np.r_[0, np.cumsum(counts)]
    )
    of_doc = np.repeat(label, counts).astype(np.int64)
    good, weights, moves = of_doc, np.zeros(found.features.shape[1]), np.zeros((2, 2))
    for steps in (60, 30, 30):
        weights, moves = _train(found, good, weights, moves, steps)
        chance, _ = _marginals(found.features @ weights, found.first, moves)
        worst = np.minimum.reduceat(chance, found.first[:-1][counts > 0])
        worst = np.repeat(worst, counts[counts > 0])
        good = np.where((of_doc == 1) | ((chance > 0.5) & (chance > worst)), 1, 0)
    quality = _quality(found, chance)
    known = ~np.isnan(quality)
    x, y = np.log((quality[known] + 1e-3) / (1 - quality[known] + 1e-3)), label[known]
    at = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression on one number
        p = 1 / (1 + np.exp(-(at[0] * x + at[1])))
        design = np.stack([x, np.ones(len(x))])
        at = at + np.linalg.solve(design * (p * (1 - p) + 1e-4) @ design.T + 1e-3 * np.eye(2), design @ (y - p) - 1e-3 * at)
    return Model(weights, moves, float(at[0]), float(at[1]), prior)


def with_quality(docs: DataFrame, model: Model, name: str = "quality") -> DataFrame:
    """Add ``name``, the probability that the whole ``text`` is good, to every row of ``docs``.

    A null text, or one without lines, has the share of good documents among the labelled
    ones as its score.  All rows and columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_function("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, moves, slope, level, prior = shared.value
        parts = [np.empty(0)]
        for part in pieces(texts):
            found = lines(part)
            chance, _ = _marginals(found.features @ weights, found.first, moves)
            quality = _quality(found, chance)
            x = np.log((quality + 1e-3) / (1 - quality + 1e-3))
            parts.append(np.where(np.isnan(quality), prior, 1 / (1 + np.exp(-(slope * x + level)))))
        return pa.array(np.concatenate(parts))

    return docs.withColumn(name, score("text"))
