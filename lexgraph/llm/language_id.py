"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and every run of other characters becomes one gap, so an n-gram can
tell where words begin and end.  All n-grams of one to three characters are hashed into
buckets.  Training counts them per language over all its texts.  The counts become a matrix of
log-probabilities with a row for each language, which every executor gets once; a text's
score is the sum over its own n-grams only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.columns import arrow_function
from lexgraph.llm.text import mix, pieces

UNKNOWN = "und"
SIZES = (1, 2, 3)
BUCKETS = 1 << 16
SMOOTHING = 0.1  # added to every count
_RUN = 1 << 18
_U = np.uint64


class Model(NamedTuple):
    languages: list[str]
    prior: np.ndarray  # log share of each language's documents
    chance: np.ndarray  # log-probability of each bucket, a row for each language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, dtype=np.uint32)
    for code in range(len(out)):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            out[code] = ord(lower) if len(lower) == 1 else code
    return out


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams, text by text, and the offsets between texts.

    A text without letters has none."""
    strings = [text or "" for text in texts.to_pylist()]
    codes = _letters()[np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), dtype=np.uint32)]
    ends = np.cumsum([len(text) + 1 for text in strings])
    kept = (codes > 0) | np.r_[False, codes[:-1] > 0]
    # Every text begins with a gap, and keeps the one after its last letter.
    row = np.repeat(np.arange(len(strings)), np.diff(np.r_[0, ends]))[kept]
    codes = codes[kept]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][: len(row)])
    codes, row = np.insert(codes, first, 0).astype(np.uint64), np.insert(row, first, row[first])
    buckets = np.zeros((len(SIZES), len(codes)), dtype=np.int32)
    valid = np.zeros(buckets.shape, dtype=bool)
    value = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, max(SIZES) + 1):
        whole = max(len(codes) - n + 1, 0)
        value[:whole] = value[:whole] * _U(0x110001) + codes[n - 1 :] + _U(1)
        if n in SIZES:
            i = SIZES.index(n)
            buckets[i] = mix(value) >> _U(48)
            valid[i, :whole] = row[:whole] == row[n - 1 :]
    valid[0] &= codes > 0  # a gap alone says nothing
    order = valid.T
    found = buckets.T[order]
    return found, np.searchsorted(np.repeat(row, order.sum(axis=1)), np.arange(len(strings) + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and n-grams of each language in a task; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages, at = batch.column("lang").to_pylist(), 0
        for part in pieces(batch.column("text"), _RUN):
            found, edges = grams(part)
            for name in set(languages[at : at + len(part)]):
                own = np.array([language == name for language in languages[at : at + len(part)]])
                total = counts.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[:-1] += np.bincount(found[np.repeat(own, np.diff(edges))], minlength=BUCKETS)
                total[-1] += own.sum()
            at += len(part)
    for name, total in counts.items():
        filled = np.flatnonzero(total)
        bucket = np.where(filled == BUCKETS, -1, filled).astype(np.int32)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([name] * len(filled), pa.string()), "bucket": pa.array(bucket), "n": pa.array(total[filled])}
        )


def fit(docs: DataFrame) -> Model:
    """Learn from the whole ``text`` of all ``docs`` whose language ``lang`` is known.

    Rows without a text or a language teach nothing.  The model has ``BUCKETS`` numbers for
    each language, 256 KB, whatever the number of documents.
    """
    known = docs.select("lang", "text").filter("lang is not null and text is not null")
    counted = known.mapInArrow(_count, "lang string, bucket int, n bigint")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(np.array(languages, dtype=object), rows["lang"]), rows["bucket"]] = rows["n"]
    texts, counts = counts[:, -1:], counts[:, :-1] + SMOOTHING
    chance = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return Model(languages, np.log(texts[:, 0] / max(texts.sum(), 1)), chance)


def scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The number of n-grams of every text, and its log-likelihood in each language."""
    found, edges = grams(texts)
    filled = np.flatnonzero(np.diff(edges))
    out = np.tile(model.prior, (len(texts), 1))
    for i, chance in enumerate(model.chance):
        if len(filled):
            out[filled, i] += np.add.reduceat(chance[found], edges[filled], dtype=np.float64)
    return np.diff(edges), out


def with_language(docs: DataFrame, model: Model, name: str = "language") -> DataFrame:
    """Add the struct ``name`` with the ``language`` of the whole ``text`` and its ``score``.

    The score is the probability of that language among the learnt ones.  A text that is null
    or has no letter is ``und`` with score 0, and so is every text if nothing was learnt.  Equal
    scores go to the first language by name.  All rows and columns are kept; an earlier
    column ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_function("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        known, names, chances = shared.value, [], [np.empty(0)]
        for part in pieces(texts, _RUN):
            n, likelihood = scores(part, known) if known.languages else (np.zeros(len(part)), np.zeros((len(part), 1)))
            best = likelihood.argmax(axis=1)
            share = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
            names += [known.languages[i] if some else UNKNOWN for i, some in zip(best, n, strict=True)]
            chances.append(np.where(n > 0, share, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(chances))], names=["language", "score"])

    return docs.withColumn(name, identify("text"))
