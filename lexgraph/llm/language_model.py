"""A hierarchical Pitman-Yor language model in which the preceding word is the context.

The words that follow a context are the customers of its restaurant.  Customers who sit at one
table eat the same dish, their word, and a table's dish is ordered from the parent restaurant,
that of the empty context.  Its tables order in turn from all known words and one place for
unknown ones, each as likely as any other.  A text is read as following the end of another,
so the end token is the context of first words.

The seating is sampled by Gibbs sweeps: all customers of a word leave a restaurant and are seated
anew, given where all others sit; a new table is as likely as the parent finds the word.  A sweep
goes through all restaurants at once, and what they need of each other is brought up to date after
it.  Predictions use the number of tables as a mean over the sweeps after the first.

Pairs of words are counted, seated and looked up with Spark joins, so no task holds the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexgraph.llm.text import mix, pieces, words

SWEEPS = 3  # the first settles the tables and does not count
STRENGTH = 1.0
CROWD = 1 << 10
_RUN = 16 << 20
_PAIRS = 1 << 20
_END = np.uint64(1)  # the key of the token that ends every text


class Tokens(NamedTuple):
    """The words of a run of texts in order, each text with an end token."""

    key: np.ndarray
    context: np.ndarray
    row: np.ndarray
    first: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    found = words(texts)
    first = found.first + np.arange(len(found.first))
    key = np.insert(found.key, found.first[1:], _END)
    return Tokens(key, np.r_[_END, key[:-1]], np.repeat(np.arange(len(texts)), np.diff(first)), first)


def _pair(context: np.ndarray, key: np.ndarray) -> np.ndarray:
    return mix(mix(context) + key)


@lru_cache(maxsize=4)
def _ways(discount: float) -> np.ndarray:
    """The log weight of all seatings of n customers at t tables, for n and t below ``CROWD``."""
    out, t = np.full((CROWD, CROWD), -np.inf), np.arange(CROWD)
    out[1, 1] = 0
    for n in range(1, CROWD - 1):
        joined = np.log(np.maximum(n - discount * t, 1e-300)) + out[n]
        out[n + 1] = np.logaddexp(joined, np.r_[-np.inf, out[n, :-1]])
    return out


def seat(n: np.ndarray, parent: np.ndarray, others: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """The number of tables at which each word's ``n`` customers sit after all were seated anew.

    ``parent`` is the word's chance in the parent restaurant, and ``others`` the strength and the
    discounts of the tables that other words have in the same restaurant.  The number is drawn
    from its distribution given these; for a ``CROWD``, from the limit for many customers, a
    negative binomial distribution."""
    tables = np.minimum(n, 1).astype(np.int64)
    crowd = np.flatnonzero(n >= CROWD)
    few = n[crowd].astype(float) ** -discount / math.gamma(1 - discount)
    more = rng.negative_binomial(others[crowd] / discount + 1, 1 - (1 - few) * parent[crowd])
    tables[crowd] = np.minimum(1 + more, n[crowd])
    order = np.argsort(n, kind="stable")
    order = order[np.searchsorted(n[order], 2) : len(n) - len(crowd)]
    for same in np.split(order, np.flatnonzero(np.diff(n[order])) + 1):
        for at in range(0, len(same), 1 << 16):
            some = same[at : at + (1 << 16)]
            many = int(n[some[0]])
            weight = np.log((others[some, None] + discount * np.arange(many)) * parent[some, None])
            weight = np.cumsum(weight, axis=1) + _ways(discount)[many, 1 : many + 1]
            reach = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[some] = 1 + (reach[:, :-1] <= rng.random((len(some), 1)) * reach[:, -1:]).sum(axis=1)
    return tables


def _seated(rows: DataFrame, discount: float, seed: int) -> DataFrame:
    """``rows`` with ``tables`` sampled anew from ``n``, ``parent`` and ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sample(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            n, parent, others = (table[c].to_numpy() for c in ("n", "parent", "others"))
            tables = pa.array(seat(n, parent, others, discount, np.random.default_rng([seed, len(n)])).astype(float))
            yield from table.drop_columns(["parent", "others"]).append_column("tables", tables).to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _PAIRS:
                yield from sample(held)
                held = []
        if held:
            yield from sample(held)

    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name not in ("parent", "others"))
    return rows.mapInArrow(run, f"{kept}, tables double")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch.column("text"), _RUN, 1 << 20):
            found = _tokens(part)
            _, at, many = np.unique(_pair(found.context, found.key), return_index=True, return_counts=True)
            columns = {"context": found.context[at].view(np.int64), "word": found.key[at].view(np.int64), "n": many}
            yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})


def _discount(rows: DataFrame) -> float:
    """The discount that the numbers of words seen once and twice suggest."""
    once, twice = rows.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)


class Model(NamedTuple):
    vocabulary: DataFrame  # key, n, chance without a context, and tables in the restaurant after it
    pairs: DataFrame  # context, word, n and tables
    tokens: int
    types: int
    unknown: float  # the chance of the place for unknown words
    discount: float


def _vocabulary(pairs: DataFrame) -> tuple[DataFrame, int, float]:
    """Seat the parent restaurant, whose customers are the tables of all others."""
    ordered = pairs.groupBy(F.col("word").alias("key")).agg(F.sum("n").alias("seen"), F.round(F.sum("tables")).cast("bigint").alias("n"))
    after = pairs.groupBy(F.col("context").alias("key")).agg(F.sum("tables").alias("after"))
    guests = ordered.join(after, "key").checkpoint()
    types, total = guests.agg(F.count("*"), F.sum("n")).first()
    discount = _discount(guests)
    others = F.lit(STRENGTH + discount * (types - 1))
    seated = _seated(guests.withColumns({"parent": F.lit(1 / (types + 1)), "others": others}), discount, 0).checkpoint()
    unknown = (STRENGTH + discount * seated.agg(F.sum("tables")).first()[0]) / (STRENGTH + total) / (types + 1)
    chance = (F.col("n") - discount * F.col("tables")) / (STRENGTH + total) + unknown
    return seated.select("key", F.col("seen").alias("n"), chance.alias("chance"), F.col("after").alias("tables")), types, unknown


def _with_parents(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``pairs`` with the word's chance as ``parent`` and all tables of the context as ``after``."""
    parents = vocabulary.select(F.col("key").alias("word"), F.col("chance").alias("parent"))
    return pairs.join(parents, "word").join(vocabulary.select(F.col("key").alias("context"), F.col("tables").alias("after")), "context")


def fit(docs: DataFrame) -> Model:
    """Learn from the whole ``text`` of all ``docs``.

    Words are lower-cased runs of anything but white space, and every text, also a null or
    empty one, ends with an end token.
    """
    counted = docs.select("text").mapInArrow(_count_pairs, "context bigint, word bigint, n bigint")
    pairs = counted.groupBy("context", "word").agg(F.sum("n").alias("n")).withColumn("tables", F.lit(1.0)).checkpoint()
    tokens = int(pairs.agg(F.sum("n")).first()[0] or 0)
    if not tokens:
        return Model(pairs.select(F.col("word").alias("key"), "n", F.lit(0.0).alias("chance"), "tables"), pairs, 0, 0, 1.0, 0.5)
    discount = _discount(pairs)
    vocabulary, types, unknown = _vocabulary(pairs)
    # A word that came once has one table, whatever the others do.
    pairs = pairs.withColumn("sum", F.lit(0.0))
    for sweep in range(SWEEPS):
        others = STRENGTH + discount * (F.col("after") - F.col("tables"))
        more = _with_parents(pairs.filter("n > 1"), vocabulary).select("context", "word", "n", "sum", "parent", others.alias("others"))
        counted = F.col("sum") + (F.col("tables") if sweep else 0.0)
        more = _seated(more, discount, sweep + 1).withColumn("sum", counted)
        last = sweep == SWEEPS - 1
        more = more.withColumn("tables", F.col("sum") / (SWEEPS - 1)) if last else more
        pairs = pairs.filter("n = 1").unionByName(more).checkpoint()
        vocabulary, types, unknown = _vocabulary(pairs)
    return Model(vocabulary, pairs, tokens, types, unknown, discount)


def _values(model: Model) -> DataFrame:
    """What each known word and pair adds to a text's score, by key.

    A word adds its chance without a context and the weight that the context it is for the next
    word gives to such chances.  A pair adds what its own customers make of it beyond that."""
    opening = STRENGTH + model.discount * F.col("tables")
    value = F.log10("chance") + F.log10(opening / (STRENGTH + F.col("n")))
    of_words = model.vocabulary.select("key", F.lit(False).alias("pair"), F.col("n").alias("seen"), value.alias("value"))
    own: Column = F.col("n") - model.discount * F.col("tables")
    gain = F.log10(1 + own / (STRENGTH + model.discount * F.col("after")) / F.col("parent"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(_pair(context, word).view(np.int64)), batch.column("value")], names=["key", "value"])

    of_pairs = _with_parents(model.pairs, model.vocabulary).select("context", "word", gain.alias("value"))
    of_pairs = of_pairs.mapInArrow(keyed, "key bigint, value double")
    return of_words.unionByName(of_pairs.select("key", F.lit(True).alias("pair"), F.lit(0).cast("bigint").alias("seen"), "value"))


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each different word and each different pair of words of a text."""
    for batch in batches:
        at = 0
        for part in pieces(batch.column("text"), 2 << 20, 1 << 20):
            found, ids = _tokens(part), batch.column("doc_id").slice(at, len(part))
            at += len(part)
            for pair, key in ((False, found.key), (True, _pair(found.context, found.key))):
                order = np.lexsort((key, found.row))
                key, row = key[order], found.row[order]
                start = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])][: len(key)])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": ids.take(pa.array(row[start])),
                        "pair": pa.array(np.full(len(start), pair)),
                        "key": pa.array(key[start].view(np.int64)),
                        "many": pa.array(np.diff(np.r_[start, len(key)])),
                    }
                )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every whole text, under the model and under a smoothed unigram base.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``base_score`` and ``score``.
    A null or empty text is one end token.  Rows with the same id, or without one, count as
    one document made of all of them.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    asked = texts.mapInArrow(_asked, "doc_id bigint, pair boolean, key bigint, many bigint")
    joined = asked.join(_values(model), ["key", "pair"], "left")
    many, word, seen = F.col("many"), ~F.col("pair"), F.coalesce("seen", F.lit(0))
    value = F.coalesce("value", F.when(word, F.log10(F.lit(model.unknown))).otherwise(0.0))
    return joined.groupBy("doc_id").agg(
        F.sum(F.when(word, many).otherwise(0)).alias("n_tokens"),
        F.sum(F.when(word & (seen > 0), many).otherwise(0)).alias("n_known"),
        F.sum(F.when(word, many * F.log10((seen + 1) / (model.tokens + model.types + 1))).otherwise(0.0)).alias("base_score"),
        F.sum(many * value).alias("score"),
    )
