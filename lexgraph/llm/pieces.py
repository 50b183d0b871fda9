"""Encoding into SentencePiece pieces with the best few segmentations, and decoding.

The pieces that fit into a text form a lattice, and a segmentation is a path through it
whose score is the sum of its pieces' scores.  A forward Viterbi pass gives every place
the best score of reaching it.  An A* search then runs backwards from the end of the
text with these scores as its heuristic; because they are exact, it finds the segmentations
strictly in order of their score.

Where no piece of the vocabulary spans two neighbouring characters, every path has a cut.
The text falls into units there, mostly words, and the Viterbi pass runs once for each
distinct unit of a batch, over all of them side by side.  The second-best path of a unit
tells what leaving its best path costs, and the N best segmentations of a text leave it
only in the N - 1 units where that is cheapest, so the A* search covers just those.
"""

from __future__ import annotations

import heapq
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from lexgraph.llm.columns import arrow_function
from lexgraph.llm.text import _STEP, _STEP_INVERSE, _powers, mix
from lexgraph.llm.text import pieces as runs_of_texts

BEST = 4
_U = np.uint64
_SPACE = 0x20
_MARK = "▁"  # stands for a space inside pieces
_BIGRAM_BITS = 22
_RUN = 1 << 18  # bytes of text encoded at a time

_EDIT = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHER = pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))])
_ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("score", pa.float64()), ("others", pa.list_(_OTHER)), ("exact", pa.bool_())])
_ENCODED_SQL = (
    "struct<ids: array<int>, score: double, "
    "others: array<struct<score: double, edits: array<struct<at: int, drop: int, ids: array<int>>>>>, exact: boolean>"
)


class Vocabulary(NamedTuple):
    """The pieces by length in characters, as sorted hashes with their ids."""

    hashes: list[np.ndarray]
    likely: list[np.ndarray]  # whether a piece's hash may start with these 16 bits
    ids: list[np.ndarray]
    scores: np.ndarray  # by id
    unknown: float  # score of a character that is no piece and is spelt in bytes
    bytes_: np.ndarray  # ids of the 256 byte pieces
    joined: np.ndarray  # whether some piece may hold two characters side by side
    text: np.ndarray  # the bytes of all pieces, one after the other
    ends: np.ndarray


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)


def _bigram(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a * _U(0x9E3779B97F4A7C15) + b) * _U(0xBF58476D1CE4E5B9) >> _U(64 - _BIGRAM_BITS)).astype(np.int64)


def _log_chances(scores: np.ndarray) -> np.ndarray:
    """Log-probabilities of the pieces.  Unigram models store them.  BPE models store the
    negative rank of each piece, a whole number, from which Zipf's law gives its frequency.

    They are rounded to multiples of 2^-16.  Their sums are then exact in any order, so paths
    of equal score are known to be equal."""
    if np.array_equal(scores, np.round(scores)):
        frequency = 1 / (np.minimum(-scores, len(scores)) + 3)
        scores = np.log(frequency / frequency.sum())
    return np.round(scores * (1 << 16)) / (1 << 16)


def load(model: bytes) -> Vocabulary:
    """Read a SentencePiece model with byte fallback."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    count = own.get_piece_size()
    names = [own.id_to_piece(i) for i in range(count)]
    scores = _log_chances(np.array([own.get_score(i) for i in range(count)]))
    bytes_ = np.zeros(256, dtype=np.int32)
    spelt, by_size, joined = [b""] * count, {}, np.zeros(1 << _BIGRAM_BITS, dtype=bool)
    for i, name in enumerate(names):
        if own.is_byte(i):
            value = int(name[3:-1], 16)
            bytes_[value], spelt[i] = i, bytes([value])
        elif not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i)):
            plain = name.replace(_MARK, " ")
            spelt[i] = plain.encode()
            codes = _codes(plain)
            value = 0
            for code in codes.tolist():
                value = (value * _STEP + code + 1) % (1 << 64)
            by_size.setdefault(len(codes), []).append((value, i))
            joined[_bigram(codes[:-1], codes[1:])] = True
    hashes, likely, ids = [], [], []
    for size in range(1, max(by_size) + 1):
        rows = sorted(by_size.get(size, []))
        hashes.append(np.array([h for h, _ in rows], dtype=np.uint64))
        likely.append(np.bincount([h >> 48 for h, _ in rows], minlength=1 << 16) > 0)
        ids.append(np.array([i for _, i in rows], dtype=np.int32))
    text = np.frombuffer(b"".join(spelt), dtype=np.uint8)
    ends = np.cumsum([0] + [len(x) for x in spelt])
    return Vocabulary(hashes, likely, ids, scores, float(scores.min()) - 10, bytes_, joined, text, ends)


class Lattice(NamedTuple):
    """The distinct units of a batch, longest first, and all pieces that fit into them.

    A unit's places are ``base`` to ``base + size``; ``piece[k, p]`` is the id of the piece
    of ``k + 1`` characters that starts at place ``p``, -1 for a character spelt in bytes
    and -2 for none.
    """

    codes: np.ndarray
    base: np.ndarray
    size: np.ndarray
    piece: np.ndarray
    scores: np.ndarray  # by id, also -1 and -2
    forward: np.ndarray  # the best score from the unit's start to each place


def _lattice(codes: np.ndarray, size: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """``codes`` holds the units one after the other, each with a zero behind it."""
    base = np.cumsum(size + 1) - size - 1
    longest = min(len(vocabulary.hashes), int(size[0]))
    left = np.repeat(base + size, size + 1) - np.arange(len(codes))
    piece = np.full((longest, len(codes)), -2, dtype=np.int32)
    piece[0, left > 0] = -1
    hashed = np.zeros(len(codes), dtype=np.uint64)
    place = np.arange(len(codes))
    for k in range(longest):
        inside = left[place] > k
        place = place[inside]
        hashed = hashed[inside] * _U(_STEP) + codes[place + k] + _U(1) if k else codes[place] + _U(1)
        known, ids = vocabulary.hashes[k], vocabulary.ids[k]
        maybe = np.flatnonzero(vocabulary.likely[k][(hashed >> _U(48)).astype(np.int64)])
        if len(maybe):
            at = np.minimum(np.searchsorted(known, hashed[maybe]), len(known) - 1)
            hit = known[at] == hashed[maybe]
            piece[k, place[maybe[hit]]] = ids[at[hit]]
    forward = np.full(len(codes), -np.inf)
    forward[base] = 0
    return Lattice(codes, base, size, piece, np.r_[vocabulary.scores, -np.inf, vocabulary.unknown], forward)


def _viterbi(lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill in the forward scores.  Returns for each place the length of the best path's piece
    that ends there (0 if the path doesn't stop there), and each unit's best score and the
    cost of leaving its best path.

    All units that reach a place, and all pieces there, are handled in one step."""
    _, base, size, piece, scores, forward = lattice
    chosen = np.zeros(len(forward), dtype=np.int16)
    live = [int(n) for n in np.searchsorted(-size, -np.arange(size[0] + 2), "right")]
    lengths = np.arange(1, len(piece) + 1)[:, None]
    for end in range(1, int(size[0]) + 1):
        at = base[: live[end]] + end
        start = at - lengths[:end]
        score = forward[start] + scores[piece[lengths[:end] - 1, start]]
        best = score.argmax(axis=0)
        forward[at], chosen[at] = score[best, np.arange(len(at))], best + 1
    backward = np.full(len(forward), -np.inf)
    backward[base + size] = 0
    best, second = forward[base + size], np.full(len(base), -np.inf)
    stops = np.zeros(len(forward), dtype=np.int16)
    stops[base + size] = chosen[base + size]
    for start in range(int(size[0]) - 1, -1, -1):
        at = base[: live[start + 1]] + start
        own = piece[:, at]
        to = np.minimum(at + lengths, len(forward) - 1)
        through = scores[own] + backward[to]
        backward[at] = through.max(axis=0)
        on_path = (stops[to] == lengths) & (own != -2)
        leaving = np.where(on_path, -np.inf, forward[at] + through).max(axis=0)
        second[: len(at)] = np.maximum(second[: len(at)], leaving)
        passed = at[on_path.any(axis=0)]
        stops[passed] = chosen[passed]
    return stops, best, best - second


def _search(lattice: Lattice, units: list[int], count: int) -> list[tuple[float, list[tuple[int, ...]]]]:
    """The ``count`` best paths through some units in a row, by A* from the end.

    A path is given by the lengths of its pieces in each unit.  Of equal scores the newest comes
    first, so the search follows one path to its end instead of all equal ones side by side."""
    before = np.cumsum([0.0] + [lattice.forward[lattice.base[u] + lattice.size[u]] for u in units]).tolist()
    last = len(units) - 1
    found, turn = [], 0
    queue = [(-before[-1], 0, 0.0, last, int(lattice.size[units[last]]), None)]
    while queue and len(found) < count:
        cost, _, behind, index, end, path = heapq.heappop(queue)
        while end == 0 and index > 0:
            index -= 1
            end, path = int(lattice.size[units[index]]), (0, path)
        if end == 0:
            lengths = [[]]
            while path is not None:
                step, path = path
                lengths.append([]) if step == 0 else lengths[-1].append(step)
            found.append((-cost, [tuple(x) for x in lengths]))
            continue
        base = int(lattice.base[units[index]])
        for k in range(min(end, len(lattice.piece))):
            start = base + end - k - 1
            piece = lattice.piece[k, start]
            if piece != -2:
                turn -= 1
                score = behind + float(lattice.scores[piece])
                total = score + float(lattice.forward[start]) + before[index]
                heapq.heappush(queue, (-total, turn, score, index, end - k - 1, (k + 1, path)))
    return found


def _spell(lattice: Lattice, ends: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of pieces given by end and length, and how many ids each has."""
    start = ends - lengths
    ids = lattice.piece[lengths - 1, start]
    count = np.ones(len(ids), dtype=np.int64)
    strange = np.flatnonzero(ids == -1)
    if not len(strange):
        return ids, count
    spelt = [vocabulary.bytes_[list(chr(int(c)).encode())] for c in lattice.codes[start[strange]]]
    count[strange] = [len(x) for x in spelt]
    out = np.repeat(ids, count)
    out[out == -1] = np.concatenate(spelt)
    return out, count


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(counts)]


def _gather(offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Indexes of the elements of the given rows of a ragged array."""
    count = offsets[rows + 1] - offsets[rows]
    return np.arange(count.sum()) + np.repeat(offsets[rows] - np.cumsum(count) + count, count)


def _encode_run(texts: list[str], vocabulary: Vocabulary, best: int) -> pa.Array:
    codes = _codes("".join([" " + text for text in texts if text]))
    filled = np.array([len(text) + 1 if text else 0 for text in texts])
    rows = _offsets(filled)
    # A mark in the text itself is spelt in bytes: only spaces may become marks.
    cut = np.ones(len(codes) + 1, dtype=bool)
    cut[1:-1] = ~vocabulary.joined[_bigram(codes[:-1], codes[1:])]
    cut[rows] = True
    edge = np.flatnonzero(cut) if len(codes) else np.array([0])
    power = 1 << max(16, len(codes).bit_length())
    sums = np.r_[_U(0), np.cumsum(mix(codes + _U(1)) * _powers(power, _STEP)[: len(codes)])]
    key = mix((sums[edge[1:]] - sums[edge[:-1]]) * _powers(power, _STEP_INVERSE)[edge[:-1]])
    _, first, unit = np.unique(key, return_index=True, return_inverse=True)
    units_of = np.searchsorted(edge, rows)
    if not len(first):
        return pa.array([{"ids": [], "score": 0.0, "others": [], "exact": True} for _ in texts], _ENCODED)

    size = np.diff(edge)[first]
    order = np.argsort(-size, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    unit, size, first = rank[unit], size[order], first[order]
    spaced = np.zeros((size + 1).sum(), dtype=np.uint64)
    inner = np.ones(len(spaced), dtype=bool)
    inner[np.cumsum(size + 1) - 1] = False
    spaced[inner] = codes[_gather(edge, first)]
    lattice = _lattice(spaced, size, vocabulary)
    stops, top, gap = _viterbi(lattice)
    ends = np.flatnonzero(stops)
    ids, many = _spell(lattice, ends, stops[ends].astype(np.int64), vocabulary)
    per_unit = np.bincount(np.searchsorted(lattice.base, ends, "right") - 1, many, len(size)).astype(np.int64)
    of_unit = _offsets(per_unit)

    all_ids = ids[_gather(of_unit, unit)]
    place = _offsets(per_unit[unit])
    scores = np.r_[0.0, np.cumsum(top[unit])]
    total = scores[units_of[1:]] - scores[units_of[:-1]]
    others = []
    for i, (a, b) in enumerate(zip(units_of[:-1], units_of[1:], strict=True)):
        costs = gap[unit[a:b]]
        near = np.argpartition(costs, best - 2)[: best - 1] if b - a >= best else np.arange(b - a)
        near = np.sort(near[costs[near] < np.inf]) + a
        others.append(_others(lattice, unit, near, best, total[i], stops, place - place[a], vocabulary) if len(near) else [])
    lists = pa.ListArray.from_arrays(pa.array(place[units_of], pa.int32()), pa.array(all_ids))
    exact = pc.equal(decode_ids(lists, vocabulary), pa.array([text or "" for text in texts]))
    return pa.StructArray.from_arrays([lists, pa.array(total), pa.array(others, pa.list_(_OTHER)), exact], fields=list(_ENCODED))


def _others(lattice, unit, near, best, total, stops, place, vocabulary) -> list[dict]:
    """The segmentations after the best one, as changes to its list of ids."""
    units = [int(unit[i]) for i in near]
    ends = [lattice.base[u] + lattice.size[u] for u in units]
    usual = []
    for u, end in zip(units, ends, strict=True):
        own = stops[lattice.base[u] + 1 : end + 1]
        usual.append(tuple(own[own > 0].tolist()))
    top = sum(lattice.forward[end] for end in ends)
    found = _search(lattice, units, best)
    rest = [x for x in found if x[1] != usual][: best - 1]
    out = []
    for score, path in rest:
        edits = []
        for i, u, own, new in zip(near, units, usual, path, strict=True):
            if new != own:
                lengths = np.array(new)
                ids, _ = _spell(lattice, lattice.base[u] + np.cumsum(lengths), lengths, vocabulary)
                edits.append({"at": int(place[i]), "drop": int(place[i + 1] - place[i]), "ids": ids.tolist()})
        out.append({"score": total - top + score, "edits": edits})
    return out


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, best: int = BEST) -> pa.Array:
    """The ``best`` (at least two) segmentations of every text."""
    parts = [_encode_run(run.to_pylist(), vocabulary, best) for run in runs_of_texts(texts, _RUN)]
    return pa.concat_arrays(parts) if parts else pa.array([], _ENCODED)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that lists of ids stand for."""
    offsets = ids.offsets.to_numpy()
    flat = ids.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    data = vocabulary.text[_gather(vocabulary.ends, flat)]
    at = _offsets(np.diff(vocabulary.ends)[flat])[offsets - offsets[0]]
    # The space before the first word was put there by the encoder.
    keep = np.ones(len(data), dtype=bool)
    filled = np.diff(at) > 0
    keep[at[:-1][filled]] = False
    ends = at - _offsets(filled)
    return pa.Array.from_buffers(
        pa.large_string(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])]
    ).cast(pa.string())


def _shared(docs: DataFrame, model_path: str):
    """Give every worker the vocabulary once.  The model is a file of the driver, or one that Spark reads."""
    if os.path.isfile(model_path):
        with open(model_path, "rb") as file:
            model = file.read()
    else:
        model = bytes(docs.sparkSession.read.format("binaryFile").load(model_path).first()["content"])
    sent = docs.sparkSession.sparkContext.broadcast(model)
    state: dict = {}

    def vocabulary() -> Vocabulary:
        if not state:
            state["vocabulary"] = load(sent.value)
        return state["vocabulary"]

    return vocabulary


def with_pieces(docs: DataFrame, model_path: str, name: str = "pieces", best: int = BEST) -> DataFrame:
    """Add the ``best`` segmentations of ``text`` to every row of ``docs`` as the struct ``name``.

    Fields: ``ids``, the piece ids of the best segmentation; ``score``, the sum of their
    scores; ``others``, the next best ones in order, each as its score and its ``edits``:
    from place ``at`` of ``ids``, ``drop`` ids give way to others; and ``exact``, whether
    decoding the ids gives back the text.  Characters outside the vocabulary are spelt in byte
    pieces, so it always should.

    A null or empty text has no ids.  Equal scores are put in any order.  A text with fewer
    segmentations has fewer ``others``.  All rows and columns are kept.
    """
    if best < 2:
        raise ValueError("best must be at least 2")
    vocabulary = _shared(docs, model_path)

    @arrow_function(_ENCODED_SQL)
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, vocabulary(), best)

    return docs.withColumn(name, encode("text"))


def with_decoded(docs: DataFrame, model_path: str, ids: str, name: str = "decoded") -> DataFrame:
    """Add the text that the id lists in column ``ids`` stand for; a null list gives an empty text."""
    vocabulary = _shared(docs, model_path)

    @arrow_function("string")
    def decode(column: pa.Array) -> pa.Array:
        return decode_ids(pc.fill_null(column, pa.scalar([], column.type)), vocabulary())

    return docs.withColumn(name, decode(ids))
