"""Sampled SentencePiece segmentations with exact probabilities, and lossless decoding.

All ways to cut a text into vocabulary pieces form a lattice. A forward pass
sums the weights of the paths to every position; a backward pass then draws one
path, piece by piece, with exactly its share of the total weight. The random
numbers come from the row's key, so a row is always cut the same way, whatever
its partition or the number of retries.

Pieces never run from a letter into a blank, so the lattice falls apart into
words with the blanks before them. The forward pass runs once per distinct word
of a block, and both passes handle all words of a block together.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapekit.llm.packed_text import Block, SpanHashes, blocks, mix

SHORT_WORD = 32
WORD_BLOCK_BYTES = 1 << 19
BLANK = "▁"
BYTE_WEIGHT = 1e-6
_SCALE = 10.0


class Pieces:
    """A SentencePiece vocabulary as arrays: bytes, lengths and weights of all pieces."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        texts = [b""] * size
        byte_ids = np.full(256, model.unk_id(), np.int64)
        plain = []
        for i, name in enumerate(names):
            if model.is_byte(i):
                texts[i] = bytes([int(name[3:5], 16)])
                byte_ids[texts[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = name.replace(BLANK, " ").encode()
                plain.append(i)
        if (byte_ids == model.unk_id()).any():
            raise ValueError("the vocabulary has no pieces for single bytes, so texts could not be restored")
        self.byte_ids, plain = byte_ids, np.array(plain)
        scores = np.array([model.get_score(int(i)) for i in plain])
        ranked = scores.min(initial=0) < -1000 or (scores == np.round(scores)).all()
        rank = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
        weight = 1 / ((rank + 2) * math.log(len(plain) + 2)) if ranked else np.exp(scores)
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        block = Block(pa.array([b"".join(texts[i] for i in plain).decode()]))
        ends = np.cumsum(self.lengths[plain])
        hashes = SpanHashes(block).plain(ends - self.lengths[plain], ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], plain[order]
        self.weights = weight[order] ** sharpness * _SCALE ** self.lengths[self.ids]
        self.needs_byte = np.ones(256, bool)
        self.needs_byte[[texts[i][0] for i in plain if len(texts[i]) == 1]] = False
        self.piece_lengths = np.unique(self.lengths[plain])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def edges(self, block: Block, hashed: SpanHashes, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """All lattice edges of some words, sorted by their end: (from state, to state, piece, weight).

        A word of n bytes has the n + 1 states that follow one another from its first state on.
        """
        before = np.cumsum(lengths) - lengths
        offset = np.arange(lengths.sum()) - np.repeat(before, lengths)
        at, left = np.repeat(starts, lengths) + offset, np.repeat(lengths, lengths) - offset
        state = np.repeat(before + np.arange(len(starts)), lengths) + offset
        bare = self.needs_byte[block.data[at]]
        found = [(state[bare], state[bare] + 1, self.byte_ids[block.data[at[bare]]], np.full(bare.sum(), BYTE_WEIGHT * _SCALE))]
        room = -np.minimum(left, self.piece_lengths.max(initial=0)).astype(np.int16)
        order = np.argsort(room, kind="stable")  # places with the most room first: those with enough of it are a slice
        at, state, room = at.take(order), state.take(order), room.take(order)
        begin, scale = hashed.total.take(at), hashed.down.take(at)
        for n in self.piece_lengths:
            fits = np.searchsorted(room, -n, "right")
            if not fits:
                break
            hashes = (hashed.total.take(at[:fits] + n) - begin[:fits]) * scale[:fits]
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
            same = self.hashes[place] == hashes[hit]
            hit, place = hit[same], place[same]
            found.append((state[hit], state[hit] + n, self.ids[place], self.weights[place]))
        source, target, piece, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(target.astype(np.int32), kind="stable")
        return source[order], target[order], piece[order], weight[order]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and row bounds of the texts that rows of piece ids stand for, the leading blank still there."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat((self.starts[ids] - ends[:-1]).astype(np.int32), lengths) + np.arange(ends[-1], dtype=np.int32)
        return self.bytes[source], ends[bounds]


def _forward(source: np.ndarray, target: np.ndarray, weight: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Share of every edge in the weight of all paths to its end, summed up over the edges of that end."""
    n_states = int((lengths + 1).sum())
    total = np.zeros(n_states)
    total[first] = 1.0
    share = np.empty(len(source))
    depth = target - np.repeat(first, lengths + 1)[target]
    long = np.repeat(lengths > SHORT_WORD, lengths + 1)[target] if (lengths > SHORT_WORD).any() else np.zeros(1, bool)
    short = np.flatnonzero(~long) if long.any() else slice(None)
    order = np.argsort(depth[short].astype(np.uint8), kind="stable")
    order = short[order] if long.any() else order
    cuts = np.searchsorted(depth[order], np.arange(1, SHORT_WORD + 2))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        edges = order[lo:hi]
        if len(edges):
            share[edges] = total[source[edges]] * weight[edges]
            begin = np.flatnonzero(np.diff(target[edges], prepend=-1))
            total[target[edges[begin]]] = np.add.reduceat(share[edges], begin)
    if long.any():
        _forward_long(np.flatnonzero(long), source, target, np.log(weight), total, share, first)
    begin = np.flatnonzero(np.diff(target, prepend=-1))
    counts = np.diff(np.append(begin, len(target)))
    running = np.concatenate([[0.0], np.cumsum(share / np.repeat(np.add.reduceat(share, begin), counts))]) if len(share) else np.zeros(1)
    upto = running[1:] - np.repeat(running[begin], counts)
    upto[np.append(begin[1:], len(target)) - 1] = 1.0
    return np.minimum(upto, 1.0)


def _forward_long(edges: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray,
                  total: np.ndarray, share: np.ndarray, first: np.ndarray) -> None:
    """The same for long words, one state after the other and with logarithms, which can't run out of range."""
    logs = dict.fromkeys(first.tolist(), 0.0)
    ends = np.flatnonzero(np.diff(target[edges], prepend=-1)).tolist() + [len(edges)]
    sources, weights = source[edges].tolist(), weight[edges].tolist()
    for lo, hi in zip(ends[:-1], ends[1:]):
        each = [logs[sources[i]] + weights[i] for i in range(lo, hi)]
        most = max(each)
        parts = [math.exp(x - most) for x in each]
        share[edges[lo:hi]] = parts
        logs[int(target[edges[lo]])] = most + math.log(sum(parts))


def segment(block: Block, seeds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """One sampled segmentation per text: piece ids and row bounds. ``seeds`` decides all draws of a row."""
    filled = np.diff(block.bounds) > 0
    data = np.insert(block.data, block.bounds[:-1][filled], 0x20)
    bounds = block.bounds + np.concatenate([[0], np.cumsum(filled)])
    texts = Block(pa.array([], pa.string()))
    texts.data, texts.bounds = data, bounds
    blank = data == 0x20
    start = np.zeros(len(data), bool)
    start[1:] = blank[1:] & ~blank[:-1]
    start[bounds[:-1][filled]] = True
    starts = np.flatnonzero(start)
    lengths = np.diff(np.append(starts, len(data)))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    hashed = SpanHashes(texts)
    _, example, kind = np.unique(hashed(starts, starts + lengths), return_index=True, return_inverse=True)

    sizes = lengths[example]
    first = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    source, target, piece, weight = pieces.edges(texts, hashed, starts[example], sizes)
    steps = target + _forward(source, target, weight, first, sizes)

    row = np.searchsorted(bounds, starts, "right") - 1
    draws = mix(seeds.view(np.uint64)[row] + mix((starts - bounds[row]).astype(np.uint64)))
    active = np.argsort(kind.astype(np.int32))  # equal words side by side find their edges in the cache
    state, origin, draws = (first + sizes)[kind[active]], first[kind[active]], draws[active]
    taken, n_pieces = [], np.zeros(len(starts), np.int64)
    while len(active):
        draws = mix(draws + np.uint64(0x9E3779B97F4A7C15))
        # Far along a block the sum may round up to the next place, whose edges are others.
        at = np.minimum(state + (draws >> np.uint64(12)) * 2.0**-52, np.nextafter(state + 1.0, 0.0))
        edge = np.searchsorted(steps, at, "right")
        taken.append((active, piece[edge]))
        n_pieces[active] += 1
        state = source[edge]
        more = state > origin
        active, state, origin, draws = active[more], state[more], origin[more], draws[more]
    ends = np.cumsum(n_pieces)
    ids = np.empty(ends[-1], np.int64)
    for back, (words, chosen) in enumerate(taken):
        ids[ends[words] - 1 - back] = chosen
    return ids, np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def _load(model_file: str, sharpness: float) -> Pieces:
    return Pieces(model_file, sharpness)


def _shipped(docs: DataFrame, model_file: str) -> str:
    """Send the model file to all executors; returns the name under which they find it."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Cut the texts of ``docs(doc_id, text)`` into pieces, sampled by weight.

    Returns ``doc_id``, ``pieces`` (piece ids), ``n_pieces`` and ``lossless``
    (decoding gives back the text byte for byte). Other columns are ignored.
    Null and empty texts have no pieces. Equal rows are cut alike; another
    ``seed`` cuts all rows anew; a higher ``sharpness`` favours likely pieces.

    Piece weights are the probabilities of a unigram model. A BPE model holds
    merge ranks instead, so there weights fall with the rank as word
    frequencies do. ASCII characters without a piece of their own, and
    the bytes of others, have byte pieces of a very small weight.
    """
    name = _shipped(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _load(SparkFiles.get(name), sharpness)
        for batch in batches:
            for rows, block in blocks(batch, "text", WORD_BLOCK_BYTES):
                ids, bounds = segment(block, rows.column(1).to_numpy(), pieces)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(np.diff(bounds)), pa.array(_restored(block, *pieces.decode(ids, bounds)))],
                    ["doc_id", "pieces", "n_pieces", "lossless"])

    return docs.select("doc_id", F.xxhash64("doc_id", F.lit(seed)).alias("seed"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, pieces array<int>, n_pieces long, lossless boolean")


def _restored(block: Block, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text came back byte for byte; ``data`` has one more byte in front of each filled text."""
    filled = np.diff(bounds) > 0
    body = np.ones(len(data), bool)
    body[bounds[:-1][filled]] = False
    sizes, ours = np.diff(bounds) - filled, np.diff(block.bounds)
    right = sizes == ours
    wrong = np.insert(np.cumsum(data[body][np.repeat(right, sizes)] != block.data[np.repeat(right, ours)]), 0, 0)
    ends = np.cumsum(np.where(right, ours, 0))
    return right & (wrong[ends] == wrong[ends - np.where(right, ours, 0)])


def decode_pieces(docs: DataFrame, pieces: Column, model_file: str) -> Column:
    """The text that an array of piece ids stands for; null stays null, no pieces are the empty text."""
    name = _shipped(docs, model_file)

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        known = _load(SparkFiles.get(name), 1.0)
        filled = lists.fill_null([]) if lists.null_count else lists
        offsets = filled.offsets.to_numpy()
        data, bounds = known.decode(filled.flatten().to_numpy(zero_copy_only=False).astype(np.int64), offsets - offsets[0])
        raw = data.tobytes()
        texts = [raw[a + 1 : b].decode() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return run(pieces)
