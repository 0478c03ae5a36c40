"""Removal of long byte strings that occur more than once anywhere in a corpus.

The method is that of building a suffix array by bucket refinement. The start of
every string of ``length`` bytes is put into a bucket by a shorter gram that it
contains; buckets are then refined by the identifiers of the buckets found at
later offsets, which have been computed already, until a bucket holds equal
strings only. Buckets of one string are settled and drop out at each step.

Sorting all bytes of a corpus would move many times its size, so the strings are
represented by few grams: of all grams in a string, the one with the smallest
identifier. Equal strings choose equal grams, and neighbouring strings mostly
share theirs, so one gram in some forty bytes stands for all of them together.

1. Grams that represent strings in one place only are settled: nothing repeats.
2. The others are refined by the buckets around them, up to the ends of all the
   strings that they stand for. Where these surroundings recur, every one of the
   strings does.
3. Only at the edges of repeats, strings are told apart one by one.

Texts count as UTF-8 bytes. Steps 1 and 2 read them where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapekit.llm.packed_text import Block, SpanHashes, blocks, mix
from tapekit.llm.slot_map import SLOT_BITS, marked
from tapekit.session import stage

LENGTH = 200
_PLACE = np.uint64(0xFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Strings:
    """All strings of ``length`` bytes in a block, in runs that one gram represents.

    ``first`` and ``last`` are the offsets of each run's first and last string,
    ``gram`` and ``around`` the identifiers of its gram and of its surroundings.
    """

    def __init__(self, block: Block, length: int):
        self.block, self.length, self.size = block, length, length * 5 // 8 + 1
        n = len(block.data)
        at = np.arange(max(0, n - self.size + 1))
        self.ids = SpanHashes(block)(at, at + self.size)
        row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        start = np.flatnonzero(block.bounds[1:][row] - np.arange(n) >= length)
        # The upper half of an identifier, then the place: the first of equal grams wins.
        least = (self.ids & ~_PLACE) | at.astype(np.uint64)
        width, reach = 1, length - self.size + 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        chosen = (least[start] & _PLACE).astype(np.int64)
        new = np.flatnonzero(np.diff(chosen, prepend=-1))
        self.first, self.last = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
        gram = chosen[new]
        self.gram = self.ids[gram]
        end = self.last + length - self.size
        self.around = mix(self._pair(self.first, np.minimum(self.first + self.size, end)) * _ODD + self._pair(end, end)
                          + ((gram - self.first) << 20 | self.last - self.first).astype(np.uint64))

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(self.ids[a] * _ODD + self.ids[b])


def _grams(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The representative grams of each block and how often each stands for strings."""
    for batch in batches:
        for _, block in blocks(batch, "text"):
            gram, times = np.unique(Strings(block, length).gram, return_counts=True)
            yield pa.record_batch({"gram": gram.view(np.int64), "times": times})


def _runs(batches: Iterator[pa.RecordBatch], length: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The runs of strings whose gram may occur again, with offsets into their own text."""
    for batch in batches:
        for part, block in blocks(batch, "text"):
            found = Strings(block, length)
            keep = np.flatnonzero(marked(found.gram, bits))
            row = np.searchsorted(block.bounds, found.first[keep], "right") - 1
            start = block.bounds[row]
            yield pa.record_batch({
                "text_id": part.column("text_id").take(pa.array(row)), "first": found.first[keep] - start, "last": found.last[keep] - start,
                "gram": found.gram[keep].view(np.int64), "around": found.around[keep].view(np.int64)})


def _singly(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each string of the runs listed with a text, told by the buckets at its start and before its end."""
    size = length * 5 // 8 + 1
    for batch in batches:
        for part, block in blocks(batch, "text"):
            runs = part.column("runs")
            row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            first, last = (runs.flatten().field(i).to_numpy() for i in range(2))
            count = last - first + 1
            own = np.repeat(np.arange(len(first)), count)
            offset = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            at = offset + block.bounds[row[own]]
            ids = SpanHashes(block)
            head, tail = ids(at, at + size), ids(at + length - size, at + length)
            yield pa.record_batch({
                "text_id": part.column("text_id").take(pa.array(row[own])), "first": offset,
                "head": mix(head * _ODD + tail).view(np.int64), "tail": tail.astype(np.uint32).view(np.int32)})


def _cut(length: int):
    @F.arrow_udf("kept binary, n_spans long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        """Take the bytes of all repeated strings out of each text; signs take back runs that turned out single."""
        out = []
        for part, block in blocks(pa.record_batch({"text": texts, "runs": runs}), "text"):
            found = part.column("runs")
            first, last, sign = (found.flatten().field(i).to_numpy() for i in range(3))
            start = np.repeat(block.bounds[:-1], found.value_lengths().fill_null(0).to_numpy())
            edge = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(edge, start + first, sign)
            np.subtract.at(edge, start + last + length, sign)
            left = np.cumsum(edge[:-1]) == 0
            before = np.append(True, left)[:-1]
            before[block.bounds[:-1][block.bounds[:-1] < len(left)]] = True
            ends = np.insert(np.cumsum(left), 0, 0)[block.bounds].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(block.data[left].tobytes())])
            spans = np.diff(np.insert(np.cumsum(before & ~left), 0, 0)[block.bounds])
            out.append(pa.StructArray.from_arrays([kept, pa.array(spans, pa.int64())], ["kept", "n_spans"]))
        return pa.concat_arrays(out)

    return cut


def _slots(ids: DataFrame, column: str) -> np.ndarray:
    """A bit map with the slots of some numbers set, put together by Spark in words of 64 bits."""
    slot = F.col(column).bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    words = ids.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST({column} & 63 AS int)))").alias("bits")).toArrow()
    out = np.zeros(1 << SLOT_BITS - 6, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def _known(ids: DataFrame, column: str):
    """Whether a number may be one of ``ids``; a few others pass too."""
    bits = _slots(ids, column)

    @F.arrow_udf("boolean")
    def known(values: pa.Array) -> pa.Array:
        return pa.array(marked(values.to_numpy(), bits))

    return known


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows of ``docs`` with the bytes that are left once repeated strings are gone.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place of any text, the same text included; all copies go, the first
    one too, and overlapping copies count. Added columns: ``kept`` (binary, since a
    cut may fall inside a character), ``n_bytes`` before, ``n_removed`` and
    ``n_spans``, the number of gaps; columns with these names are replaced.

    A null text counts as empty. Texts shorter than ``length`` stay whole. Repeated
    rows are copies of each other. An empty table gives no rows. ``doc_id`` may be
    null or repeated. Strings and texts are told apart by hashes.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", text).alias("text_id"), text.alias("text"))
    grams = texts.select("text").mapInArrow(lambda b: _grams(b, length), "gram long, times long")
    again = stage(grams.groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1").select("gram"), "grams")
    bits = _slots(again, "gram")
    runs = stage(texts.mapInArrow(lambda b: _runs(b, length, bits), "text_id long, first long, last long, gram long, around long"), "runs")

    places = stage(runs.groupBy("gram", "around").agg(F.count("*").alias("times"), F.min(F.struct("text_id", "first", "last")).alias("one")), "places")
    unlike = places.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 AND least = 1").select("gram")
    edges = places.join(unlike, "gram", "left_semi").select("one.*")
    edges = stage(edges.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "edges")
    near = texts.where(_known(edges, "text_id")(F.col("text_id"))).join(edges, "text_id")
    singly = stage(near.mapInArrow(lambda b: _singly(b, length), "text_id long, first long, head long, tail int"), "strings")
    equal = stage(singly.groupBy("head", "tail").agg(F.count("*").alias("times")).where("times > 1").select("head", "tail"), "equal-strings")
    equal = singly.where(_known(equal, "head")(F.col("head"))).join(equal, ["head", "tail"], "left_semi")

    alone = places.where("times = 1").select("one.*", F.lit(-1).alias("sign"))
    found = runs.select("text_id", "first", "last", F.lit(1).alias("sign")).union(alone).union(
        equal.select("text_id", "first", F.col("first").alias("last"), F.lit(1)))
    found = found.groupBy("text_id").agg(F.collect_list(F.struct("first", "last", F.col("sign").cast("long").alias("sign"))).alias("runs"),
                                         F.sum(F.col("sign") * (F.col("last") - F.col("first") + 1)).alias("strings"))
    found = stage(found.where("strings > 0").drop("strings"), "repeats")
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    own = docs.select(F.struct(*(c for c in docs.columns if c not in added)).alias("row"), F.xxhash64("doc_id", text).alias("text_id"), text.alias("text"))
    own = own.withColumn("known", _known(found, "text_id")(F.col("text_id")))
    left = own.where("known").join(found, "text_id", "left").select("row", F.octet_length("text").alias("size"), _cut(length)(F.col("text"), F.col("runs")).alias("left"))
    whole = own.where("NOT known").select("row", F.octet_length("text").alias("size"), F.struct(F.col("text").cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_spans")))
    return left.union(whole).select("row.*", "left.kept", F.col("size").cast("long").alias("n_bytes"),
                                    (F.col("size") - F.octet_length("left.kept")).cast("long").alias("n_removed"), "left.n_spans")
