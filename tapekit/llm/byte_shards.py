"""Even shards by histogram sort: find exact splitters by counting, then exchange the rows once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapekit.session import stage

LOW_BITS = 24
PROBES = 4096
BLOCK_BYTES = 512 << 20
#: Equal texts stay together up to this share of a part, or if they are this few.
WHOLE_SHARE, WHOLE_ROWS = 0.05, 4


def sort_key(text: Column, doc_id: Column) -> Column:
    """A 63-bit key that puts equal texts side by side and can still split a crowd of them."""
    group = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 25), LOW_BITS)
    return group + F.xxhash64(doc_id).bitwiseAND(F.lit((1 << LOW_BITS) - 1))


@dataclass
class Bracket:
    """Keys on both sides of one target, each with the exact bytes and rows below it."""

    target: float
    low: tuple[int, int, int] = (0, 0, 0)
    high: tuple[int, int, int] = field(default=(1 << 63, 0, 0))

    def nearest(self) -> tuple[int, int, int]:
        return min(self.low, self.high, key=lambda end: abs(end[1] - self.target))

    def settled(self, tolerance: float, whole: float) -> bool:
        n_bytes, n_rows = self.high[1] - self.low[1], self.high[2] - self.low[2]
        one_text = self.high[0] - self.low[0] == 1 << LOW_BITS
        return (abs(self.nearest()[1] - self.target) <= tolerance or n_rows <= 1 or self.high[0] - self.low[0] <= 1
                or one_text and (n_bytes <= whole or n_rows <= WHOLE_ROWS))

    def probes(self, count: int) -> Iterator[int]:
        """Keys inside the bracket, between groups of equal texts until only one group is left in it."""
        unit = 1 << LOW_BITS if self.high[0] - self.low[0] > 1 << LOW_BITS else 1
        step = max(1, (self.high[0] - self.low[0]) // unit // (count + 1))
        for i in range(1, count + 1):
            if (key := self.low[0] + i * step * unit) < self.high[0]:
                yield key


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe, and in all; a few numbers per task reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes, n_rows = (np.zeros(len(probes) + 1, np.int64) for _ in range(2))
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            n_bytes += np.bincount(at, batch.column(1).to_numpy(), len(n_bytes)).astype(np.int64)
            n_rows += np.bincount(at, minlength=len(n_rows))
        used = np.flatnonzero(n_rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n_bytes[used]), pa.array(n_rows[used])], ["at", "bytes", "rows"])

    counts = keys.mapInArrow(run, "at long, bytes long, rows long").groupBy("at").agg(F.sum("bytes"), F.sum("rows")).toPandas()
    totals = np.zeros((2, len(probes) + 1), np.int64)
    totals[:, counts["at"].to_numpy(np.int64)] = counts.iloc[:, 1:].to_numpy(np.int64).T
    return tuple(np.cumsum(totals, axis=1))


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int, int]]:
    """``parts - 1`` keys (with bytes and rows below) that cut ``keys(key, size)`` into parts of near equal bytes.

    Every pass counts below all probes at once and narrows each bracket, until
    a splitter misses its target by at most ``tolerance`` of a part or no row
    lies between the ends of its bracket.
    """
    n_bytes, n_rows = _below(keys, np.zeros(0, np.int64))
    total, rows = int(n_bytes[-1]), int(n_rows[-1])
    brackets = [Bracket(total * i / parts, high=(1 << 63, total, rows)) for i in range(1, parts)]
    allowed, whole = tolerance * total / parts, WHOLE_SHARE * total / parts
    while unsettled := [b for b in brackets if not b.settled(allowed, whole)]:
        probes = sorted({key for b in unsettled for key in b.probes(max(3, PROBES // len(unsettled)))})
        n_bytes, n_rows = _below(keys, np.array(probes, np.int64))
        known = list(zip(probes, n_bytes.tolist(), n_rows.tolist()))
        for b in unsettled:
            inside = [x for x in known if b.low[0] < x[0] < b.high[0]]
            b.low = max([b.low, *(x for x in inside if x[1] <= b.target)])
            b.high = min([b.high, *(x for x in inside if x[1] > b.target)])
    return [b.nearest() for b in brackets]


def shard_by_bytes(docs: DataFrame, size: Column, shards: int = 16, tolerance: float = 0.005) -> DataFrame:
    """Add ``shard`` and ``slot``: shards of near equal total ``size``, slots gapless from 0 within each.

    ``docs`` needs ``doc_id`` and ``text``; columns named ``shard`` and ``slot``
    are replaced. Rows are ordered by a hash of their text, so equal texts meet
    in one shard unless they are more than a few and fill so much of a shard that
    its end has to fall among them. Null texts and ids are values like others, exact repeats of a row
    stay separate rows. With fewer documents than shards some shards are empty.

    Large shards are cut into blocks of about ``BLOCK_BYTES``, so no task sorts
    a whole shard; the counts below each block give its first slot.
    """
    key = sort_key(F.coalesce(F.col("text"), F.lit("")), F.col("doc_id"))
    keys = stage(docs.select(key.alias("key"), size.cast("long").alias("size")), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    blocks = min(4096, max(1, -(-total // shards // BLOCK_BYTES)))
    ends = find_splitters(keys, shards * blocks, min(tolerance * blocks, 0.5))  # a share of a block
    starts = np.array([0, *(x[2] for x in ends)])
    cuts = np.array([min(x[0], (1 << 63) - 1) for x in ends], np.int64)

    @F.pandas_udf("block int, shard int, first long")
    def place(keys: pd.Series) -> pd.DataFrame:
        block = np.searchsorted(cuts, keys.to_numpy(), "right")
        shard = block // blocks
        return pd.DataFrame({"block": block.astype(np.int32), "shard": shard.astype(np.int32),
                             "first": starts[block] - starts[shard * blocks]})

    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key")).withColumn("place", place("key"))
    order = Window.partitionBy("place.block").orderBy("key", "row.doc_id")
    return rows.withColumn("number", F.row_number().over(order)).select(
        *(F.col("row")[c].alias(c) for c in kept), "place.shard", (F.col("place.first") + F.col("number") - 1).alias("slot"))
