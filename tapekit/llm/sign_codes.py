"""Hard negatives for contrastive training, found exactly with the help of one-bit codes.

Every vector is rotated at random and kept as the signs of its components, with
its inner product with the unit vector of those signs (``align``). What the signs
miss is coded in the same way a few times over; ``rest`` is the length of what is
missing in the end. An anchor's inner product with signs is a matter of counting
bits, and by Cauchy-Schwarz the missing part can't move the true score further
than the product of two lengths. Vectors whose interval can't reach the wanted
scores are passed over; the others are scored in whole numbers, so the result is
that of comparing everything.

Vectors lie in blocks of bounded size, sorted by label, and their codes describe
how they differ from the middle of their block. Anchors visit the blocks in
groups, so a task holds one block and one group whatever the sizes of tables and
labels. The work is that of the anchors against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapekit.session import stage

BLOCK_ROWS = 8192
GROUP_ROWS = 2048
#: Bits to which a rotated anchor is rounded for counting; the rounding widens the intervals.
PLANES = 6
#: Codes of a vector, each of what the ones before it miss. One leaves six tenths of the length, four a sixth.
CODES = 4
#: Rows scored first, to know what the others have to beat.
PROBE = 64
_AT_ONCE = 1 << 20
_EXACT = 2.0**53


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score clearly lower.

    ``vectors`` holds ``vec_id`` (long), ``label`` and ``vector`` (whole numbers);
    ``anchors`` tells which rows are anchors. Scores are inner products; higher
    ones come first, ties go to the smaller id. Positives are the first other
    rows of the anchor's label. A negative's score lies between ``least`` and
    ``most`` percent of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part. Shorter vectors
    count as if zeros followed. Of rows with one id, the one with the smallest
    label and vector counts. Scores must fit into 63 bits. Anchors without
    positives or negatives, and empty tables, give no rows. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("vector").cast("array<bigint>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    rows = stage(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((width or 1, width or 1)))[0]
    ranged = rows.drop("anchor").repartitionByRange(max(1, -(-n // BLOCK_ROWS)), "label", "vec_id").withColumn("block", F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, *T.StructType.fromDDL("code binary, align array<double>, rest double").fields])
    coded = stage(ranged.mapInArrow(lambda batches: _encode(batches, turn), schema), "codes")
    groups = max(1, -(-n_anchors // GROUP_ROWS))
    asking = rows.where("anchor").select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))
    held = coded.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    everything = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score")))
    near = asking.withColumn("bands", everything).join(coded.select("label", F.col("block").alias("visits")).distinct(), "label")
    found = _visit(held, near, turn, positives, lambda score: (-(2**63), 2**63 - 1), True)
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id"))).where(F.col("rank") <= positives)
    bands = stage(first.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("bands")), "positives")

    last = coded.agg(F.max("block")).first()[0] or 0
    everywhere = asking.join(bands.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("visits", F.explode(F.sequence(F.lit(0), F.lit(last))))
    found = _visit(held, everywhere, turn, negatives, lambda score: (-(-least * score // 100), most * score // 100), False)
    order = Window.partitionBy("anchor_id", "band_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", F.col("band_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("band_score").alias("positive_score"), F.col("score").alias("negative_score"))


def _visit(held: DataFrame, asking: DataFrame, turn: np.ndarray, k: int, band, same_label: bool) -> DataFrame:
    """Let groups of anchors search blocks; each returns its best ``k`` for every band of scores."""
    return asking.groupBy("visits", "group").cogroup(held.groupBy("block", "group")).applyInArrow(
        lambda anchors, vectors: _search(vectors, anchors, turn, k, band, same_label),
        "anchor_id long, band_id long, band_score long, found_id long, score long")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _middle(vectors: np.ndarray) -> np.ndarray:
    """The mean of a block in whole numbers, so that every reader gets the same."""
    return vectors.sum(0) // max(1, len(vectors))


def _encode(batches: Iterator[pa.RecordBatch], turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Codes of the vectors of one partition, which is one block."""
    if not (parts := [b for b in batches if b.num_rows]):
        return
    table = pa.Table.from_batches(parts)
    vectors = _matrix(table["vector"], len(turn))
    left = (vectors - _middle(vectors)) @ turn
    codes, align = [], []
    for _ in range(CODES):
        signs = np.where(left >= 0, 1.0, -1.0)
        codes.append(np.packbits(left >= 0, axis=1))
        align.append(np.abs(left).mean(1) * np.sqrt(len(turn)))
        left = left - signs * np.abs(left).mean(1, keepdims=True)
    table = table.append_column("code", pa.array([c.tobytes() for c in np.hstack(codes)], pa.binary()))
    table = table.append_column("align", pa.array(list(np.stack(align, 1)), pa.list_(pa.float64())))
    yield from table.append_column("rest", pa.array(np.sqrt((left**2).sum(1)))).to_batches()


def _words(bits: np.ndarray) -> np.ndarray:
    """Packed bytes as 64-bit words along the last axis."""
    return np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 8)]).view(np.uint64)


def _estimates(anchors: np.ndarray, middle: np.ndarray, codes: np.ndarray, align: np.ndarray, rest: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated scores of all anchors with all vectors, and how far they can be off."""
    root = np.sqrt(len(turn))
    turned = anchors @ turn
    low = turned.min(1, keepdims=True)
    step = np.maximum(turned.max(1, keepdims=True) - low, 1e-9) / (2**PLANES - 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    off = np.abs(turned - low - step * levels).sum(1, keepdims=True) / root
    planes = [_words(np.packbits(levels >> bit & 1, axis=1)) for bit in range(PLANES)]
    length = np.sqrt((turned**2).sum(1, keepdims=True))
    scores = np.repeat((anchors @ middle)[:, None], len(rest), 1)
    for code, share in zip(codes.swapaxes(0, 1), align.T):
        counted = np.zeros(scores.shape, np.uint32)
        for bit, plane in enumerate(planes):
            for word in range(code.shape[1]):
                counted += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.uint32) << np.uint32(bit + 1)
        plus = 2.0 * np.bitwise_count(code).sum(1) - len(turn)
        scores += (low * plus + step * (counted - levels.sum(1, keepdims=True, dtype=float))) * (share / root)
    slack = 1 + 1e-9 * length * (align.sum(1) + rest + np.sqrt(middle @ middle))
    return scores, off * align.sum(1) + length * rest + slack


def _search(vectors: pa.Table, anchors: pa.Table, turn: np.ndarray, k: int, band, same_label: bool) -> pa.Table:
    out: list[tuple[int, int | None, int | None, int, int]] = []
    if vectors.num_rows and anchors.num_rows:
        held, asking = _matrix(vectors["vector"], len(turn)), _matrix(anchors["vector"], len(turn))
        ids, own = vectors["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        names = vectors["label"].combine_chunks().dictionary_encode()
        label_of = {name: i for i, name in enumerate(names.dictionary.to_pylist())}
        labels = names.indices.to_numpy()
        codes = _words(np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(held), CODES, -1))
        align, rest = vectors["align"].combine_chunks().flatten().to_numpy().reshape(len(held), CODES), vectors["rest"].to_numpy()
        # Sums of whole numbers below 2**53 are exact in floating point, in any order.
        kind = np.float64 if float(np.abs(held).max()) * float(np.abs(asking).sum(1).max()) < _EXACT else np.int64
        held_exact, bands = held.astype(kind), anchors["bands"].to_pylist()
        middle = _middle(held).astype(float)
        names_asked, rows = anchors["label"].to_pylist(), max(1, _AT_ONCE // len(held))
        for start in range(0, len(asking), rows):
            some = asking[start : start + rows]
            guess, half = _estimates(some.astype(float), middle, codes, align, rest, turn)
            for i, anchor in enumerate(some.astype(kind), start):
                low, high = guess[i - start] - half[i - start], guess[i - start] + half[i - start]
                fits = (labels == label_of.get(names_asked[i], -1)) == same_label
                fits &= ids != own[i]
                for b in bands[i]:
                    least, most = band(b["score"])
                    at = np.flatnonzero(fits & (high >= least) & (low <= most))
                    if len(at) > PROBE:
                        likely = guess[i - start][at]
                        first = at[np.argpartition(np.where(likely <= most, -likely, np.inf), PROBE)[:PROBE]]
                        scores = (held_exact[first] @ anchor).astype(np.int64)
                        scores = scores[(scores >= least) & (scores <= most)]
                        if len(scores) >= k:
                            at = at[high[at] >= np.partition(scores, len(scores) - k)[len(scores) - k]]
                    scores = (held_exact[at] @ anchor).astype(np.int64)
                    good = (scores >= least) & (scores <= most)
                    at, scores = at[good], scores[good]
                    for j in np.lexsort((ids[at], -scores))[:k]:
                        out.append((int(own[i]), b["id"], b["score"], int(ids[at[j]]), int(scores[j])))
    columns = list(zip(*out)) or [()] * 5
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "band_id", "band_score", "found_id", "score"), columns)})
