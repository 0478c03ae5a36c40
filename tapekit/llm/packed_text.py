"""Word and shingle hashes of many texts at once, with NumPy over Arrow string buffers.

A block is a run of rows whose texts lie back to back in one UTF-8 buffer.
Everything here works on a whole block with array operations, so the cost per
byte stays small without any per-word Python code. Blocks are cut by size, so
memory is bounded by the block size or, beyond it, by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Anything but digits, lower-case letters and non-ASCII characters.
NOT_WORD = np.zeros(256, bool)
NOT_WORD[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser), wrapping on overflow."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class Block:
    """Texts of consecutive rows: ``data`` holds the bytes, ``bounds`` the n + 1 offsets."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.bounds = offsets - offsets[0]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)

    def lower(self) -> Block:
        """Lower-case A-Z in place of a copy of the bytes."""
        self.data = _LOWER[self.data]
        return self


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start), Block(texts.slice(start, stop - start))
        start = stop


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd constant and of its inverse modulo 2**64, for positions up to ``n``."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_ODD, _ODD_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def words(block: Block, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets of all maximal runs of non-separator bytes, and word counts up to each row."""
    inside = ~separator[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, block.bounds)


class SpanHashes:
    """64-bit hashes of any spans of a block's bytes; equal bytes give equal hashes in every block."""

    def __init__(self, block: Block):
        up, self.down = _power_tables(len(block.data))
        self.total = np.zeros(len(block.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[block.data] * up[: len(block.data)], out=self.total[1:])

    def plain(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """As calling the object, but only the upper bits are well scrambled."""
        return (self.total[ends] - self.total[starts]) * self.down[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.plain(starts, ends))


def span_hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes of each span."""
    return SpanHashes(block)(starts, ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per row, sorted within the row, and the row bounds.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    counts = np.diff(bounds)
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    row = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][row] - np.arange(len(hashes))
    factor = np.uint64(1)
    for i in range(size):
        total += np.where(left > i, padded[i : i + len(hashes)], np.uint64(0)) * factor
        factor = np.uint64((int(factor) * int(_ODD)) % (1 << 64))
    first = np.zeros(len(hashes), bool)
    first[bounds[:-1][counts > 0]] = True
    keep = (left >= size) | first
    found, row = mix(total + np.minimum(left, size).astype(np.uint64))[keep], row[keep]
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    found, row = found[new], row[new]
    return found, np.searchsorted(row, np.arange(len(counts) + 1))
