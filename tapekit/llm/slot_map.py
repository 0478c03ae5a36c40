"""A bit map of fixed size that tells cheaply which values a join can't need."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 24


def slot_map(values: DataFrame, column: str) -> np.ndarray:
    """2 MB with one bit set for every whole number in ``column``, whatever their number.

    Different numbers can share a slot, so a map only saves work: rows that pass
    still have to be joined with the values.
    """
    used = values.where(F.col(column).isNotNull()).select(
        F.col(column).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).alias("slot")).distinct().toPandas()
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[used["slot"].to_numpy(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def marked(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of some 64-bit integers have their slot set."""
    slot = values.view(np.uint64) & np.uint64((1 << SLOT_BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
