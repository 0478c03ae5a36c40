"""Which trade reports to keep for research, and why the others go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapekit.schemas import TRADE_COLUMNS

REASONS = ("REPEAT", "CORRECTED", "UNUSABLE")


def judge_trades(trades: DataFrame) -> DataFrame:
    """Every row of ``trades`` with ``REMOVED``, the first reason against it, or null if it stays.

    ``REPEAT``: another row equals it in all columns, nulls included; one copy is
    not a repeat. ``CORRECTED``: its correction code isn't ``00``. ``UNUSABLE``:
    price or size is missing, not a number or not above 0. Equal rows are counted
    before the shuffle, so a row repeated very often is never gathered.
    """
    counted = trades.select(*TRADE_COLUMNS).groupBy(*TRADE_COLUMNS).agg(F.count("*").alias("COPIES"))
    usable = F.coalesce((F.col("PRICE") > 0) & ~F.isnan("PRICE") & (F.col("SIZE") > 0), F.lit(False))
    own = F.when(~F.col("TR_CORR").eqNullSafe("00"), F.lit(REASONS[1])).when(~usable, F.lit(REASONS[2]))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "COPIES")).alias("COPY")
    return counted.select(*TRADE_COLUMNS, copies).select(*TRADE_COLUMNS, F.when(F.col("COPY") > 1, F.lit(REASONS[0])).otherwise(own).alias("REMOVED"))
