"""Quote-derived prices: mid, spread and top-of-book depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote_feature_columns(bid: str = "BID", ask: str = "ASK",
                          bidsiz: str = "BIDSIZ", asksiz: str = "ASKSIZ") -> dict:
    """``MID``, ``SPREAD`` and ``DEPTH_TOB`` exactly as written, even for
    zero-priced or crossed quotes."""
    return {
        "MID": (F.col(bid) + F.col(ask)) / F.lit(2.0),
        "SPREAD": F.col(ask) - F.col(bid),
        "DEPTH_TOB": F.col(bidsiz) + F.col(asksiz),
    }


def quote_features(quotes: DataFrame) -> DataFrame:
    """Add ``MID = (BID+ASK)/2``, ``SPREAD = ASK-BID`` and ``DEPTH_TOB = BIDSIZ+ASKSIZ``."""
    return quotes.withColumns(quote_feature_columns())
