"""Price bars: irregular trades summed up in steps of equal length, without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapekit.functions.clock import event_ts
from tapekit.functions.symbols import normalize_symbols
from tapekit.schemas import SYMBOL

MINUTE_US = 60_000_000


def price_bars(trades: DataFrame, width_us: int = MINUTE_US) -> DataFrame:
    """One bar per symbol, day and step of the clock, from the day's first traded step to its last.

    Trades without a price, date or time are left out. A step without trades
    repeats the close before it and has no volume. First and last go by time,
    sequence number (null lowest) and price. Trades are summed up before they are
    shuffled, and gaps are filled from the bars alone, of which a day has few.
    """
    t = normalize_symbols(trades.select(*SYMBOL, "DATE", "TIME_M", "TR_SEQNUM", "PRICE", "SIZE"))
    t = t.where("PRICE IS NOT NULL AND NOT isnan(PRICE) AND DATE IS NOT NULL AND TIME_M IS NOT NULL")
    at = F.struct("TIME_M", "TR_SEQNUM", "PRICE")
    bars = t.groupBy(*SYMBOL, "DATE", F.floor(F.col("TIME_M") / width_us).alias("STEP")).agg(
        F.min(at)["PRICE"].alias("OPEN"), F.max("PRICE").alias("HIGH"), F.min("PRICE").alias("LOW"), F.max(at)["PRICE"].alias("CLOSE"),
        F.count("*").alias("TRADES"), F.coalesce(F.sum("SIZE"), F.lit(0)).alias("VOLUME"))
    after = F.lead("STEP").over(Window.partitionBy(*SYMBOL, "DATE").orderBy("STEP"))
    steps = bars.withColumn("AFTER", F.coalesce(after, F.col("STEP") + 1)).select(
        "*", F.explode(F.sequence("STEP", F.col("AFTER") - 1)).alias("NOW"))
    traded = F.col("NOW") == F.col("STEP")
    return steps.select(
        *SYMBOL, "DATE", event_ts("DATE", F.col("NOW") * width_us).alias("MINUTE_START"),
        *(F.when(traded, F.col(c)).otherwise(F.col("CLOSE")).alias(c) for c in ("OPEN", "HIGH", "LOW", "CLOSE")),
        *(F.when(traded, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("TRADES", "VOLUME")))
