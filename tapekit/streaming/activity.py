"""Streaming trade activity: running counts per symbol and hourly volume.

Both are stateful aggregations in ``update`` mode: each micro-batch emits
the keys it changed, written to a keyed batch table (see
:mod:`tapekit.streaming.runner`).  No watermark is set, because late
reports must still count in their own window; the state therefore holds
one row per symbol (or ticker-hour) seen, bounded by the key space rather
than by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.clock import event_ts
from tapekit.functions.symbols import normalize_symbols, ticker_of
from tapekit.schemas import SYMBOL, TRADE_COLUMNS, TRADE_SCHEMA
from tapekit.session import scratch_path
from tapekit.sources.tables import trades
from tapekit.streaming.runner import (batch_writer, file_stream, read_latest,
                                      run_until_drained, write_files)


def running_trade_activity(trade_stream: DataFrame) -> DataFrame:
    """Running ``TRADES_ROWS`` and ``TRADES_VOL`` per normalised symbol."""
    return (normalize_symbols(trade_stream.select("SYM_ROOT", "SYM_SUFFIX", "SIZE"))
            .groupBy(*SYMBOL)
            .agg(F.count(F.lit(1)).alias("TRADES_ROWS"),
                 F.coalesce(F.sum("SIZE"), F.lit(0)).cast("long").alias("TRADES_VOL")))


def hourly_volume(trade_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Traded shares per ticker in one-hour event-time windows.

    With ``watermark`` (e.g. ``"2 days"``) state is dropped once a window
    is that far behind and later rows for it are ignored; without one every
    late row counts.
    """
    s = trade_stream.withColumn("TS", event_ts())
    if watermark:
        s = s.withWatermark("TS", watermark)
    return (s.groupBy(ticker_of("SYM_ROOT").alias("TICKER"), F.window("TS", "1 hour"))
            .agg(F.count(F.lit(1)).alias("TRADES"),
                 F.coalesce(F.sum("SIZE"), F.lit(0)).cast("long").alias("VOLUME"))
            .select("TICKER", F.col("window.start").alias("WINDOW_START"), "TRADES", "VOLUME"))


def _replay_in_two_waves(spark: SparkSession, data_dir: str, build, keys, name: str,
                         in_file_order: bool = False) -> DataFrame:
    """Deliver the trade table as files in two waves and run the stream after
    each; the second run restarts from the first run's checkpoint.

    Waves are a random half each, or with ``in_file_order`` the first and
    second half of the table in file order, so rows reported late (at the
    end of the table) arrive after the rest of their hour.
    """
    root = scratch_path(spark, name)
    incoming, checkpoint, table = f"{root}/incoming", f"{root}/checkpoint", f"{root}/table"
    src = trades(spark, data_dir).select(*TRADE_COLUMNS)
    if in_file_order:
        src = src.withColumn("__pos", F.monotonically_increasing_id())
        cut = src.approxQuantile("__pos", [0.5], 0.01)[0]
        waves = (src.where(F.col("__pos") <= cut), src.where(F.col("__pos") > cut))
        order = ["__pos"]
    else:
        waves = tuple(src.randomSplit([0.5, 0.5], seed=7))
        order = []
    for wave in waves:
        per_batch = write_files(wave, incoming, n_files=4, order_by=order)
        stream = build(file_stream(spark, incoming, TRADE_SCHEMA, per_batch))
        run_until_drained(stream, checkpoint=checkpoint, foreach_batch=batch_writer(table))
    return read_latest(spark, table, keys)


def streaming_trade_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trade count and traded shares per symbol over a trade stream;
    the final table equals the batch activity counts."""
    out = _replay_in_two_waves(spark, data_dir, running_trade_activity, SYMBOL, "stream_activity")
    return out.select(*SYMBOL, "TRADES_ROWS", "TRADES_VOL")


def streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, traded shares in one-hour event-time windows over a trade
    stream whose late reports arrive last."""
    out = _replay_in_two_waves(spark, data_dir, hourly_volume, ["TICKER", "WINDOW_START"],
                               "stream_hourly", in_file_order=True)
    return out.select("TICKER", "WINDOW_START", "TRADES", "VOLUME")


# Reference SQL (DuckDB): the final tables equal these batch results.
STREAMING_TRADE_ACTIVITY_SQL = """
SELECT upper(SYM_ROOT) AS SYM_ROOT, coalesce(SYM_SUFFIX, '') AS SYM_SUFFIX, count(*)::BIGINT AS TRADES_ROWS,
       coalesce(sum(SIZE), 0)::BIGINT AS TRADES_VOL FROM trade_ticks GROUP BY 1, 2"""

STREAMING_HOURLY_VOLUME_SQL = """
SELECT upper(SYM_ROOT) AS TICKER,
       CAST(DATE AS TIMESTAMP) + to_microseconds((TIME_M // 3600000000) * 3600000000) AS WINDOW_START,
       count(*)::BIGINT AS TRADES, coalesce(sum(SIZE), 0)::BIGINT AS VOLUME
FROM trade_ticks GROUP BY 1, 2"""
