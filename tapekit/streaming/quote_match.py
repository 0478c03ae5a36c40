"""Streaming trade-to-quote matching, recomputed incrementally per time bucket.

Trades and quotes arrive as two file streams, unioned into one tagged
stream.  Each micro-batch

1. lands its trades and quotes in two Parquet tables, in a ``batch_id=N``
   folder that a replay of the batch replaces;
2. finds the ``(symbol, bucket)`` keys the batch can change: a trade's own
   bucket, and for a quote every bucket within the tolerance after it;
3. recomputes the as-of match of just those keys from everything landed so
   far, and writes it as that batch's version of those keys.

The result keeps, per key, the latest version.  A quote that arrives after
its trade therefore still counts, nothing is repeated after a restart, and
each batch touches only the buckets it changed instead of the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapekit.functions.clock import event_micros
from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.matching import match_trades_to_quotes
from tapekit.plans.matching import QUOTE_AT_TRADE_SQL
from tapekit.schemas import (MERGED_COLUMNS, QUOTE_COLUMNS, QUOTE_SCHEMA, SYMBOL,
                             TOLERANCE_US, TRADE_COLUMNS, TRADE_SCHEMA)
from tapekit.session import scratch_path
from tapekit.sources.tables import quotes, trades
from tapekit.streaming.runner import BATCH, file_stream, read_latest, run_until_drained, write_files

BUCKET_US = 300_000_000
_KIND = "__kind"
_KEY = [*SYMBOL, "__bucket"]


def _bucket(us):
    return us - F.pmod(us, F.lit(BUCKET_US).cast("long"))


class IncrementalQuoteMatch:
    """The ``foreachBatch`` handler keeping the matched table up to date."""

    def __init__(self, root: str, tolerance_us: int = TOLERANCE_US):
        self.root = root
        self.tolerance_us = tolerance_us
        self.trades_path = f"{root}/landed_trades"
        self.quotes_path = f"{root}/landed_quotes"
        self.matches_path = f"{root}/matches"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds two landing writes, the touched keys and the day
        # list; cached once, its files are read once.  A lost executor's
        # blocks are recomputed from the source files.
        batch = batch.persist()
        new_trades = batch.where(F.col(_KIND) == "trade").select(*TRADE_COLUMNS)
        new_quotes = batch.where(F.col(_KIND) == "quote").select(*QUOTE_COLUMNS)
        # Landed rows are laid out by batch, then day: a replayed batch
        # replaces its own folder, and later batches read only the days they touch.
        new_trades.write.mode("overwrite").partitionBy("DATE").parquet(
            f"{self.trades_path}/{BATCH}={batch_id}")
        new_quotes.write.mode("overwrite").partitionBy("DATE").parquet(
            f"{self.quotes_path}/{BATCH}={batch_id}")

        t_keys = normalize_symbols(new_trades.select(*SYMBOL, "DATE", "TIME_M")).select(
            *SYMBOL, _bucket(event_micros()).alias("__bucket"))
        q_us = event_micros()
        q_keys = normalize_symbols(new_quotes.select(*SYMBOL, "DATE", "TIME_M")).select(
            *SYMBOL, F.explode(F.sequence(_bucket(q_us), _bucket(q_us + F.lit(self.tolerance_us)),
                                          F.lit(BUCKET_US).cast("long"))).alias("__bucket"))
        touched = t_keys.unionByName(q_keys).dropna().distinct().cache()
        # The days a batch can change: those of its rows and, for a quote
        # near midnight, the next one.  A handful of dates per batch.
        days = sorted({r.DATE for r in new_trades.select("DATE").union(new_quotes.select("DATE"))
                       .union(new_quotes.select(F.date_add("DATE", 1))).distinct().collect()
                       if r.DATE is not None})
        landed_t = self._landed(spark, self.trades_path, TRADE_SCHEMA, days)
        landed_q = self._landed(spark, self.quotes_path, QUOTE_SCHEMA,
                                sorted(set(days) | {d - dt.timedelta(days=1) for d in days}))
        t = (normalize_symbols(landed_t).withColumn("__bucket", _bucket(event_micros()))
             .join(touched, _KEY, "left_semi"))
        # Quotes of a touched bucket and of the bucket before it can match.
        before = touched.withColumn("__bucket", F.col("__bucket") - F.lit(BUCKET_US))
        q = (normalize_symbols(landed_q).withColumn("__bucket", _bucket(event_micros()))
             .join(touched.unionByName(before).distinct(), _KEY, "left_semi").drop("__bucket"))
        matched = match_trades_to_quotes(t.drop("__bucket"), q, tolerance_us=self.tolerance_us,
                                         hourly=False)
        matched = matched.withColumn("__bucket", _bucket(event_micros()))
        matched.write.mode("overwrite").parquet(f"{self.matches_path}/{BATCH}={batch_id}")
        touched.unpersist()
        batch.unpersist()

    @staticmethod
    def _landed(spark: SparkSession, path: str, schema, days) -> DataFrame:
        """Landed rows of ``days``; the day filter prunes partitions at the scan."""
        with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        rows = spark.read.schema(with_batch).option("basePath", path).parquet(path)
        return rows.where(F.col("DATE").isin(days)).select(*schema.fieldNames())

    def result(self, spark: SparkSession) -> DataFrame:
        """Every landed trade once, with its latest match."""
        return read_latest(spark, self.matches_path, _KEY).select(*MERGED_COLUMNS)


def tagged_tick_stream(spark: SparkSession, trades_dir: str, quotes_dir: str,
                       trade_files: int = 1, quote_files: int = 1) -> DataFrame:
    """One stream of trades and quotes, tagged by kind, with so many files of each per batch."""
    t = file_stream(spark, trades_dir, TRADE_SCHEMA, trade_files).withColumn(_KIND, F.lit("trade"))
    q = file_stream(spark, quotes_dir, QUOTE_SCHEMA, quote_files).withColumn(_KIND, F.lit("quote"))
    return t.unionByName(q, allowMissingColumns=True)


def streaming_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed trades to the latest quote at most 1 s old while trades
    and quotes stream in, in file order and in two deliveries with a restart
    between; the final table equals the batch match of all trades."""
    root = scratch_path(spark, "stream_match")
    t_in, q_in, checkpoint = f"{root}/trades_in", f"{root}/quotes_in", f"{root}/checkpoint"
    handler = IncrementalQuoteMatch(f"{root}/state")
    order = F.monotonically_increasing_id()
    t = trades(spark, data_dir).select(*TRADE_COLUMNS).withColumn("__pos", order)
    q = quotes(spark, data_dir).select(*QUOTE_COLUMNS).withColumn("__pos", order)
    # Two deliveries in file order: the first half of each table, then the
    # rest (where the late reports sit).
    t_cut = t.approxQuantile("__pos", [0.5], 0.01)[0]
    q_cut = q.approxQuantile("__pos", [0.5], 0.01)[0]
    for t_part, q_part in ((t.where(F.col("__pos") <= t_cut), q.where(F.col("__pos") <= q_cut)),
                           (t.where(F.col("__pos") > t_cut), q.where(F.col("__pos") > q_cut))):
        trade_files = write_files(t_part, t_in, n_files=2, order_by=["__pos"])
        quote_files = write_files(q_part, q_in, n_files=4, order_by=["__pos"])
        stream = tagged_tick_stream(spark, t_in, q_in, trade_files, quote_files)
        run_until_drained(stream, checkpoint=checkpoint, foreach_batch=handler, output_mode="append")
    return handler.result(spark)


# The final table equals the batch match of every trade.
STREAMING_QUOTE_MATCH_SQL = QUOTE_AT_TRADE_SQL
