"""Ranking jobs: leaderboards, their overlap and totals, and the universe extract.

Each job takes ``(spark, data_dir)``, reads the tick tables of that folder
and returns its result as a DataFrame.  Jobs that publish a report or a
table write it under the session's shared folder (see
:func:`tapekit.session.output_path`) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapekit.operators import activity
from tapekit.session import output_path, stage
from tapekit.sources.sinks import read_back, sink_csv, sink_parquet
from tapekit.sources.tables import quotes, scan_csv, trades
from tapekit.schemas import SYMBOL, TOP_N

# Reference SQL (DuckDB) over views named after the tables.  The CTEs below
# are shared by several queries.
NORMALIZED_TICKS_SQL = """
tn AS (SELECT * REPLACE (upper(SYM_ROOT) AS SYM_ROOT, coalesce(SYM_SUFFIX, '') AS SYM_SUFFIX)
       FROM trade_ticks),
qn AS (SELECT * REPLACE (upper(SYM_ROOT) AS SYM_ROOT, coalesce(SYM_SUFFIX, '') AS SYM_SUFFIX)
       FROM quote_ticks),
trade_act AS (SELECT SYM_ROOT, SYM_SUFFIX, count(*)::BIGINT AS TRADES_ROWS,
                     coalesce(sum(SIZE), 0)::BIGINT AS TRADES_VOL
              FROM tn GROUP BY SYM_ROOT, SYM_SUFFIX),
quote_act AS (SELECT SYM_ROOT, SYM_SUFFIX, count(*)::BIGINT AS QUOTES_ROWS
              FROM qn GROUP BY SYM_ROOT, SYM_SUFFIX),
vol_board AS (SELECT * FROM trade_act
              ORDER BY TRADES_VOL DESC, SYM_ROOT, SYM_SUFFIX LIMIT 50),
quote_board AS (SELECT * FROM quote_act
                ORDER BY QUOTES_ROWS DESC, SYM_ROOT, SYM_SUFFIX LIMIT 50)"""

RANK_SYMBOLS_BY_VOLUME_SQL = "WITH" + NORMALIZED_TICKS_SQL + "\nSELECT * FROM vol_board"
RANK_SYMBOLS_BY_QUOTES_SQL = "WITH" + NORMALIZED_TICKS_SQL + "\nSELECT * FROM quote_board"
LEADERBOARD_TOTALS_SQL = "WITH" + NORMALIZED_TICKS_SQL + """
SELECT (SELECT coalesce(sum(TRADES_ROWS), 0)::BIGINT FROM vol_board) AS TOTAL_TRADE_ROWS,
       (SELECT coalesce(sum(QUOTES_ROWS), 0)::BIGINT FROM quote_board) AS TOTAL_QUOTE_ROWS"""
LEADERBOARD_OVERLAP_SQL = "WITH" + NORMALIZED_TICKS_SQL + """
SELECT v.SYM_ROOT, v.SYM_SUFFIX, v.TRADES_ROWS, v.TRADES_VOL, q.QUOTES_ROWS
FROM vol_board v JOIN quote_board q USING (SYM_ROOT, SYM_SUFFIX)"""
EXTRACT_UNIVERSE_SQL = "WITH" + NORMALIZED_TICKS_SQL + """,
kept AS (SELECT v.*, coalesce(q.QUOTES_ROWS, 0)::BIGINT AS QUOTES_ROWS, 14::BIGINT AS QUOTES_COLS
         FROM vol_board v LEFT JOIN quote_act q USING (SYM_ROOT, SYM_SUFFIX))
SELECT *, (SELECT sum(TRADES_ROWS) FROM kept)::BIGINT AS TRADES_ROWS_SAVED_TOTAL,
          (SELECT sum(QUOTES_ROWS) FROM kept)::BIGINT AS QUOTES_ROWS_SAVED_TOTAL
FROM kept"""
UNIVERSE_FROM_CSV_SQL = RANK_SYMBOLS_BY_VOLUME_SQL

BOARD_SCHEMA = T.StructType([
    T.StructField("SYM_ROOT", T.StringType()),
    T.StructField("SYM_SUFFIX", T.StringType()),
    T.StructField("TRADES_ROWS", T.LongType()),
    T.StructField("TRADES_VOL", T.LongType()),
])
QUOTE_BOARD_SCHEMA = T.StructType([
    T.StructField("SYM_ROOT", T.StringType()),
    T.StructField("SYM_SUFFIX", T.StringType()),
    T.StructField("QUOTES_ROWS", T.LongType()),
])


def _read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written board read back; CSV stores no empty-versus-null, and the
    written suffixes are normalised, so an absent suffix is ""."""
    return scan_csv(spark, path, schema).withColumn(
        "SYM_SUFFIX", F.coalesce(F.col("SYM_SUFFIX"), F.lit("")))


def _rank_order(count_col: str):
    return [F.col(count_col).desc(), F.col("SYM_ROOT").asc(), F.col("SYM_SUFFIX").asc()]


def rank_symbols_by_volume(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Top ``n`` symbols by traded shares, also written as a CSV report in rank order."""
    board = activity.top_symbols_by_volume(trades(spark, data_dir), n)
    path = output_path(spark, "rank_symbols_by_volume")
    sink_csv(board, path, _rank_order("TRADES_VOL"))
    return _read_report(spark, path, BOARD_SCHEMA)


def rank_symbols_by_quotes(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Top ``n`` symbols by quote updates, also written as a CSV report in rank order."""
    board = activity.top_symbols_by_quotes(quotes(spark, data_dir), n)
    path = output_path(spark, "rank_symbols_by_quotes")
    sink_csv(board, path, _rank_order("QUOTES_ROWS"))
    return _read_report(spark, path, QUOTE_BOARD_SCHEMA)


def leaderboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trade rows of the volume board and total quote rows of the quote board."""
    return activity.leaderboard_totals(activity.top_symbols_by_volume(trades(spark, data_dir)),
                                       activity.top_symbols_by_quotes(quotes(spark, data_dir)))


def leaderboard_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols leading both by traded volume and by quote count."""
    return activity.leaderboard_overlap(activity.top_symbols_by_volume(trades(spark, data_dir)),
                                        activity.top_symbols_by_quotes(quotes(spark, data_dir)))


def extract_universe(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Store the trades and quotes of the top-``n`` volume symbols and report
    what was kept per symbol.

    Writes ``trades/`` and ``quotes/`` (normalised symbols, partitioned by
    ``DATE``) and ``summary/`` (CSV ordered by ``TRADES_VOL`` descending).
    """
    t, q = trades(spark, data_dir), quotes(spark, data_dir)
    # The board (at most n rows) feeds three write jobs: compute it once.
    board = stage(activity.top_symbols_by_volume(t, n), "board")
    universe = activity.symbol_universe(board)
    out = output_path(spark, "extract_universe")
    # With the time in the key, a symbol's day is split. Clustering reads its input
    # twice, so the kept quotes are staged first and the large table is scanned once.
    order = [*SYMBOL, "TIME_M"]
    sink_parquet(activity.semi_join_universe(t, universe), f"{out}/trades", partition_by=["DATE"], cluster_by=order)
    kept_quotes = stage(activity.semi_join_universe(q, universe), "universe-quotes")
    sink_parquet(kept_quotes, f"{out}/quotes", partition_by=["DATE"], cluster_by=order)
    # Quote counts come from the kept quotes just written (two columns of the
    # subset), not from a second scan of the whole quote table.
    summary = activity.universe_summary(board, read_back(kept_quotes, f"{out}/quotes"))
    sink_csv(summary, f"{out}/summary", _rank_order("TRADES_VOL"))
    return summary


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a volume leaderboard CSV back as the symbol universe.

    CSV cannot tell an empty suffix from a missing one, so an absent suffix
    is read as "".  An empty universe is an error.
    """
    universe = _read_report(spark, path, BOARD_SCHEMA).dropDuplicates(SYMBOL)
    if universe.isEmpty():
        raise ValueError(f"the symbol universe read from {path} is empty")
    return universe


def universe_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the volume leaderboard as CSV and read it back as the universe."""
    path = output_path(spark, "universe_from_csv")
    sink_csv(activity.top_symbols_by_volume(trades(spark, data_dir)), path, _rank_order("TRADES_VOL"))
    return read_universe_csv(spark, path)
