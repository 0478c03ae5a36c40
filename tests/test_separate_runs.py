"""Results of one run stay apart from those of others, and symbols reach CSV files unchanged."""

import os

from pyspark.sql import functions as F

from tapekit.functions.clock import strict_time_micros
from tapekit.plans import leaderboards
from tapekit.sources.sinks import sink_csv_per_key


def _folder(spark, tmp_path, roots):
    """Made-up trades, one per root."""
    rows = spark.createDataFrame([(r, None, 100 + i) for i, r in enumerate(roots)], "SYM_ROOT string, SYM_SUFFIX string, SIZE long")
    rows.write.parquet(str(tmp_path / "trade_ticks.parquet"))
    return str(tmp_path)


def test_leaderboards_keep_spaces_of_symbols(spark, tmp_path):
    folder = _folder(spark, tmp_path, [" AA", "AA", "B "])
    board = leaderboards.rank_symbols_by_volume(spark, folder)
    again = leaderboards.rank_symbols_by_volume(spark, folder)
    assert {r.SYM_ROOT for r in board.collect()} == {" AA", "AA", "B "} == {r.SYM_ROOT for r in again.collect()}
    assert leaderboards.universe_from_csv(spark, folder).count() == 3


def test_files_per_key_name_their_key(spark, tmp_path):
    sink_csv_per_key(spark.createDataFrame([("AA", 1), ("B", 2)], "TICKER string, n int"), str(tmp_path / "out"), "TICKER")
    assert {tuple(r) for r in spark.read.csv(str(tmp_path / "out" / "OF_TICKER=AA"), header=True).collect()} == {("AA", "1")}


def test_strict_times_take_no_line_break(spark):
    times = spark.createDataFrame([("09:30:00",), ("09:30:00\n",)], "t string").select(strict_time_micros(F.col("t")).alias("us"))
    assert [r.us for r in times.collect()] == [34_200_000_000, None]
