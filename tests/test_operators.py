"""Small operators on hand-made rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tapekit.plans import activity as activity_jobs
from tapekit.functions.clock import event_ts, strict_date, strict_time_micros, time_parts
from tapekit.functions.symbols import census_symbols, normalize_symbols, symbol_label
from tapekit.operators.conform import reconcile_row_counts
from tapekit.operators.measures import (arrival_mid, forward_mid, liquidity_stats, metric_distribution,
                                        microstructure_summary, vwap)
from tapekit.operators.activity import semi_join_universe, symbol_universe, top_symbols_by_volume
from tapekit.operators.selection import count_by_stage, filter_tickers, null_count_by_stage, trades_for_quotes, union_results


def test_symbol_forms(spark):
    df = spark.createDataFrame([(" aa ", None), ("bb", "b"), ("CC", "")], "SYM_ROOT string, SYM_SUFFIX string")
    assert [tuple(r) for r in normalize_symbols(df).collect()] == [(" AA ", ""), ("BB", "b"), ("CC", "")]
    assert [tuple(r) for r in census_symbols(df).collect()] == [("AA", ""), ("BB", "B"), ("CC", "")]
    labels = normalize_symbols(df).select(symbol_label().alias("L")).collect()
    assert [r.L for r in labels] == [" AA ", "BB_b", "CC"]
    assert filter_tickers(df, ["bb"]).count() == 1


def test_time_parts_and_event_time(spark):
    t = ((13 * 60 + 7) * 60 + 59) * 1_000_000 + 42
    df = spark.createDataFrame([(dt.date(2024, 3, 15), t)], "DATE date, TIME_M long")
    r = df.select(*[c.alias(k) for k, c in time_parts().items()], event_ts().alias("TS")).first()
    assert (r.HOUR, r.MINUTE, r.SECOND, r.MICROSECOND) == (13, 7, 59, 42)
    assert r.TS == dt.datetime(2024, 3, 15, 13, 7, 59, 42)


def test_strict_text_forms(spark):
    # Made-up date and time texts, good and bad.
    rows = [("2024-02-29", "23:59:59.9999999"), ("2023-02-29", "7:00:00"), ("2024-3-01", "12:60:00"),
            ("２０２４-01-01", "12:00:00."), ("2024-01-01", "00:00:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(strict_date("d").alias("D"), strict_time_micros("t").alias("T")).collect()
    assert got[0].D == dt.date(2024, 2, 29) and got[0].T == 86_399_999_999
    assert all(r.D is None for r in got[1:4]) and all(r.T is None for r in got[1:4])
    assert got[4].T == 0


def test_counts_and_unions(spark):
    a = spark.createDataFrame([(1,), (None,)], "x long")
    b = spark.createDataFrame([(2,)], "x long")
    stages = {r.STAGE: (r.ROWS, r.NULL_x) for r in count_by_stage([("a", a), ("b", b)], "x").collect()}
    assert stages == {"a": (2, 1), "b": (1, 0)}
    assert union_results(a, b, a).count() == 5
    r = reconcile_row_counts(union_results(a, b), a.where(F.col("x").isNotNull())).first()
    assert (r.ROWS_IN, r.ROWS_OUT, r.DIFF) == (3, 1, -2)


def test_summary_aggregations(spark):
    cols = ("SYM_ROOT string, PRICE double, SIZE long, SPREAD double, DEPTH_TOB long, "
            "IS_BPS double, MI_BPS double, MR_BPS double")
    rows = [("A", 10.0, 100, 0.02, 500, 1.0, 0.0, -2.0), ("A", 12.0, 300, 0.04, 700, 3.0, 0.0, 4.0),
            ("A", None, 50, 0.06, 900, None, None, None),
            ("B", 5.0, None, 0.01, 10, 2.0, 0.0, 1.0),
            ("C", 7.0, 0, 0.01, 10, 2.0, 0.0, 1.0)]
    m = spark.createDataFrame(rows, cols)
    v = {r.SYM_ROOT: (r.N_ROWS, r.TOTAL_SIZE, r.VWAP) for r in vwap(m).collect()}
    assert v == {"A": (3, 450, 11.5), "B": (1, 0, None), "C": (1, 0, None)}
    liq = {r.SYM_ROOT: (round(r.AVG_SPREAD_BPS, 9), r.AVG_DEPTH_TOB) for r in liquidity_stats(m).collect()}
    assert liq["A"] == (400.0, 700.0)
    d = {r.SYM_ROOT: r for r in metric_distribution(m).collect()}
    a = d["A"]
    assert (a.IS_MEAN_BPS, a.IS_MEDIAN_BPS, a.IS_MIN_BPS, a.IS_MAX_BPS) == (2.0, 2.0, 1.0, 3.0)
    assert (a.MR_MEAN_BPS, a.MR_MEDIAN_BPS, a.MR_MIN_BPS, a.MR_MAX_BPS) == (1.0, 1.0, -2.0, 4.0)
    s = microstructure_summary(m, k=10).where(F.col("TICKER") == "A").first()
    assert (s.N_ROWS, s.VWAP, s.IS_MEDIAN_BPS, s.FWD_TRADES_FOR_MR) == (3, 11.5, 2.0, 10)


def test_forward_and_arrival_mid_cross_hours(spark):
    hour = 3_600_000_000
    times = [10 * hour - 1, 10 * hour, 10 * hour + 1, 11 * hour + hour // 2, 13 * hour]
    rows = [("X", i + 1, t, float(i + 1)) for i, t in enumerate(times)]
    rows.append(("Y", 1, 10 * hour, 9.0))
    df = (spark.createDataFrame(rows, "SYM_ROOT string, TR_SEQNUM long, TIME_M long, MID double")
          .withColumn("DATE", F.lit(dt.date(2024, 3, 15)))
          .withColumns({"SYM_SUFFIX": F.lit(""), "TR_ID": F.lit(None).cast("long"),
                        "PRICE": F.col("MID"), "SIZE": F.lit(1).cast("long"), "EX": F.lit("N"),
                        "QU_SEQNUM": F.col("TR_SEQNUM")})
          .withColumn("TS", event_ts()))
    out = arrival_mid(forward_mid(df, k=2), lag=1)
    got = {(r.SYM_ROOT, r.TR_SEQNUM): (r.MID_FWD, r.ARR_MID) for r in out.collect()}
    assert got == {("X", 1): (3.0, None), ("X", 2): (4.0, 1.0), ("X", 3): (5.0, 2.0),
                   ("X", 4): (None, 3.0), ("X", 5): (None, 4.0), ("Y", 1): (None, None)}
    assert arrival_mid(df).where(F.col("ARR_MID") != F.col("MID")).count() == 0


def test_null_count_by_stage(spark):
    a = spark.createDataFrame([(1,), (None,), (None,)], "TR_SEQNUM long")
    got = {r.STAGE: (r.ROWS, r.NULL_TR_SEQNUM) for r in null_count_by_stage([("a", a), ("b", a.dropna())]).collect()}
    assert got == {"a": (3, 2), "b": (1, 0)}



def test_quote_interval_summary_edges(spark):
    from tapekit.operators.activity import quote_interval_summary
    hour = 3_600_000_000
    d1, d2 = dt.date(2024, 3, 15), dt.date(2024, 3, 18)
    rows = [("A", None, d1, 11 * hour - 500_000),          # stands 0.7 s, into the next hour
            ("a", "", d1, 11 * hour + 200_000),            # same symbol once normalised
            ("A", "", d1, 11 * hour + 200_000),            # same microsecond: gap 0
            ("A", "", d1, 11 * hour + hour // 2),          # the day's last quote
            ("A", "", d2, 10 * hour),                      # alone on its day
            ("A", "", None, 10 * hour)]                    # no day: left out
    q = spark.createDataFrame(rows, "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long")
    got = {(r.DATE, r.HOUR): (r.QUOTES, r.INTERVALS, r.MEAN_GAP_US, r.MEDIAN_GAP_US, r.MAX_GAP_US,
                              r.WITHIN_TOLERANCE)
           for r in quote_interval_summary(q, bucket_us=60_000_000).collect()}
    long_gap = hour // 2 - 200_000
    assert got == {(d1, 10): (1, 1, 700_000.0, 700_000.0, 700_000, 1),
                   (d1, 11): (3, 2, long_gap / 2, long_gap / 2, long_gap, 1),
                   (d2, 10): (1, 0, None, None, None, 0)}


def test_trades_of_listed_quotes_come_newest_quote_first(spark):
    rows = [("AA", "", None, i, None if i == 3 else 1.0, i // 2, 1.0, 2.0) for i in range(10)] + [("BB", "", None, 99, 1.0, 4, 1.0, 2.0)]
    merged = spark.createDataFrame(rows, "SYM_ROOT string, SYM_SUFFIX string, TS timestamp_ntz, TR_SEQNUM long, PRICE double, QU_SEQNUM long, BID double, ASK double")
    listed = spark.createDataFrame([(1,), (4,), (4,), (77,)], "QU_SEQNUM long")
    got = [(r.RANK, r.TR_SEQNUM) for r in trades_for_quotes(merged, "aa", listed, n=3).collect()]
    assert got == [(1, 8), (2, 9), (3, 2)]


def test_an_empty_leaderboard_is_an_error(spark):
    trades = spark.createDataFrame([("aa", None, 5)], "SYM_ROOT string, SYM_SUFFIX string, SIZE long")
    assert semi_join_universe(trades, symbol_universe(top_symbols_by_volume(trades))).count() == 1
    with pytest.raises(Exception, match="leaderboard is empty"):
        semi_join_universe(trades, symbol_universe(top_symbols_by_volume(trades.where("SIZE > 9")))).count()


def test_repeated_rows_are_told_apart_without_shuffling_them(spark):
    folder = tempfile.mkdtemp(prefix="run-repeats-", dir="/tmp")
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("", "a", 0.0), ("A", None, 0.0), (None, None, None), (None, None, None), ("a", None, float("nan"))]
    for name in ("trade_ticks", "quote_ticks", "trade_ticks_wide", "trade_strings"):
        spark.createDataFrame(rows, "x string, y string, z double").write.parquet(f"{folder}/{name}.parquet")
    counts = activity_jobs.repeated_tick_rows(spark, folder)
    assert {tuple(r)[1:] for r in counts.collect()} == {(8, 6, 2)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [x#" not in plan
