"""Hand-made edge cases for matching and metrics: ties, the inclusive
tolerance, hour boundaries, one-sided and empty quotes, share classes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapekit.operators.matching import match_trades_to_quotes
from tapekit.operators.measures import microstructure_summary, trade_metrics
from tapekit.schemas import QUOTE_SCHEMA, TRADE_SCHEMA

DAY = dt.date(2024, 3, 15)


def us(h, m, s, frac_us=0):
    return ((h * 60 + m) * 60 + s) * 1_000_000 + frac_us


# (QU_SEQNUM, suffix, time, BID, ASK)
QUOTES = [
    (1, "", us(9, 30, 0), 99.75, 100.25),
    (2, "", us(9, 30, 2), 100.00, 101.00),
    (3, "", us(9, 30, 2), 100.75, 101.25),
    (4, "", us(9, 30, 5), 0.0, 101.00),
    (5, "", us(9, 30, 7), 0.0, 0.0),
    (6, "", us(9, 59, 59, 900_000), 101.75, 102.25),
    (7, "L", us(9, 30, 0, 200_000), 49.75, 50.25),
]
# (TR_SEQNUM, root, suffix, time, PRICE, SIZE, backward, hourly, nearest); "x" = dropped
TRADES = [
    (1, "AAA", "", us(9, 29, 59, 500_000), 100.00, 10, None, None, 1),
    (2, "AAA", "", us(9, 30, 0), 100.25, 100, 1, 1, 1),
    (3, "AAA", None, us(9, 30, 1), 100.00, 200, 1, 1, 3),
    (4, "AAA", "", us(9, 30, 1, 1), 100.00, 10, None, None, 3),
    (5, "AAA", "", us(9, 30, 2, 500_000), 100.75, 300, 3, 3, 3),
    (6, "AAA", "", us(9, 30, 5, 100_000), 101.00, 10, 4, 4, 4),
    (7, "AAA", "", us(9, 30, 7, 100_000), 101.00, 10, 5, 5, 5),
    (8, "AAA", "", us(10, 0, 0, 100_000), 102.25, 400, 6, "x", 6),
    (9, "AAA", "L", us(9, 30, 0, 300_000), 50.25, 100, 7, 7, 7),
    (10, "BBB", "", us(9, 30, 0), 20.00, 10, None, "x", None),
]


@pytest.fixture(scope="module")
def ticks(spark):
    q = spark.createDataFrame(
        [(DAY, t, "Z", bid, 1, ask, 1, "R", seq, None, " ", "C", "AAA", sfx)
         for seq, sfx, t, bid, ask in QUOTES], QUOTE_SCHEMA)
    t = spark.createDataFrame(
        [(DAY, tm, "D", root, sfx, "@", size, price, "N", "00", seq, seq, "C", None)
         for seq, root, sfx, tm, price, size, *_ in TRADES], TRADE_SCHEMA)
    return t, q


def matches(df):
    return {r.TR_SEQNUM: r.QU_SEQNUM for r in df.select("TR_SEQNUM", "QU_SEQNUM").collect()}


def test_backward_across_hours(ticks):
    t, q = ticks
    got = match_trades_to_quotes(t, q, hourly=False)
    assert got.count() == len(TRADES)
    assert matches(got) == {row[0]: row[6] for row in TRADES}


def test_backward_within_the_hour_drops_quoteless_hours(ticks):
    t, q = ticks
    got = matches(match_trades_to_quotes(t, q, hourly=True))
    assert got == {row[0]: row[7] for row in TRADES if row[7] != "x"}


def test_nearest_prefers_the_later_quote_on_equal_gaps(ticks):
    t, q = ticks
    got = match_trades_to_quotes(t, q, hourly=False, direction="nearest", gap_column="GAP_US")
    assert matches(got) == {row[0]: row[8] for row in TRADES}
    gaps = {r.TR_SEQNUM: r.GAP_US for r in got.collect()}
    assert gaps[3] == -1_000_000 and gaps[1] == -500_000 and gaps[10] is None


@pytest.mark.parametrize("bucket_us", [1_000_000, 1_500_000, 3_600_000_000])
def test_bucket_width_does_not_change_the_match(ticks, bucket_us):
    t, q = ticks
    got = matches(match_trades_to_quotes(t, q, hourly=False, bucket_us=bucket_us))
    assert got == {row[0]: row[6] for row in TRADES}


def test_metrics_and_summary_with_one_trade_lookahead(ticks):
    t, q = ticks
    merged = match_trades_to_quotes(t, q, hourly=True)
    metrics = trade_metrics(merged, k=1)
    assert [r.TR_SEQNUM for r in metrics.orderBy("TS").collect()] == [2, 9, 3]
    s = microstructure_summary(metrics, k=1).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.TICKER, r.N_ROWS, r.TOTAL_SIZE, r.FWD_TRADES_FOR_MR) == ("AAA", 3, 400, 1)
    assert r.VWAP == pytest.approx(87.625)
    assert r.AVG_SPREAD_BPS == pytest.approx(5000)
    assert r.IS_MEAN_BPS == pytest.approx(25) and r.IS_MEDIAN_BPS == pytest.approx(25)
    assert r.MI_MEAN_BPS == 0 and r.MI_MAX_BPS == 0
    assert r.MR_MEAN_BPS == pytest.approx(-1700)
    assert r.MR_MEDIAN_BPS == pytest.approx(-100)
    assert (r.MR_MIN_BPS, r.MR_MAX_BPS) == (pytest.approx(-10000), pytest.approx(5000))


def test_match_quality_cascade(ticks):
    t, q = ticks
    merged = match_trades_to_quotes(t, q, hourly=True)
    no_quote = merged.where(F.col("QU_SEQNUM").isNull()).count()
    zero = merged.where((F.col("BID") == 0) & (F.col("ASK") == 0)).count()
    assert (merged.where(F.col("TR_SEQNUM").isNull()).count(), no_quote, zero) == (0, 2, 1)
