"""Table layouts and the constants the jobs default to.

A time of day is a ``long`` of microseconds since midnight (wall clock, no
time zone).  A symbol is the pair ``(SYM_ROOT, SYM_SUFFIX)``; a ticker is the
root alone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical 14-column trade layout, in stored order.
TRADE_COLUMNS = [
    "DATE", "TIME_M", "EX", "SYM_ROOT", "SYM_SUFFIX", "TR_SCOND", "SIZE", "PRICE",
    "TR_STOP_IND", "TR_CORR", "TR_SEQNUM", "TR_ID", "TR_SOURCE", "TR_RF",
]

TRADE_SCHEMA = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("TIME_M", T.LongType()),
    T.StructField("EX", T.StringType()),
    T.StructField("SYM_ROOT", T.StringType()),
    T.StructField("SYM_SUFFIX", T.StringType()),
    T.StructField("TR_SCOND", T.StringType()),
    T.StructField("SIZE", T.LongType()),
    T.StructField("PRICE", T.DoubleType()),
    T.StructField("TR_STOP_IND", T.StringType()),
    T.StructField("TR_CORR", T.StringType()),
    T.StructField("TR_SEQNUM", T.LongType()),
    T.StructField("TR_ID", T.LongType()),
    T.StructField("TR_SOURCE", T.StringType()),
    T.StructField("TR_RF", T.StringType()),
])

# Quote layout, in stored order.
QUOTE_COLUMNS = [
    "DATE", "TIME_M", "EX", "BID", "BIDSIZ", "ASK", "ASKSIZ", "QU_COND", "QU_SEQNUM",
    "NATBBO_IND", "QU_CANCEL", "QU_SOURCE", "SYM_ROOT", "SYM_SUFFIX",
]

QUOTE_SCHEMA = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("TIME_M", T.LongType()),
    T.StructField("EX", T.StringType()),
    T.StructField("BID", T.DoubleType()),
    T.StructField("BIDSIZ", T.LongType()),
    T.StructField("ASK", T.DoubleType()),
    T.StructField("ASKSIZ", T.LongType()),
    T.StructField("QU_COND", T.StringType()),
    T.StructField("QU_SEQNUM", T.LongType()),
    T.StructField("NATBBO_IND", T.StringType()),
    T.StructField("QU_CANCEL", T.StringType()),
    T.StructField("QU_SOURCE", T.StringType()),
    T.StructField("SYM_ROOT", T.StringType()),
    T.StructField("SYM_SUFFIX", T.StringType()),
])

# Older 20-column trade layout (raw names are lower case).
WIDE_TRADE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("time_m", T.LongType()),
    T.StructField("time_m_nano", T.ShortType()),
    T.StructField("ex", T.StringType()),
    T.StructField("sym_root", T.StringType()),
    T.StructField("sym_suffix", T.StringType()),
    T.StructField("tr_scond", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("tr_stop_ind", T.StringType()),
    T.StructField("tr_corr", T.StringType()),
    T.StructField("tr_seqnum", T.LongType()),
    T.StructField("tr_id", T.StringType()),
    T.StructField("tr_source", T.StringType()),
    T.StructField("tr_rf", T.StringType()),
    T.StructField("part_time", T.LongType()),
    T.StructField("part_time_nano", T.ShortType()),
    T.StructField("trf_time", T.LongType()),
    T.StructField("trf_time_nano", T.ShortType()),
    T.StructField("tte_ind", T.StringType()),
])

# Quote columns carried onto a matched trade; the clashing names get ``_right``.
QUOTE_PAYLOAD = [
    "DATE", "TIME_M", "EX", "BID", "BIDSIZ", "ASK", "ASKSIZ", "QU_COND", "QU_SEQNUM",
    "NATBBO_IND", "QU_CANCEL", "QU_SOURCE",
]
CLASHING = {"DATE", "TIME_M", "EX"}

MERGED_COLUMNS = (
    TRADE_COLUMNS
    + ["TS"]
    + [c + "_right" if c in CLASHING else c for c in QUOTE_PAYLOAD]
    + ["MID", "SPREAD", "DEPTH_TOB"]
)

METRIC_COLUMNS = MERGED_COLUMNS + ["SIDE", "ARR_MID", "IS_BPS", "MI_BPS", "MID_FWD", "MR_BPS"]

SUMMARY_COLUMNS = [
    "TICKER", "N_ROWS", "TOTAL_SIZE", "VWAP", "AVG_SPREAD_BPS", "AVG_DEPTH_TOB",
    "IS_MEAN_BPS", "IS_MEDIAN_BPS", "IS_MIN_BPS", "IS_MAX_BPS",
    "MI_MEAN_BPS", "MI_MEDIAN_BPS", "MI_MIN_BPS", "MI_MAX_BPS",
    "MR_MEAN_BPS", "MR_MEDIAN_BPS", "MR_MIN_BPS", "MR_MAX_BPS",
    "FWD_TRADES_FOR_MR",
]

SYMBOL = ["SYM_ROOT", "SYM_SUFFIX"]

# Defaults of the pipeline.
TOLERANCE_US = 1_000_000          # a quote may be at most 1 s older than its trade
TOP_N = 50                        # size of the leaderboards and of the universe
LOOKAHEAD = 10                    # valid trades to look ahead for mean reversion
ROWS_PER_FILE = 25_000            # bound on rows per rewritten file
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
