"""Matching jobs: trades of the universe with their prevailing quotes, and
the checks that show where rows go during matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.clock import event_micros
from tapekit.functions.symbols import normalized_root
from tapekit.operators import activity, selection
from tapekit.operators.matching import match_trades_to_quotes
from tapekit.operators.measures import match_quality_counts as quality_counts
from tapekit.operators.quantiles import exact_quantiles
from tapekit.plans.leaderboards import NORMALIZED_TICKS_SQL
from tapekit.schemas import SYMBOL, TOLERANCE_US, TOP_N
from tapekit.session import output_path, stage
from tapekit.sources.sinks import read_back, sink_parquet
from tapekit.sources.tables import quotes, trades

# Reference SQL (DuckDB).  The as-of match is written independently of the
# Spark recipe: a range join, then the latest quote per trade row.
_MERGED_SELECT = """
SELECT DATE, TIME_M, EX, SYM_ROOT, SYM_SUFFIX, TR_SCOND, SIZE, PRICE, TR_STOP_IND, TR_CORR,
       TR_SEQNUM, TR_ID, TR_SOURCE, TR_RF, TS, DATE_right, TIME_M_right, EX_right, BID, BIDSIZ,
       ASK, ASKSIZ, QU_COND, QU_SEQNUM, NATBBO_IND, QU_CANCEL, QU_SOURCE,
       (BID + ASK) / 2 AS MID, ASK - BID AS SPREAD, BIDSIZ + ASKSIZ AS DEPTH_TOB"""

_MATCH_COLUMNS = """
       SELECT t.*, q.DATE AS DATE_right, q.TIME_M AS TIME_M_right, q.EX AS EX_right, q.BID,
              q.BIDSIZ, q.ASK, q.ASKSIZ, q.QU_COND, q.QU_SEQNUM, q.NATBBO_IND, q.QU_CANCEL,
              q.QU_SOURCE, q.QUS"""

UNIVERSE_TICKS_SQL = NORMALIZED_TICKS_SQL + """,
ut AS (SELECT *, CAST(DATE AS TIMESTAMP) + to_microseconds(TIME_M) AS TS,
              epoch_us(CAST(DATE AS TIMESTAMP)) + TIME_M AS TUS, TIME_M // 3600000000 AS HR,
              row_number() OVER () AS rid
       FROM tn WHERE (SYM_ROOT, SYM_SUFFIX) IN (SELECT SYM_ROOT, SYM_SUFFIX FROM vol_board)),
uq AS (SELECT *, epoch_us(CAST(DATE AS TIMESTAMP)) + TIME_M AS QUS, TIME_M // 3600000000 AS HR
       FROM qn WHERE (SYM_ROOT, SYM_SUFFIX) IN (SELECT SYM_ROOT, SYM_SUFFIX FROM vol_board)
         AND DATE IS NOT NULL AND TIME_M IS NOT NULL)"""

MERGED_HOURLY_CTE_SQL = UNIVERSE_TICKS_SQL + """,
hourly_match AS (""" + _MATCH_COLUMNS + """
       FROM ut t LEFT JOIN uq q
         ON t.SYM_ROOT = q.SYM_ROOT AND t.SYM_SUFFIX = q.SYM_SUFFIX AND t.DATE = q.DATE
        AND t.HR = q.HR AND q.QUS BETWEEN t.TUS - 1000000 AND t.TUS
       WHERE EXISTS (SELECT 1 FROM uq h WHERE h.SYM_ROOT = t.SYM_ROOT AND h.SYM_SUFFIX = t.SYM_SUFFIX
                     AND h.DATE = t.DATE AND h.HR = t.HR)
       QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY q.QUS DESC NULLS LAST,
                                  q.QU_SEQNUM DESC NULLS LAST) = 1),
merged AS (""" + _MERGED_SELECT + """, TUS, QUS FROM hourly_match)"""

MERGE_TRADES_QUOTES_HOURLY_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + _MERGED_SELECT + " FROM merged"

MERGE_TRADES_QUOTES_SQL = "WITH" + UNIVERSE_TICKS_SQL + """,
any_hour AS (""" + _MATCH_COLUMNS + """
       FROM ut t LEFT JOIN uq q
         ON t.SYM_ROOT = q.SYM_ROOT AND t.SYM_SUFFIX = q.SYM_SUFFIX
        AND q.QUS BETWEEN t.TUS - 1000000 AND t.TUS
       QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY q.QUS DESC NULLS LAST,
                                  q.QU_SEQNUM DESC NULLS LAST) = 1)""" + _MERGED_SELECT + " FROM any_hour"

ALL_TICKS_SQL = NORMALIZED_TICKS_SQL + """,
all_t AS (SELECT *, CAST(DATE AS TIMESTAMP) + to_microseconds(TIME_M) AS TS,
              epoch_us(CAST(DATE AS TIMESTAMP)) + TIME_M AS TUS, row_number() OVER () AS rid FROM tn),
aq AS (SELECT *, epoch_us(CAST(DATE AS TIMESTAMP)) + TIME_M AS QUS FROM qn
       WHERE DATE IS NOT NULL AND TIME_M IS NOT NULL)"""

QUOTE_AT_TRADE_SQL = "WITH" + ALL_TICKS_SQL + """,
m AS (""" + _MATCH_COLUMNS + """
      FROM all_t t LEFT JOIN aq q
        ON t.SYM_ROOT = q.SYM_ROOT AND t.SYM_SUFFIX = q.SYM_SUFFIX
       AND q.QUS BETWEEN t.TUS - 1000000 AND t.TUS
      QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY q.QUS DESC NULLS LAST,
                                 q.QU_SEQNUM DESC NULLS LAST) = 1)""" + _MERGED_SELECT + " FROM m"

NEAREST_QUOTE_AT_TRADE_SQL = "WITH" + ALL_TICKS_SQL + """,
m AS (""" + _MATCH_COLUMNS + """
      FROM all_t t LEFT JOIN aq q
        ON t.SYM_ROOT = q.SYM_ROOT AND t.SYM_SUFFIX = q.SYM_SUFFIX
       AND q.QUS BETWEEN t.TUS - 1000000 AND t.TUS + 1000000
      QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY abs(t.TUS - q.QUS) NULLS LAST,
                                 q.QUS DESC, q.QU_SEQNUM DESC NULLS LAST) = 1)""" + _MERGED_SELECT + """,
       TUS - QUS AS GAP_US FROM m"""

MATCH_QUALITY_COUNTS_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """
SELECT count(*)::BIGINT AS TOTAL,
       count_if(TR_SEQNUM IS NULL)::BIGINT AS NULL_TR_SEQNUM,
       count_if(TR_SEQNUM IS NOT NULL AND QU_SEQNUM IS NULL)::BIGINT AS NULL_QU_SEQNUM,
       count_if(TR_SEQNUM IS NOT NULL AND QU_SEQNUM IS NOT NULL AND BID = 0 AND ASK = 0)::BIGINT AS ZERO_QUOTE
FROM merged"""

HOURLY_MATCH_LOSS_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """,
tr AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(*) AS TRADES FROM ut GROUP BY ALL),
kept AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(*) AS KEPT, count(DATE_right) AS MATCHED
         FROM merged GROUP BY ALL)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, TRADES::BIGINT AS TRADES,
       (TRADES - coalesce(KEPT, 0))::BIGINT AS DROPPED,
       (coalesce(KEPT, 0) - coalesce(MATCHED, 0))::BIGINT AS UNMATCHED,
       coalesce(MATCHED, 0)::BIGINT AS MATCHED
FROM tr LEFT JOIN kept USING (SYM_ROOT, SYM_SUFFIX, DATE)"""

NULL_SEQNUM_BY_STAGE_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """
SELECT 'full' AS STAGE, count(*)::BIGINT AS ROWS, count_if(TR_SEQNUM IS NULL)::BIGINT AS NULL_TR_SEQNUM
FROM trade_ticks WHERE upper(SYM_ROOT) = 'VXQ'
UNION ALL SELECT 'subset', count(*), count_if(TR_SEQNUM IS NULL) FROM ut WHERE SYM_ROOT = 'VXQ'
UNION ALL SELECT 'merged', count(*), count_if(TR_SEQNUM IS NULL) FROM merged WHERE SYM_ROOT = 'VXQ'"""

QUOTE_AGE_AT_TRADE_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """
SELECT SYM_ROOT AS TICKER, count(*)::BIGINT AS MATCHED, avg(TUS - QUS) AS MEAN_AGE_US,
       median(TUS - QUS)::DOUBLE AS MEDIAN_AGE_US, max(TUS - QUS)::BIGINT AS MAX_AGE_US,
       count_if(TUS = QUS)::BIGINT AS SAME_INSTANT
FROM merged WHERE DATE_right IS NOT NULL GROUP BY SYM_ROOT"""


def universe_ticks(spark: SparkSession, data_dir: str, n: int = TOP_N) -> tuple[DataFrame, DataFrame]:
    """Trades and quotes of the top-``n`` volume symbols, symbols normalised."""
    t, q = trades(spark, data_dir), quotes(spark, data_dir)
    universe = activity.symbol_universe(activity.top_symbols_by_volume(t, n))
    return activity.semi_join_universe(t, universe), activity.semi_join_universe(q, universe)


def merged_hourly(spark: SparkSession, data_dir: str, tolerance_us: int = TOLERANCE_US) -> DataFrame:
    """The merged table as a lazy plan (universe trades, hourly matching)."""
    t, q = universe_ticks(spark, data_dir)
    return match_trades_to_quotes(t, q, tolerance_us=tolerance_us, hourly=True)


def merged_any_hour(spark: SparkSession, data_dir: str, tolerance_us: int = TOLERANCE_US) -> DataFrame:
    """The merged table without the hour limit, as a lazy plan."""
    t, q = universe_ticks(spark, data_dir)
    return match_trades_to_quotes(t, q, tolerance_us=tolerance_us, hourly=False)


def merge_trades_quotes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each universe trade to the latest quote at most 1 s old within its
    symbol, day and clock hour; write the merged table partitioned by
    ``DATE`` (a rerun replaces it) and return what was written."""
    merged = stage(merged_hourly(spark, data_dir), "merged")  # range clustering reads its input twice
    path = output_path(spark, "merge_trades_quotes_hourly")
    sink_parquet(merged, path, partition_by=["DATE"], cluster_by=["SYM_ROOT", "SYM_SUFFIX", "TS"])
    return read_back(merged, path)


def merge_trades_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like the hourly merge, but a quote of any earlier hour or day may
    match and no trade is dropped."""
    merged = stage(merged_any_hour(spark, data_dir), "merged")
    path = output_path(spark, "merge_trades_quotes")
    sink_parquet(merged, path, partition_by=["DATE"], cluster_by=["SYM_ROOT", "SYM_SUFFIX", "TS"])
    return read_back(merged, path)


def quote_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of every symbol with the latest same-symbol quote at most 1 s old."""
    return match_trades_to_quotes(trades(spark, data_dir), quotes(spark, data_dir), hourly=False)


def nearest_quote_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the same-symbol quote closest in time (either way,
    within 1 s; the later quote on equal gaps) and the signed gap."""
    return match_trades_to_quotes(trades(spark, data_dir), quotes(spark, data_dir), hourly=False,
                                  direction="nearest", gap_column="GAP_US")


def match_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascading counts of unusable merged rows."""
    return quality_counts(merged_hourly(spark, data_dir))


def hourly_match_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per universe symbol and day: trades dropped for a quoteless hour,
    kept but unmatched, and matched."""
    t, q = universe_ticks(spark, data_dir)
    merged = match_trades_to_quotes(t, q, hourly=True)
    keys = [*SYMBOL, "DATE"]
    traded = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("TRADES"))
    kept = merged.groupBy(*keys).agg(F.count(F.lit(1)).alias("KEPT"),
                                     F.count("DATE_right").alias("MATCHED"))
    j = traded.join(kept, keys, "left").fillna(0, ["KEPT", "MATCHED"])
    return j.select(*keys, "TRADES",
                    (F.col("TRADES") - F.col("KEPT")).alias("DROPPED"),
                    (F.col("KEPT") - F.col("MATCHED")).alias("UNMATCHED"),
                    F.col("MATCHED").cast("long").alias("MATCHED"))


def quote_age_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the matched quote is at each trade, summarised per ticker."""
    m = merged_hourly(spark, data_dir).where(F.col("DATE_right").isNotNull())
    age = event_micros("DATE", "TIME_M") - event_micros("DATE_right", "TIME_M_right")
    m = stage(m.select("SYM_ROOT", age.alias("AGE_US")), "quote-ages")
    stats = exact_quantiles(m, ["SYM_ROOT"], {"AGE_US": "MEDIAN_AGE_US"}, carry={
        "MATCHED": F.count(F.lit(1)),
        "MEAN_AGE_US": F.avg("AGE_US"),
        "MAX_AGE_US": F.max("AGE_US"),
        "SAME_INSTANT": F.count_if(F.col("AGE_US") == 0)})
    return (stats
            .select(F.col("SYM_ROOT").alias("TICKER"), "MATCHED", "MEAN_AGE_US",
                    F.col("MEDIAN_AGE_US").cast("double"), "MAX_AGE_US", "SAME_INSTANT"))


def null_seqnum_by_stage(spark: SparkSession, data_dir: str, ticker: str = "VXQ") -> DataFrame:
    """Trades without a sequence number at each stage, for one ticker."""
    ticker = ticker.upper()
    t = trades(spark, data_dir)
    ut, _ = universe_ticks(spark, data_dir)
    stages = [
        ("full", t.where(normalized_root("SYM_ROOT") == F.lit(ticker))),
        ("subset", ut.where(F.col("SYM_ROOT") == F.lit(ticker))),
        ("merged", merged_hourly(spark, data_dir).where(F.col("SYM_ROOT") == F.lit(ticker))),
    ]
    return selection.null_count_by_stage(stages, "TR_SEQNUM")

