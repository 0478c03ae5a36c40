"""Row lookups and per-row derivations: slices of one symbol, hour or
request, trade drill-downs around quotes, and time conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.clock import event_ts, strict_date, strict_time_micros, time_parts
from tapekit.functions.quotes import quote_features as add_quote_features
from tapekit.functions.symbols import normalized_root
from tapekit.operators import selection
from tapekit.operators.quantiles import exact_quantiles
from tapekit.plans.matching import MERGED_HOURLY_CTE_SQL, merged_hourly
from tapekit.schemas import QUOTE_COLUMNS, TRADE_COLUMNS
from tapekit.session import stage
from tapekit.sources.tables import quotes, read_table, trades

_TRADES = ", ".join(TRADE_COLUMNS)

SYMBOL_TICKS_SQL = f"SELECT {_TRADES} FROM trade_ticks WHERE SYM_ROOT = 'VXQ' AND coalesce(SYM_SUFFIX, '') = ''"
REQUESTED_TICKER_TRADES_SQL = f"""SELECT {_TRADES} FROM trade_ticks
WHERE upper(SYM_ROOT) IN (SELECT upper(ticker) FROM ticker_requests WHERE ticker IS NOT NULL)"""
SYMBOL_HOUR_SLICE_SQL = f"""SELECT {_TRADES} FROM trade_ticks
WHERE SYM_ROOT = 'VXQ' AND coalesce(SYM_SUFFIX, '') = '' AND DATE = DATE '2026-03-10'
  AND TIME_M >= 36000000000 AND TIME_M < 39600000000"""
COMPLETE_TRADES_SQL = f"""SELECT {_TRADES} FROM trade_ticks
WHERE SIZE IS NOT NULL AND PRICE IS NOT NULL AND TR_SEQNUM IS NOT NULL AND TR_ID IS NOT NULL"""
TRADE_TIME_PARTS_SQL = """SELECT TR_SEQNUM, TIME_M, (TIME_M // 3600000000)::INTEGER AS HOUR,
       ((TIME_M // 60000000) % 60)::INTEGER AS MINUTE, ((TIME_M // 1000000) % 60)::INTEGER AS SECOND,
       (TIME_M % 1000000)::INTEGER AS MICROSECOND FROM trade_ticks"""
EVENT_TIMESTAMPS_SQL = """
SELECT 'trade' AS KIND, TR_SEQNUM AS SEQNUM, DATE, TIME_M, CAST(DATE AS TIMESTAMP) + to_microseconds(TIME_M) AS TS FROM trade_ticks
UNION ALL
SELECT 'quote', QU_SEQNUM, DATE, TIME_M, CAST(DATE AS TIMESTAMP) + to_microseconds(TIME_M) FROM quote_ticks"""
QUOTE_FEATURES_SQL = f"""SELECT {", ".join(QUOTE_COLUMNS)}, (BID + ASK) / 2 AS MID, ASK - BID AS SPREAD,
       BIDSIZ + ASKSIZ AS DEPTH_TOB FROM quote_ticks"""
PARSE_TRADE_TIMES_SQL = r"""
SELECT date AS DATE_TEXT, time_m AS TIME_TEXT,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
             AND regexp_full_match(time_m, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP)
                 + to_microseconds(CAST(substr(time_m, 1, 2) AS BIGINT) * 3600000000
                   + CAST(substr(time_m, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time_m, 7, 2) AS BIGINT) * 1000000
                   + CAST(rpad(coalesce(nullif(substr(time_m, 10, 6), ''), '0'), 6, '0') AS BIGINT)) END AS TS
FROM trade_strings"""

_DRILL = """
SELECT (row_number() OVER (ORDER BY QU_SEQNUM DESC, TR_SEQNUM, TS))::INTEGER AS RANK,
       SYM_ROOT, SYM_SUFFIX, TS, TR_SEQNUM, PRICE, QU_SEQNUM, BID, ASK
FROM picked ORDER BY RANK LIMIT 10"""
TRADES_FOR_QUOTES_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """,
picked AS (SELECT * FROM merged WHERE SYM_ROOT = 'VXQ' AND PRICE IS NOT NULL
           AND QU_SEQNUM IN (SELECT QU_SEQNUM FROM quote_ticks WHERE upper(SYM_ROOT) = 'VXQ'
                             AND QU_SEQNUM % 1000 = 0))""" + _DRILL
TRADES_NEAR_QUOTE_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """,
seqs AS (SELECT QU_SEQNUM, row_number() OVER (ORDER BY QU_SEQNUM) - 1 AS r, count(*) OVER () AS n
         FROM merged WHERE SYM_ROOT = 'VXQ' AND QU_SEQNUM IS NOT NULL),
centre AS (SELECT QU_SEQNUM AS Q FROM seqs WHERE r = (n - 1) // 2),
picked AS (SELECT * FROM merged, centre WHERE SYM_ROOT = 'VXQ' AND PRICE IS NOT NULL
           AND QU_SEQNUM BETWEEN Q - 50 AND Q + 50)""" + _DRILL
LAST_TRADES_BEFORE_SQL = "WITH" + MERGED_HOURLY_CTE_SQL + """
SELECT (row_number() OVER (ORDER BY TS DESC, TR_SEQNUM DESC NULLS LAST))::INTEGER AS RANK,
       TS, TR_SEQNUM, PRICE, QU_SEQNUM
FROM merged WHERE SYM_ROOT = 'VXQ' AND PRICE IS NOT NULL
  AND TS <= TIMESTAMP '2026-03-10 14:30:00.123456'
ORDER BY RANK LIMIT 10"""


def symbol_ticks(spark: SparkSession, data_dir: str, root: str = "VXQ", suffix: str = "") -> DataFrame:
    """All trades of one symbol (root compared exactly, null suffix as "")."""
    return selection.filter_symbol(trades(spark, data_dir), root, suffix).select(*TRADE_COLUMNS)


def requested_ticker_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trades of the tickers users requested, every share class included."""
    wanted = (read_table(spark, data_dir, "ticker_requests")
              .select(F.upper(F.col("ticker")).alias("__ticker")).dropna().distinct())
    # A request list is usually short, and Spark broadcasts it when its
    # measured size is under the broadcast threshold; a long one falls back to
    # a shuffle join whose hot partitions adaptive execution splits.
    return (trades(spark, data_dir)
            .join(wanted, normalized_root("SYM_ROOT") == F.col("__ticker"), "left_semi")
            .select(*TRADE_COLUMNS))


def symbol_hour_slice(spark: SparkSession, data_dir: str, root: str = "VXQ", suffix: str = "",
                      day: str = "2026-03-10", hour: int = 10) -> DataFrame:
    """One symbol's trades in one clock hour of one day."""
    return selection.filter_symbol_hour(trades(spark, data_dir), root, suffix, day, hour).select(*TRADE_COLUMNS)


def complete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades carrying every field the metrics need."""
    return selection.filter_not_null(trades(spark, data_dir), ["SIZE", "PRICE", "TR_SEQNUM", "TR_ID"]) \
        .select(*TRADE_COLUMNS)


def trade_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's time of day split into hour, minute, second and microsecond."""
    return trades(spark, data_dir).select("TR_SEQNUM", "TIME_M", *[
        c.alias(name) for name, c in time_parts("TIME_M").items()])


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zone-less event time for every trade and quote."""
    t = trades(spark, data_dir).select(F.lit("trade").alias("KIND"), F.col("TR_SEQNUM").alias("SEQNUM"),
                                       "DATE", "TIME_M")
    q = quotes(spark, data_dir).select(F.lit("quote").alias("KIND"), F.col("QU_SEQNUM").alias("SEQNUM"),
                                       "DATE", "TIME_M")
    return t.unionByName(q).withColumn("TS", event_ts())


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with its mid, spread and top-of-book depth."""
    return add_quote_features(quotes(spark, data_dir).select(*QUOTE_COLUMNS))


def parse_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text trade dates and times to event timestamps; rows that fail the
    strict rules keep a null ``TS``."""
    s = read_table(spark, data_dir, "trade_strings")
    return s.select(F.col("date").alias("DATE_TEXT"), F.col("time_m").alias("TIME_TEXT"),
                    event_ts(strict_date("date"), strict_time_micros("time_m")).alias("TS"))


def trades_for_quotes(spark: SparkSession, data_dir: str, ticker: str = "VXQ",
                      every: int = 1000) -> DataFrame:
    """Priced trades of a ticker that matched any listed quote (here: the
    ticker's quotes whose sequence number is a multiple of ``every``),
    newest quote sequence first."""
    listed = (quotes(spark, data_dir)
              .where((normalized_root("SYM_ROOT") == F.lit(ticker.upper()))
                     & (F.pmod(F.col("QU_SEQNUM"), F.lit(every)) == 0))
              .select("QU_SEQNUM"))
    return selection.trades_for_quotes(merged_hourly(spark, data_dir), ticker, listed)


def trades_near_quote(spark: SparkSession, data_dir: str, ticker: str = "VXQ",
                      radius: int = 50) -> DataFrame:
    """Priced trades of a ticker matched to quotes within ``radius`` sequence
    numbers of the median matched quote (the lower middle for an even count)."""
    ticker = ticker.upper()
    m = stage(merged_hourly(spark, data_dir).where(F.col("SYM_ROOT") == F.lit(ticker)), "merged")
    centre = exact_quantiles(m.where(F.col("QU_SEQNUM").isNotNull()), ["SYM_ROOT"],
                             {"QU_SEQNUM": "__centre"}, interpolate=False)
    return selection.trades_near_quote(m.join(centre, "SYM_ROOT"), ticker, F.col("__centre"), radius)


def last_trades_before(spark: SparkSession, data_dir: str, ticker: str = "VXQ",
                       instant: str = "2026-03-10 14:30:00.123456789", n: int = 10) -> DataFrame:
    """The last ``n`` priced trades of a ticker at or before ``instant``."""
    return selection.last_trades_before(merged_hourly(spark, data_dir), ticker, instant, n)
