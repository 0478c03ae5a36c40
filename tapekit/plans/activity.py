"""Activity and data-quality counts over the raw tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.clock import hour_of
from tapekit.functions.symbols import census_symbols, normalize_symbols, symbol_label, ticker_of
from tapekit.operators import activity, selection
from tapekit.plans.leaderboards import NORMALIZED_TICKS_SQL
from tapekit.schemas import SYMBOL, TOLERANCE_US
from tapekit.sources.tables import quotes, read_table, trades

SYMBOL_TRADE_ACTIVITY_SQL = "WITH" + NORMALIZED_TICKS_SQL + "\nSELECT * FROM trade_act"
SYMBOL_QUOTE_ACTIVITY_SQL = "WITH" + NORMALIZED_TICKS_SQL + "\nSELECT * FROM quote_act"

SYMBOL_CENSUS_SQL = """
SELECT upper(trim(SYM_ROOT, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS SYM_ROOT,
       coalesce(upper(trim(SYM_SUFFIX, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS SYM_SUFFIX,
       count(*)::BIGINT AS ROWS
FROM trade_ticks GROUP BY 1, 2 ORDER BY ROWS DESC, SYM_ROOT, SYM_SUFFIX LIMIT 25"""

DATE_RANGE_SQL = """
SELECT 'trade_ticks' AS TABLE_NAME, min(DATE) AS FIRST_DATE, max(DATE) AS LAST_DATE, count(*)::BIGINT AS ROWS FROM trade_ticks
UNION ALL SELECT 'quote_ticks', min(DATE), max(DATE), count(*)::BIGINT FROM quote_ticks
UNION ALL SELECT 'trade_ticks_wide', min(date), max(date), count(*)::BIGINT FROM trade_ticks_wide"""

SYMBOL_DATE_RANGE_SQL = "WITH" + NORMALIZED_TICKS_SQL + """
SELECT SYM_ROOT, SYM_SUFFIX, min(DATE) AS FIRST_DATE, max(DATE) AS LAST_DATE,
       count(DISTINCT DATE)::BIGINT AS N_DAYS
FROM qn GROUP BY SYM_ROOT, SYM_SUFFIX"""

SYMBOL_HOUR_COVERAGE_SQL = "WITH" + NORMALIZED_TICKS_SQL + """,
th AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, (TIME_M // 3600000000)::INTEGER AS HOUR, count(*) AS TRADES
       FROM tn GROUP BY ALL),
qh AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, (TIME_M // 3600000000)::INTEGER AS HOUR, count(*) AS QUOTES
       FROM qn GROUP BY ALL)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, HOUR, coalesce(TRADES, 0)::BIGINT AS TRADES,
       coalesce(QUOTES, 0)::BIGINT AS QUOTES, coalesce(TRADES, 0) > 0 AND coalesce(QUOTES, 0) > 0 AS BOTH
FROM th FULL OUTER JOIN qh USING (SYM_ROOT, SYM_SUFFIX, DATE, HOUR)"""

DISTINCT_EXCHANGES_SQL = """
WITH t AS (SELECT DISTINCT EX FROM trade_ticks WHERE EX IS NOT NULL),
     q AS (SELECT DISTINCT EX FROM quote_ticks WHERE EX IS NOT NULL)
SELECT EX, t.EX IS NOT NULL AS IN_TRADES, q.EX IS NOT NULL AS IN_QUOTES
FROM (SELECT EX FROM t UNION SELECT EX FROM q) e LEFT JOIN t USING (EX) LEFT JOIN q USING (EX)"""

EXCHANGE_ACTIVITY_SQL = """
WITH t AS (SELECT EX, DATE, count(*) AS TRADES, coalesce(sum(SIZE), 0) AS VOLUME
           FROM trade_ticks WHERE EX IS NOT NULL GROUP BY ALL),
     q AS (SELECT EX, DATE, count(*) AS QUOTES FROM quote_ticks WHERE EX IS NOT NULL GROUP BY ALL),
     j AS (SELECT EX, DATE, coalesce(TRADES, 0) AS TRADES, coalesce(VOLUME, 0) AS VOLUME,
                  coalesce(QUOTES, 0) AS QUOTES
           FROM t FULL OUTER JOIN q USING (EX, DATE))
SELECT EX, DATE, TRADES::BIGINT AS TRADES, VOLUME::BIGINT AS VOLUME, QUOTES::BIGINT AS QUOTES,
       VOLUME / nullif(sum(VOLUME) OVER (PARTITION BY DATE), 0) AS VOLUME_SHARE
FROM j"""

INTRADAY_VOLUME_PROFILE_SQL = """
WITH h AS (SELECT upper(SYM_ROOT) AS TICKER, DATE, (TIME_M // 3600000000)::INTEGER AS HOUR,
                  count(*)::BIGINT AS TRADES, coalesce(sum(SIZE), 0)::BIGINT AS VOLUME
           FROM trade_ticks GROUP BY ALL)
SELECT *, VOLUME / nullif(sum(VOLUME) OVER (PARTITION BY TICKER, DATE), 0) AS VOLUME_SHARE FROM h"""

DAILY_VWAP_SQL = "WITH" + NORMALIZED_TICKS_SQL + """
SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(*)::BIGINT AS TRADES,
       coalesce(sum(CASE WHEN PRICE IS NOT NULL THEN SIZE END), 0)::BIGINT AS VOLUME,
       sum(CASE WHEN SIZE IS NOT NULL THEN PRICE * SIZE END)
         / nullif(sum(CASE WHEN PRICE IS NOT NULL THEN SIZE END), 0) AS VWAP,
       min(PRICE) AS LOW, max(PRICE) AS HIGH
FROM tn GROUP BY SYM_ROOT, SYM_SUFFIX, DATE"""

SYMBOL_LABELS_SQL = "WITH" + NORMALIZED_TICKS_SQL + """
SELECT SYM_ROOT, SYM_SUFFIX,
       CASE WHEN SYM_SUFFIX = '' THEN SYM_ROOT ELSE SYM_ROOT || '_' || SYM_SUFFIX END AS LABEL
FROM (SELECT SYM_ROOT, SYM_SUFFIX FROM tn UNION SELECT SYM_ROOT, SYM_SUFFIX FROM qn)"""

QUOTE_QUALITY_COUNTS_SQL = "WITH" + NORMALIZED_TICKS_SQL + """
SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(*)::BIGINT AS QUOTES,
       count_if(BID = 0 AND ASK > 0)::BIGINT AS NO_BID, count_if(ASK = 0 AND BID > 0)::BIGINT AS NO_ASK,
       count_if(BID = 0 AND ASK = 0)::BIGINT AS EMPTY, count_if(BID > ASK AND ASK > 0)::BIGINT AS CROSSED,
       count_if(trim(QU_CANCEL) = 'B')::BIGINT AS CANCELLED, count_if(QU_SEQNUM IS NULL)::BIGINT AS NULL_SEQNUM
FROM qn GROUP BY SYM_ROOT, SYM_SUFFIX, DATE"""

REPEATED_TICK_ROWS_SQL = """
SELECT 'trade_ticks' AS TABLE_NAME, (SELECT count(*) FROM trade_ticks)::BIGINT AS ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_ticks))::BIGINT AS DISTINCT_ROWS
UNION ALL SELECT 'quote_ticks', (SELECT count(*) FROM quote_ticks),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_ticks))
UNION ALL SELECT 'trade_ticks_wide', (SELECT count(*) FROM trade_ticks_wide),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_ticks_wide))
UNION ALL SELECT 'trade_strings', (SELECT count(*) FROM trade_strings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_strings))"""
REPEATED_TICK_ROWS_SQL = ("SELECT TABLE_NAME, ROWS, DISTINCT_ROWS, (ROWS - DISTINCT_ROWS)::BIGINT AS EXTRA_COPIES FROM ("
                          + REPEATED_TICK_ROWS_SQL + ")")


# How long each quote stood: the gap to the next quote of the same symbol on
# the same day, summarised by the clock hour of the quote.
QUOTE_INTERVALS_SQL = "WITH" + NORMALIZED_TICKS_SQL + """,
gaps AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, (TIME_M // 3600000000)::INTEGER AS HOUR,
                lead(TIME_M) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY TIME_M) - TIME_M AS GAP_US
         FROM qn WHERE DATE IS NOT NULL AND TIME_M IS NOT NULL)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, HOUR, count(*)::BIGINT AS QUOTES, count(GAP_US)::BIGINT AS INTERVALS,
       avg(GAP_US) AS MEAN_GAP_US, median(GAP_US)::DOUBLE AS MEDIAN_GAP_US, max(GAP_US)::BIGINT AS MAX_GAP_US,
       (count(*) FILTER (WHERE GAP_US <= 1000000))::BIGINT AS WITHIN_TOLERANCE
FROM gaps GROUP BY ALL"""


def symbol_trade_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows and traded shares for every normalised symbol."""
    return activity.trade_activity(trades(spark, data_dir))


def symbol_quote_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote updates for every normalised symbol."""
    return activity.quote_activity(quotes(spark, data_dir))


def symbol_census(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` most frequent trade symbols, both parts trimmed and upper-cased."""
    counted = (census_symbols(trades(spark, data_dir).select(*SYMBOL))
               .groupBy(*SYMBOL).agg(F.count(F.lit(1)).alias("ROWS")))
    return counted.orderBy(F.col("ROWS").desc(), F.col("SYM_ROOT"), F.col("SYM_SUFFIX")).limit(n)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trading day and row count of each tick table."""
    parts = []
    for name, col in (("trade_ticks", "DATE"), ("quote_ticks", "DATE"), ("trade_ticks_wide", "date")):
        parts.append(read_table(spark, data_dir, name).agg(
            F.min(col).alias("FIRST_DATE"), F.max(col).alias("LAST_DATE"),
            F.count(F.lit(1)).alias("ROWS")).select(F.lit(name).alias("TABLE_NAME"), "*"))
    return selection.union_results(*parts)


def symbol_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last quoted day, and the number of quoted days, per symbol."""
    q = normalize_symbols(quotes(spark, data_dir).select("DATE", *SYMBOL))
    return q.groupBy(*SYMBOL).agg(F.min("DATE").alias("FIRST_DATE"), F.max("DATE").alias("LAST_DATE"),
                                  F.count_distinct("DATE").alias("N_DAYS"))


def symbol_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade and quote counts per symbol, day and clock hour; ``BOTH`` when
    both are positive.  One tagged union and one aggregation."""
    keys = [*SYMBOL, "DATE", "HOUR"]
    t = normalize_symbols(trades(spark, data_dir).select("DATE", "TIME_M", *SYMBOL)).select(
        *SYMBOL, "DATE", hour_of("TIME_M").alias("HOUR"), F.lit(1).alias("__trade"))
    q = normalize_symbols(quotes(spark, data_dir).select("DATE", "TIME_M", *SYMBOL)).select(
        *SYMBOL, "DATE", hour_of("TIME_M").alias("HOUR"), F.lit(0).alias("__trade"))
    return (t.unionByName(q).groupBy(*keys)
            .agg(F.count_if(F.col("__trade") == 1).alias("TRADES"),
                 F.count_if(F.col("__trade") == 0).alias("QUOTES"))
            .withColumn("BOTH", (F.col("TRADES") > 0) & (F.col("QUOTES") > 0)))


def distinct_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange codes seen in trades and in quotes."""
    t = trades(spark, data_dir).select("EX", F.lit(1).alias("__t"), F.lit(0).alias("__q"))
    q = quotes(spark, data_dir).select("EX", F.lit(0).alias("__t"), F.lit(1).alias("__q"))
    return (t.unionByName(q).where(F.col("EX").isNotNull()).groupBy("EX")
            .agg((F.max("__t") == 1).alias("IN_TRADES"), (F.max("__q") == 1).alias("IN_QUOTES")))


def exchange_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and day: trades, shares, quotes and share of the day's volume."""
    t = trades(spark, data_dir).select("EX", "DATE", F.lit(1).alias("__t"), F.col("SIZE").cast("long"))
    q = quotes(spark, data_dir).select("EX", "DATE", F.lit(0).alias("__t"), F.lit(None).cast("long").alias("SIZE"))
    per_ex = (t.unionByName(q).where(F.col("EX").isNotNull()).groupBy("EX", "DATE")
              .agg(F.count_if(F.col("__t") == 1).alias("TRADES"),
                   F.coalesce(F.sum("SIZE"), F.lit(0)).cast("long").alias("VOLUME"),
                   F.count_if(F.col("__t") == 0).alias("QUOTES")))
    day = F.sum("VOLUME").over(Window.partitionBy("DATE"))  # a few dozen exchanges a day
    return per_ex.withColumn("__day", day).select(
        "EX", "DATE", "TRADES", "VOLUME", "QUOTES",
        F.try_divide(F.col("VOLUME").cast("double"), F.nullif(F.col("__day"), F.lit(0))).alias("VOLUME_SHARE"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day, each clock hour's share of the day's traded volume."""
    t = trades(spark, data_dir)
    hourly = (t.select(ticker_of("SYM_ROOT").alias("TICKER"), "DATE", hour_of("TIME_M").alias("HOUR"),
                       F.col("SIZE").cast("long").alias("SIZE"))
              .groupBy("TICKER", "DATE", "HOUR")
              .agg(F.count(F.lit(1)).alias("TRADES"),
                   F.coalesce(F.sum("SIZE"), F.lit(0)).cast("long").alias("VOLUME")))
    day = F.sum("VOLUME").over(Window.partitionBy("TICKER", "DATE"))  # at most 24 hours
    return hourly.withColumn("__day", day).select(
        "TICKER", "DATE", "HOUR", "TRADES", "VOLUME",
        F.try_divide(F.col("VOLUME").cast("double"), F.nullif(F.col("__day"), F.lit(0))).alias("VOLUME_SHARE"))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price, volume and price range per symbol and day."""
    t = normalize_symbols(trades(spark, data_dir).select("DATE", "SIZE", "PRICE", *SYMBOL))
    both = F.col("SIZE").isNotNull() & F.col("PRICE").isNotNull()
    return t.groupBy(*SYMBOL, "DATE").agg(
        F.count(F.lit(1)).alias("TRADES"),
        F.coalesce(F.sum(F.when(both, F.col("SIZE"))), F.lit(0)).cast("long").alias("VOLUME"),
        F.try_divide(F.sum(F.when(both, F.col("PRICE") * F.col("SIZE"))),
                     F.nullif(F.sum(F.when(both, F.col("SIZE"))), F.lit(0)).cast("double")).alias("VWAP"),
        F.min("PRICE").alias("LOW"), F.max("PRICE").alias("HIGH"))


def approx_distinct_symbols(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols traded and quoted per day (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    sym = F.concat_ws("\u0000", "SYM_ROOT", "SYM_SUFFIX")
    t = normalize_symbols(trades(spark, data_dir).select("DATE", *SYMBOL)).select(
        "DATE", sym.alias("__t"), F.lit(None).cast("string").alias("__q"))
    q = normalize_symbols(quotes(spark, data_dir).select("DATE", *SYMBOL)).select(
        "DATE", F.lit(None).cast("string").alias("__t"), sym.alias("__q"))
    return t.unionByName(q).groupBy("DATE").agg(
        F.approx_count_distinct("__t", rsd).alias("TRADED_SYMBOLS"),
        F.approx_count_distinct("__q", rsd).alias("QUOTED_SYMBOLS"))


def symbol_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A display label for every symbol of either table."""
    t = normalize_symbols(trades(spark, data_dir).select(*SYMBOL))
    q = normalize_symbols(quotes(spark, data_dir).select(*SYMBOL))
    return t.unionByName(q).distinct().withColumn("LABEL", symbol_label())


def quote_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: one-sided, empty, crossed, cancelled and unsequenced quotes."""
    q = normalize_symbols(quotes(spark, data_dir))
    bid, ask = F.col("BID"), F.col("ASK")
    return q.groupBy(*SYMBOL, "DATE").agg(
        F.count(F.lit(1)).alias("QUOTES"),
        F.count_if((bid == 0) & (ask > 0)).alias("NO_BID"),
        F.count_if((ask == 0) & (bid > 0)).alias("NO_ASK"),
        F.count_if((bid == 0) & (ask == 0)).alias("EMPTY"),
        F.count_if((bid > ask) & (ask > 0)).alias("CROSSED"),
        F.count_if(F.trim(F.col("QU_CANCEL")) == "B").alias("CANCELLED"),
        F.count_if(F.col("QU_SEQNUM").isNull()).alias("NULL_SEQNUM"))


def repeated_tick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows (all columns, nulls equal) and extra copies per table."""
    parts = []
    for name in ("trade_ticks", "quote_ticks", "trade_ticks_wide", "trade_strings"):
        df = read_table(spark, data_dir, name)
        # Rows are told apart by two 64-bit hashes of all columns, so no whole row is
        # shuffled. The hashes pass over nulls; where those are is hashed as well.
        nulls = [F.isnull(c) for c in df.columns]
        copies = df.groupBy(F.xxhash64(*df.columns, *nulls), F.xxhash64(F.lit(1), *nulls, *df.columns)).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(copies.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("ROWS"),
            F.count(F.lit(1)).alias("DISTINCT_ROWS"))
            .select(F.lit(name).alias("TABLE_NAME"), "ROWS", "DISTINCT_ROWS",
                    (F.col("ROWS") - F.col("DISTINCT_ROWS")).alias("EXTRA_COPIES")))
    return selection.union_results(*parts)




def quote_intervals(spark: SparkSession, data_dir: str, tolerance_us: int = TOLERANCE_US) -> DataFrame:
    """Per symbol, day and clock hour: how long quotes stood before the next
    quote of the same symbol that day (see
    :func:`tapekit.operators.activity.quote_interval_summary`), with the
    matching tolerance as the threshold."""
    return activity.quote_interval_summary(quotes(spark, data_dir), tolerance_us=tolerance_us)
