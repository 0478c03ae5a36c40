"""Jobs on the market-wide best bid and offer: its history, its quality over time, and how trades printed against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.operators.asof import DEFAULT_BUCKET_US
from tapekit.operators.market import DAY, best_quotes, market_at_trades, price_leadership
from tapekit.operators.ordered import shift_within_groups
from tapekit.plans.leaderboards import NORMALIZED_TICKS_SQL
from tapekit.session import output_path, stage
from tapekit.sources.sinks import read_back, sink_parquet
from tapekit.sources.tables import quotes, trades

#: The regular session, from 09:30 to 16:00, in microseconds since midnight.
OPEN_US, CLOSE_US = 34_200_000_000, 57_600_000_000

BEST_QUOTES_CTE_SQL = NORMALIZED_TICKS_SQL + """,
lasting AS (SELECT *, lead(TIME_M) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE, EX ORDER BY TIME_M) AS UNTIL
            FROM (SELECT * FROM qn QUALIFY row_number() OVER (
                      PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE, EX, TIME_M
                      ORDER BY QU_SEQNUM DESC NULLS LAST, BID DESC, ASK DESC, BIDSIZ DESC, ASKSIZ DESC) = 1)),
standing AS (SELECT t.*, EX, CASE WHEN BID > 0 AND NOT isnan(BID) THEN BID END AS BID, BIDSIZ,
                    CASE WHEN ASK > 0 AND NOT isnan(ASK) THEN ASK END AS ASK, ASKSIZ
             FROM (SELECT DISTINCT SYM_ROOT, SYM_SUFFIX, DATE, TIME_M FROM qn) t JOIN lasting q
               ON t.SYM_ROOT = q.SYM_ROOT AND t.SYM_SUFFIX = q.SYM_SUFFIX AND t.DATE = q.DATE
              AND t.TIME_M >= q.TIME_M AND (q.UNTIL IS NULL OR t.TIME_M < q.UNTIL)),
topped AS (SELECT *, max(BID) OVER w AS BEST_BID, min(ASK) OVER w AS BEST_ASK FROM standing
           WINDOW w AS (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE, TIME_M)),
bests AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, TIME_M, BEST_BID, (sum(BIDSIZ) FILTER (BID = BEST_BID))::BIGINT AS BEST_BIDSIZ,
                 BEST_ASK, (sum(ASKSIZ) FILTER (ASK = BEST_ASK))::BIGINT AS BEST_ASKSIZ
          FROM topped GROUP BY ALL),
nbbo AS (SELECT * FROM bests WINDOW w AS (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY TIME_M)
         QUALIFY row_number() OVER w = 1 OR lag(BEST_BID) OVER w IS DISTINCT FROM BEST_BID OR lag(BEST_BIDSIZ) OVER w IS DISTINCT FROM BEST_BIDSIZ
              OR lag(BEST_ASK) OVER w IS DISTINCT FROM BEST_ASK OR lag(BEST_ASKSIZ) OVER w IS DISTINCT FROM BEST_ASKSIZ)"""

NATIONAL_BEST_QUOTES_SQL = "WITH" + BEST_QUOTES_CTE_SQL + "\nSELECT * FROM nbbo"

TIME_WEIGHTED_LIQUIDITY_SQL = "WITH" + BEST_QUOTES_CTE_SQL + f""",
held AS (SELECT *, greatest(0, least({CLOSE_US}, coalesce(lead(TIME_M) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY TIME_M), {CLOSE_US}))
                               - greatest({OPEN_US}, TIME_M)) AS US FROM nbbo),
sums AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE,
                coalesce(sum(US) FILTER (BEST_BID <= BEST_ASK), 0)::BIGINT AS NORMAL_US,
                coalesce(sum(US) FILTER (BEST_BID > BEST_ASK), 0)::BIGINT AS CROSSED_US,
                sum(US * (BEST_ASK - BEST_BID)) FILTER (BEST_BID <= BEST_ASK) AS S,
                sum(US * 10000 * (BEST_ASK - BEST_BID) / ((BEST_ASK + BEST_BID) / 2)) FILTER (BEST_BID <= BEST_ASK) AS B,
                sum(US::DOUBLE * (BEST_BIDSIZ + BEST_ASKSIZ)) FILTER (BEST_BID <= BEST_ASK) AS D
         FROM held GROUP BY ALL)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, NORMAL_US, CROSSED_US, ({CLOSE_US - OPEN_US} - NORMAL_US - CROSSED_US)::BIGINT AS MISSING_US,
       S / nullif(NORMAL_US, 0) AS TW_SPREAD, B / nullif(NORMAL_US, 0) AS TW_SPREAD_BPS, D / nullif(NORMAL_US, 0) AS TW_DEPTH
FROM sums"""

EXECUTION_QUALITY_SQL = "WITH" + BEST_QUOTES_CTE_SQL + """,
printed AS (SELECT t.*, n.BEST_BID AS B, n.BEST_ASK AS A
            FROM (SELECT * FROM tn WHERE PRICE > 0 AND NOT isnan(PRICE) AND SIZE > 0) t ASOF LEFT JOIN nbbo n
              ON t.SYM_ROOT = n.SYM_ROOT AND t.SYM_SUFFIX = n.SYM_SUFFIX AND t.DATE = n.DATE AND t.TIME_M >= n.TIME_M)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(*)::BIGINT AS TRADES,
       count_if(coalesce(B > A, true))::BIGINT AS NO_MARKET,
       count_if(B <= A AND (PRICE < B OR PRICE > A))::BIGINT AS OUTSIDE,
       count_if(B <= A AND (PRICE = B OR PRICE = A))::BIGINT AS AT_BEST,
       count_if(B <= A AND PRICE > B AND PRICE < A)::BIGINT AS INSIDE,
       coalesce(sum(SIZE) FILTER (B <= A AND (PRICE < B OR PRICE > A)), 0)::BIGINT AS OUTSIDE_VOLUME,
       sum(SIZE * 20000 * abs(PRICE - (A + B) / 2) / ((A + B) / 2)) FILTER (B <= A) / sum(SIZE) FILTER (B <= A) AS EFF_SPREAD_BPS
FROM printed GROUP BY ALL"""

EXCHANGE_PRICE_LEADERSHIP_SQL = "WITH" + BEST_QUOTES_CTE_SQL + f""",
spans AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, TIME_M, TIME_M >= {OPEN_US} AND TIME_M < {CLOSE_US} AS OPEN,
                 BEST_BID > lag(BEST_BID) OVER w AS BID_UP, BEST_ASK < lag(BEST_ASK) OVER w AS ASK_DOWN,
                 greatest(0, least({CLOSE_US}, coalesce(lead(TIME_M) OVER w, {CLOSE_US})) - greatest({OPEN_US}, TIME_M)) AS US
          FROM bests WINDOW w AS (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY TIME_M)),
placed AS (SELECT *, coalesce(BID = BEST_BID, false) AS B, coalesce(ASK = BEST_ASK, false) AS A,
                  count_if(BID = BEST_BID) OVER w AS NB, count_if(ASK = BEST_ASK) OVER w AS NA
           FROM topped JOIN spans USING (SYM_ROOT, SYM_SUFFIX, DATE, TIME_M)
           WINDOW w AS (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE, TIME_M))
SELECT SYM_ROOT, SYM_SUFFIX, DATE, EX, coalesce(sum(US) FILTER (B), 0)::BIGINT AS AT_BID_US, coalesce(sum(US) FILTER (A), 0)::BIGINT AS AT_ASK_US,
       coalesce(sum(US) FILTER (B AND NB = 1), 0)::BIGINT AS SOLE_BID_US, coalesce(sum(US) FILTER (A AND NA = 1), 0)::BIGINT AS SOLE_ASK_US,
       count_if(B AND OPEN AND BID_UP)::BIGINT AS BID_GAINS, count_if(A AND OPEN AND ASK_DOWN)::BIGINT AS ASK_GAINS
FROM placed GROUP BY ALL"""


def national_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best bid and offer over all exchanges at every change, written partitioned by ``DATE``."""
    best = stage(best_quotes(quotes(spark, data_dir)), "best-quotes")  # range clustering reads its input twice
    path = output_path(spark, "national_best_quotes")
    sink_parquet(best, path, partition_by=["DATE"], cluster_by=["SYM_ROOT", "SYM_SUFFIX", "TIME_M"])
    return read_back(best, path)


def time_weighted_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and depth of each symbol's best market over the session, weighted by how long they stood.

    Time with a crossed market, or without a bid or an offer, is only added up.
    """
    best = best_quotes(quotes(spark, data_dir))
    best = shift_within_groups(best, group_by=DAY, order_by=[F.col("TIME_M")], bucket=F.floor(F.col("TIME_M") / DEFAULT_BUCKET_US),
                               value="TIME_M", offset=1, out="UNTIL", stage_name="best-quotes")
    until = F.least(F.coalesce("UNTIL", F.lit(CLOSE_US)), F.lit(CLOSE_US))
    best = best.withColumn("US", F.greatest(F.lit(0), until - F.greatest("TIME_M", F.lit(OPEN_US))))
    bid, ask = F.col("BEST_BID"), F.col("BEST_ASK")
    normal = F.when(bid <= ask, F.col("US"))
    sums = best.groupBy(*DAY).agg(
        F.coalesce(F.sum(normal), F.lit(0)).alias("NORMAL_US"), F.coalesce(F.sum(F.when(bid > ask, F.col("US"))), F.lit(0)).alias("CROSSED_US"),
        F.sum(normal * (ask - bid)).alias("SPREAD"), F.sum(normal * 10_000 * (ask - bid) / ((ask + bid) / 2)).alias("BPS"),
        F.sum(normal.cast("double") * (F.col("BEST_BIDSIZ") + F.col("BEST_ASKSIZ"))).alias("DEPTH"))
    mean = lambda c: F.try_divide(F.col(c), F.col("NORMAL_US"))
    return sums.select(*DAY, "NORMAL_US", "CROSSED_US", (F.lit(CLOSE_US - OPEN_US) - F.col("NORMAL_US") - F.col("CROSSED_US")).alias("MISSING_US"),
                       mean("SPREAD").alias("TW_SPREAD"), mean("BPS").alias("TW_SPREAD_BPS"), mean("DEPTH").alias("TW_DEPTH"))


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trades printed against the best bid and offer of their moment: outside, at or inside it, and at what cost."""
    sold = trades(spark, data_dir).where("PRICE > 0 AND NOT isnan(PRICE) AND SIZE > 0")
    met = market_at_trades(sold, quotes(spark, data_dir))
    price, bid, ask, middle = F.col("PRICE"), F.col("B"), F.col("A"), (F.col("A") + F.col("B")) / 2
    market = F.coalesce(bid <= ask, F.lit(False))
    outside = market & ((price < bid) | (price > ask))
    size = F.when(market, F.col("SIZE"))
    return met.groupBy(*DAY).agg(
        F.count("*").alias("TRADES"), F.count_if(~market).alias("NO_MARKET"), F.count_if(outside).alias("OUTSIDE"),
        F.count_if(market & ((price == bid) | (price == ask))).alias("AT_BEST"), F.count_if(market & (price > bid) & (price < ask)).alias("INSIDE"),
        F.coalesce(F.sum(F.when(outside, F.col("SIZE"))), F.lit(0)).alias("OUTSIDE_VOLUME"),
        F.try_divide(F.sum(size * 20_000 * F.abs(price - middle) / middle), F.sum(size)).alias("EFF_SPREAD_BPS"))


def exchange_price_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how often each exchange showed the best bid or offer in the session, together with others and alone."""
    return price_leadership(quotes(spark, data_dir), OPEN_US, CLOSE_US)
