"""Jobs that turn trades into regular series: minute bars and daily volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.bars import price_bars
from tapekit.operators.cleaning import judge_trades
from tapekit.plans.deliveries import CLEAN_TRADES_CTE_SQL
from tapekit.plans.leaderboards import NORMALIZED_TICKS_SQL
from tapekit.plans.markets import OPEN_US
from tapekit.schemas import SYMBOL
from tapekit.session import output_path, stage
from tapekit.sources.sinks import read_back, sink_parquet
from tapekit.sources.tables import trades

MINUTE_BARS_SQL = "WITH" + NORMALIZED_TICKS_SQL + """,
t AS (SELECT *, TIME_M // 60000000 AS M FROM tn WHERE PRICE IS NOT NULL AND NOT isnan(PRICE)),
days AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, min(M) AS A, max(M) AS Z FROM t GROUP BY ALL),
span AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, unnest(range(A, Z + 1)) AS M FROM days),
b AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, M, first(PRICE ORDER BY TIME_M, TR_SEQNUM NULLS FIRST, PRICE) AS O, max(PRICE) AS H, min(PRICE) AS L,
             last(PRICE ORDER BY TIME_M, TR_SEQNUM NULLS FIRST, PRICE) AS C, count(*) AS N, coalesce(sum(SIZE), 0) AS V FROM t GROUP BY ALL),
f AS (SELECT *, last_value(C IGNORE NULLS) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY M) AS P
      FROM span LEFT JOIN b USING (SYM_ROOT, SYM_SUFFIX, DATE, M))
SELECT SYM_ROOT, SYM_SUFFIX, DATE, CAST(DATE AS TIMESTAMP) + to_minutes(M::BIGINT) AS MINUTE_START, coalesce(O, P) AS OPEN, coalesce(H, P) AS HIGH,
       coalesce(L, P) AS LOW, coalesce(C, P) AS CLOSE, coalesce(N, 0)::BIGINT AS TRADES, coalesce(V, 0)::BIGINT AS VOLUME FROM f"""

GRID_US, GRID_STEPS = 300_000_000, 78

REALISED_VOLATILITY_SQL = "WITH" + CLEAN_TRADES_CTE_SQL + f""",
t AS (SELECT upper(SYM_ROOT) AS SYM_ROOT, coalesce(SYM_SUFFIX, '') AS SYM_SUFFIX, DATE, TIME_M, TR_SEQNUM, PRICE FROM clean),
days AS (SELECT DISTINCT SYM_ROOT, SYM_SUFFIX, DATE FROM t),
grid AS (SELECT *, {OPEN_US} + {GRID_US} * G AS AT FROM days, range({GRID_STEPS + 1}) r(G)),
last_trade AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, TIME_M, max_by(PRICE, (coalesce(TR_SEQNUM, -1), PRICE)) AS PRICE FROM t GROUP BY ALL),
p AS (SELECT g.*, l.PRICE FROM grid g ASOF LEFT JOIN last_trade l
        ON g.SYM_ROOT = l.SYM_ROOT AND g.SYM_SUFFIX = l.SYM_SUFFIX AND g.DATE = l.DATE AND g.AT >= l.TIME_M),
r AS (SELECT *, ln(PRICE / lag(PRICE) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY G)) AS R FROM p),
rr AS (SELECT *, abs(R) * abs(lag(R) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE ORDER BY G)) AS RR FROM r)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(R)::BIGINT AS RETURNS, sum(R * R) AS REALISED_VAR, pi() / 2 * sum(RR) AS STEADY_VAR,
       100 * sqrt(sum(R * R)) AS VOLATILITY_PCT FROM rr GROUP BY ALL"""


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless one-minute price and volume bars of every symbol and day, written partitioned by ``DATE``."""
    bars = stage(price_bars(trades(spark, data_dir)), "bars")  # range clustering reads its input twice
    path = output_path(spark, "minute_bars")
    sink_parquet(bars, path, partition_by=["DATE"], cluster_by=["SYM_ROOT", "SYM_SUFFIX", "MINUTE_START"])
    return read_back(bars, path)


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each symbol's price moved within each day, over returns of five minutes, and how much of that without jumps.

    Prices stand until the next trade, so only five-minute steps with trades are
    compared; the steps between them have returns of 0, which are only counted.
    """
    kept = normalize_symbols(judge_trades(trades(spark, data_dir)).where("REMOVED IS NULL"))
    step = F.greatest(F.lit(0), F.ceil((F.col("TIME_M") - OPEN_US) / GRID_US))
    key = [*SYMBOL, "DATE"]
    steps = kept.groupBy(*key, step.alias("STEP")).agg(F.max(F.struct("TIME_M", "TR_SEQNUM", "PRICE"))["PRICE"].alias("PRICE"))
    day = Window.partitionBy(*key).orderBy("STEP")
    inside = F.col("STEP") <= GRID_STEPS
    steps = steps.withColumn("R", F.when(inside, F.log(F.col("PRICE") / F.lag("PRICE").over(day))))
    steps = steps.withColumn("BEFORE", F.when(F.lag("STEP").over(day) == F.col("STEP") - 1, F.lag("R").over(day)))
    sums = steps.groupBy(*key).agg(
        F.greatest(F.lit(0), F.lit(GRID_STEPS) - F.min("STEP")).alias("RETURNS"), F.coalesce(F.sum(F.col("R") ** 2), F.lit(0.0)).alias("MOVED"),
        F.coalesce(F.sum(F.abs("R") * F.abs("BEFORE")), F.lit(0.0)).alias("STEADY"))
    return sums.select(*key, "RETURNS", F.when(F.col("RETURNS") > 0, F.col("MOVED")).alias("REALISED_VAR"),
                       F.when(F.col("RETURNS") > 1, F.pi() / 2 * F.col("STEADY")).alias("STEADY_VAR"),
                       F.when(F.col("RETURNS") > 0, 100 * F.sqrt("MOVED")).alias("VOLATILITY_PCT"))
