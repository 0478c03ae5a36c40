"""Jobs on what trading costs: price impact against the liquidity provider's gain, and impact by order flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapekit.functions.metrics import trade_side
from tapekit.functions.clock import event_micros, event_ts
from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.latest import latest_before
from tapekit.operators.asof import DEFAULT_BUCKET_US
from tapekit.operators.measures import valid_matches
from tapekit.operators.ordered import running_totals
from tapekit.plans.leaderboards import NORMALIZED_TICKS_SQL
from tapekit.plans.matching import QUOTE_AT_TRADE_SQL, quote_at_trade
from tapekit.schemas import SYMBOL
from tapekit.session import stage
from tapekit.sources.tables import quotes, trades

LATER_US = 300_000_000
INTERVAL_US = 300_000_000

_PRICED_SQL = QUOTE_AT_TRADE_SQL.rsplit("\nSELECT", 1)[0] + """,
priced AS (SELECT *, (BID + ASK) / 2 AS MID, CASE WHEN PRICE >= (BID + ASK) / 2 THEN 1 ELSE -1 END AS SIDE
           FROM m WHERE PRICE IS NOT NULL AND NOT isnan(PRICE) AND TR_SEQNUM IS NOT NULL AND QU_SEQNUM IS NOT NULL
             AND BID <> 0 AND ASK <> 0 AND (BID + ASK) / 2 > 0)"""

SPREAD_DECOMPOSITION_SQL = _PRICED_SQL + f""",
mids AS (SELECT SYM_ROOT, SYM_SUFFIX, QUS, (BID + ASK) / 2 AS M5 FROM aq WHERE BID <> 0 AND ASK <> 0
         QUALIFY row_number() OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, QUS ORDER BY QU_SEQNUM DESC NULLS LAST, BID + ASK DESC) = 1),
later AS (SELECT p.*, n.M5 FROM priced p ASOF LEFT JOIN mids n
            ON p.SYM_ROOT = n.SYM_ROOT AND p.SYM_SUFFIX = n.SYM_SUFFIX AND p.TUS + {LATER_US} >= n.QUS)
SELECT SYM_ROOT, SYM_SUFFIX, DATE, count(*)::BIGINT AS TRADES, avg(10000 * SIDE * (PRICE - MID) / MID) AS EFFECTIVE_BPS,
       avg(10000 * SIDE * (M5 - MID) / MID) AS IMPACT_BPS, avg(10000 * SIDE * (PRICE - M5) / MID) AS REALISED_BPS
FROM later GROUP BY ALL"""

ORDER_FLOW_IMPACT_SQL = _PRICED_SQL + f""",
points AS (SELECT SYM_ROOT, SYM_SUFFIX, sum(SIDE * SIZE) / 1000 AS X, first(MID ORDER BY TIME_M, TR_SEQNUM, MID) AS F, last(MID ORDER BY TIME_M, TR_SEQNUM, MID) AS L
           FROM priced WHERE SIZE IS NOT NULL GROUP BY SYM_ROOT, SYM_SUFFIX, DATE, TIME_M // {INTERVAL_US}),
xy AS (SELECT SYM_ROOT, SYM_SUFFIX, X::DOUBLE AS X, 10000 * (L - F) / F AS Y FROM points)
SELECT SYM_ROOT, SYM_SUFFIX, count(*)::BIGINT AS POINTS,
       CASE WHEN count(*) >= 3 AND min(X) < max(X) THEN regr_slope(Y, X) END AS IMPACT_BPS_PER_1000,
       CASE WHEN count(*) >= 3 AND min(X) < max(X) AND min(Y) < max(Y) THEN regr_r2(Y, X) END AS R2
FROM xy GROUP BY ALL"""

#: Equal steps of volume in a day, and how many of them one reading of toxicity covers.
DAILY_STEPS, READ_STEPS = 50, 50

MARKET_TRADES_CTE_SQL = NORMALIZED_TICKS_SQL + """,
market AS (SELECT SYM_ROOT, SYM_SUFFIX, DATE, EX, TIME_M, TR_SEQNUM, PRICE, SIZE, epoch_us(DATE::TIMESTAMP) + TIME_M AS US
           FROM tn WHERE PRICE > 0 AND NOT isnan(PRICE) AND SIZE > 0),
mid_at AS (SELECT SYM_ROOT, SYM_SUFFIX, epoch_us(DATE::TIMESTAMP) + TIME_M AS QUS, (BID + ASK) / 2 AS MID FROM qn WHERE BID <> 0 AND ASK <> 0
           QUALIFY row_number() OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX, DATE, TIME_M ORDER BY QU_SEQNUM DESC NULLS LAST, BID + ASK DESC) = 1)"""

ORDER_FLOW_TOXICITY_SQL = "WITH" + MARKET_TRADES_CTE_SQL + f""",
sided AS (SELECT t.*, CASE WHEN PRICE >= MID THEN 1 ELSE -1 END AS SIDE FROM market t ASOF JOIN mid_at q
            ON t.SYM_ROOT = q.SYM_ROOT AND t.SYM_SUFFIX = q.SYM_SUFFIX AND t.US >= q.QUS),
run AS (SELECT *, sum(SIZE) OVER (PARTITION BY SYM_ROOT, SYM_SUFFIX ORDER BY US, TR_SEQNUM NULLS FIRST, SIDE, SIZE ROWS UNBOUNDED PRECEDING) AS Z FROM sided),
whole AS (SELECT SYM_ROOT, SYM_SUFFIX, sum(SIZE) AS T, {DAILY_STEPS} * count(DISTINCT DATE) AS N FROM sided GROUP BY ALL),
steps AS (SELECT SYM_ROOT, SYM_SUFFIX, T, N, unnest(range(1, N + 1)) AS BUCKET FROM whole),
cut AS (SELECT s.*, US, SIDE, (least(Z * N, BUCKET * T) - greatest((Z - SIZE) * N, (BUCKET - 1) * T))::DOUBLE / N AS V
        FROM steps s JOIN run r ON s.SYM_ROOT = r.SYM_ROOT AND s.SYM_SUFFIX = r.SYM_SUFFIX AND Z * N > (BUCKET - 1) * T AND (Z - SIZE) * N < BUCKET * T),
b AS (SELECT SYM_ROOT, SYM_SUFFIX, BUCKET, T / N AS FULL_V, make_timestamp(max(US)) AS END_TS,
             coalesce(sum(V) FILTER (SIDE = 1), 0) AS BUY_VOLUME, coalesce(sum(V) FILTER (SIDE = -1), 0) AS SELL_VOLUME FROM cut GROUP BY ALL)
SELECT SYM_ROOT, SYM_SUFFIX, BUCKET::BIGINT AS BUCKET, END_TS, BUY_VOLUME, SELL_VOLUME,
       CASE WHEN BUCKET >= {READ_STEPS} THEN sum(abs(BUY_VOLUME - SELL_VOLUME)) OVER (
           PARTITION BY SYM_ROOT, SYM_SUFFIX ORDER BY BUCKET ROWS {READ_STEPS - 1} PRECEDING) / ({READ_STEPS} * FULL_V) END AS VPIN
FROM b"""


def priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of all symbols that have a price and a usable quote at most a second old, with ``MID`` and ``SIDE``."""
    matched = valid_matches(quote_at_trade(spark, data_dir)).where("PRICE IS NOT NULL AND NOT isnan(PRICE) AND MID > 0")
    return matched.select(*SYMBOL, "DATE", "TIME_M", "TR_SEQNUM", "PRICE", "SIZE", "MID", trade_side().alias("SIDE"))


def spread_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trades paid, split into the price's move over five minutes and what the liquidity provider kept, by symbol and day.

    All means are in basis points of the mid at the trade; the parts add up to
    what was paid. The later mid is that of the latest two-sided quote by then.
    """
    both = normalize_symbols(quotes(spark, data_dir).select(*SYMBOL, "DATE", "TIME_M", "QU_SEQNUM", "BID", "ASK")).where("BID <> 0 AND ASK <> 0")
    later = latest_before(
        priced_trades(spark, data_dir), both.withColumn("MID", (F.col("BID") + F.col("ASK")) / 2), by=SYMBOL, payload={"MID": "M5"},
        left_time=event_micros() + LATER_US, right_time=event_micros(), ties=["QU_SEQNUM"])
    share = lambda of: F.avg(10_000 * F.col("SIDE") * of / F.col("MID"))
    return later.groupBy(*SYMBOL, "DATE").agg(
        F.count("*").alias("TRADES"), share(F.col("PRICE") - F.col("MID")).alias("EFFECTIVE_BPS"),
        share(F.col("M5") - F.col("MID")).alias("IMPACT_BPS"), share(F.col("PRICE") - F.col("M5")).alias("REALISED_BPS"))


def order_flow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a thousand shares of net buying moved each symbol's mid: a line fitted to its five-minute intervals.

    The sums of the fit are central moments, which Spark merges without loss of
    precision. Fewer than three intervals, or equal flow in all, give no slope.
    """
    at = F.struct("TIME_M", "TR_SEQNUM", "MID")
    points = priced_trades(spark, data_dir).where("SIZE IS NOT NULL").groupBy(*SYMBOL, "DATE", F.floor(F.col("TIME_M") / INTERVAL_US)).agg(
        (F.sum(F.col("SIDE") * F.col("SIZE")) / 1000).alias("X"), F.min(at)["MID"].alias("FIRST"), F.max(at)["MID"].alias("LAST"))
    points = points.select(*SYMBOL, "X", (10_000 * (F.col("LAST") - F.col("FIRST")) / F.col("FIRST")).alias("Y"))
    line = points.groupBy(*SYMBOL).agg(
        F.count("*").alias("POINTS"), F.regr_slope("Y", "X").alias("SLOPE"), F.regr_r2("Y", "X").alias("FIT"),
        (F.min("X") < F.max("X")).alias("SPREAD"), (F.min("Y") < F.max("Y")).alias("MOVED"))
    sloped = (F.col("POINTS") >= 3) & F.col("SPREAD")
    return line.select(*SYMBOL, "POINTS", F.when(sloped, F.col("SLOPE")).alias("IMPACT_BPS_PER_1000"), F.when(sloped & F.col("MOVED"), F.col("FIT")).alias("R2"))


def market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reported trades with a usable price and size, symbols normalised."""
    sold = trades(spark, data_dir).select(*SYMBOL, "DATE", "EX", "TIME_M", "TR_SEQNUM", "PRICE", "SIZE")
    return normalize_symbols(sold).where("PRICE > 0 AND NOT isnan(PRICE) AND SIZE > 0")


def with_latest_mid(rows: DataFrame, quoted: DataFrame, at: str, out: str) -> DataFrame:
    """Add the mid of the symbol's latest two-sided quote at or before the time of day ``at``, of any age."""
    both = normalize_symbols(quoted.select(*SYMBOL, "DATE", "TIME_M", "QU_SEQNUM", "BID", "ASK")).where("BID <> 0 AND ASK <> 0")
    return latest_before(rows, both.withColumn("MID", (F.col("BID") + F.col("ASK")) / 2), by=SYMBOL, payload={"MID": out},
                         left_time=event_micros("DATE", at), right_time=event_micros(), ties=["QU_SEQNUM"])


def order_flow_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How one-sided each symbol's trading is, in equal steps of traded volume, fifty a day on average.

    A trade at the mid or above it is a buy. A trade that crosses the border of a
    step is split there. ``VPIN`` is the surplus of one side over the last fifty
    steps as a share of their volume. A symbol's running volume is summed by time
    buckets, so that no task holds all trades of a symbol.
    """
    sided = with_latest_mid(market_trades(spark, data_dir), quotes(spark, data_dir), "TIME_M", "MID").where("MID IS NOT NULL")
    sided = sided.select(*SYMBOL, "DATE", "TIME_M", "TR_SEQNUM", "SIZE", (F.col("PRICE") >= F.col("MID")).alias("BUY"))
    order = [F.col("DATE"), F.col("TIME_M"), F.col("TR_SEQNUM").asc_nulls_first(), F.col("BUY"), F.col("SIZE")]
    run = stage(running_totals(sided, group_by=SYMBOL, order_by=order, bucket=F.floor(event_micros() / DEFAULT_BUCKET_US), totals={"SIZE": "UPTO"}), "running-volume")
    whole = run.groupBy(*SYMBOL).agg(F.sum("SIZE").alias("T"), (F.count_distinct("DATE") * DAILY_STEPS).alias("N"))

    # Borders and running volumes are compared as whole multiples of 1 / N shares.
    run = run.join(whole, SYMBOL).withColumns({"FROM": (F.col("UPTO") - F.col("SIZE")) * F.col("N"), "TO": F.col("UPTO") * F.col("N")})
    cut = run.withColumn("BUCKET", F.explode(F.sequence(F.expr("FROM div T") + 1, F.expr("(TO + T - 1) div T"))))
    part = (F.least("TO", F.col("BUCKET") * F.col("T")) - F.greatest("FROM", (F.col("BUCKET") - 1) * F.col("T"))) / F.col("N")
    steps = cut.groupBy(*SYMBOL, "BUCKET").agg(
        F.max(event_ts()).alias("END_TS"), F.sum(F.when(F.col("BUY"), part).otherwise(0.0)).alias("BUY_VOLUME"),
        F.sum(F.when(F.col("BUY"), 0.0).otherwise(part)).alias("SELL_VOLUME"), F.first(F.col("T") / F.col("N")).alias("FULL"))
    last = Window.partitionBy(*SYMBOL).orderBy("BUCKET").rowsBetween(1 - READ_STEPS, Window.currentRow)
    surplus = F.sum(F.abs(F.col("BUY_VOLUME") - F.col("SELL_VOLUME"))).over(last)
    return steps.select(*SYMBOL, "BUCKET", "END_TS", "BUY_VOLUME", "SELL_VOLUME",
                        F.when(F.col("BUCKET") >= READ_STEPS, surplus / (READ_STEPS * F.col("FULL"))).alias("VPIN"))


def order_costs(fills: DataFrame, sold: DataFrame, quoted: DataFrame, order: list[str]) -> DataFrame:
    """What each client order cost against the mid at its start and against the market's average price while it was worked.

    ``fills`` holds the executions of the orders (``SYM_ROOT, SYM_SUFFIX, DATE,
    SIDE, TIME_M, PRICE, SIZE`` and the columns of ``order`` that tell a day's orders
    of a symbol apart); ``SIDE`` is 1 for a purchase and -1 for a sale. ``sold`` are
    the market's trades, the fills among them. The market's volume between two
    moments is the difference of two running totals, so an order never meets the
    single trades of its time; values are decimals, which subtract exactly.
    """
    day = [*SYMBOL, "DATE"]
    value = F.col("PRICE").cast("decimal(20,6)") * F.col("SIZE")
    worked = fills.groupBy(*day, *order, "SIDE").agg(
        F.min("TIME_M").alias("START_US"), F.max("TIME_M").alias("END_US"), F.sum("SIZE").alias("SHARES"),
        (F.sum(F.col("PRICE") * F.col("SIZE")) / F.sum("SIZE")).alias("AVG_PRICE"))
    worked = with_latest_mid(worked, quoted, "START_US", "ARRIVAL_MID")
    moments = sold.groupBy(*day, "TIME_M").agg(F.sum("SIZE").alias("N"), F.sum(value).cast("decimal(38,6)").alias("VALUE"))
    market = stage(running_totals(moments, group_by=day, order_by=[F.col("TIME_M")], bucket=F.floor(F.col("TIME_M") / DEFAULT_BUCKET_US),
                                  totals={"N": "SOLD", "VALUE": "PAID"}), "running-market")
    for name, at in {"BEFORE": F.col("START_US") - 1, "UPTO": F.col("END_US")}.items():
        worked = latest_before(worked, market, by=day, payload={"SOLD": f"SOLD_{name}", "PAID": f"PAID_{name}"}, left_time=at, right_time=F.col("TIME_M"))
    worked = worked.withColumn("MARKET_VOLUME", F.col("SOLD_UPTO") - F.coalesce("SOLD_BEFORE", F.lit(0)))
    paid = (F.col("PAID_UPTO") - F.coalesce("PAID_BEFORE", F.lit(0))).cast("double")
    worked = worked.withColumn("MARKET_VWAP", paid / F.col("MARKET_VOLUME"))
    cost = lambda against: 10_000 * F.col("SIDE") * (F.col("AVG_PRICE") - F.col(against)) / F.col(against)
    return worked.select(*day, *order, "SIDE", "START_US", "END_US", "SHARES", "AVG_PRICE", "ARRIVAL_MID", "MARKET_VOLUME", "MARKET_VWAP",
                         cost("ARRIVAL_MID").alias("ARRIVAL_COST_BPS"), cost("MARKET_VWAP").alias("VWAP_COST_BPS"))
