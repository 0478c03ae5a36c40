"""Per-symbol activity counts, leaderboards and the symbol universe.

Counts are plain grouped aggregations: Spark aggregates each partition
before the shuffle, so a hot symbol costs one partial row per task.
Leaderboards are a top-k (``TakeOrderedAndProject``): every task keeps its
best ``n`` and one task merges those, so nothing unbounded is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapekit.functions.clock import hour_of
from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.ordered import shift_within_groups
from tapekit.operators.quantiles import exact_quantiles
from tapekit.schemas import QUOTE_COLUMNS, SYMBOL, TOLERANCE_US, TOP_N
from tapekit.session import stage


def trade_activity(trades: DataFrame) -> DataFrame:
    """``TRADES_ROWS`` (all rows) and ``TRADES_VOL`` (sum of non-null ``SIZE``,
    0 when none) per normalised symbol."""
    return (normalize_symbols(trades.select("SYM_ROOT", "SYM_SUFFIX", "SIZE"))
            .groupBy(*SYMBOL)
            .agg(F.count(F.lit(1)).alias("TRADES_ROWS"),
                 F.coalesce(F.sum(F.col("SIZE").cast("long")), F.lit(0)).cast("long").alias("TRADES_VOL")))


def quote_activity(quotes: DataFrame) -> DataFrame:
    """``QUOTES_ROWS`` per normalised symbol, every quote counted."""
    return (normalize_symbols(quotes.select("SYM_ROOT", "SYM_SUFFIX"))
            .groupBy(*SYMBOL)
            .agg(F.count(F.lit(1)).alias("QUOTES_ROWS")))


def top_symbols_by_volume(trades: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` symbols with most traded shares; ties by root, then suffix."""
    return (trade_activity(trades)
            .orderBy(F.col("TRADES_VOL").desc(), F.col("SYM_ROOT").asc(), F.col("SYM_SUFFIX").asc())
            .limit(n))


def top_symbols_by_quotes(quotes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` symbols with most quote updates; ties by root, then suffix."""
    return (quote_activity(quotes)
            .orderBy(F.col("QUOTES_ROWS").desc(), F.col("SYM_ROOT").asc(), F.col("SYM_SUFFIX").asc())
            .limit(n))


def symbol_universe(leaderboard: DataFrame) -> DataFrame:
    """Distinct normalised symbols of a leaderboard.

    An empty leaderboard is an error when the universe is read: what follows
    would be empty as well, and look like a quiet day.
    """
    listed = normalize_symbols(leaderboard.select(*SYMBOL)).agg(F.collect_set(F.struct(*SYMBOL)).alias("__listed"))
    empty = F.raise_error(F.lit("the volume leaderboard is empty"))
    return listed.select(F.explode(F.when(F.size("__listed") > 0, F.col("__listed")).otherwise(empty)).alias("__symbol")).select("__symbol.*")


def semi_join_universe(df: DataFrame, universe: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose normalised symbol is in ``universe``; the output
    carries the normalised symbol columns.  ``extra_keys`` (``DATE`` for a
    per-day universe) must match too.

    The universe is a top-n board: at most ``n`` rows, or ``n`` per day, so
    it is broadcast.
    """
    keys = [*extra_keys, *SYMBOL]
    return normalize_symbols(df).join(F.broadcast(universe.select(*keys)), keys, "left_semi")


def daily_top_symbols(trades: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per ``DATE``, the ``n`` symbols with most traded shares (ties by root,
    then suffix), with their counts for that day."""
    per_day = (normalize_symbols(trades.select("DATE", "SYM_ROOT", "SYM_SUFFIX", "SIZE"))
               .groupBy("DATE", *SYMBOL)
               .agg(F.count(F.lit(1)).alias("TRADES_ROWS"),
                    F.coalesce(F.sum(F.col("SIZE").cast("long")), F.lit(0)).cast("long").alias("TRADES_VOL")))
    rank = Window.partitionBy("DATE").orderBy(F.col("TRADES_VOL").desc(), F.col("SYM_ROOT").asc(),
                                              F.col("SYM_SUFFIX").asc())
    return per_day.withColumn("__rank", F.row_number().over(rank)).where(F.col("__rank") <= n).drop("__rank")


def attach_quote_counts(leaderboard: DataFrame, quotes: DataFrame,
                        quote_columns: int = len(QUOTE_COLUMNS)) -> DataFrame:
    """Leaderboard plus ``QUOTES_ROWS`` (0 when none) and ``QUOTES_COLS``."""
    counts = quote_activity(semi_join_universe(quotes.select(*SYMBOL), symbol_universe(leaderboard)))
    return (leaderboard.join(counts, SYMBOL, "left")
            .withColumn("QUOTES_ROWS", F.coalesce(F.col("QUOTES_ROWS"), F.lit(0)).cast("long"))
            .withColumn("QUOTES_COLS", F.lit(quote_columns).cast("long")))


def universe_summary(leaderboard: DataFrame, quotes: DataFrame) -> DataFrame:
    """What the universe keeps per symbol, with the kept totals on every row."""
    board = attach_quote_counts(leaderboard, quotes)
    totals = board.agg(
        F.sum("TRADES_ROWS").cast("long").alias("TRADES_ROWS_SAVED_TOTAL"),
        F.sum("QUOTES_ROWS").cast("long").alias("QUOTES_ROWS_SAVED_TOTAL"))
    return (board.crossJoin(F.broadcast(totals))
            .select(*SYMBOL, "TRADES_ROWS", "TRADES_VOL", "QUOTES_ROWS", "QUOTES_COLS",
                    "TRADES_ROWS_SAVED_TOTAL", "QUOTES_ROWS_SAVED_TOTAL"))


def leaderboard_overlap(by_volume: DataFrame, by_quotes: DataFrame) -> DataFrame:
    """Symbols on both boards, with both boards' counts."""
    return (by_volume.join(by_quotes.select(*SYMBOL, "QUOTES_ROWS"), SYMBOL, "inner")
            .select(*SYMBOL, "TRADES_ROWS", "TRADES_VOL", "QUOTES_ROWS"))


def leaderboard_totals(by_volume: DataFrame, by_quotes: DataFrame) -> DataFrame:
    """``TOTAL_TRADE_ROWS`` and ``TOTAL_QUOTE_ROWS`` of the two boards."""
    t = by_volume.agg(F.coalesce(F.sum("TRADES_ROWS"), F.lit(0)).cast("long").alias("TOTAL_TRADE_ROWS"))
    q = by_quotes.agg(F.coalesce(F.sum("QUOTES_ROWS"), F.lit(0)).cast("long").alias("TOTAL_QUOTE_ROWS"))
    return t.crossJoin(q)


def quote_interval_summary(quotes: DataFrame, *, tolerance_us: int = TOLERANCE_US,
                           bucket_us: int = 300_000_000) -> DataFrame:
    """Per normalised symbol, day and clock hour: how long quotes stood
    before the next quote of the same symbol that day.

    ``GAP_US`` of a quote is the time to the next quote (0 for quotes sharing
    a microsecond; none for the day's last quote), counted in the hour of
    the quote that stood.  Output: ``QUOTES``, ``INTERVALS`` (gaps),
    ``MEAN_GAP_US``, exact ``MEDIAN_GAP_US``, ``MAX_GAP_US`` and
    ``WITHIN_TOLERANCE`` (gaps of at most ``tolerance_us``): how far apart
    quotes are where an as-of match of that tolerance has to find one.

    The next quote is found by :func:`shift_within_groups` over
    ``bucket_us``-wide time buckets, so a heavily quoted symbol is spread
    over many tasks instead of one window over its whole day.
    """
    keys = [*SYMBOL, "DATE"]
    q = (normalize_symbols(quotes.select(*SYMBOL, "DATE", "TIME_M"))
         .where(F.col("DATE").isNotNull() & F.col("TIME_M").isNotNull()))
    q = shift_within_groups(
        q, group_by=keys, order_by=[F.col("TIME_M").asc()],
        bucket=F.floor(F.col("TIME_M") / F.lit(bucket_us)).cast("long"),
        value="TIME_M", offset=1, out="__next", stage_name="quote_next")
    gaps = stage(q.select(*keys, hour_of("TIME_M").alias("HOUR"),
                          (F.col("__next") - F.col("TIME_M")).alias("GAP_US")), "quote_gaps")
    group = [*keys, "HOUR"]
    gap = F.col("GAP_US")
    stats = exact_quantiles(gaps, group, {"GAP_US": "MEDIAN_GAP_US"}, carry={
        "QUOTES": F.count(F.lit(1)),
        "INTERVALS": F.count(gap),
        "MEAN_GAP_US": F.avg(gap),
        "MAX_GAP_US": F.max(gap),
        "WITHIN_TOLERANCE": F.count_if(gap <= F.lit(tolerance_us))})
    return stats.select(
        *group, "QUOTES", "INTERVALS", "MEAN_GAP_US", "MEDIAN_GAP_US", "MAX_GAP_US",
        "WITHIN_TOLERANCE")
