"""Row selection: projections, symbol/ticker/hour filters, ordered top-k
drill-downs and unions of result sets.

All are ``DataFrame -> DataFrame`` functions usable with
``DataFrame.transform``.  Filters are plain column predicates, so Catalyst
pushes them into the Parquet scan; top-k selections use
``orderBy(...).limit(n)``, which Spark runs as a per-task top-k merged in one
small task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapekit.functions.clock import parse_timestamp
from tapekit.functions.symbols import normalized_root, symbol_equals
from tapekit.schemas import MICROS_PER_HOUR


def project_columns(df: DataFrame, columns: Sequence[str], constants: dict | None = None) -> DataFrame:
    """Pick and order ``columns`` and add literal ``constants``."""
    out = df.select(*columns)
    return out.withColumns({k: F.lit(v) for k, v in constants.items()}) if constants else out


def filter_symbol(df: DataFrame, root: str, suffix: str = "") -> DataFrame:
    """Rows of one symbol: root compared exactly, a null suffix read as ""."""
    return df.where(symbol_equals(root, suffix))


def filter_tickers(df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Rows whose upper-cased root is one of ``tickers`` (upper-cased too)."""
    return df.where(normalized_root("SYM_ROOT").isin([t.upper() for t in tickers]))


def filter_symbol_hour(df: DataFrame, root: str, suffix: str, day: str, hour: int) -> DataFrame:
    """One symbol's rows in one clock hour of one day; the hour is a
    ``TIME_M`` range so it reaches the scan as a pushed filter."""
    lo, hi = hour * MICROS_PER_HOUR, (hour + 1) * MICROS_PER_HOUR
    return df.where((F.col("DATE") == F.lit(day).cast("date"))
                    & (F.col("TIME_M") >= F.lit(lo)) & (F.col("TIME_M") < F.lit(hi))
                    & symbol_equals(root, suffix))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that have every one of ``columns`` (NaN counts as present)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_threshold(df: DataFrame, column: str, at_least: float) -> DataFrame:
    """Rows with ``column >= at_least``; nulls never pass."""
    return df.where(F.col(column) >= F.lit(at_least))


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Rows ordered by ``by`` with an explicit null order (nulls last)."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    return df.orderBy(*order)


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``RANK`` 1..n in front.

    The ``limit`` leaves at most ``n`` rows, so numbering them in one
    partition is cheap.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("RANK"), *columns)


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a stated order (files have no stable order)."""
    return df.orderBy(*order_by).limit(n)


DRILL_COLUMNS = ["SYM_ROOT", "SYM_SUFFIX", "TS", "TR_SEQNUM", "PRICE", "QU_SEQNUM", "BID", "ASK"]


def _newest_quote_first():
    return [F.col("QU_SEQNUM").desc(), F.col("TR_SEQNUM").asc(), F.col("TS").asc()]


def trades_for_quotes(merged: DataFrame, ticker: str, quote_seqnums: DataFrame, n: int = 10) -> DataFrame:
    """Priced trades of ``ticker`` matched to any quote of ``quote_seqnums``
    (a one-column ``QU_SEQNUM`` table), newest quote sequence first."""
    rows = (merged.where((F.col("SYM_ROOT") == F.lit(ticker.upper())) & F.col("PRICE").isNotNull())
            .join(quote_seqnums.select("QU_SEQNUM").distinct(), "QU_SEQNUM", "left_semi"))
    return ranked_top(rows, _newest_quote_first(), n, DRILL_COLUMNS)


def trades_near_quote(merged: DataFrame, ticker: str, centre: Column | int, radius: int = 50,
                      n: int = 10) -> DataFrame:
    """Priced trades of ``ticker`` matched to quotes within ``radius``
    sequence numbers of ``centre`` (inclusive), newest quote first."""
    c = centre if isinstance(centre, Column) else F.lit(centre)
    rows = merged.where((F.col("SYM_ROOT") == F.lit(ticker.upper())) & F.col("PRICE").isNotNull()
                        & F.col("QU_SEQNUM").between(c - radius, c + radius))
    return ranked_top(rows, _newest_quote_first(), n, DRILL_COLUMNS)


def last_trades_before(merged: DataFrame, ticker: str, instant: str, n: int = 10) -> DataFrame:
    """The last ``n`` priced trades of ``ticker`` at or before ``instant``
    (parsed with up to nine fraction digits, truncated to microseconds)."""
    rows = merged.where((F.col("SYM_ROOT") == F.lit(ticker.upper())) & F.col("PRICE").isNotNull()
                        & (F.col("TS") <= parse_timestamp(F.lit(instant))))
    order = [F.col("TS").desc(), F.col("TR_SEQNUM").desc_nulls_last()]
    return ranked_top(rows, order, n, ["TS", "TR_SEQNUM", "PRICE", "QU_SEQNUM"])


def metric_outliers(metrics: DataFrame, metric: str = "IS_BPS", n: int = 10) -> DataFrame:
    """The ``n`` rows with the highest ``metric``, with inputs and sequence numbers."""
    order = [F.col(metric).desc(), F.col("SYM_ROOT").asc(), F.col("SYM_SUFFIX").asc(),
             F.col("TR_SEQNUM").asc()]
    return ranked_top(metrics.where(F.col(metric).isNotNull()), order, n,
                      ["SYM_ROOT", "SYM_SUFFIX", "TS", "TR_SEQNUM", "QU_SEQNUM", "PRICE", "BID",
                       "ASK", "MID", "SIDE", "IS_BPS", "MR_BPS"])


def union_results(*frames: DataFrame) -> DataFrame:
    """Union-all of result sets by column name, duplicates kept."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_by_stage(stages: Sequence[tuple[str, DataFrame]], null_column: str | None = None) -> DataFrame:
    """One row per ``(name, frame)`` with ``STAGE`` and ``ROWS``, plus
    ``NULL_<column>`` counting nulls of ``null_column`` when given."""
    parts = []
    for name, df in stages:
        aggs = [F.count(F.lit(1)).alias("ROWS")]
        if null_column:
            aggs.append(F.count_if(F.col(null_column).isNull()).alias(f"NULL_{null_column}"))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("STAGE"), "*"))
    return union_results(*parts)


def null_count_by_stage(stages: Sequence[tuple[str, DataFrame]], column: str = "TR_SEQNUM") -> DataFrame:
    """Rows and nulls of ``column`` at each named stage (``NULL_<column>``)."""
    return count_by_stage(stages, null_column=column)


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``ROWS``, the number of rows (no column is read)."""
    return df.agg(F.count(F.lit(1)).alias("ROWS"))
