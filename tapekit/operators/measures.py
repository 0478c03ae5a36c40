"""Per-trade execution metrics and the per-ticker microstructure summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapekit.functions.metrics import (implementation_shortfall, market_impact,
                                       mean_reversion, trade_side)
from tapekit.operators.ordered import positions_within_groups, shift_within_groups
from tapekit.operators.quantiles import exact_quantiles
from tapekit.schemas import LOOKAHEAD, MICROS_PER_HOUR, SUMMARY_COLUMNS
from tapekit.session import stage

METRICS = ("IS", "MI", "MR")


def valid_matches(merged: DataFrame) -> DataFrame:
    """Matched rows usable for metrics: both sequence numbers present, a
    two-sided quote (``BID`` and ``ASK`` non-null and non-zero)."""
    return merged.where(
        F.col("TR_SEQNUM").isNotNull() & F.col("QU_SEQNUM").isNotNull()
        & F.col("BID").isNotNull() & F.col("ASK").isNotNull()
        & (F.col("BID") != 0) & (F.col("ASK") != 0))


def match_quality_counts(merged: DataFrame) -> DataFrame:
    """Cascading counts of unusable merged rows: ``NULL_TR_SEQNUM``; of the
    rest ``NULL_QU_SEQNUM`` (unmatched included); of the rest ``ZERO_QUOTE``
    (bid and ask both 0); and ``TOTAL``."""
    tr_ok = F.col("TR_SEQNUM").isNotNull()
    qu_ok = F.col("QU_SEQNUM").isNotNull()
    return merged.agg(
        F.count(F.lit(1)).alias("TOTAL"),
        F.count_if(~tr_ok).alias("NULL_TR_SEQNUM"),
        F.count_if(tr_ok & ~qu_ok).alias("NULL_QU_SEQNUM"),
        F.count_if(tr_ok & qu_ok & (F.col("BID") == 0) & (F.col("ASK") == 0)).alias("ZERO_QUOTE"),
    )


def metric_order():
    """Trade order within a ticker: time, sequence number, share class, then
    the remaining fields so repeated keys still order deterministically."""
    return [F.col("TS").asc_nulls_first(), F.col("TR_SEQNUM").asc_nulls_first(),
            F.col("SYM_SUFFIX").asc_nulls_first(), F.col("TR_ID").asc_nulls_first(),
            F.col("PRICE").asc_nulls_first(), F.col("SIZE").asc_nulls_first(),
            F.col("EX").asc_nulls_first(), F.col("QU_SEQNUM").asc_nulls_first()]


def _hour_bucket():
    """Hours since 1970 of a trade's event time; never decreases along the metric order."""
    return (F.unix_date(F.col("DATE")).cast("long") * F.lit(24)
            + F.floor(F.col("TIME_M") / F.lit(MICROS_PER_HOUR)).cast("long"))


def forward_mid(df: DataFrame, *, k: int = LOOKAHEAD, group_by: Sequence[str] = ("SYM_ROOT",),
                out: str = "MID_FWD") -> DataFrame:
    """Add ``out``: the ``MID`` of the row ``k`` places later in the metric
    order within ``group_by``, null for a group's last ``k`` rows.

    Computed over hour buckets (see :func:`shift_within_groups`), so a hot
    ticker is not one task.  The metric chain then keeps ``MID_FWD > 0``.
    """
    return shift_within_groups(df, group_by=list(group_by), order_by=metric_order(),
                               bucket=_hour_bucket(), value="MID", offset=k, out=out,
                               stage_name="lookahead")


def arrival_mid(df: DataFrame, *, lag: int = 0, group_by: Sequence[str] = ("SYM_ROOT",),
                out: str = "ARR_MID") -> DataFrame:
    """Add ``out``: the ``MID`` of the row ``lag`` places earlier in the
    metric order within ``group_by``; ``lag=0`` is the row's own mid."""
    if not lag:
        return df.withColumn(out, F.col("MID"))
    return shift_within_groups(df, group_by=list(group_by), order_by=metric_order(),
                               bucket=_hour_bucket(), value="MID", offset=-lag, out=out,
                               stage_name="arrival")


def trade_metrics(
    merged: DataFrame,
    *,
    tickers: Sequence[str] | None = None,
    k: int = LOOKAHEAD,
    arrival_lag: int = 0,
    per_day: bool = False,
) -> DataFrame:
    """Side, shortfall, impact and ``k``-trade mean reversion per valid trade.

    Valid rows (see :func:`valid_matches`) are ordered per ticker
    (``SYM_ROOT``, share classes and days together; per day too when
    ``per_day``).  ``ARR_MID`` is the mid ``arrival_lag`` valid trades
    earlier (0: the trade's own mid).  ``MID_FWD`` is the mid ``k`` valid
    trades later; rows without one, or with ``MID_FWD <= 0``, are dropped.
    """
    v = valid_matches(merged)
    if tickers is not None:
        v = v.where(F.col("SYM_ROOT").isin([t.upper() for t in tickers]))
    group = ["DATE", "SYM_ROOT"] if per_day else ["SYM_ROOT"]
    v = v.withColumn("SIDE", trade_side())
    v = forward_mid(v, k=k, group_by=group)
    v = arrival_mid(v, lag=arrival_lag, group_by=group)
    v = v.withColumns({
        "IS_BPS": implementation_shortfall(),
        "MI_BPS": market_impact(),
    })
    v = v.where(F.col("MID_FWD") > 0).withColumn("MR_BPS", mean_reversion())
    cols = [c for c in merged.columns] + ["SIDE", "ARR_MID", "IS_BPS", "MI_BPS", "MID_FWD", "MR_BPS"]
    return v.select(*cols)


def metrics_for_lookaheads(
    merged: DataFrame,
    lookaheads: DataFrame,
    *,
    ticker_column: str = "TICKER",
    k_column: str = "k",
) -> DataFrame:
    """Trade metrics for several lookaheads in one pass.

    ``lookaheads`` lists ``(ticker, k)`` pairs (a request table; Spark
    broadcasts it when its measured size allows, else shuffles).  Each
    valid trade of a listed ticker gets its position in the ticker's order;
    ``MID_FWD`` for lookahead ``k`` is found by an equi-join on
    ``(ticker, position + k)``, hash-partitioned by position, so a hot ticker
    is spread over many tasks.  The output carries ``k``.
    """
    wanted = lookaheads.select(F.col(ticker_column).alias("SYM_ROOT"),
                               F.col(k_column).cast("int").alias("k")).dropna().distinct()
    v = valid_matches(merged).join(wanted.select("SYM_ROOT").distinct(), "SYM_ROOT", "left_semi")
    v = positions_within_groups(v, group_by=["SYM_ROOT"], order_by=metric_order(),
                                bucket=_hour_bucket(), out="__pos")
    v = stage(v.withColumns({"SIDE": trade_side(), "ARR_MID": F.col("MID")}), "positions")
    fwd = v.select(F.col("SYM_ROOT").alias("__fr"), F.col("__pos").alias("__fp"),
                   F.col("MID").alias("MID_FWD"))
    m = (v.join(wanted, "SYM_ROOT")
         .join(fwd, (F.col("SYM_ROOT") == F.col("__fr")) & (F.col("__fp") == F.col("__pos") + F.col("k")))
         .where(F.col("MID_FWD") > 0)
         .withColumns({"IS_BPS": implementation_shortfall(), "MI_BPS": market_impact()})
         .withColumn("MR_BPS", mean_reversion()))
    cols = list(merged.columns) + ["SIDE", "ARR_MID", "IS_BPS", "MI_BPS", "MID_FWD", "MR_BPS", "k"]
    return m.select(*cols)


def vwap_aggs() -> dict[str, Column]:
    """``N_ROWS``, ``TOTAL_SIZE`` (0 when every size is null) and ``VWAP``
    over rows with both price and size, null when their size sums to 0."""
    has_both = F.col("PRICE").isNotNull() & F.col("SIZE").isNotNull()
    return {
        "N_ROWS": F.count(F.lit(1)),
        "TOTAL_SIZE": F.coalesce(F.sum("SIZE"), F.lit(0)).cast("long"),
        "VWAP": F.try_divide(F.sum(F.when(has_both, F.col("PRICE") * F.col("SIZE"))),
                             F.sum(F.when(has_both, F.col("SIZE"))).cast("double")),
    }


def liquidity_aggs() -> dict[str, Column]:
    """``AVG_SPREAD_BPS`` (``10000 * mean(SPREAD)``, in price units) and
    ``AVG_DEPTH_TOB``, averaged over trades."""
    return {
        "AVG_SPREAD_BPS": F.avg("SPREAD") * F.lit(10_000.0),
        "AVG_DEPTH_TOB": F.avg("DEPTH_TOB").cast("double"),
    }


def metric_range_aggs() -> dict[str, Column]:
    """Mean, min and max of ``IS_BPS``, ``MI_BPS`` and ``MR_BPS``."""
    aggs = {}
    for m in METRICS:
        c = F.col(f"{m}_BPS")
        aggs |= {f"{m}_MEAN_BPS": F.avg(c), f"{m}_MIN_BPS": F.min(c), f"{m}_MAX_BPS": F.max(c)}
    return aggs


def _named(aggs: dict[str, Column]) -> list[Column]:
    return [e.alias(name) for name, e in aggs.items()]


def vwap(metrics: DataFrame, group_by: Sequence[str] = ("SYM_ROOT",)) -> DataFrame:
    """Trade count, traded size and VWAP per group."""
    return metrics.groupBy(*group_by).agg(*_named(vwap_aggs()))


def liquidity_stats(metrics: DataFrame, group_by: Sequence[str] = ("SYM_ROOT",)) -> DataFrame:
    """Mean quoted spread (in basis points of price units) and top-of-book depth per group."""
    return metrics.groupBy(*group_by).agg(*_named(liquidity_aggs()))


def metric_distribution(metrics: DataFrame, group_by: Sequence[str] = ("SYM_ROOT",)) -> DataFrame:
    """Mean, exact median, min and max of ``IS_BPS``, ``MI_BPS`` and ``MR_BPS`` per group."""
    return exact_quantiles(metrics, list(group_by), {f"{m}_BPS": f"{m}_MEDIAN_BPS" for m in METRICS},
                           carry=metric_range_aggs())


def microstructure_summary(
    metrics: DataFrame,
    *,
    k: int | None = LOOKAHEAD,
    group_by: Sequence[str] = ("SYM_ROOT",),
    ticker_alias: str = "TICKER",
) -> DataFrame:
    """One row per ticker (per ``group_by``): counts, VWAP, spread, depth and
    the mean, exact median, min and max of ``IS_BPS``, ``MI_BPS``, ``MR_BPS``.

    ``AVG_SPREAD_BPS`` is ``10000 * mean(SPREAD)`` in price units, not
    relative to the mid.  ``k=None`` takes the lookahead from a ``k`` column
    that must be among ``group_by``.  ``VWAP`` uses rows with both price and size and
    is null when their size sums to 0.
    """
    group_by = list(group_by)
    # The plain aggregates ride along with the medians' first pass.
    carry = vwap_aggs() | liquidity_aggs() | metric_range_aggs()
    stats = exact_quantiles(metrics, group_by, {f"{m}_BPS": f"{m}_MEDIAN_BPS" for m in METRICS},
                            carry=carry)
    fwd = F.col("k") if k is None else F.lit(k)
    out = stats.withColumn("FWD_TRADES_FOR_MR", fwd.cast("int"))
    keys = [F.col(c) for c in group_by if c != "SYM_ROOT"]
    return out.select(*keys, F.col("SYM_ROOT").alias(ticker_alias), *SUMMARY_COLUMNS[1:])
