"""Trade-to-quote matching: the merged table of trades with prevailing quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapekit.functions.clock import event_micros, event_ts, hour_of
from tapekit.functions.quotes import quote_feature_columns
from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.asof import asof_join
from tapekit.schemas import (CLASHING, MERGED_COLUMNS, QUOTE_PAYLOAD, SYMBOL,
                             TOLERANCE_US, TRADE_COLUMNS)

RIGHT_NAMES = {c: f"{c}_right" for c in CLASHING}


def prepare_trades(trades: DataFrame) -> DataFrame:
    """Canonical trade columns, normalised symbols, ``TS`` and ``TS_US``."""
    return normalize_symbols(trades.select(*TRADE_COLUMNS)).withColumns(
        {"TS": event_ts(), "TS_US": event_micros()})


def prepare_quotes(quotes: DataFrame) -> DataFrame:
    """Quote payload columns, normalised symbols and ``TS_US``."""
    return normalize_symbols(quotes.select(*QUOTE_PAYLOAD, *SYMBOL)).withColumn("TS_US", event_micros())


def match_trades_to_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    *,
    tolerance_us: int = TOLERANCE_US,
    hourly: bool = True,
    direction: str = "backward",
    extra_keys: tuple[str, ...] = (),
    bucket_us: int | None = None,
    gap_column: str | None = None,
) -> DataFrame:
    """Give each trade the latest same-symbol quote at most ``tolerance_us`` old.

    ``hourly=True`` keeps the match inside the trade's symbol, day and clock
    hour and drops trades of a symbol-hour without any quote;
    ``hourly=False`` lets a quote of any earlier hour or day match and keeps
    every trade.  ``direction="nearest"`` looks both ways.  ``extra_keys``
    adds keys to the symbol (``DATE`` for per-day runs).  ``bucket_us`` is the
    width of the time buckets that split a busy symbol (default 5 minutes).
    Output: the merged
    layout (trade columns, ``TS``, quote columns with ``_right`` on clashes,
    ``MID``, ``SPREAD``, ``DEPTH_TOB``).
    """
    t = prepare_trades(trades)
    q = prepare_quotes(quotes)
    by = [*SYMBOL, *extra_keys]
    if hourly:
        # The clock hour joins the key, so a quote never matches across an
        # hour boundary.  Trades of a symbol-hour without any quote are
        # dropped first, by a semi-join with the quoted symbol-hours (one row
        # each, aggregated before the shuffle); the match itself then splits
        # a busy hour into time buckets like the any-hour match.
        t = t.withColumn("__hour", hour_of("TIME_M"))
        q = q.withColumn("__hour", hour_of("TIME_M"))
        by = [*by, "DATE", "__hour"] if "DATE" not in by else [*by, "__hour"]
        quoted = q.where(F.col("TS_US").isNotNull())
        for k in by:
            quoted = quoted.where(F.col(k).isNotNull())
        t = t.join(quoted.select(*by).distinct(), by, "left_semi")
    merged = asof_join(
        t, q, by=by, payload=QUOTE_PAYLOAD, tolerance_us=tolerance_us,
        direction=direction, sequence="QU_SEQNUM", rename=RIGHT_NAMES,
        bucket_us=bucket_us, gap_column=gap_column,
    )
    merged = merged.withColumns(quote_feature_columns())
    cols = MERGED_COLUMNS + ([gap_column] if gap_column else [])
    return merged.select(*cols)
