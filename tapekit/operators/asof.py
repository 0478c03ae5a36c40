"""As-of joins: give each left row the right row nearest in time within a tolerance.

Spark has no as-of join operator, so it is composed from public DataFrame
operations in one hash exchange:

1. Each right row (a quote) is packed, with its time, into one struct, so a
   null field can never mix two quotes.
2. Left and right rows are unioned and tagged (right 0, left 1).
3. A running ``last(struct, ignorenulls=True)`` over a window partitioned by
   the key and a *time bucket*, ordered by time, tag and the right sequence
   number, carries the latest right row forward to every left row.  The
   nearest variant adds a second running window in descending time.
4. Left rows are kept; a struct older than the tolerance is nulled and the
   struct is unpacked.

Time buckets keep a hot key (one symbol may carry a third of all quotes)
from landing in a single task: the partition key is ``(key, bucket)`` and
each right row is copied into every bucket whose left rows it can reach
(at most two when the bucket is at least as wide as the tolerance).  The
result is exactly that of an unbucketed join.

Every left row appears exactly once; ties between right rows at the same
time go to the highest sequence number (null lowest), then to the greatest
packed row, so the result never depends on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_US = 300_000_000   # five minutes

_TAG, _T, _B, _Q, _QT, _FW = "__tag", "__t", "__bucket", "__q", "__qt", "__qf"


def _bucket_width(tolerance_us: int, bucket_us: int | None) -> int:
    width = bucket_us or DEFAULT_BUCKET_US
    return int(max(width, tolerance_us, 1))


def _bucket(t: Column, width: int) -> Column:
    """Start of the ``width``-wide bucket holding ``t``, in exact long arithmetic."""
    return t - F.pmod(t, F.lit(width).cast("long"))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    payload: Sequence[str],
    left_time: str = "TS_US",
    right_time: str = "TS_US",
    tolerance_us: int = 1_000_000,
    direction: str = "backward",
    sequence: str | None = "QU_SEQNUM",
    rename: dict[str, str] | None = None,
    bucket_us: int | None = None,
    gap_column: str | None = None,
) -> DataFrame:
    """Join each ``left`` row to one ``right`` row of the same ``by`` key.

    ``direction`` is ``"backward"`` (latest right row with
    ``0 <= left_time - right_time <= tolerance_us``) or ``"nearest"``
    (smallest ``|left_time - right_time| <= tolerance_us``; on equal gaps the
    later right row wins).  ``payload`` lists the right columns to attach,
    renamed through ``rename``.  ``gap_column`` adds the signed left minus
    right time, null when unmatched.  Right rows with a null key or time
    never match; left rows with one keep null payload.

    ``bucket_us=0`` partitions by ``by`` alone (no time buckets, no copies),
    for keys that already bound a partition.
    """
    if direction not in ("backward", "nearest"):
        raise ValueError(f"unknown direction {direction!r}")
    rename = rename or {}
    by = list(by)
    width = _bucket_width(tolerance_us, bucket_us) if bucket_us != 0 else 0
    left_cols = left.columns

    rt = F.col(right_time)
    order_fields = [sequence] if sequence else []
    packed = F.struct(*[F.col(c).alias(c) for c in payload], rt.alias(_QT))
    quotes = right.where(rt.isNotNull())
    for k in by:
        quotes = quotes.where(F.col(k).isNotNull())
    lo = rt - F.lit(tolerance_us) if direction == "nearest" else rt
    hi = rt + F.lit(tolerance_us)
    if width:
        right_bucket = F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width),
                                            F.lit(width).cast("long")))
        left_bucket = _bucket(F.col(left_time), width)
    else:
        right_bucket = left_bucket = F.lit(0).cast("long")
    quotes = quotes.select(
        *[F.col(k) for k in by],
        rt.alias(_T),
        F.lit(0).alias(_TAG),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_fields)],
        packed.alias(_Q),
        right_bucket.alias(_B),
    )
    trades = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_time).alias(_T),
        F.lit(1).alias(_TAG),
        left_bucket.alias(_B),
    )
    unioned = trades.unionByName(quotes, allowMissingColumns=True)

    part = [*by, _B] if width else by
    # Equal times: highest sequence number last (null lowest), then the whole
    # packed row, so the pick never depends on input order.
    ties = [F.col(f"__o{i}").asc_nulls_first() for i in range(len(order_fields))]
    ties.append(F.col(_Q).asc_nulls_first())
    running = (Window.partitionBy(*part)
               .orderBy(F.col(_T).asc(), F.col(_TAG).asc(), *ties)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    back = F.last(F.col(_Q), ignorenulls=True).over(running)
    cols = {_Q: back}
    if direction == "nearest":
        forward = (Window.partitionBy(*part)
                   .orderBy(F.col(_T).desc(), F.col(_TAG).asc(), *ties)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cols[_FW] = F.last(F.col(_Q), ignorenulls=True).over(forward)
    matched = unioned.withColumns(cols).where(F.col(_TAG) == 1)

    t = F.col(_T)
    back_gap = t - F.col(f"{_Q}.{_QT}")
    back_ok = back_gap <= F.lit(tolerance_us)
    if direction == "backward":
        chosen = F.when(back_ok, F.col(_Q))
    else:
        fwd_gap = F.col(f"{_FW}.{_QT}") - t
        fwd_ok = fwd_gap <= F.lit(tolerance_us)
        chosen = (F.when(fwd_ok & (~back_ok | back_ok.isNull() | (fwd_gap <= back_gap)), F.col(_FW))
                  .when(back_ok, F.col(_Q)))
    matched = matched.withColumn(_Q, chosen)

    out = [F.col(c) for c in left_cols]
    out += [F.col(f"{_Q}.{c}").alias(rename.get(c, c)) for c in payload]
    if gap_column:
        out.append((t - F.col(f"{_Q}.{_QT}")).alias(gap_column))
    return matched.select(*out)
