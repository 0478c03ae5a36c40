"""Row shifts along a per-group order that do not put a whole group in one task.

``lead``/``lag`` over ``Window.partitionBy(ticker)`` sends every row of a
ticker to one task; a ticker with a third of all trades then becomes the
whole job.  :func:`shift_within_groups` gives the same answer with a window
over ``(group, bucket)`` instead, where the bucket is a coarse, monotone
function of the first order key (an hour of the event time, say):

1. Inside each bucket: ``row_number``, the bucket's row count and the
   in-bucket ``lead``/``lag``.
2. Only rows whose target falls outside their bucket (at most ``|offset|``
   per bucket) look further. All rows between such a row and its target lie
   among the first or last ``|offset|`` rows of their buckets, so a
   ``lead``/``lag`` over these few border rows of the group finds it.

The rows of a group are thus spread by bucket; only its border rows, at most
``2 * |offset|`` per bucket, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapekit.session import stage

_RN, _NB, _START, _LOCAL = "__rn", "__nb", "__start", "__local"


def shift_within_groups(
    df: DataFrame,
    *,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    value: str,
    offset: int,
    out: str,
    stage_name: str = "shift",
) -> DataFrame:
    """Add ``out``: ``value`` of the row ``offset`` places later (negative:
    earlier) in ``order_by`` within ``group_by``, null when there is none.

    ``bucket`` must not decrease along ``order_by`` within a group (a floor
    of the leading time key does that).  The input is staged once in the
    shared folder because it is read twice.
    """
    if offset == 0:
        return df.withColumn(out, F.col(value))
    group_by = list(group_by)
    b = "__b"
    in_bucket = Window.partitionBy(*group_by, b).orderBy(*order_by)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = stage(
        df.withColumn(b, bucket).withColumns({
            _RN: F.row_number().over(in_bucket),
            _NB: F.count(F.lit(1)).over(whole_bucket),
            _LOCAL: F.lead(F.col(value), offset).over(in_bucket),
        }),
        stage_name,
    )
    target, reach = F.col(_RN) + F.lit(offset), abs(offset)
    crosses = (target > F.col(_NB)) | (target < F.lit(1))
    near = x.where(~crosses).withColumn(out, F.col(_LOCAL))
    # Crossing rows with a null group key or bucket belong to no group and are left out.
    borders = x.where((F.col(_RN) <= reach) | (F.col(_RN) > F.col(_NB) - reach)).dropna(subset=[*group_by, b])
    whole_group = Window.partitionBy(*group_by).orderBy(b, _RN)
    far = borders.withColumn(out, F.lead(F.col(value), offset).over(whole_group)).where(crosses)
    return near.unionByName(far).drop(b, _RN, _NB, _LOCAL)


def positions_within_groups(
    df: DataFrame,
    *,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    out: str = "POS",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_by`` within
    ``group_by``, computed from ``row_number`` inside ``(group, bucket)``
    windows plus each bucket's starting offset, so no task holds a whole
    group.  ``bucket`` must not decrease along ``order_by``."""
    group_by = list(group_by)
    b = "__b"
    in_bucket = Window.partitionBy(*group_by, b).orderBy(*order_by)
    x = df.withColumn(b, bucket).withColumn(_RN, F.row_number().over(in_bucket))
    sizes = x.groupBy(*group_by, b).agg(F.count(F.lit(1)).alias(_NB))
    starts = sizes.select(
        *group_by, b,
        F.coalesce(
            F.sum(_NB).over(Window.partitionBy(*group_by).orderBy(F.col(b).asc_nulls_first())
                            .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias(_START),
    )
    return (x.join(starts, [*group_by, b])
            .withColumn(out, F.col(_START) + F.col(_RN))
            .drop(b, _RN, _START))


def running_totals(
    df: DataFrame,
    *,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    totals: dict[str, str],
    stage_name: str = "running-totals",
) -> DataFrame:
    """Add the sums of ``totals`` (column -> new name) up to and including each
    row in ``order_by`` within ``group_by``: sums inside ``(group, bucket)``
    plus what the earlier buckets hold, so no task holds a whole group.
    ``bucket`` must not decrease along ``order_by``.  The input is staged once."""
    group_by, b = list(group_by), "__b"
    x = stage(df.withColumn(b, bucket), stage_name)
    earlier = Window.partitionBy(*group_by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sums = x.groupBy(*group_by, b).agg(*(F.sum(c).alias(f"__{out}") for c, out in totals.items()))
    starts = sums.select(*group_by, b, *(F.sum(f"__{out}").over(earlier).alias(f"__{out}") for out in totals.values()))
    within = Window.partitionBy(*group_by, b).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumns({out: F.sum(c).over(within) for c, out in totals.items()}).join(starts, [*group_by, b])
    return x.select(*df.columns, *(F.coalesce(F.col(out) + F.col(f"__{out}"), F.col(out)).alias(out) for out in totals.values()))
