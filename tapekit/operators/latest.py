"""The latest earlier row of another table, whatever its age.

An as-of join with a tolerance copies each right row into the few time buckets
that it can reach. Without a tolerance a row may reach any later bucket, so
instead each bucket learns what stood when it began:

1. Inside a ``(key, bucket)`` partition a running window carries the latest
   right row to each left row, as in :mod:`tapekit.operators.asof`. The left rows
   and the last row of each bucket are staged, so both inputs are read once.
2. What the last row of a bucket saw, one row per key and bucket, is carried on
   to the later buckets. Left rows before the first right row of their bucket
   take that one.

A key that holds a large share of all rows is split by time throughout; only its
bucket ends, at most 288 a day, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapekit.operators.asof import DEFAULT_BUCKET_US
from tapekit.session import stage

_TIME, _TIES, _ROW, _BUCKET, _LEFT, _BEGUN, _ENDS = "__time", "__ties", "__row", "__bucket", "__left", "__begun", "__ends"


def latest_before(left: DataFrame, right: DataFrame, *, by: Sequence[str], payload: dict[str, str], left_time: Column,
                  right_time: Column, ties: Sequence[str] = (), bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """All rows and columns of ``left`` with ``payload`` (right column -> new name) of the latest right row at or before them.

    Rows match on equal ``by``. Of right rows with one time, the highest by
    ``ties`` counts (null lowest), then the highest payload. Left rows with a null
    key or time, or without an earlier right row, get nulls. Every left row comes
    back once. Times are whole numbers in one unit, such as microseconds. The left
    rows are staged once in the shared folder with what they met.
    """
    by = list(by)
    bucket = F.floor(F.col(_TIME) / bucket_us).alias(_BUCKET)
    packed = F.struct(*(F.col(c).alias(name) for c, name in payload.items()))
    events = right.select(*by, right_time.alias(_TIME), F.struct(F.lit(0), *ties).alias(_TIES), packed.alias(_ROW))
    events = events.dropna(subset=[*by, _TIME]).select("*", bucket)
    asking = left.select(*by, left_time.alias(_TIME), F.struct(*left.columns).alias(_LEFT)).select("*", bucket)

    order = Window.partitionBy(*by, _BUCKET).orderBy(_TIME, F.col(_LEFT).isNotNull(), F.col(_TIES).asc_nulls_first(), F.col(_ROW).asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asking.unionByName(events, allowMissingColumns=True)
    met = both.select(*by, _BUCKET, _LEFT, F.last(_ROW, ignorenulls=True).over(running).alias(_ROW), F.lead(F.lit(False), 1, True).over(order).alias(_ENDS))
    met = stage(met.where(F.col(_LEFT).isNotNull() | F.col(_ENDS)), "latest-before")

    earlier = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    begun = met.where(_ENDS).select(*by, _BUCKET, F.last(_ROW, ignorenulls=True).over(earlier).alias(_BEGUN)).where(F.col(_BEGUN).isNotNull())
    met = met.where(F.col(_LEFT).isNotNull()).join(begun, [*by, _BUCKET], "left").select(f"{_LEFT}.*", F.coalesce(_ROW, _BEGUN).alias(_ROW))
    return met.select(*left.columns, *(F.col(_ROW)[name].alias(name) for name in payload.values()))
