"""Properties checked against brute-force answers on generated rows."""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapekit.operators.asof import asof_join
from tapekit.operators.ordered import shift_within_groups

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
TOL = 1_000

left_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 5_000)), min_size=1, max_size=25)
right_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 5_000),
              st.one_of(st.none(), st.integers(0, 3))),
    min_size=0, max_size=40)


def brute_force(left, right, direction):
    out = []
    for i, (k, t) in enumerate(left):
        best = None
        for j, (rk, rt, seq) in enumerate(right):
            gap = t - rt
            if rk != k or (direction == "backward" and not 0 <= gap <= TOL) or abs(gap) > TOL:
                continue
            # Smaller |gap| first; then the later quote; then the highest
            # sequence number (null lowest); then the greatest row.
            key = (-abs(gap) if direction == "nearest" else 0, rt, -1 if seq is None else seq, j)
            if best is None or key > best[0]:
                best = (key, (rt, seq))
        out.append((i, best[1] if best else (None, None)))
    return out


def run(spark, left, right, direction, bucket_us, partitions):
    l_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "id long, k string, t long")
    r_df = spark.createDataFrame(
        [(k, t, s, j) for j, (k, t, s) in enumerate(right)] or [("Z", 0, None, 0)],
        "k string, t long, seq long, j long").where(F.col("k") != "Z").repartition(partitions)
    got = asof_join(l_df.repartition(partitions), r_df, by=["k"], payload=["t", "seq", "j"],
                    left_time="t", right_time="t", tolerance_us=TOL, direction=direction,
                    sequence="seq", rename={"t": "qt"}, bucket_us=bucket_us)
    rows = got.select("id", "qt", "seq", "j").collect()
    assert sorted(r.id for r in rows) == list(range(len(left)))
    return sorted((r.id, (r.qt, r.seq)) for r in rows), {r.id: r.j for r in rows}


@SETTINGS
@given(left=left_rows, right=right_rows, direction=st.sampled_from(["backward", "nearest"]),
       bucket_us=st.sampled_from([None, 700, 1_000, 2_500]), partitions=st.sampled_from([1, 3]))
def test_asof_equals_brute_force(spark, left, right, direction, bucket_us, partitions):
    got, _ = run(spark, left, right, direction, bucket_us, partitions)
    want = brute_force(left, right, direction)
    assert got == sorted(want)


groups = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 50), st.floats(0, 100)),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=groups, offset=st.sampled_from([-3, -1, 1, 2, 10]), width=st.sampled_from([3, 7, 100]))
def test_shift_equals_lead_over_whole_groups(spark, rows, offset, width):
    df = spark.createDataFrame([(i, g, t, v) for i, (g, t, v) in enumerate(rows)],
                               "id long, g string, t long, v double")
    order = [F.col("t"), F.col("id")]
    got = shift_within_groups(df, group_by=["g"], order_by=order, bucket=F.floor(F.col("t") / width),
                              value="v", offset=offset, out="s")
    want = df.withColumn("s", F.lead("v", offset).over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "s").collect()) == sorted(want.select("id", "s").collect())


def test_shift_reads_its_staged_rows_twice_and_joins_nothing(spark):
    df = spark.createDataFrame([(i, "x", i) for i in range(40)], "id long, g string, t long")
    got = shift_within_groups(df, group_by=["g"], order_by=[F.col("t")], bucket=F.floor(F.col("t") / 7), value="id", offset=3, out="s")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2 and "Join" not in plan


@pytest.mark.parametrize("offset, found", [
    (1, {0: 1, 1: 2, 2: 3, 3: 4, 4: None, 5: 6, 7: 8}),
    (-2, {0: None, 1: None, 2: 0, 3: 1, 4: 2})])
def test_shift_leaves_out_rows_of_no_group_whose_target_lies_outside_their_bucket(spark, offset, found):
    rows = [(0, "x", 0), (1, "x", 1), (2, "x", 5), (3, "x", 10), (4, "x", 11), (5, None, 1), (6, None, 2), (7, "x", None), (8, "x", None)]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    got = shift_within_groups(df, group_by=["g"], order_by=[F.col("t"), F.col("id")], bucket=F.floor(F.col("t") / 5), value="id", offset=offset, out="s")
    assert {r.id: r.s for r in got.collect()} == found


values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3)),
                  min_size=0, max_size=120)


@SETTINGS
@given(rows=groups, width=st.sampled_from([3, 7, 100]))
def test_positions_equal_row_number_over_whole_groups(spark, rows, width):
    from tapekit.operators.ordered import positions_within_groups

    df = spark.createDataFrame([(i, g, t, v) for i, (g, t, v) in enumerate(rows)],
                               "id long, g string, t long, v double")
    order = [F.col("t"), F.col("id")]
    got = positions_within_groups(df, group_by=["g"], order_by=order,
                                  bucket=F.floor(F.col("t") / width), out="p")
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "p").collect()) == sorted(want.select("id", "p").collect())


quote_times = st.lists(
    st.tuples(st.sampled_from(["A", "b", "B"]), st.sampled_from([0, 1]), st.integers(0, 4 * 3_600_000)),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=quote_times, bucket_us=st.sampled_from([1_000_000, 600_000_000, 7_200_000_000]))
def test_quote_intervals_equal_brute_force(spark, rows, bucket_us):
    import datetime as dt
    from tapekit.operators.activity import quote_interval_summary
    # Times are in milliseconds of the generator, scaled to microseconds.
    days = [dt.date(2024, 3, 14), dt.date(2024, 3, 15)]
    data = [(s, None, days[d], t * 1000) for s, d, t in rows]
    q = spark.createDataFrame(data, "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long")
    got = {(r.SYM_ROOT, r.DATE, r.HOUR): (r.QUOTES, r.INTERVALS, r.MEDIAN_GAP_US, r.MAX_GAP_US,
                                          r.WITHIN_TOLERANCE)
           for r in quote_interval_summary(q, tolerance_us=TOL * 1000, bucket_us=bucket_us).collect()}
    series = {}
    for s, _, d, t in data:
        series.setdefault((s.upper(), d), []).append(t)
    want_gaps = {}
    for (s, d), ts in series.items():
        ts.sort()
        for i, t in enumerate(ts):
            gap = ts[i + 1] - t if i + 1 < len(ts) else None
            want_gaps.setdefault((s, d, t // 3_600_000_000), []).append(gap)
    want = {}
    for key, gaps in want_gaps.items():
        real = [g for g in gaps if g is not None]
        want[key] = (len(gaps), len(real), float(np.median(real)) if real else None,
                     max(real) if real else None, sum(1 for g in real if g <= TOL * 1000))
    assert got == want


HOUR_US = 3_600_000_000
# Offsets in tenths of a second around 10:00, so hour boundaries are crossed.
near_ten = st.integers(-30, 30).map(lambda d: 10 * HOUR_US + d * 100_000)
hour_trades = st.lists(st.tuples(st.sampled_from(["A", "B"]), near_ten), min_size=1, max_size=20)
hour_quotes = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), near_ten), min_size=0, max_size=25)


@SETTINGS
@given(trades=hour_trades, quotes=hour_quotes,
       bucket_us=st.sampled_from([None, 1_000_000, 2_500_000]))
def test_hourly_match_equals_brute_force(spark, trades, quotes, bucket_us):
    import datetime as dt
    from tapekit.operators.matching import match_trades_to_quotes
    from tapekit.schemas import QUOTE_SCHEMA, TRADE_SCHEMA
    day = dt.date(2024, 3, 15)
    # Made-up ticks: every quote has its own sequence number.
    q = spark.createDataFrame(
        [(day, t, "Z", 10.0, 1, 11.0, 1, "R", j, None, " ", "C", s, None)
         for j, (s, t) in enumerate(quotes)] or [(day, 0, "Z", 1.0, 1, 1.0, 1, "R", 0, None, " ", "C", "Z", None)],
        QUOTE_SCHEMA).where(F.col("SYM_ROOT") != "Z")
    t = spark.createDataFrame(
        [(day, tm, "D", s, None, "@", 1, 10.5, "N", "00", i, i, "C", None) for i, (s, tm) in enumerate(trades)],
        TRADE_SCHEMA)
    got = {r.TR_SEQNUM: r.QU_SEQNUM for r in
           match_trades_to_quotes(t, q, hourly=True, bucket_us=bucket_us).select("TR_SEQNUM", "QU_SEQNUM").collect()}
    want = {}
    for i, (s, tm) in enumerate(trades):
        same_hour = [(qt, j) for j, (qs, qt) in enumerate(quotes) if qs == s and qt // HOUR_US == tm // HOUR_US]
        if not same_hour:
            continue
        ok = [(qt, j) for qt, j in same_hour if 0 <= tm - qt <= 1_000_000]
        want[i] = max(ok)[1] if ok else None
    assert got == want
