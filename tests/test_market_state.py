"""Standing quotes, bars and cleaned trades against brute force on generated rows, with time buckets of several widths."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapekit.operators.bars import price_bars
from tapekit.operators.cleaning import judge_trades
from tapekit.operators.latest import latest_before
from tapekit.operators import market
from tapekit.operators.market import best_quotes, market_at_trades, price_leadership
from tapekit.plans.deliveries import removal_report
from tapekit.schemas import TRADE_SCHEMA

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY = dt.date(2026, 3, 9)
nan = float("nan")

keyed = st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 60)))
valued = st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 60)), st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.integers(0, 5)))


@SETTINGS
@given(left=st.lists(keyed, min_size=1, max_size=20), right=st.lists(valued, max_size=25), width=st.sampled_from([1, 7, 1000]))
def test_latest_earlier_row_whatever_its_age(spark, left, right, width):
    l_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "id long, k string, t long")
    r_df = spark.createDataFrame(right, "k string, t long, seq long, v long")
    got = latest_before(l_df, r_df, by=["k"], payload={"seq": "s", "v": "w"}, left_time=F.col("t"), right_time=F.col("t"), ties=["seq"], bucket_us=width)
    low = lambda x: -1 if x is None else x
    for row in (rows := got.collect()):
        fits = [r for r in right if None not in (row.k, row.t, r[1]) and r[0] == row.k and r[1] <= row.t]
        want = max(fits, key=lambda r: (r[1], low(r[2]), low(r[3])))[2:] if fits else (None, None)
        assert (row.s, row.w) == want
    assert sorted(r.id for r in rows) == list(range(len(left)))


def test_latest_earlier_row_reads_each_table_once(spark):
    def counted(df, seen):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        return df.mapInArrow(count, df.schema)

    asked, known = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    left = counted(spark.range(40).selectExpr("id", "if(id % 9 = 0, null, 'A') AS k", "if(id % 7 = 0, null, id) AS t"), asked)
    right = counted(spark.range(50).selectExpr("if(id % 5 = 0, null, 'A') AS k", "if(id % 11 = 0, null, id div 2) AS t", "id AS v"), known)
    got = latest_before(left, right, by=["k"], payload={"v": "w"}, left_time=F.col("t"), right_time=F.col("t"), bucket_us=6)
    assert len(got.collect()) == 40
    assert (asked.value, known.value) == (40, 50)


price = st.sampled_from([0.0, 1.0, 2.0, 3.0, nan])
quote = st.tuples(st.sampled_from(["a", "A", "B"]), st.integers(0, 30), st.sampled_from(["N", "Q", "n"]), price, price, st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2)))


def best_of(standing):
    bids = [q[3] for q in standing if q[3] > 0]
    asks = [q[4] for q in standing if q[4] > 0]
    bid, ask = max(bids, default=None), min(asks, default=None)
    return (bid, sum(q[5] for q in standing if q[3] == bid) if bids else None, ask, sum(q[5] + 1 for q in standing if q[4] == ask) if asks else None)


@SETTINGS
@given(rows=st.lists(quote, min_size=1, max_size=40), width=st.sampled_from([1, 4, 11, 1000]))
def test_best_quotes_equal_a_plain_sweep(spark, rows, width):
    df = spark.createDataFrame([(s, None, DAY, t, ex, b, a, n, n + 1, seq) for s, t, ex, b, a, n, seq in rows * 2],
                               "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long, EX string, BID double, ASK double, BIDSIZ long, ASKSIZ long, QU_SEQNUM long")
    got = sorted((r.SYM_ROOT, r.TIME_M, r.BEST_BID, r.BEST_BIDSIZ, r.BEST_ASK, r.BEST_ASKSIZ) for r in best_quotes(df, bucket_us=width).collect())
    want = []
    rank = lambda q: (-1 if q[6] is None else q[6], *(9 if p != p else p for p in q[3:5]), q[5])
    for symbol in {r[0].upper() for r in rows}:
        own, held, last = [r for r in rows if r[0].upper() == symbol], {}, None
        for time in sorted({r[1] for r in own}):
            for q in sorted((r for r in own if r[1] == time), key=rank):
                held[q[2]] = q
            if (now := best_of(held.values())) != last:
                want.append((symbol, time, *now))
            last = now
    assert got == sorted(want)


def test_split_days_and_small_batches_change_no_market(spark, monkeypatch):
    rows = [("A" if i % 5 else "B", None, DAY, (i * 37) % 400, "NQZ"[i % 3], float(i % 7), float(9 - i % 6), i % 4, 1, i) for i in range(600)]
    df = spark.createDataFrame(rows, "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long, EX string, BID double, ASK double, BIDSIZ long, ASKSIZ long, QU_SEQNUM long")
    results = lambda **how: [sorted(map(tuple, out.collect())) for out in (best_quotes(df, **how), price_leadership(df, 50, 350, **how))]
    whole = results()
    monkeypatch.setattr(market, "PIECE", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert results() == whole == results(bucket_us=60) == results(busy_day=200)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(whole[0]) > 100 and all(us > 0 for us in whole[1][0][4:6])


QUOTES = "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long, EX string, BID double, ASK double, BIDSIZ long, ASKSIZ long, QU_SEQNUM long"


def test_trades_among_the_quotes_meet_the_latest_best_market(spark, monkeypatch):
    rows = [("A" if i % 5 else "b", None, DAY, 20 + (i * 37) % 300, "NQZ"[i % 3], float(i % 7), float(9 - i % 6), i % 4, 1, i) for i in range(500)]
    quotes = spark.createDataFrame(rows, QUOTES)
    sold = [(s, "", d, t, float(n + 1), n + 1) for n, (s, d, t) in enumerate((s, d, t) for s in ("a", "B", "C", None) for d in (DAY, None) for t in (None, *range(0, 900, 13)))]
    trades = spark.createDataFrame(sold * 2, "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long, PRICE double, SIZE long")
    best = {}
    for r in best_quotes(quotes).collect():
        best.setdefault((r.SYM_ROOT, r.DATE), []).append((r.TIME_M, r.BEST_BID, r.BEST_ASK))
    want = []
    for s, _, d, t, price, size in sold * 2:
        at = max((b for b in best.get((s and s.upper(), d), []) if t is not None and b[0] <= t), key=lambda b: b[0], default=(None, None, None))
        want.append((s and s.upper(), "", d, price, size, *at[1:]))
    order = lambda found: sorted(map(tuple, found), key=repr)
    assert order(market_at_trades(trades, quotes).collect()) == order(want)
    monkeypatch.setattr(market, "PIECE", 7)
    for how in ({"bucket_us": 60}, {"busy_day": 200}, {}):
        assert order(market_at_trades(trades, quotes, **how).collect()) == order(want)
        assert len(best_quotes(quotes, **how).collect()) == sum(map(len, best.values()))


def test_split_days_take_one_more_reading_of_the_quotes(spark, tmp_path):
    spark.createDataFrame([("A", None, DAY, 1, "N", 1.0, 2.0, 1, 1, 1)], QUOTES).write.parquet(str(tmp_path / "q"))
    plan = best_quotes(spark.read.parquet(str(tmp_path / "q")), ["N"])._jdf.queryExecution().simpleString()
    # The quotes themselves and those of busy days, each joined with the same counts of quotes by day.
    assert plan.count("FileScan parquet") == 4


def trade(**values):
    row = {f.name: None for f in TRADE_SCHEMA} | {"DATE": DAY, "TIME_M": 0, "SYM_ROOT": "A", "TR_CORR": "00", "PRICE": 1.0, "SIZE": 1}
    return tuple((row | values).values())


def test_bars_fill_gaps_within_a_day_only(spark):
    minute = 60_000_000
    rows = [trade(TIME_M=minute + 5, PRICE=3.0, SIZE=None), trade(TIME_M=minute + 5, PRICE=2.0, TR_SEQNUM=1), trade(TIME_M=4 * minute, PRICE=5.0, SIZE=7),
            trade(TIME_M=2 * minute, PRICE=nan), trade(TIME_M=9 * minute, PRICE=None), trade(DATE=dt.date(2026, 3, 10), TIME_M=0)]
    bars = sorted((r.MINUTE_START.day, r.MINUTE_START.minute, r.OPEN, r.HIGH, r.LOW, r.CLOSE, r.TRADES, r.VOLUME) for r in price_bars(spark.createDataFrame(rows, TRADE_SCHEMA)).collect())
    assert bars == [(9, 1, 3.0, 3.0, 2.0, 2.0, 2, 1), (9, 2, 2.0, 2.0, 2.0, 2.0, 0, 0), (9, 3, 2.0, 2.0, 2.0, 2.0, 0, 0),
                    (9, 4, 5.0, 5.0, 5.0, 5.0, 1, 7), (10, 0, 1.0, 1.0, 1.0, 1.0, 1, 1)]


def test_every_removed_trade_has_one_reason(spark):
    rows = [trade()] * 3 + [trade(TR_CORR="01", PRICE=None)] * 2 + [trade(PRICE=nan), trade(PRICE=0.0), trade(SIZE=None), trade(TR_CORR=None), trade(SYM_SUFFIX="")]
    judged = judge_trades(spark.createDataFrame(rows, TRADE_SCHEMA))
    report = removal_report(judged).first()
    assert (report.ROWS_IN, report.KEPT, report.REPEAT, report.CORRECTED, report.UNUSABLE) == (10, 2, 3, 2, 3)
    kept = judged.where("REMOVED IS NULL").drop("REMOVED")
    assert judge_trades(kept).where("REMOVED IS NULL").count() == kept.count() == 2
