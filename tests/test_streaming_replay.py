"""Exactly-once behaviour of the keyed batch tables used by the streams."""

import datetime as dt
import tempfile

from tapekit.schemas import QUOTE_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from tapekit.streaming.quote_match import IncrementalQuoteMatch
from tapekit.streaming.runner import batch_writer, read_latest, write_files

DAY = dt.date(2024, 3, 15)


def tagged(spark, trades, quotes):
    t = spark.createDataFrame(trades, TRADE_SCHEMA).selectExpr("*", "'trade' AS __kind")
    q = spark.createDataFrame(quotes, QUOTE_SCHEMA).selectExpr("*", "'quote' AS __kind")
    return t.unionByName(q, allowMissingColumns=True)


def trade(seq, t_us):
    return (DAY, t_us, "D", "AAA", None, "@", 10, 100.0, "N", "00", seq, seq, "C", None)


def quote(seq, t_us, bid):
    return (DAY, t_us, "Z", bid, 1, bid + 1, 1, "R", seq, None, " ", "C", "AAA", "")


def test_late_quote_rematches_and_replay_does_not_duplicate(spark):
    root = tempfile.mkdtemp(prefix="run-match-", dir="/tmp")
    handler = IncrementalQuoteMatch(root)
    t0 = 34_200_000_000
    batch0 = tagged(spark, [trade(1, t0 + 500_000), trade(2, t0 + 500_000)], [])
    handler(batch0, 0)
    first = handler.result(spark).collect()
    assert len(first) == 2 and all(r.QU_SEQNUM is None for r in first)
    batch1 = tagged(spark, [], [quote(9, t0, 50.0)])
    handler(batch1, 1)
    handler(batch1, 1)      # a replay of the same batch after a failure
    rows = handler.result(spark).collect()
    assert sorted(r.TR_SEQNUM for r in rows) == [1, 2]
    assert {r.QU_SEQNUM for r in rows} == {9}
    assert list(handler.result(spark).columns)[:len(TRADE_COLUMNS)] == TRADE_COLUMNS


def test_batch_table_keeps_latest_version_per_key(spark):
    path = tempfile.mkdtemp(prefix="run-keyed-", dir="/tmp") + "/t"
    write = batch_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    got = {r.k: r.n for r in read_latest(spark, path, ["k"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_a_larger_delivery_has_more_files_not_longer_ones(spark):
    path = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp") + "/t"
    assert write_files(spark.range(1000), path, n_files=2, order_by=["id"], rows_per_file=100) == 5
    files = spark.read.parquet(path).selectExpr("id", "input_file_name() AS file").groupBy("file").count().collect()
    assert len(files) == 10 and max(r[1] for r in files) < 200
    assert sum(r[1] for r in files) == 1000
    assert write_files(spark.range(10), path + "2", n_files=2, rows_per_file=100) == 1
