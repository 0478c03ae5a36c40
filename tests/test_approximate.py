"""The approximate queries stay within their stated error bounds."""

import os

import numpy as np

from oracle import duckdb_rows
from tapekit.plans import activity


def test_distinct_symbols_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    _, exact = duckdb_rows(data_dir, """
        SELECT DATE, count(DISTINCT t) FILTER (WHERE k = 't'), count(DISTINCT t) FILTER (WHERE k = 'q')
        FROM (SELECT DATE, upper(SYM_ROOT) || '|' || coalesce(SYM_SUFFIX, '') AS t, 't' AS k FROM trade_ticks
              UNION ALL
              SELECT DATE, upper(SYM_ROOT) || '|' || coalesce(SYM_SUFFIX, ''), 'q' FROM quote_ticks)
        GROUP BY DATE""")
    got = {r.DATE: (r.TRADED_SYMBOLS, r.QUOTED_SYMBOLS)
           for r in activity.approx_distinct_symbols(spark, data_dir).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for day, traded, quoted in exact:
        assert abs(got[day][0] - traded) <= 0.05 * traded
        assert abs(got[day][1] - quoted) <= 0.05 * quoted
