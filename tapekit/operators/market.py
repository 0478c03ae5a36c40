"""The market-wide best bid and offer, put together from the quotes of all exchanges.

Each exchange's latest quote stands until its next one. Spark brings the quotes of
each symbol and day together in a list, and one pass over the list, sorted by time,
carries the current quote of every exchange forward, in NumPy columns. Days
with very many quotes are split into time buckets; each bucket then begins with
copies of what every exchange quoted last before it, so a symbol with very many
quotes is never one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.asof import DEFAULT_BUCKET_US
from tapekit.schemas import SYMBOL

DAY = [*SYMBOL, "DATE"]
#: Days of a symbol with more quotes than this are split into time buckets.
BUSY_DAY = 500_000
#: Quotes that one step of the pass takes on.
PIECE = 10_000
_PRICES, _SIZES = ["BID", "ASK"], ["BIDSIZ", "ASKSIZ"]
_QUOTE = ["QU_SEQNUM", *_PRICES, *_SIZES]
#: Stands in the place of the exchange for trades among the quotes; -1 is for rows that only tell a time.
_TRADE = -2
_KEY = [*DAY, "BUCKET"]


def exchange_codes(quotes: DataFrame) -> list[str]:
    """The exchanges that occur, a few dozen at most."""
    return sorted(r[0] for r in quotes.where("EX IS NOT NULL").select("EX").distinct().collect())


def _around_buckets(quotes: DataFrame, exchanges: Sequence[str]) -> DataFrame:
    """For each bucket, the last earlier quote of every exchange that day, and the time of the first later quote."""
    names = [f"at{e}" for e in range(len(exchanges))]
    last = quotes.groupBy(*_KEY, "E").agg(F.min("TIME_M").alias("STARTS"), F.max(F.struct("TIME_M", *_QUOTE)).alias("LAST"))
    last = last.select(*_KEY, "E", "STARTS", F.struct("E", "LAST.*").alias("LAST"))
    ends = last.groupBy(*_KEY).agg(F.min("STARTS").alias("STARTS"), *(F.first(F.when(F.col("E") == e, F.col("LAST")), ignorenulls=True).alias(c) for e, c in enumerate(names)))
    days = Window.partitionBy(*DAY).orderBy("BUCKET")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    # The place after the exchanges is for the later quote, so that the quotes are read once for both.
    begun = ends.select(*_KEY, F.lead("STARTS").over(days).alias("FOLLOWS"), F.array(*(F.last(c, ignorenulls=True).over(earlier) for c in names), F.lit(None)).alias("HELD"))
    around = begun.select(*_KEY, "FOLLOWS", F.posexplode("HELD").alias("AT", "Q")).where(F.col("Q").isNotNull() | ((F.col("AT") == len(names)) & F.col("FOLLOWS").isNotNull()))
    return around.select(*_KEY, F.coalesce("Q.TIME_M", "FOLLOWS").alias("TIME_M"), F.coalesce("Q.E", F.lit(-1)).alias("E"), *(f"Q.{c}" for c in _QUOTE))


def _packed_quotes(quotes: DataFrame, exchanges: Sequence[str], bucket_us: int | None, busy_day: int, trades: DataFrame | None = None) -> DataFrame:
    """One row per symbol, day and bucket with all its quotes in a list; ``OWN`` is false for those that tell a bucket of what lies around it.

    Handing quotes to Python in lists costs about half of what single rows cost.
    ``trades`` come into the lists too, price and size in the places of the bid's.
    """
    place = F.coalesce(F.array_position(F.lit(list(exchanges)), F.col("EX")), F.lit(0)).cast("int") - 1
    counts = quotes.groupBy(*DAY).count()  # by the symbols as written, which are far fewer to normalise than the quotes
    quotes = normalize_symbols(quotes.select(*DAY, "TIME_M", "EX", *_QUOTE)).dropna(subset=[*DAY, "TIME_M", "EX"]).withColumn("E", place).drop("EX")
    if trades is not None:
        sold = trades.select(*DAY, "TIME_M", F.col("PRICE").alias("BID"), F.col("SIZE").alias("BIDSIZ"), F.lit(_TRADE).alias("E"))
        quotes = quotes.unionByName(normalize_symbols(sold), allowMissingColumns=True)
    bucket = F.floor(F.col("TIME_M") / (bucket_us or DEFAULT_BUCKET_US))
    if bucket_us:
        quotes = split = quotes.withColumn("BUCKET", bucket)
    else:
        busy = normalize_symbols(counts).groupBy(*DAY).agg(F.sum("count").alias("N")).where(F.col("N") > busy_day)
        busy = F.broadcast(busy.select(*DAY, F.lit(True).alias("BUSY")))
        split = quotes.join(busy, DAY).withColumn("BUCKET", bucket).drop("BUSY")
        quotes = quotes.join(busy, DAY, "left").withColumn("BUCKET", F.when(F.col("BUSY"), bucket).otherwise(0)).drop("BUSY")
    around = _around_buckets(split, exchanges).withColumn("OWN", F.lit(False))
    rows = quotes.withColumn("OWN", F.lit(True)).unionByName(around)
    # Lists are put together after the shuffle, where a task holds no more than its share of the quotes.
    return rows.repartition(*_KEY).groupBy(*_KEY).agg(F.collect_list(F.struct("TIME_M", "E", *_QUOTE, "OWN")).alias("QUOTES"))


def _sweeper(exchanges: Sequence[str], report: Callable) -> Callable:
    """A pass over packed quotes that gives ``report`` the market after every time that occurs.

    ``report`` gets the packed rows; the columns of their quotes, sorted by packed
    row (``GROUP``) and time; the range of sorted rows that this step covers; the last
    of them for each time; the next time in the bucket (-1: none); whether a time is
    the first of its bucket; the prices by exchange (NaN: no usable price); the best
    prices and their sizes, and those just before.
    """
    size = PIECE

    def sweep(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        none = (np.nan, np.nan, 0, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch["QUOTES"]
            quotes, least = pa.Table.from_struct_array(lists.flatten()), np.iinfo(np.int64).min
            column = lambda name, null: pc.fill_null(quotes[name], null).to_numpy()
            group, time = pc.list_parent_indices(lists).to_numpy(), column("TIME_M", least)
            order = np.lexsort((time, group))
            same = (np.diff(time[order]) == 0) & (np.diff(group[order]) == 0)
            tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
            at = order[tied]
            ranks = [column(c, -np.inf if c in ("BID", "ASK") else least)[at] for c in _QUOTE]
            order[tied] = at[np.lexsort((*ranks[::-1], time[at], group[at]))]
            rows = {"GROUP": group[order], "TIME_M": time[order], "OWN": quotes["OWN"].to_numpy()[order]}
            rows |= {c: column(c, 0)[order] for c in ("E", *_PRICES, *_SIZES)}
            group, time = rows["GROUP"], rows["TIME_M"]
            new = np.append(True, group[1:] != group[:-1])
            ends = np.flatnonzero(np.append(new[1:] | (time[1:] != time[:-1]), True))
            first = np.append(True, group[ends[1:]] != group[ends[:-1]])
            following = np.append(np.where(first[1:], -1, time[ends[1:]]), -1)
            done, held, before = 0, None, [np.zeros(1)] * 4
            while done < len(ends):
                start = ends[done - 1] + 1 if done else 0
                now = slice(done, max(done + 1, np.searchsorted(ends, start + size)))
                last, stop = ends[now] - start, ends[now][-1] + 1
                if held is None or new[start]:
                    held = [np.full(len(exchanges), n) for n in none]
                # After the rows come what each exchange held before them, and a place without a quote.
                values = [rows[c][start:stop] for c in (*_PRICES, *_SIZES)]
                values[:2] = [np.where(v > 0, v, np.nan) for v in values[:2]]
                values = [np.concatenate([v, h, [n]]) for v, h, n in zip(values, held, none)]
                at, ex = np.arange(stop - start), rows["E"][start:stop]
                begins = np.maximum.accumulate(np.where(new[start:stop], at, 0))[last]
                seen, quoted = np.full((len(exchanges), len(last)), -1), np.flatnonzero(ex >= 0)
                # Of an exchange's quotes at one time, the last one assigned stays.
                seen[ex[quoted], np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))[quoted]] = quoted
                seen = np.maximum.accumulate(seen, axis=1)
                latest = np.where(seen >= begins, seen, len(at) + np.where(begins == 0, np.arange(len(exchanges))[:, None], len(exchanges)))
                market = [v[latest] for v in values[:2]]
                best = [np.fmax.reduce(market[0]), np.fmin.reduce(market[1])]
                best += [((price == top) * v[latest]).sum(0) for price, top, v in zip(market, best, values[2:])]
                past = [np.append(p[-1:], b[:-1]) for p, b in zip(before, best)]
                yield report(batch, rows, slice(start, stop), ends[now], following[now], first[now], market, best, past)
                done, held, before = now.stop, [v[latest[:, -1]] for v in values], best

    return sweep


def best_quotes(quotes: DataFrame, exchanges: Sequence[str] | None = None, bucket_us: int | None = None, busy_day: int = BUSY_DAY) -> DataFrame:
    """One row per symbol, day and time at which the best bid or offer or its size changes, as it stands after that time.

    Of an exchange's quotes at one time the highest sequence number counts (null
    lowest), then the highest prices and sizes. Prices must be above 0; a side
    without any is null. The first quoted time of a day always gives a row. Quotes
    without a date, time or exchange are ignored. Repeated rows change nothing.
    Days of over ``busy_day`` quotes are split into time buckets; with ``bucket_us``
    all days are, into buckets of that width.
    """
    exchanges = exchange_codes(quotes) if exchanges is None else list(exchanges)

    def changes(batch, rows, span, ends, following, first, market, best, before):
        import numpy as np
        import pyarrow as pa

        changed = first | np.logical_or.reduce([(b != p) & ~((b != b) & (p != p)) for b, p in zip(best, before)])
        kept = np.flatnonzero(changed & rows["OWN"][ends])
        at, (bid, ask, bids, asks) = ends[kept], [b[kept] for b in best]
        keys = [batch[c].take(pa.array(rows["GROUP"][at])) for c in DAY]
        sides = [pa.array(v, mask=np.isnan(price)) for price, size in ((bid, bids), (ask, asks)) for v in (price, size)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(rows["TIME_M"][at]), *sides], [*DAY, "TIME_M", "BEST_BID", "BEST_BIDSIZ", "BEST_ASK", "BEST_ASKSIZ"])

    swept = _packed_quotes(quotes, exchanges or [""], bucket_us, busy_day)  # an empty table has no exchange
    return swept.mapInArrow(_sweeper(exchanges or [""], changes), "SYM_ROOT string, SYM_SUFFIX string, DATE date, TIME_M long, BEST_BID double, BEST_BIDSIZ long, BEST_ASK double, BEST_ASKSIZ long")


def market_at_trades(trades: DataFrame, quotes: DataFrame, bucket_us: int | None = None, busy_day: int = BUSY_DAY) -> DataFrame:
    """Symbol, day, ``PRICE`` and ``SIZE`` of every trade, with the best bid ``B`` and offer ``A`` of its moment.

    These are the prices that :func:`best_quotes` gives for the trade's time or the
    latest before it that day; a side without any is null. Trades are sorted in among
    the quotes, so that one pass finds them all.
    """
    exchanges = exchange_codes(quotes) or [""]

    def met(batch, rows, span, ends, following, first, market, best, before):
        import numpy as np
        import pyarrow as pa

        at = span.start + np.flatnonzero(rows["E"][span] == _TRADE)
        keys = [batch[c].take(pa.array(rows["GROUP"][at])) for c in DAY]
        sides = [b[np.searchsorted(ends, at)] for b in best[:2]]
        return pa.RecordBatch.from_arrays([*keys, pa.array(rows["BID"][at]), pa.array(rows["BIDSIZ"][at]), *(pa.array(b, mask=np.isnan(b)) for b in sides)], [*DAY, "PRICE", "SIZE", "B", "A"])

    swept = _packed_quotes(quotes, exchanges, bucket_us, busy_day, trades)
    return swept.mapInArrow(_sweeper(exchanges, met), "SYM_ROOT string, SYM_SUFFIX string, DATE date, PRICE double, SIZE long, B double, A double")


def price_leadership(quotes: DataFrame, open_us: int, close_us: int, bucket_us: int | None = None, busy_day: int = BUSY_DAY) -> DataFrame:
    """How long each exchange showed the best price of a symbol between two times of a day, and how often it bettered it.

    One row per symbol, day and quoting exchange. Each task adds up what it sees of a
    day before the sums are put together. Days are split as in :func:`best_quotes`.
    """
    exchanges = exchange_codes(quotes) or [""]
    sums = ["AT_BID_US", "AT_ASK_US", "SOLE_BID_US", "SOLE_ASK_US", "BID_GAINS", "ASK_GAINS"]

    def shares(batch, rows, span, ends, following, first, market, best, before):
        import numpy as np
        import pyarrow as pa

        time, own = rows["TIME_M"][ends], rows["OWN"][ends]
        until = np.where(following < 0, close_us, np.minimum(following, close_us))
        us = np.where(own, np.maximum(0, until - np.maximum(time, open_us)), 0)
        counts = own & ~first & (time >= open_us) & (time < close_us)
        bid, ask = (m == b for m, b in zip(market, best))
        parts = [bid * us, ask * us, bid * (us * (bid.sum(0) == 1)), ask * (us * (ask.sum(0) == 1)),
                 bid * (counts & (best[0] > before[0])).astype("int64"), ask * (counts & (best[1] < before[1])).astype("int64")]
        begins = np.flatnonzero(np.append(True, first[1:]))
        parts = [np.add.reduceat(p, begins, axis=1) for p in parts]
        e, k = np.nonzero(np.logical_or.reduce([p > 0 for p in parts]))
        keys = [batch[c].take(pa.array(rows["GROUP"][ends[begins[k]]])) for c in DAY]
        return pa.RecordBatch.from_arrays([*keys, pa.array(exchanges, pa.string()).take(pa.array(e)), *(pa.array(p[e, k]) for p in parts)], [*DAY, "EX", *sums])

    swept = _packed_quotes(quotes, exchanges, bucket_us, busy_day)
    led = swept.mapInArrow(_sweeper(exchanges, shares), "SYM_ROOT string, SYM_SUFFIX string, DATE date, EX string, " + ", ".join(f"{c} long" for c in sums))
    led = led.groupBy(*DAY, "EX").agg(*(F.sum(c).alias(c) for c in sums))
    quoting = normalize_symbols(quotes.select(*DAY, "TIME_M", "EX")).dropna(subset=["DATE", "TIME_M", "EX"]).select(*DAY, "EX").distinct()
    return quoting.join(led, [*DAY, "EX"], "left").na.fill(0)
