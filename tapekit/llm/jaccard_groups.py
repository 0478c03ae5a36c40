"""Exact near-duplicate classes of texts by the Jaccard similarity of their word shingles.

The search works on a token-group matrix. Similar documents are gathered into
groups of bounded size, a group's row of the matrix is the union of its
members' shingles, and the overlap of a document with that union bounds its
similarity to every member. Only groups whose bound reaches the threshold are
opened and compared member by member.

Which groups a document has to be held against at all comes from signatures:
its shingles are dealt into a number of parts by their hash, one part more than
the number of shingles in which two similar sets can differ, so two similar
documents always agree on one whole part. Several shingles make up a part, so
common phrases alone bring no documents together, and no link is missed.

Lists of shingles are large, so a small bit map of each set goes to the groups
first. Two sets differ in at least as many shingles as their maps do in bits,
which rules out nearly all pairs that are not similar, and never one that is.
Shingles are only fetched for the documents that remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapekit.llm.components import connected_components
from tapekit.llm.packed_text import blocks, mix, shingles, span_hashes, words
from tapekit.llm.slot_map import marked, slot_map
from tapekit.session import stage

GROUP_SIZE = 256
QUERY_BLOCK = 1024
LARGEST_MAP = 1 << 15
HOT_SETS = 10_000


def _size_classes(largest: int) -> np.ndarray:
    """Lower bounds of the classes of set sizes, each about half as large again as the one before."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def _parts(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Into how many parts sets of a class are dealt, and how many of them a set may leave out.

    Without those spare ones, that is one more than the most shingles in which
    a set of up to ``sizes`` and a similar, no smaller one differ.
    """
    differing = sizes * (100 - percent) // percent
    spare = -(-differing // 10)
    return differing + 1 + spare, spare


def part_signatures(found: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every row's parts and the row bounds; similar rows share one at least.

    The number of parts follows from the size class of the smaller set of a
    pair, so a row emits the parts of every class in which its partner can be.
    Parts with very few shingles would bring unlike rows together. A row leaves
    them out if it has no more of them than there are spare parts: then every
    similar row still shares another part with it.
    """
    sizes = np.diff(bounds)
    classes = _size_classes(int(sizes.max(initial=1)))
    own = np.searchsorted(classes, sizes, "right") - 1
    lowest = np.searchsorted(classes, -(-sizes * percent // 100), "right") - 1
    signatures, rows = [], []
    for back in range(int((own - lowest).max(initial=0)) + 1):
        level = own - back
        used = (level >= lowest) & (sizes > 0)
        parts, spare = _parts(classes[np.minimum(level + 1, len(classes) - 1)] - 1, percent)
        few = classes[np.maximum(level, 0)] // (4 * parts)
        parts = np.where(used, parts, 0)
        offset = np.concatenate([[0], np.cumsum(parts)])
        row = np.repeat(np.arange(len(sizes)), np.where(used, sizes, 0))
        values = found[np.repeat(used, sizes)]
        slot = offset[row] + ((values >> np.uint64(20)) % parts[row].astype(np.uint64)).astype(np.int64)
        values = mix(values)
        low, high = (np.bincount(slot, half.astype(np.float64), offset[-1]).astype(np.uint64)
                     for half in (values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)))
        owner = np.repeat(np.arange(len(sizes)), parts)
        place = (np.arange(offset[-1]) - offset[owner]).astype(np.uint64)
        weak = np.bincount(slot, minlength=offset[-1]) <= few[owner]
        kept = ~weak | (np.bincount(owner[weak], minlength=len(sizes)) > spare)[owner]
        signature = mix(low + (high << np.uint64(32)) + mix(place * np.uint64(256) + level[owner].astype(np.uint64)))
        signatures.append(signature[kept])
        rows.append(owner[kept])
    signatures, rows = np.concatenate(signatures), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return signatures[order], np.searchsorted(rows[order], np.arange(len(sizes) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _hashed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    for batch in batches:
        for rows, block in blocks(batch, "text"):
            block.lower()
            starts, ends, bounds = words(block)
            yield rows, *shingles(span_hashes(block, starts, ends), bounds, size)


def _set_key(found: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each row's whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(salt)))])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def parity_maps(found: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A bit map of each row's set, one to two bits a shingle: set where an odd number of shingles fall.

    Maps have a power of two of bits. Halves laid over each other with XOR are the map of half the size.
    """
    sizes = np.diff(bounds)
    widths = np.clip(1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 64, LARGEST_MAP)
    starts = np.concatenate([[0], np.cumsum(widths)])
    spots = np.repeat(starts[:-1], sizes) + (found & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(spots, minlength=starts[-1]) % 2 == 1
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(np.packbits(odd, bitorder="little"))])


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: the number of distinct shingles, a 128-bit key of the set, and its bit map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, bounds in _hashed(batches, size):
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(bounds)), *(pa.array(_set_key(found, bounds, salt)) for salt in (1, 2)),
                parity_maps(found, bounds)], ["doc_id", "n_shingles", "key_1", "key_2", "map"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, key_1 long, key_2 long, map binary")


def _hashed_nodes(docs: DataFrame, size: int, nodes: DataFrame, encode: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """``encode`` the shingles of the documents in ``nodes``, and of a few others that share their slots."""
    slot = F.xxhash64("node").alias("slot")
    shared = docs.sparkSession.sparkContext.broadcast(slot_map(nodes.select(slot), "slot"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(batch.column(1).to_numpy(), shared.value)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, bounds in _hashed(chosen(batches), size):
            yield encode(rows.column(0), found, bounds)

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).where("node IS NOT NULL")
    return texts.select("node", slot, "text").mapInArrow(run, schema)


def _shingle_lists(docs: DataFrame, size: int, nodes: DataFrame) -> DataFrame:
    def encode(node: pa.Array, found: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([node, _lists(found, bounds)], ["node", "shingles"])

    return _hashed_nodes(docs, size, nodes, encode, "node long, shingles array<long>")


def _signatures(docs: DataFrame, size: int, percent: int, nodes: DataFrame) -> DataFrame:
    """``(node, signature)`` for all parts of the sets in ``nodes``.

    Copies of a set can slip through the slots once these fill up. The sets
    with more than one in ``HOT_SETS`` of all documents, of which there are
    fewer than that, are therefore told by their key, so no signature grows hot
    through copies.
    """
    total = nodes.agg(F.sum("copies")).first()[0] or 0
    hot = nodes.where(F.col("copies") > F.lit(total / HOT_SETS)).where("copies > 1").select("key_1", "node").toPandas().sort_values("key_1")
    hot_keys, hot_nodes = hot["key_1"].to_numpy(np.int64), hot["node"].to_numpy(np.int64)

    def encode(node: pa.Array, found: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        ids, keep = node.to_numpy(), np.ones(len(node), bool)
        if len(hot_keys):
            keys = _set_key(found, bounds, 1)
            place = np.minimum(np.searchsorted(hot_keys, keys), len(hot_keys) - 1)
            keep = (hot_keys[place] != keys) | (hot_nodes[place] == ids)
        signatures, ends = part_signatures(found, bounds, percent)
        counts = np.diff(ends)
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(ids[keep], counts[keep])), pa.array(signatures[np.repeat(keep, counts)].view(np.int64))], ["node", "signature"])

    return _hashed_nodes(docs, size, nodes, encode, "node long, signature long")


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def _once(rows: pa.Table) -> pa.Table:
    """One row for each node, also where the input repeats a document."""
    first = np.unique(rows["node"].to_numpy(), return_index=True)[1]
    return rows if len(first) == len(rows) else rows.take(pa.array(first))


def possible_links(asked: pa.Table, held: pa.Table, percent: int) -> np.ndarray:
    """Which pairs of an asking and a held document can be similar, going by the sizes and maps of their sets."""
    maps = [[np.frombuffer(m, np.uint64) for m in side["map"].to_pylist()] for side in (asked, held)]
    widths = [np.array([len(m) for m in side], np.int64) for side in maps]
    sizes = [side["n_shingles"].to_numpy() for side in (asked, held)]
    possible = np.zeros((len(asked), len(held)), bool)
    for width in np.unique(np.concatenate(widths)):
        rows, cols = (np.flatnonzero((own >= width) & (percent * own < 200 * width)) for own in widths)
        if not (len(rows) and len(cols)):
            continue
        left, right = (np.array([np.bitwise_xor.reduce(side[i].reshape(-1, width)) for i in at]) for side, at in zip(maps, (rows, cols)))
        differ = np.zeros((len(rows), len(cols)), np.int64)
        for a, b in zip(left.T, right.T):
            differ += np.bitwise_count(a[:, None] ^ b[None, :])
        both = sizes[0][rows][:, None] + sizes[1][cols][None, :]
        narrower = np.minimum(widths[0][rows][:, None], widths[1][cols][None, :]) == width
        possible[np.ix_(rows, cols)] |= narrower & ((100 + percent) * differ <= (100 - percent) * both)
    a, b = sizes[0][:, None], sizes[1][None, :]
    return possible & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (
        asked["node"].to_numpy()[:, None] != held["node"].to_numpy()[None, :])


def screen_group(queries: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """The queries and members of one group that can have a link there; ``asks`` tells the queries."""
    found = possible_links(queries, members, percent)
    asks, held = found.any(axis=1), found.any(axis=0)
    if members["block"][0].as_py() == 0:
        held |= possible_links(members, members, percent).any(axis=1)
    columns = ["node", "copies", "group", "block"]
    sides = [side.select(columns).filter(pa.array(chosen)).append_column("asks", pa.array(np.full(chosen.sum(), flag)))
             for side, chosen, flag in ((queries, asks, True), (members, held, False))]
    return pa.concat_tables([sides[0].cast(sides[1].schema), sides[1]])


def open_groups(queries: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Hold queries against one group: bound by the union of its shingles, then compare where the bound allows.

    Returns ``(a, b, n_links)``: ``b`` is the smallest node to which links of
    this group connect ``a``, ``n_links`` counts the documents linked to it.
    Links with a query from outside count for both ends, since the group's
    members are not held against the query's own group. The members are held
    against each other along with the first block of queries.
    """
    members = _once(members)
    queries = _once(queries.select(["node", "copies", "shingles"]))
    if members["block"][0].as_py() == 0:
        queries = pa.concat_tables([queries, members.select(["node", "copies", "held"]).rename_columns(["node", "copies", "shingles"]).cast(queries.schema)])
    asked, query_sizes = _flat(queries["shingles"])
    held, member_sizes = _flat(members["held"])
    query_ids, member_ids = queries["node"].to_numpy(), members["node"].to_numpy()
    member = np.repeat(np.arange(len(member_ids)), member_sizes)
    order = np.argsort(held, kind="stable")
    union, first = np.unique(held[order], return_index=True)
    member, first = member[order], np.append(first, len(held))
    place = np.minimum(np.searchsorted(union, asked), len(union) - 1)
    query = np.repeat(np.arange(len(query_ids)), query_sizes)
    common = union[place] == asked
    bound = np.bincount(query[common], minlength=len(query_ids))
    common &= (100 * bound >= percent * query_sizes)[query]
    query, place = query[common], place[common]

    linked = np.zeros((len(query_ids), len(member_ids)), bool)
    times = first[place + 1] - first[place]
    for start in range(0, len(query_ids), 64):
        lo, hi = np.searchsorted(query, [start, start + 64])
        t = times[lo:hi]
        spot = np.repeat(first[place[lo:hi]] - np.cumsum(t) + t, t) + np.arange(t.sum())
        n = min(64, len(query_ids) - start)
        shared = np.bincount(np.repeat(query[lo:hi] - start, t) * len(member_ids) + member[spot],
                             minlength=n * len(member_ids)).reshape(n, -1)
        either = query_sizes[start : start + n, None] + member_sizes[None, :] - shared
        linked[start : start + n] = (100 * shared >= percent * either) & (shared > 0)
    linked &= query_ids[:, None] != member_ids[None, :]

    label, reached = query_ids.copy(), member_ids.copy()
    rows, cols = np.nonzero(linked)
    while True:
        before = label.sum(dtype=np.float64), reached.sum(dtype=np.float64)
        np.minimum.at(reached, cols, label[rows])
        np.minimum.at(label, rows, reached[cols])
        if before == (label.sum(dtype=np.float64), reached.sum(dtype=np.float64)):
            break
    outside = ~np.isin(query_ids, member_ids)
    return pa.table({"a": np.concatenate([query_ids, member_ids]), "b": np.concatenate([label, reached]), "n_links": np.concatenate(
        [linked @ members["copies"].to_numpy(), linked[outside].T @ queries["copies"].to_numpy()[outside]])})


def _groups(shared: DataFrame) -> DataFrame:
    """Deal all nodes with a shared signature into groups of similar ones: ``node, copies, group``.

    Every node follows the first node of the postings in which it meets it most
    often, and those who end up together form a family. Small families stay
    whole. A family that exceeds a group is dealt out, by the part that a
    document shares with the most others.
    """
    met = shared.groupBy("node", "first").agg(F.count("*").alias("times"))
    leaders = met.groupBy("node").agg(F.max(F.struct("times", (-F.col("first")).alias("minus")))["minus"].alias("leader"))
    families = connected_components(leaders.select(F.col("node").alias("a"), (-F.col("leader")).alias("b")))
    popular = F.max(F.struct("n", "signature"))["signature"]
    homes = stage(shared.groupBy("node").agg(popular.alias("home"), F.first("copies").alias("copies")).join(
        families, "node", "left").withColumn("family", F.coalesce("component", "node")), "families")
    sizes = homes.groupBy("family").agg(F.count("*").alias("size"))
    crowds = homes.groupBy("family", "home").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("shares"))
    n_groups = max(1, ceil(homes.count() / GROUP_SIZE))
    part = F.when(F.col("shares") > 1, F.xxhash64("home", F.pmod(F.xxhash64("node"), "shares"))).otherwise(
        F.xxhash64("family", F.pmod("home", F.ceil(F.col("size") / GROUP_SIZE))))
    return homes.join(sizes, "family").join(crowds, ["family", "home"]).select("node", "copies", F.when(
        F.col("size") > GROUP_SIZE, part).otherwise(F.pmod(F.xxhash64("family"), F.lit(n_groups))).alias("group"))


def _anew(frame: DataFrame) -> DataFrame:
    """The same rows under columns of their own, so that they can be grouped together with ``frame``."""
    return frame.select(*(F.col(c).alias(c) for c in frame.columns))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest ``doc_id`` reachable by links, itself included) and
    ``n_links`` (the documents it links to directly, equal texts among them).

    Words are runs of anything but white space, A-Z in lower case. A text with
    fewer than ``shingle_words`` words has one shingle, all its words. Null,
    empty and blank texts have none and link with nothing. A row without
    ``doc_id`` takes no part and gets a null component. ``doc_id`` is meant to
    be unique; repeated rows keep one row each and count as linked copies.

    Equal sets are one node of the graph from the start, so copies cost
    nothing later. A crowded group key is dealt out over several groups.
    """
    sets = stage(_sets(docs, shingle_words), "shingle-sets")
    key = ["key_1", "key_2", "n_shingles"]
    nodes = stage(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("map").alias("map")), "distinct-sets")

    same = Window.partitionBy("signature")
    shared = _signatures(docs, shingle_words, percent, nodes).withColumns(
        {"n": F.count("*").over(same), "first": F.min("node").over(same)}).where("n > 1")
    shared = stage(shared.join(nodes.select("node", "copies"), "node"), "shared-signatures")
    grouped = stage(_groups(shared), "groups")

    placed = shared.select("signature", "node").join(grouped, "node")
    reach = stage(placed.groupBy("signature").agg(F.collect_set("group").alias("others")).where(F.size("others") > 1), "crossing-parts")
    met = placed.join(reach, "signature").groupBy("node", "copies", "group", "others").agg(F.lit(1)).drop("1")
    others = F.array_distinct(F.flatten(F.collect_list(F.filter("others", lambda other: other > F.col("group")))))
    asks = stage(met.groupBy("node", "copies").agg(others.alias("others")).select(
        "node", "copies", F.explode("others").alias("group")), "group-queries")

    blocks_of = asks.groupBy("group").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("n_blocks"))
    asked = asks.join(blocks_of, "group").select("node", "copies", "group", F.pmod(F.xxhash64("node"), "n_blocks").alias("block"))
    held = grouped.join(blocks_of, "group", "left").select(
        "node", "copies", "group", F.explode(F.sequence(F.lit(0), F.coalesce("n_blocks", F.lit(1)) - 1)).alias("block"))

    def screen(queries: pa.Table, members: pa.Table) -> pa.Table:
        return screen_group(queries, members, percent)

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        return open_groups(queries, members, percent)

    maps = nodes.select("node", "n_shingles", "map")
    opened = stage(asked.join(maps, "node").groupBy("group", "block").cogroup(
        held.join(_anew(maps), "node").groupBy("group", "block")).applyInArrow(
        screen, "node long, copies long, group long, block long, asks boolean"), "possible-links")
    lists = stage(_shingle_lists(docs, shingle_words, opened), "shingle-lists")
    links = stage(opened.where("asks").join(lists, "node").groupBy("group", "block").cogroup(
        _anew(opened).where("NOT asks").join(lists.select("node", F.col("shingles").alias("held")), "node").groupBy("group", "block")).applyInArrow(
        compare, "a long, b long, n_links long"), "group-links")
    classes = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    found = nodes.join(classes, "node", "left").join(counts, "node", "left").select(
        *key, F.coalesce("component", "node").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = stage(found, "set-classes")
    return sets.drop("map").join(found, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"))
