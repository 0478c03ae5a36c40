"""Approximate nearest neighbours with one layered small-world graph per shard.

Every shard of the vectors gets a hierarchical navigable small-world graph. A
layer is one flat array with a fixed number of neighbours per vector, stored in
a Parquet row of its shard. Searches walk many queries through a graph in
lockstep, from the sparse top layer down, and the shards' results are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapekit.llm.packed_text import mix
from tapekit.session import stage

WIDTH = 4
SHARD_ROWS = 8192
QUERY_BLOCK = 1024


def _best(scores: np.ndarray, count: int, *carried: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``count`` highest scores of every row, best first, with what belongs to them."""
    count = min(count, scores.shape[1])
    top = np.argpartition(-scores, count - 1, axis=1)[:, :count] if count < scores.shape[1] else np.argsort(-scores, axis=1)
    top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)
    return tuple(np.take_along_axis(x, top, 1) for x in (scores, *carried))


def search_layer(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` vectors that a greedy walk finds for every query, as (scores, positions); -1 where fewer."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(neighbours) + 1), bool)
    seen[:, -1] = True
    seen[rows[:, None], entries] = True
    scores = np.where(entries >= 0, np.einsum("qed,qd->qe", vectors[entries], queries), -np.inf).astype(np.float32)
    at, done = entries, entries < 0
    while True:
        open_scores = np.where(done, -np.inf, scores)
        live = np.flatnonzero(np.isfinite(open_scores.max(axis=1)))
        if not len(live):
            return scores, at
        _, pick = _best(open_scores[live], WIDTH, np.broadcast_to(np.arange(at.shape[1]), (len(live), at.shape[1])))
        usable = ~done[live[:, None], pick]
        done[live[:, None], pick] = True
        step = np.where(usable[:, :, None], neighbours[at[live[:, None], pick]], -1).reshape(len(live), -1)
        step = np.where(seen[live[:, None], step], -1, step)
        order = np.argsort(step, axis=1)
        step = np.take_along_axis(step, order, 1)
        step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
        seen[live[:, None], step] = True
        new = np.where(step >= 0, np.einsum("qed,qd->qe", vectors[step], queries[live]), -np.inf).astype(np.float32)
        merged = _best(np.concatenate([scores[live], new], 1), beam, np.concatenate([at[live], step], 1),
                       np.concatenate([done[live], step < 0], 1))
        if merged[0].shape[1] > scores.shape[1]:
            grow = merged[0].shape[1] - scores.shape[1]
            scores = np.pad(scores, ((0, 0), (0, grow)), constant_values=-np.inf)
            at, done = np.pad(at, ((0, 0), (0, grow)), constant_values=-1), np.pad(done, ((0, 0), (0, grow)), constant_values=True)
        scores[live], at[live], done[live] = merged


def _spread(vectors: np.ndarray, scores: np.ndarray, at: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours that lie in different directions: none nearer to a chosen one than to the vector.

    Places left over go to the nearest of the others.
    """
    scores, at = _best(np.where(at >= 0, scores, -np.inf), at.shape[1], at)
    points = vectors[at]
    between = np.einsum("nid,njd->nij", points, points)
    valid = np.isfinite(scores)
    chosen = np.zeros(at.shape, bool)
    blocked = ~valid
    for i in range(at.shape[1]):
        take = ~blocked[:, i] & (chosen.sum(1) < degree)
        chosen[:, i] = take
        blocked |= take[:, None] & (between[:, i] > scores)
    rank = np.where(chosen, 0, np.where(valid, 1, 2)) * at.shape[1] + np.arange(at.shape[1])
    first = np.argsort(rank, axis=1)[:, :degree]
    picked = np.where(np.take_along_axis(valid, first, 1), np.take_along_axis(at, first, 1), -1)
    return np.pad(picked, ((0, 0), (0, degree - picked.shape[1])), constant_values=-1).astype(np.int32)


def build_graph(vectors: np.ndarray, degree: int = 24, beam: int = 64, batch: int = 512, seed: int = 0) -> list[np.ndarray]:
    """Neighbour arrays from the bottom layer up; layer ``l`` holds the first ``len(layer)`` vectors.

    ``vectors`` are unit vectors in any order. Each layer has about a
    sixteenth of the vectors of the one below.
    """
    n = len(vectors)
    sizes = [n]
    while sizes[-1] > 4 * degree:
        sizes.append(-(-sizes[-1] // 16))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        neighbours = np.full((size, degree), -1, np.int32)
        start = 0
        while start < size:
            stop = min(size, start + (batch if start >= batch else max(32, start)))
            fresh = np.arange(start, stop)
            own = vectors[fresh]
            near = own @ own.T
            np.fill_diagonal(near, -np.inf)
            scores, at = _best(near, degree, np.broadcast_to(fresh, near.shape))
            at = np.where(np.isfinite(scores), at, -1)
            if start:
                entries = _descend(vectors, layers, own, start)
                found, places = search_layer(vectors, neighbours[:start], own, entries, beam)
                scores, at = np.concatenate([scores, found], 1), np.concatenate([at, places], 1)
            neighbours[fresh] = _spread(vectors, scores, at, degree)
            _link_back(vectors, neighbours, fresh, degree)
            start = stop
        layers.insert(0, neighbours)
    return layers


def _link_back(vectors: np.ndarray, neighbours: np.ndarray, fresh: np.ndarray, degree: int) -> None:
    """Let the neighbours of new vectors point back at them, and thin out their lists again."""
    source, target = np.repeat(fresh, degree), neighbours[fresh].ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not len(target):
        return
    order = np.argsort(-np.einsum("nd,nd->n", vectors[source], vectors[target]), kind="stable")
    order = order[np.argsort(target[order], kind="stable")]
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    kept = place < degree
    incoming = np.full((len(nodes), degree), -1, np.int64)
    incoming[np.repeat(np.arange(len(nodes)), counts)[kept], place[kept]] = source[kept]
    known = neighbours[nodes]
    incoming = np.where((incoming[:, :, None] == known[:, None, :]).any(2), -1, incoming)
    for lo in range(0, len(nodes), 1024):
        some = slice(lo, lo + 1024)
        both = np.concatenate([known[some], incoming[some]], 1)
        scores = np.einsum("ned,nd->ne", vectors[both], vectors[nodes[some]])
        neighbours[nodes[some]] = _spread(vectors, scores, both, degree)


def _descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, limit: int) -> np.ndarray:
    """Entry points for the next layer below ``layers``: the best vectors of a short walk through each of them."""
    entries = np.zeros((len(queries), 1), np.int64)
    for layer in reversed(layers):
        _, entries = search_layer(vectors, layer, queries, entries, 4)
    entries = np.where(entries < limit, entries, -1)
    entries[(entries < 0).all(axis=1), 0] = 0
    return entries


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, positions) of the best ``beam`` vectors found for every query."""
    return search_layer(vectors, layers[0], queries, _descend(vectors, layers[1:], queries, len(vectors)), beam)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in lists.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _index_shard(rows: pa.Table) -> pa.Table:
    """One row with a shard's vectors and its layers, after an extra dimension made all lengths equal.

    Then the nearest direction is the one with the largest inner product.
    """
    nodes = rows["node"].to_numpy()
    order = np.argsort(mix(nodes.view(np.uint64)), kind="stable")
    vectors = _matrix(rows["embedding"])[order]
    layers = build_graph(_lifted(vectors))
    return pa.table({"shard": rows["shard"][:1], "nodes": pa.array([nodes[order]]), "vectors": pa.array([vectors.ravel()]),
                     "layers": pa.array([[layer.ravel() for layer in layers]], pa.list_(pa.list_(pa.int32()))),
                     "layer_sizes": pa.array([[len(layer) for layer in layers]])})


def _lifted(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)
    most = squares.max()
    return np.concatenate([vectors / np.sqrt(most), np.sqrt(np.maximum(0, 1 - squares / most))[:, None]], 1).astype(np.float32)


def _search_shard(index: pa.Table, queries: pa.Table, count: int, beam: int) -> pa.Table:
    nodes = index["nodes"].combine_chunks().flatten().to_numpy()
    vectors = index["vectors"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    sizes = index["layer_sizes"][0].as_py()
    layers = [layer.values.to_numpy().reshape(size, -1) for layer, size in zip(index["layers"][0], sizes)]
    asked = _matrix(queries["asked"])
    unit = np.pad(asked / np.linalg.norm(asked, axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
    _, at = search_graph(_lifted(vectors), layers, unit, beam)
    scores = np.where(at >= 0, np.einsum("qed,qd->qe", vectors[at], asked), -np.inf)
    order = np.lexsort((nodes[at], -scores))[:, :count]
    scores, at = np.take_along_axis(scores, order, 1), np.take_along_axis(at, order, 1)
    found = np.isfinite(scores)
    return pa.table({"query_id": np.repeat(queries["query_id"].to_numpy(), found.sum(axis=1)), "node": nodes[at[found]], "score": scores[found]})


def nearest_vectors(rows: DataFrame, is_query: Column, count: int = 20, beam: int = 128) -> DataFrame:
    """The ``count`` rows with the largest inner product for every row that ``is_query`` picks, itself excepted.

    ``rows`` needs ``vec_id`` (a whole number) and ``embedding``; other columns
    are ignored. Returns ``query_id, rank, vec_id, score``, equal scores by
    ``vec_id``, fewer ranks if there are fewer candidates. The search is
    approximate, a larger ``beam`` finds more; scores are exact, in double
    precision. Rows without an id take no part, nor do vectors that are null,
    empty, zero or of another length than most, or hold a null or non-finite
    component. Exact repeats of a row count once.

    Equal vectors are one node of a graph, however many they are; only the
    ``count + 1`` smallest ids of a node can ever be returned and are kept.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = rows.select(F.col("vec_id").cast("long"), vector.alias("embedding"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    usual = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    valid = valid.where(F.size("embedding") == (usual["length"] if usual else 0)).withColumns(
        {"key_1": F.xxhash64("embedding"), "key_2": F.xxhash64(F.lit(1), "embedding")}).dropDuplicates(["vec_id", "key_1", "key_2"])
    same = Window.partitionBy("key_1", "key_2").orderBy("vec_id")
    members = stage(valid.withColumn("number", F.row_number().over(same)).where(F.col("number") <= count + 1).select(
        "key_1", "key_2", "vec_id", "number", F.when(F.col("number") == 1, F.col("embedding")).alias("embedding")), "vector-members")
    nodes = members.where("number = 1").select("key_1", "key_2", F.col("vec_id").alias("node"), "embedding")
    shards = max(1, ceil(nodes.count() / SHARD_ROWS))
    index = stage(nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"), "node", "embedding").groupBy("shard").applyInArrow(
        _index_shard, "shard long, nodes array<long>, vectors array<double>, layers array<array<int>>, layer_sizes array<long>"), "vector-graphs")

    asked = valid.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))
    blocks = max(1, ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumns({"block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})

    def search(graph: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(graph) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search_shard(graph, queries, count + 1, beam)

    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, node long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    found = found.withColumn("number", F.row_number().over(best)).where(F.col("number") <= count + 1).drop("number")
    owners = nodes.select("key_1", "key_2", "node").join(members.select("key_1", "key_2", "vec_id"), ["key_1", "key_2"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.join(owners, "node").where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
