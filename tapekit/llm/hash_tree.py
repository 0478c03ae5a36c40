"""A manifest that proves which rows a dataset holds: hash trees of sixteen children, one per group, under one root.

Rows become leaves. The leaves of a group stand in order; sixteen neighbours at a
time are hashed to their parent until one hash is left, and the hashes of all
groups are joined to the root of the dataset in the same way. A row is proven by
its siblings on each level: hashing upwards from the row must lead to the root.

A level is kept as one string of hex digests for each aligned block of 256 nodes.
Parents are hashes of its substrings of fixed width, and what flanks a node's
digest in such a substring are its siblings. The blocks' own hashes form the next
input, so a tree of any size takes few rounds and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapekit.session import stage

DIGEST = 64
CHILDREN = 16
#: Nodes of a block: two levels are climbed at a time.
BLOCK = CHILDREN**2
_RUN = DIGEST * CHILDREN
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: every value as its length in bytes, a colon and its text; null as a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def path_digest(path: Column) -> Column:
    """One hash of all siblings of a path, from the leaf's level upwards, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root to which a leaf leads along a path of siblings."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove_rows(leaves: DataFrame, group: str, order: Sequence[str], digest: str = "leaf") -> DataFrame:
    """All columns of ``leaves`` with ``subroot``, ``root`` and ``path``, the siblings from leaf to root.

    ``digest`` names the column of leaf hashes. The leaves of a ``group`` stand
    by ``order`` (nulls first), then by hash; the groups stand by the bytes of
    their names. Leaves without a group form a group of their own, the first.
    Repeated rows are leaves of their own, side by side. No rows give no rows.
    Columns named ``subroot``, ``root`` or ``path`` are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.struct(*(F.col(c).alias(f"order{i}") for i, c in enumerate(order))).alias("order"),
                          F.col(digest).alias("digest"), F.struct(*kept).alias("row"))
    return _climb(_numbered(nodes), _join_trees).select("row.*", "subroot", "root", "path")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Give the nodes of each tree their places ``at`` from 0 and the tree's size ``n``.

    The nodes are sorted in ranges, so a tree that holds most rows spreads over
    many tasks; only the sizes of the ranges are added up.
    """
    parts = stage(nodes.repartitionByRange("tree", "order", "digest").withColumn("part", F.spark_partition_id()), "tree-order")
    sizes = parts.groupBy("tree", "part").agg(F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    sizes = sizes.select("tree", "part", F.sum("size").over(tree).alias("n"), (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("start"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("order", "digest")) - 1
    return parts.withColumn("place", place).join(sizes, ["tree", "part"]).select(
        "tree", (F.col("start") + F.col("place")).alias("at"), "n", "digest", "row")


def _parents(level: str) -> Column:
    """The digests of the parents of a level, again as one string."""
    return F.expr(f"array_join(transform(sequence(1, length({level}), {_RUN}), i -> sha2(substring({level}, i, {_RUN}), 256)), '')")


def _climb(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(tree, at, row, subroot, root, path)`` of numbered nodes; ``crown`` proves what is left of each tree."""
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "n").agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
    blocks = blocks.withColumn("level", F.expr("array_join(nodes.digest, '')"))
    blocks = blocks.withColumn("above", F.when(F.col("n") > 1, _parents("level")))
    blocks = stage(blocks.withColumn("top", F.when(F.col("n") > CHILDREN, _parents("above")).otherwise(F.coalesce("above", "level"))), "tree-level")
    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("row"))
    largest = blocks.agg(F.max("n")).first()[0] or 0
    upper = (_climb if largest > BLOCK else lambda left, finish: finish(left))(tops, crown)
    joined = blocks.join(upper.select("tree", F.col("at").alias("block"), "subroot", "root", F.col("path").alias("upper")), ["tree", "block"])
    runs = joined.select("tree", "n", "subroot", "root", "upper", F.expr(f"""
        inline(transform(sequence(0, size(nodes) - 1, {CHILDREN}), i -> struct(
            slice(nodes, i + 1, {CHILDREN}) AS members, substring(level, i * {DIGEST} + 1, {_RUN}) AS run,
            substring(above, 1, i * {DIGEST // CHILDREN}) AS before,
            substring(above, i * {DIGEST // CHILDREN} + {DIGEST + 1}) AS after)))"""))
    return runs.select("tree", "n", "subroot", "root", "upper", "run", "before", "after", F.posexplode("members").alias("i", "node")).select(
        "tree", "node.at", "node.row", "subroot", "root", F.expr(f"""
            concat(CASE WHEN n = 1 THEN CAST(array() AS {_PATH})
                        WHEN n <= {CHILDREN} THEN array(struct(substring(run, 1, i * {DIGEST}) AS before, substring(run, i * {DIGEST} + {DIGEST + 1}) AS after))
                        ELSE array(struct(substring(run, 1, i * {DIGEST}) AS before, substring(run, i * {DIGEST} + {DIGEST + 1}) AS after),
                                   struct(before, after)) END, upper)""").alias("path"))


def _join_trees(tops: DataFrame) -> DataFrame:
    """Make the hashes of all trees the leaves of one more tree, in the order of the trees."""
    leaves = tops.select(F.lit("").alias("tree"), F.struct("tree").alias("order"), "digest", F.struct("tree", "at", "digest").alias("row"))
    return _climb(_numbered(leaves), _end).select("row.tree", "row.at", F.col("row.digest").alias("subroot"), "root", "path")


def _end(tops: DataFrame) -> DataFrame:
    return tops.select("tree", "at", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(f"CAST(array() AS {_PATH})").alias("path"))
