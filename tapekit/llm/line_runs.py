"""Removal of lines that many documents share, with levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.session import scratch_path, stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """128-bit hashes of a text's lines, trimmed and with A-Z lower-cased; null for a blank line."""

    def key(line: Column) -> Column:
        plain = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
        return F.when(plain != "", F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b")))

    return F.transform(_lines(text), key)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """Counts of documents per line hash, kept as sorted runs on levels in shared storage.

    A batch of documents adds one run to level 0. Once a level holds
    ``fan_in`` runs, they are merged into one run of the next level, so a hash
    is rewritten only a logarithmic number of times. Runs are never changed
    after they are written.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 4):
        self.spark, self.fan_in = spark, fan_in
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        counts.sortWithinPartitions("a", "b").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.spark.read.parquet, paths)).groupBy("a", "b").agg(
            F.sum("n_docs").alias("n_docs"))

    def common(self, min_docs: int) -> DataFrame | None:
        """Hashes that the runs have seen in ``min_docs`` documents at least."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths).where(F.col("n_docs") >= min_docs).select("a", "b") if paths else None

    def add(self, keys: DataFrame, min_docs: int) -> None:
        """Add a batch of ``keys(a, b)``, one row per document and distinct line.

        The batch is counted first, so a line of very many documents is one
        row. Hashes already known to be common are then merge-anti-joined away,
        and the rest becomes the batch's own run.
        """
        known = self.common(min_docs)
        counts = keys.groupBy("a", "b").agg(F.count("*").alias("n_docs"))
        self._write(counts if known is None else counts.join(known.hint("merge"), ["a", "b"], "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merged(runs), level + 1)
            level += 1


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Remove every line found in at least ``min_docs`` documents from all of them.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. Blank lines always stay. ``docs`` needs ``doc_id`` and
    ``text``; the result has its columns with the shortened ``text``, then
    ``n_lines`` (lines before) and ``n_dropped``. A text that loses all its
    lines becomes empty; null texts stay null and count as one blank line. Rows
    with the same ``doc_id`` (or none) and the same text count as one document
    and are all returned. ``n_lines`` and ``n_dropped`` replace columns of
    those names.

    The documents join the runs in ``batches`` batches by hash. Only 16 bytes a
    line are shuffled to find the common ones; texts are shuffled once.
    """
    identity = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    keyed = stage(docs.select(*identity, line_keys(F.col("text")).alias("keys")).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(batches))), "line-keys")
    runs = LineRuns(docs.sparkSession)
    for batch in range(batches):
        part = keyed.where(F.col("batch") == batch).dropDuplicates(["doc_id", "text_key"])
        runs.add(part.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL").select("key.*"), min_docs)
    common = stage(runs.common(min_docs), "common-lines").withColumn("common", F.lit(True))

    lines = keyed.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.posexplode("keys").alias("at", "key"))
    marked = lines.select("doc_id", "text_key", "at", "key.*").join(common, ["a", "b"], "left")
    marks = marked.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("common", F.lit(False)).alias("common")))).alias("marks"),
        F.count("common").alias("n_dropped")).where("n_dropped > 0").select(
        F.col("doc_id").alias("marked_id"), "text_key", F.col("marks.common").alias("marks"), "n_dropped")

    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*kept).alias("row"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(marks, (F.col("row.doc_id").eqNullSafe(F.col("marked_id"))) & (rows.text_key == marks.text_key), "left")
    text = F.when(F.col("n_dropped").isNull(), F.col("row.text")).otherwise(
        F.concat_ws("\n", F.filter(_lines(F.col("row.text")), lambda line, at: ~F.col("marks")[at])))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept),
        F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
