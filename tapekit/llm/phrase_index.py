"""Finds benchmark passages in a corpus with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapekit.llm.packed_text import NOT_WORD, blocks, span_hashes, words
from tapekit.llm.slot_map import marked, slot_map
from tapekit.session import stage

ROW = ["doc_id", "text_key"]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for rows, block in blocks(batch, "text"):
            starts, ends, bounds = words(block.lower(), NOT_WORD)
            yield rows, span_hashes(block, starts, ends), bounds


def _lists(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _schema(frame: DataFrame, columns: list[str]) -> str:
    kind = dict(frame.dtypes)
    return ", ".join(f"{c} {kind[c]}" for c in columns)


def _word_lists(texts: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    """The hashes of all words of each text, in order; the other columns stay.

    With ``bits``, only texts whose ``text_key`` is marked there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index("text_key")).to_numpy()
            yield batch.filter(pa.array(marked(keys, shared.value)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, terms, bounds in _hashed(batches if shared.value is None else chosen(batches)):
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], _lists(pa.array(terms.view(np.int64)), bounds)], [*rows.schema.names[:-1], "words"])

    carried = [c for c in texts.columns if c != "text"]
    return texts.select(*carried, "text").mapInArrow(run, f"{_schema(texts, carried)}, words array<long>")


def _term_counts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """How often the corpus holds each of the marked terms."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, terms, _ in _hashed(batches):
            term, count = np.unique(terms[marked(terms, shared.value)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count)], ["term", "n"])

    return texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _postings(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Per text the number of its words, and the marked ones among them with their positions."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, terms, bounds in _hashed(batches):
            at = np.flatnonzero(marked(terms, shared.value))
            start = bounds[np.searchsorted(bounds, at, "right") - 1]
            postings = pa.StructArray.from_arrays([pa.array(terms[at].view(np.int64)), pa.array((at - start).astype(np.int32))], ["term", "word"])
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(np.diff(bounds)), _lists(postings, np.searchsorted(at, bounds))],
                                             [*ROW, "n_words", "postings"])

    return texts.select(*ROW, "text").mapInArrow(run, f"{_schema(texts, ROW)}, n_words long, postings array<struct<term: long, word: int>>")


def _agreeing_runs(pairs: DataFrame) -> DataFrame:
    """The stretches of at least ``needed`` words in which two equally long word lists agree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            bounds = ours.offsets.to_numpy() - ours.offsets[0].as_py()
            same = ours.flatten().to_numpy(zero_copy_only=False) == theirs.flatten().to_numpy(zero_copy_only=False)
            padded = np.insert(same, bounds, False).astype(np.int8)
            edges = np.diff(padded)
            first, last = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1)
            row = np.searchsorted(bounds + np.arange(len(bounds)), first, "right") - 1
            offset = bounds[row] + row + 1
            long = last - first + 1 >= batch.column(4).to_numpy()[row]
            row, start = row[long], batch.column(3).to_numpy()[row[long]]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).take(pa.array(row)) for i in range(3)),
                pa.array(start + first[long] - offset[long]), pa.array(start + last[long] - offset[long])], [*ROW, "item", "first", "last"])

    return pairs.select(*ROW, "item", "start", "needed", "ours", "theirs").mapInArrow(
        run, f"{_schema(pairs, [*ROW, 'item'])}, first long, last long")


def _beside(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on document and text, a null id matching a null id."""
    right = right.withColumnsRenamed({"doc_id": "right_id", "text_key": "right_key"})
    same = F.col("doc_id").eqNullSafe(F.col("right_id")) & (F.col("text_key") == F.col("right_key"))
    return left.join(right, same, how).drop("right_id", "right_key")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 5) -> DataFrame:
    """Mark the words of ``docs`` that repeat ``window`` consecutive words of an item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored. Words are runs of digits, letters and any
    non-ASCII characters, A-Z in lower case. An item with fewer words must
    occur whole; one without words, text or id matches nothing. Returns per row
    of ``docs`` its ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit`` (words inside a match), ``item_ids`` (sorted texts of the ids
    matched exactly) and ``near_item_ids`` (items of which two of the rarest
    words of one window lie within ``slack`` words of their distance there).
    Null and empty texts have no words. Equal rows get equal results.

    The index holds the positions of the rarest item terms, two for each
    window by their count in the whole corpus. Positions less their offset in
    the item must agree for both terms. Only then are the words of a document
    fetched and compared with the item's, so most texts are never shuffled.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).where("item IS NOT NULL")
    items = stage(_word_lists(items).where(F.size("words") > 0).distinct().withColumn("copy", F.xxhash64("words")), "item-words")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))

    terms = items.select("item", "copy", F.size("words").alias("n_item"), F.posexplode("words").alias("at", "term"))
    counts = _term_counts(texts, slot_map(terms, "term"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - window + 1), F.greatest(F.lit(0), F.least("at", F.col("n_item") - window)))
    rarest = Window.partitionBy("item", "copy", "start").orderBy("n", "at")
    anchors = stage(terms.join(counts, "term").withColumn("start", F.explode(starts)).withColumn(
        "rank", F.row_number().over(rarest)).where("rank <= 2").select("item", "copy", "n_item", "term", "at").distinct(), "rare-terms")

    index = stage(_postings(texts, slot_map(anchors, "term")), "positional-index")
    met = index.where(F.size("postings") > 0).select(*ROW, F.explode("postings").alias("p")).select(*ROW, "p.*").join(anchors, "term")
    met = stage(met.select(*ROW, "item", "copy", "n_item", "at", (F.col("word") - F.col("at")).alias("shift")), "term-matches")
    pair = [*ROW, "item", "copy"]
    aligned = met.groupBy(*pair, "shift").agg(F.count("*").alias("n"), F.first("n_item").alias("n_item")).where(
        (F.col("n") >= 2) | (F.col("n_item") == 1))
    aligned = stage(aligned.groupBy(*ROW).agg(F.collect_list(F.struct("item", "copy", "n_item", "shift")).alias("places")), "aligned-terms")

    fetched = _beside(_word_lists(texts, slot_map(aligned, "text_key")), aligned, "inner").withColumn("place", F.explode("places"))
    skipped, start = F.greatest(F.lit(0), -F.col("place.shift")), F.greatest(F.lit(0), F.col("place.shift"))
    length = F.greatest(F.lit(0), F.least(F.col("place.n_item") - skipped, F.size("words") - start))
    fetched = fetched.select(*ROW, "place.item", "place.copy", skipped.alias("skipped"), start.cast("long").alias("start"), length.alias("length"),
                             F.slice("words", start + 1, length).alias("ours"))
    pairs = stage(fetched.join(items, ["item", "copy"]).select(
        *ROW, "item", "start", F.least(F.lit(window), F.size("words")).alias("needed"), "ours",
        F.slice("words", F.col("skipped") + 1, F.col("length")).alias("theirs")), "aligned-words")  # one Python process per task

    before = Window.partitionBy(*ROW).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    hits = _agreeing_runs(pairs).withColumn("done", F.coalesce(F.max("last").over(before), F.lit(-1))).groupBy(*ROW).agg(
        F.sum(F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, "done"))).alias("n_hit"),
        F.sort_array(F.collect_set("item")).alias("item_ids"))
    close = Window.partitionBy(*pair).orderBy("shift").rangeBetween(-slack, 0)
    near = met.withColumn("others", F.collect_set("at").over(close)).where(
        F.exists("others", lambda other: F.abs(F.col("at") - other).between(1, window - 1))).groupBy(*ROW).agg(
        F.sort_array(F.collect_set("item")).alias("near_item_ids"))

    nothing = F.array().cast("array<string>")
    return _beside(_beside(index.drop("postings"), hits, "left"), near, "left").select(
        *ROW, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", nothing).alias("item_ids"), F.coalesce("near_item_ids", nothing).alias("near_item_ids"))
