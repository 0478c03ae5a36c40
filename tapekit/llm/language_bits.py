"""Language identification with bit-sliced Bloom filters over letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapekit.llm.packed_text import BLOCK_BYTES, Block, blocks, mix

SLOT_BITS = 21
#: Languages that share a 64-bit word of a slot.
WORD = 64

_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[97:123] = np.arange(97, 123)


def letter_grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes whose middle two are letters, as integers, and the bounds of each row.

    Digits, punctuation and the ends of a text count as blanks.
    """
    padded = np.insert(_LETTER[block.lower().data], block.bounds, 0x20).astype(np.uint32)
    inside = padded != 0x20
    at = np.flatnonzero(inside[1:-2] & inside[2:-1]) if len(padded) > 3 else np.zeros(0, np.int64)
    codes = padded[at] | padded[at + 1] << 8 | padded[at + 2] << 16 | padded[at + 3] << 24
    return codes, np.searchsorted(at, block.bounds + np.arange(len(block.bounds)))


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed, low = mix(codes), np.uint64((1 << SLOT_BITS) - 1)
    return (mixed & low).astype(np.int64), (mixed >> np.uint64(32) & low).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, sliced so that a slot holds the bits of all languages.

    ``masks`` has a row of slots for every 64 languages.
    """

    languages: tuple[str, ...]
    fallback: int
    masks: np.ndarray

    @cached_property
    def by_chance(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter lets through."""
        return np.array([np.mean(self.masks[i // WORD] & np.uint64(1 << i % WORD) != 0) ** 2 for i in range(len(self.languages))])

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its share of all languages' corrected hits, per text."""
        codes, bounds = letter_grams(block)
        first, second = _slots(codes)
        count = np.maximum(np.diff(bounds), 1)
        shares = np.zeros((len(self.languages), len(count)))
        for i in range(len(self.languages)):
            if i % WORD == 0:
                masks = self.masks[i // WORD][first] & self.masks[i // WORD][second]
            bit = np.uint64(1 << i % WORD)
            hits = np.concatenate([[0], np.cumsum(masks & bit != 0)])
            by_chance = self.by_chance[i]
            shares[i] = np.maximum(0, ((hits[bounds[1:]] - hits[bounds[:-1]]) / count - by_chance) / max(1 - by_chance, 1e-9))
        total = shares.sum(axis=0)
        best = np.where(total > 0, shares.argmax(axis=0), self.fallback)
        return best, np.where(total > 0, shares.max(axis=0) / np.where(total > 0, total, 1), 0.0)


def fit_languages(texts: DataFrame, sample: int = 2000, share: float = 0.25) -> LanguageFilters:
    """Learn the n-grams of every language from ``texts(text, lang)``.

    At most ``sample`` different texts of a language are used, those with the
    smallest hash; null texts and languages are left out. A language contains an n-gram
    if it uses it at least ``share`` times as often as the language that uses
    it most. Other columns are ignored.
    """
    texts = texts.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = tuple(sorted(row["lang"] for row in sizes))
    if not languages:
        return LanguageFilters(("und",), 0, np.zeros((1, 1 << SLOT_BITS), np.uint64))
    hashes = texts.select("lang", F.xxhash64("text").alias("hash")).distinct()
    order = Window.partitionBy("lang").orderBy("hash")
    last = hashes.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).groupBy("lang").agg(F.max("hash").alias("last"))
    chosen = texts.join(F.broadcast(last), "lang").where(F.xxhash64("text") <= F.col("last")).select("lang", "text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch, "text"):
                codes, bounds = letter_grams(block)
                lang = np.searchsorted(languages, rows.column(0).to_numpy(zero_copy_only=False).astype(str))
                pairs, count = np.unique(codes.astype(np.int64) << 24 | np.repeat(lang, np.diff(bounds)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(count)], ["pair", "n"])

    counts = chosen.repartition("lang", F.xxhash64("text") % 16).mapInArrow(run, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).where("n > 1")
    counts = counts.select(F.shiftright("pair", 24).alias("gram"), F.col("pair").bitwiseAND(F.lit((1 << 24) - 1)).alias("lang"), "n")
    rates = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("all")), "lang").withColumn("rate", F.col("n") / F.col("all"))
    most = rates.groupBy("gram").agg(F.max("rate").alias("most"))
    members = rates.join(most, "gram").where(F.col("rate") >= share * F.col("most"))
    slots = members.select("gram", "lang").toPandas()
    masks = np.zeros((-(-len(languages) // WORD), 1 << SLOT_BITS), np.uint64)
    word, bit = np.divmod(slots["lang"].to_numpy(np.int64), WORD)
    for at in _slots(slots["gram"].to_numpy(np.int64).astype(np.uint64)):
        np.bitwise_or.at(masks, (word, at), np.uint64(1) << bit.astype(np.uint64))
    return LanguageFilters(languages, languages.index(sizes[0]["lang"]), masks)


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """A struct ``(lang, score)``: the language whose n-grams fill most of the text.

    ``score`` lies between 0 and 1. A null text, or one without a letter, has
    the language ``und`` and the score 0. A text with letters but without a
    known n-gram gets the most common language, with the score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, block in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK_BYTES):
            best, score = filters.predict(block)
            names.append(best)
            scores.append(score)
        best = np.concatenate(names) if names else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(filters.languages, pa.string()).take(pa.array(best)), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
            ["lang", "score"])

    found = predict.asNondeterministic()(text)  # keeps Spark from running it again for a filter on its result
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(letters, found["lang"]).otherwise("und").alias("lang"), F.when(letters, found["score"]).otherwise(0.0).alias("score"))
