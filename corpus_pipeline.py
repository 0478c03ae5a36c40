"""From raw documents to token sequences for training a language model, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.llm.jaccard_groups import near_duplicate_classes
from tapekit.llm.language_bits import fit_languages, language_of
from tapekit.llm.line_runs import drop_common_lines
from tapekit.llm.phrase_index import find_passages
from tapekit.llm.piece_lattice import encode_pieces
from tapekit.session import stage, table_path

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no language fits clearly; name missing languages.

    The languages are learned from the documents that name theirs. Null and
    empty texts go; everything else about a document stays as it is.
    """
    found = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), fit_languages(docs.select("text", "lang"))).alias("found"))
    found = found.where((F.col("found.lang") != "und") & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return found.select(*(F.coalesce("row.lang", "found.lang").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of all of them; ``n_chars`` follows the text."""
    shorter = drop_common_lines(docs).select(*docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates, by five-word shingles and a similarity of 0.8, keep the one with the smallest id.

    Repeats of a row go too. Documents without an id or without words stay.
    """
    extra = near_duplicate_classes(docs).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").withColumn("text key", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "text key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    hit = find_passages(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_key"))
    return docs.join(hit, same, "left_anti")


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("sentence pieces", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written before the next begins."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
