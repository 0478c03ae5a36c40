"""Jobs over the tables of a data folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.llm import byte_buckets, byte_shards, hash_tree, jaccard_groups, labelled_neighbours, language_bits, layered_graphs, line_runs, phrase_index, piece_lattice, private_data, sign_codes, url_rules
from tapekit.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines found in ten documents or more are gone."""
    docs = line_runs.drop_common_lines(_table(spark, data_dir, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree to 90 percent."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return jaccard_groups.near_duplicate_classes(docs, shingle_words=3, percent=90)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and how many words they share."""
    found = phrase_index.find_passages(
        _table(spark, data_dir, "documents", "doc_id", "text"), _table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in four, told by its id, is kept away from all learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    placed = byte_shards.shard_by_bytes(_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", "text", size.alias("size"), F.crc32(text).alias("text_crc32")), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each page lets it into a corpus, and the rule that decided."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages", "page_id", "url"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by its letters, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    filters = language_bits.fit_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_bits.language_of(F.col("text"), filters).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def sampled_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document cut into SentencePiece ids, sampled by its id, with a check that decoding restores it."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_lattice.encode_pieces(_table(spark, data_dir, "documents", "doc_id", "text"), model_file)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return layered_graphs.nearest_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by its nearest labelled examples outside the held-out documents."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    labels = _table(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out())
    scored = labelled_neighbours.score_toxicity(docs, labelled_neighbours.fit_examples(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers and other identifiers of people."""
    found = private_data.find_private_data(_table(spark, data_dir, "documents", "doc_id", "text"))
    counts = [private_data.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        private_data.span_list(F.col("spans")).alias("spans"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove each document against the root of a hash tree over all documents, one subtree for each source.

    As a drill, one document in five is checked with its text in lower case:
    only those whose text that leaves alone may still lead to the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    docs = _table(spark, data_dir, "documents", *fields, "text")
    head, drilled = [F.col(c) for c in fields], F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", hash_tree.leaf_digest([*head, F.col("text")]).alias("leaf"),
                         F.when(drilled, hash_tree.leaf_digest([*head, _lower_ascii(F.col("text"))])).alias("altered"))
    proven = hash_tree.prove_rows(leaves, "source", ["doc_id"])
    folded = proven.withColumn("folded_root", hash_tree.root_from(F.coalesce("altered", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", hash_tree.path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector and its five best partners, three rows of other labels that are nearly as close.

    One label in seven is moved on by one, as if it had been mistaken.
    """
    rows = _table(spark, data_dir, "embeddings", "vec_id", "embedding", "label").where(
        "label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return sign_codes.mine_hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every string of 200 bytes that occurs twice is gone."""
    left = byte_buckets.drop_repeated_bytes(_table(spark, data_dir, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
