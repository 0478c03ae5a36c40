"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tapekit.llm import (
    byte_shards, jaccard_groups, labelled_neighbours, language_bits, layered_graphs, line_runs, phrase_index,
    piece_lattice, private_data, url_rules)

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("ba", "da", "fo", "gu", "he", "so", "ti")]


def texts(seed=1, n=60):
    """Made-up prose with copies, near copies, shared lines, blanks, nulls and one long text."""
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append("\n".join(" ".join(pick.choices(WORDS, k=pick.randint(3, 30))) for _ in range(pick.randint(1, 4))))
        if pick.random() < 0.4:
            changed = pick.choice(rows).split(" ")
            changed[pick.randrange(len(changed))] = pick.choice(WORDS)
            rows.append(" ".join(changed))
        if pick.random() < 0.5:
            rows.append(rows[-1] + "\n  All Rights Reserved\t")
    return [*rows, None, "", " \n\t", "x", "é", rows[0], " ".join(pick.choices(WORDS, k=20_000))]


def frame(spark, rows):
    """Documents with columns whose names operators also use for themselves."""
    return spark.createDataFrame([(i, t, "en", i, "row") for i, t in enumerate(rows)], "doc_id long, text string, lang string, slot long, row string")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_common_lines_go_everywhere(spark):
    rows = texts()
    got = {r.doc_id: r for r in line_runs.drop_common_lines(frame(spark, rows), min_docs=5).collect()}
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for t in {t for t in enumerate(rows)} for k in {key(line) for line in (t[1] or "").split("\n")})
    for i, text in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < 5]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert any(r.n_dropped for r in got.values()) and got[0].slot == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_classes_equal_brute_force(spark, size, percent):
    rows = texts(seed=size)
    sets = []
    for text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    least = list(range(len(rows)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a & b and 100 * len(a & b) >= percent * len(a | b)]
    for _ in rows:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    degree = Counter(x for link in links for x in link)
    got = {r.doc_id: r for r in jaccard_groups.near_duplicate_classes(frame(spark, rows), size, percent).collect()}
    assert [(got[i].component_id, got[i].n_shingles, got[i].n_links) for i in range(len(rows))] == [
        (least[i], len(sets[i]), degree[i]) for i in range(len(rows))]
    assert links


def test_passages_equal_brute_force(spark):
    rows = texts(seed=4)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    items = [" ".join(split(rows[0] + " " + rows[-1])[5:40]), "x", "", None, "nothing of this occurs", " ".join(split(rows[-1])[100:130])]
    found = phrase_index.find_passages(frame(spark, rows), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(rows):
        own, hit, ids = split(text), set(), set()
        for k, item in enumerate(items):
            parts = split(item)
            n = min(10, len(parts))
            windows = {tuple(parts[j : j + n]) for j in range(len(parts) - n + 1)} if parts else set()
            at = [j for j in range(len(own) - n + 1) if tuple(own[j : j + n]) in windows]
            hit |= {j + x for j in at for x in range(n)}
            ids |= {str(k)} if at else set()
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(ids))
    assert sum(r.n_hit > 0 for r in got.values()) > 1


def test_shards_are_even_and_gapless(spark):
    rows = texts(n=300) + ["the same text again"] * 400
    placed = byte_shards.shard_by_bytes(frame(spark, rows), F.octet_length(F.coalesce("text", F.lit(""))) + 1, shards=4).toPandas()
    sizes = placed.assign(size=[len((t or "").encode()) + 1 for t in placed["text"]]).groupby("shard")["size"].sum()
    longest = max(len(t or "") for t in rows) + 1
    assert len(placed) == len(rows) and sizes.max() - sizes.min() <= 2 * longest
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://m.EXAMPLE.net/en/1?x", "http://example.com/de/", "http://notexample.com/de/", "http://w.org/fr/a#b",
            "http://casino-win.org/", "http://a.net", None, "", "no address", "http://example.net/EN/"]
    got = {r.page_id: r for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls))] == [
        ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("net/", "block")]


def test_nearest_vectors_recall_and_ties(spark):
    make = np.random.default_rng(5)
    vectors = make.normal(size=(1500, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500 + i, vectors[0].tolist()) for i in range(60)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (None, vectors[1].tolist()), (2004, [])]
    found = layered_graphs.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, count=10)
    got = found.toPandas().groupby("query_id")["vec_id"].apply(list)
    every, hits, total = np.array([v for _, v in rows]), 0, 0
    for query, ids in got.items():
        scores = every @ every[query]
        right = [i for i in np.lexsort((np.arange(len(rows)), -scores.round(9))) if i != query][:10]
        hits, total = hits + len(set(right) & set(ids)), total + 10
    assert len(got) == 78 and hits / total >= 0.9 and got[0] == list(range(1500, 1510))


def test_languages_and_texts_without_letters(spark):
    pick = random.Random(3)
    known = [(" ".join(pick.choices(WORDS[:20], k=40)), "aa") for _ in range(30)] + [(" ".join(pick.choices(WORDS[22:], k=40)), "bb") for _ in range(30)]
    docs = spark.createDataFrame([*known, (None, "aa"), ("12 !", "bb"), ("kabada", None)], "text string, lang string")
    found = docs.select("lang", "text", language_bits.language_of(F.col("text"), language_bits.fit_languages(docs)).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0.5 < r.f.score <= 1 for r in found[:60])
    assert [r.f.lang for r in found[60:]] == ["und", "und", "aa"]


def test_toxic_words_decide(spark):
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(WORDS, k=30)) + (" vileword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, toxic int")
    index = labelled_neighbours.fit_examples(docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0 OR doc_id % 3 = 0").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in labelled_neighbours.score_toxicity(docs, index).collect()}
    assert all((got[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert got[900].score < 0.3 and not got[900].evidence and got[0].evidence


def test_known_formats_and_learned_contexts(spark):
    """All addresses, numbers and member codes are made up for the test."""
    rows = [f"é contact: user{i}@mail.example now" for i in range(12)] + [
        "contact: member-77x now", "size: 123456 mm", "card 4111 1111 1111 1111, 4111111111111112", "+1 (555) 010-9999 or 300.1.1.1 10.0.0.255", None, ""]
    got = {r.doc_id: r for r in private_data.find_private_data(frame(spark, rows)).select(
        "doc_id", private_data.span_list(F.col("base")).alias("base"), private_data.span_list(F.col("spans")).alias("spans")).collect()}
    assert got[0].base == "email:11:29" and got[12].spans == "id:9:19" and got[13].spans == ""
    assert got[14].base == "card:5:24" and got[15].base == "phone:0:17,ip:31:41" and got[16].spans == got[17].spans == ""


@needs_model
def test_pieces_restore_texts_and_repeat(spark):
    rows = [*texts(n=20), "  two  blanks ▁ 中文 \U0001f600\r\n", "a" * 500]
    docs = frame(spark, rows)
    first = piece_lattice.encode_pieces(docs, MODEL).withColumn("back", piece_lattice.decode_pieces(docs, F.col("pieces"), MODEL)).collect()
    again = {r.doc_id: r.pieces for r in piece_lattice.encode_pieces(docs.repartition(5), MODEL).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in first:
        text = rows[r.doc_id] or ""
        assert r.lossless and r.back == text == model.decode(r.pieces) and r.pieces == again[r.doc_id] and r.n_pieces == len(r.pieces)


@needs_model
@pytest.mark.parametrize("n", [0, 40])
def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path, n):
    rows = texts(n=n) if n else []
    docs = frame(spark, rows)
    items = [(1, " ".join(rows[2].split()[:12]))] if n else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "slot", "row"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == docs.count() and (not n or 0 < result.count() < len(rows))
    for operator in (jaccard_groups.near_duplicate_classes, private_data.find_private_data):
        assert operator(docs.limit(0)).count() == 0
