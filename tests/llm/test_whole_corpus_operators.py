"""Hash trees, hard negatives and repeated byte strings against brute force, on made-up rows and on a folder of odd tables."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapekit.llm import byte_buckets, hash_tree, jobs, sign_codes


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of some nodes and, for each of them, what stands before and after it on every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            run = at // 16 * 16
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        nodes, own = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [at // 16 for at in own]
    return nodes[0], paths


def forest(leaves):
    """Root, and subroot and path by row, of ``(group, order, leaf)`` rows."""
    groups = {}
    for i, (group, order, leaf) in enumerate(leaves):
        groups.setdefault(group, []).append((order is not None, order or 0, leaf, i))
    trees = {g: tree([leaf for *_, leaf, _ in sorted(rows)]) for g, rows in groups.items()}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = tree([trees[g][0] for g in names])
    return root, {i: (trees[g][0], path + up) for g, up in zip(names, upper) for (*_, i), path in zip(sorted(groups[g]), trees[g][1])}


def test_every_row_is_proven_up_to_the_root(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["a", "a", "b", "é", "", None]), pick.choice([None, i]), digest(str(i))) for i in range(700)] + [("one", 1, digest("x"))]
    rows += [("many", i, digest(str(i % 9))) for i in range(5000)]
    frame = spark.createDataFrame([(*r, i, "x", 7) for i, r in enumerate(rows)], "source string, doc_id long, leaf string, i long, root string, digest long")
    got = hash_tree.prove_rows(frame.repartition(7), "source", ["doc_id"]).withColumn("back", hash_tree.root_from(F.col("leaf"), F.col("path"))).collect()
    root, want = forest(rows)
    assert len(got) == len(rows) and {r.root for r in got} == {r.back for r in got} == {root}
    assert all((r.subroot, [tuple(s) for s in r.path]) == want[r.i] and r.digest == 7 for r in got)


def test_no_rows_give_no_proofs(spark):
    assert hash_tree.prove_rows(spark.createDataFrame([], "source string, doc_id long, leaf string"), "source", ["doc_id"]).count() == 0


def test_document_proofs_equal_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: digest(*map(part, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    root, proofs = forest([(r.source, r.doc_id, leaf(r, r.text)) for r in docs])
    want = set()
    for i, r in enumerate(docs):
        text = r.text.translate({c: c + 32 for c in range(65, 91)}) if r.text and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 else r.text
        subroot, path = proofs[i]
        node = leaf(r, text)
        for before, after in path:
            node = digest(before, node, after)
        want.add((r.doc_id, leaf(r, r.text), subroot, root, digest(*(a + b for a, b in path)), node, node == root))
    got = jobs.document_proofs(spark, folder).collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == want and len({r.verified for r in got}) == 2


def negatives(ids, labels, vectors, anchors, positives=5, count=3):
    out = set()
    for i in anchors:
        scores = [sum(a * b for a, b in zip(vectors[i], v)) for v in vectors]
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out |= {(ids[i], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(fits[:count], 1)}
    return out


@pytest.mark.parametrize("block,group", [(8192, 2048), (40, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, group):
    monkeypatch.setattr(sign_codes, "BLOCK_ROWS", block)
    monkeypatch.setattr(sign_codes, "GROUP_ROWS", group)
    pick = np.random.default_rng(5)
    centres = pick.normal(0, 60, (4, 20))
    vectors = [[int(x) for x in centres[i % 4] * (i % 3) + pick.normal(0, 40, 20)] for i in range(300)]
    vectors += [vectors[0]] * 30 + [[0] * 20, [5], []]  # repeats, a zero vector and short ones
    labels = ["c" if i < 100 else f"l{i % 5}" for i in range(len(vectors))]
    rows = [(i, label, v, 0) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(None, "c", [1], 0), (900, None, [1] * 20, 0), (901, "c", None, 0), (902, "c", [1, None], 0), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label string, vector array<long>, block long")
    got = sign_codes.mine_hard_negatives(frame, F.col("vec_id") % 7 == 0)
    want = negatives(list(range(len(vectors))), labels, [v + [0] * (20 - len(v)) for v in vectors], range(0, len(vectors), 7))
    found = list(map(tuple, got.collect()))
    assert len(found) == len(want) and set(found) == want and len(want) > 100


def test_hard_negatives_of_the_odd_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [r for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
            if r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    labels = [(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in rows]
    vectors = [[int(np.floor(256 * x)) for x in r.embedding] for r in rows]
    want = negatives([r.vec_id for r in rows], labels, vectors, [i for i, r in enumerate(rows) if r.vec_id % 50 == 0])
    assert set(map(tuple, jobs.hard_negatives(spark, folder).collect())) == want and want


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert sign_codes.mine_hard_negatives(empty, F.col("vec_id") > 0).count() == 0


def without_repeats(texts, length):
    """Per text its size, the bytes that are left and the number of gaps."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append((len(b), bytes(x for x, g in zip(b, gone) if not g), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))))
    return out


@pytest.mark.parametrize("length", [20, 200])
def test_repeated_bytes_equal_brute_force(spark, length):
    pick = random.Random(length)
    text = lambda n: "".join(pick.choices("abcdé \n", k=n))
    shared = [text(length + extra) for extra in (-1, 0, 1, 90, 900)]
    rows = [text(pick.randint(0, 300)) + pick.choice(shared) + text(pick.randint(0, 300)) for _ in range(60)]
    rows += ["a" * 1000, "ab" * 300, None, "", "x", rows[0], "é" * 400, text(30_000) + shared[4][50:]]
    frame = spark.createDataFrame([(None if i % 9 == 0 else i // 2, t, i, "x") for i, t in enumerate(rows)], "doc_id long, text string, i long, kept string")
    got = {r.i: r for r in byte_buckets.drop_repeated_bytes(frame.repartition(5), length).collect()}
    want = without_repeats(rows, length)
    assert [(got[i].n_bytes, bytes(got[i].kept), got[i].n_spans) for i in range(len(rows))] == want
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in got.values())


def test_repeated_bytes_of_the_odd_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    want = {(r.doc_id, size, size - len(kept), gaps, hashlib.sha256(kept).hexdigest()) for r, (size, kept, gaps) in zip(docs, without_repeats([r.text for r in docs], 200))}
    assert set(map(tuple, jobs.repeated_byte_removal(spark, folder).collect())) == want


def test_no_texts_have_no_repeats(spark):
    assert byte_buckets.drop_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    from tapekit.llm.language_bits import fit_languages, language_of
    pick = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{i:02}": ["".join(pick.choices(letters, k=6)) for _ in range(12)] for i in range(80)}
    rows = [(" ".join(pick.choices(own, k=40)), lang, "x") for lang, own in words.items() for _ in range(4)]
    texts = spark.createDataFrame(rows, "text string, lang string, last string")
    filters = fit_languages(texts)
    found = texts.select("lang", language_of(F.col("text"), filters)["lang"].alias("found")).collect()
    assert len(filters.languages) == 80 and all(r.lang == r.found for r in found)


def test_few_equal_texts_share_a_shard(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    shards = {}
    for r in jobs.even_shards(spark, folder).join(spark.read.parquet(os.path.join(folder, "documents.parquet")), "doc_id").where("text IS NOT NULL").collect():
        shards.setdefault(r.text, []).append(r.shard)
    assert any(len(s) > 1 for s in shards.values()) and all(len(set(s)) == 1 for s in shards.values() if len(s) <= 4)


def test_restored_texts_are_compared_one_by_one():
    import pyarrow as pa

    from tapekit.llm.packed_text import Block
    from tapekit.llm.piece_lattice import _restored
    decoded = ["_abc", "_abX", "", "_ab", "_é"]
    data = np.frombuffer("".join(decoded).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in decoded)])
    assert _restored(Block(pa.array(["abc", "abc", "", "abc", "é"])), data, bounds).tolist() == [True, False, True, False, True]
