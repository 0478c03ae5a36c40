"""Jobs over document folders against brute force on the folder of odd tables, and what learned patterns and close words find."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapekit.llm import jobs, phrase_index, private_data

LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_repeated_lines_are_removed(spark, folder, docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held = Counter(k for _, text in docs for k in {key(line) for line in text.split("\n")})
    want = set()
    for doc_id, text in docs:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        want.add((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert set(map(tuple, jobs.repeated_line_removal(spark, folder).collect())) == want and any(r[2] for r in want)


def test_benchmark_passages_are_marked(spark, folder, docs):
    items = [(str(r.item_id), split(r.text)) for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect() if r.item_id is not None]
    windows = {}
    for item, own in items:
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(item)
    sizes, want = {len(w) for w in windows}, set()
    for doc_id, text in docs:
        own, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        want.add((doc_id, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    got = {tuple(r)[:6] for r in jobs.benchmark_passages(spark, folder).collect()}
    assert got == want and any(r[5] for r in want)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_in_fixed_formats(spark, folder, docs):
    want = set()
    for doc_id, text in docs:
        spans = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, holds)) in enumerate(FORMATS.items()) for m in re.finditer(pattern, text) if holds(m[0])]
        counts = Counter(kind for _, _, kind, _ in spans)
        want.add((doc_id, *(counts[kind] for kind in FORMATS), sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))))
    got = {tuple(r)[:6] for r in jobs.personal_data(spark, folder).collect()}
    assert got == want and any(r[1] for r in want)


def test_found_identifiers_lead_to_new_patterns(spark):
    """All addresses and codes are made up for the test."""
    long = "m1" * 60
    rows = [f"contact: user{i}@mail.example" for i in range(40)] + [f"contact: code-{i}77" for i in range(8)] + [f"{'w' * 50} badge{' ' * 50}code-{i}77" for i in range(8)]
    rows += ["badge code-new9", f"contact: {long}", "width 1234567"]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in found.select("doc_id", private_data.span_list(F.col("spans")).alias("spans")).collect()}
    assert [got[i] for i in (40, 48, 56, 57, 58)] == ["id:9:17", "id:106:114", "id:6:15", "id:9:129", ""]


def test_close_rare_words_equal_brute_force(spark):
    """Words of an item in any order among other words, often with further rare words between them."""
    item = [a + b for a in "bdfgklmn" for b in ("a", "e", "i", "o", "u")]
    pick = random.Random(3)
    texts = [" ".join(pick.choices([*item, "x"], [1] * 40 + [5], k=pick.randint(1, 40))) for _ in range(150)] + [None, ""]
    own = [(t or "").split() for t in texts]
    count = Counter(w for words in own for w in words)
    anchors = {i for start in range(len(item) - 9) for i in sorted((i for i in range(start, start + 10) if count[item[i]]), key=lambda i: (count[item[i]], i))[:2]}
    want = set()
    for k, words in enumerate(own):
        met = [(at - i, i) for at, word in enumerate(words) for i in anchors if item[i] == word]
        if any(abs(s - t) <= 5 and 1 <= abs(i - j) <= 9 for s, i in met for t, j in met):
            want.add(k)
    found = phrase_index.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.near_item_ids} == want and 5 < len(want) < 150
