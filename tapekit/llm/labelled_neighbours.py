"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapekit.llm.packed_text import NOT_WORD, Block, blocks, span_hashes, words
from tapekit.session import stage

DOC_BLOCK = 64


def _term_counts(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term index, occurrences) of the known terms of every text."""
    starts, ends, bounds = words(block.lower(), NOT_WORD)
    hashes = span_hashes(block, starts, ends)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = np.flatnonzero(terms[at] == hashes)
    pair, count = np.unique((np.searchsorted(bounds, known, "right") - 1) * len(terms) + at[known], return_counts=True)
    return pair // len(terms), pair % len(terms), count


@dataclass(frozen=True)
class ExampleIndex:
    """Postings of the labelled examples by term, in blocks of examples with the highest weight of each.

    ``first[t, b]`` is where the postings of term ``t`` in block ``b`` start
    and ``most[t, b]`` their highest weight, so ``most`` bounds the cosine of a
    text with all examples of a block.
    """

    terms: np.ndarray
    idf: np.ndarray
    examples: np.ndarray
    votes: np.ndarray
    toxic: np.ndarray
    first: np.ndarray
    posted: np.ndarray
    weights: np.ndarray
    most: np.ndarray
    prior: float
    without: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` examples with the highest cosine, and the cosines; blocks that can't hold one are skipped."""
        bounds = weights @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        best, at, done = np.zeros(0), np.zeros(0, np.int64), 0
        width = 4
        while done < len(order) and bounds[order[done]] > (best[-1] if len(best) == count else 0.0):
            some = np.sort(order[done : done + width])
            lo, hi = self.first[terms[:, None], some].ravel(), self.first[terms[:, None], some + 1].ravel()
            size = hi - lo
            spot = np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())
            value = np.repeat(np.repeat(weights, len(some)), size) * self.weights[spot]
            slot = np.repeat(np.tile(np.arange(len(some)), len(terms)), size) * DOC_BLOCK + self.posted[spot] % DOC_BLOCK
            cosine = np.bincount(slot, value, len(some) * DOC_BLOCK)
            hit = np.flatnonzero(cosine > 0)
            best, at = np.concatenate([best, cosine[hit]]), np.concatenate([at, some[hit // DOC_BLOCK] * DOC_BLOCK + hit % DOC_BLOCK])
            top = np.lexsort((at, -best))[:count]
            best, at, done, width = best[top], at[top], done + width, width * 2
        return at, best

    def score(self, block: Block, count: int, smoothing: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """The toxic share of the votes per text, and the ids of the three nearest examples."""
        row, term, times = _term_counts(block, self.terms)
        weight = (1 + np.log(times)) * self.idf[term]
        norm = np.sqrt(np.bincount(row, weight**2, len(block.bounds) - 1))
        scores, evidence = np.full(len(norm), self.without), [np.zeros(0, np.int64)] * len(norm)
        bounds = np.searchsorted(row, np.arange(len(norm) + 1))
        seen: dict[bytes, tuple[float, np.ndarray]] = {}
        for i in np.flatnonzero(norm > 0):
            own = slice(bounds[i], bounds[i + 1])
            key = term[own].tobytes() + times[own].tobytes()
            if key not in seen:
                at, cosine = self.nearest(term[own], weight[own] / norm[i], count)
                votes = cosine * self.votes[at]
                seen[key] = ((votes @ self.toxic[at] + smoothing * self.prior) / (votes.sum() + smoothing), self.examples[at[:3]])
            scores[i], evidence[i] = seen[key]
        return np.clip(scores, 0, 1), evidence


def fit_examples(docs: DataFrame, labels: DataFrame, sample: int = 2000, n_terms: int = 4096, evidence: float = 30.0) -> ExampleIndex:
    """Index labelled examples by the terms that tell the labels apart.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic`` (1 or 0);
    rows with nulls are left out. At most ``sample`` examples per label are
    indexed, those with the smallest hash of their id, and their votes count
    for the documents they stand for. Up to ``n_terms`` terms are kept, those
    with a chi-square statistic above ``evidence``; their document frequencies
    are counted over all of ``docs``.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = dict(marked.groupBy("toxic").count().collect())
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = marked.withColumn("number", F.row_number().over(order)).where(F.col("number") <= sample).drop("number")
    texts = stage(docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text"), "labelled-texts")

    def document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch, "text"):
                starts, ends, bounds = words(block.lower(), NOT_WORD)
                row = np.repeat(np.arange(len(rows)), np.diff(bounds))
                hashes = span_hashes(block, starts, ends)
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(hashes, prepend=np.uint64(0)) != 0))
                label = rows.column(0).to_numpy(zero_copy_only=False)[row[new]]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(label)], ["term", "toxic"])

    n = {label: max(1, min(size, sample)) for label, size in {0: 0, 1: 0, **sizes}.items()}
    counts = texts.select("toxic", "text").mapInArrow(document_terms, "term long, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a + b >= 3")
    a, b, c, d = F.col("a"), F.col("b"), F.lit(n[1]) - F.col("a"), F.lit(n[0]) - F.col("b")
    square = (a * d - b * c) ** 2 * float(n[0] + n[1]) / ((a + b) * F.greatest(c + d, F.lit(1)) * float(n[0]) * float(n[1]))
    terms = np.sort(counts.withColumn("square", square).where(F.col("square") >= evidence).orderBy(F.desc("square"), "term").limit(n_terms).select(
        "term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))
    terms = terms if len(terms) else np.zeros(1, np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros(len(sent.value), np.int64), 0
        for batch in batches:
            for rows, block in blocks(batch, "text"):
                total += np.bincount(_term_counts(block, sent.value)[1], minlength=len(total))
                size += len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(size, total))], ["at", "n"])

    held = docs.select("text").mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").toPandas()["n"].to_numpy(np.int64)
    idf = np.log((1 + held[0]) / (1 + held[1:])) + 1 if len(held) else np.ones(len(terms))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch, "text"):
                row, term, times = _term_counts(block, sent.value)
                bounds = np.searchsorted(row, np.arange(len(rows) + 1))
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x.astype(np.int64))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *lists], ["doc_id", "toxic", "terms", "times"])

    found = texts.select(F.col("doc_id").cast("long"), "toxic", "text").mapInArrow(
        postings, "doc_id long, toxic int, terms array<long>, times array<long>").toPandas().sort_values("doc_id", ignore_index=True)
    return _assemble(found, terms, idf, {label: sizes.get(label, 0) / n[label] for label in (0, 1)})


def _assemble(found, terms: np.ndarray, idf: np.ndarray, stands_for: dict[int, float]) -> ExampleIndex:
    toxic = found["toxic"].to_numpy(np.float64)
    votes = np.where(toxic == 1, stands_for[1], stands_for[0])
    filled = np.array([len(x) > 0 for x in found["terms"]], bool)
    share = lambda chosen: float((votes * toxic)[chosen].sum() / max(votes[chosen].sum(), 1e-9))
    prior = share(slice(None))
    without = (share(~filled) * (~filled).sum() + prior) / ((~filled).sum() + 1)
    found, votes, toxic = found[filled], votes[filled], toxic[filled]
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found["terms"]]).astype(np.int64)
    term = np.concatenate([*found["terms"], np.zeros(0, np.int64)]).astype(np.int64)
    weight = (1 + np.log(np.concatenate([*found["times"], np.zeros(0)]).astype(np.float64))) * idf[term]
    weight /= np.sqrt(np.bincount(doc, weight**2, len(found)))[doc]
    order = np.lexsort((doc, term))
    doc, term, weight = doc[order], term[order], weight[order]
    n_blocks = -(-len(found) // DOC_BLOCK)
    cell = term * (n_blocks + 1) + doc // DOC_BLOCK
    first = np.searchsorted(cell, np.arange(len(terms) * (n_blocks + 1))).reshape(len(terms), -1)
    most = np.zeros((len(terms), n_blocks))
    np.maximum.at(most, (term, doc // DOC_BLOCK), weight)
    return ExampleIndex(terms, idf, found["doc_id"].to_numpy(np.int64), votes, toxic, first, doc, weight, most, prior, without)


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 50, smoothing: float = 1.0) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, score, evidence``.

    ``score`` is the share of toxic labels among the ``neighbours`` nearest
    examples, weighted by cosine and by the documents an example stands for,
    and drawn slightly towards the overall share. ``evidence`` lists the ids of
    the three nearest. A text that shares no term with the index, a null or an
    empty one gets the share among such examples and no evidence. Equal cosines
    go by ``doc_id``; other columns are ignored; repeated rows score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch, "text"):
                scores, evidence = sent.value.score(block, neighbours, smoothing)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, evidence array<long>")
