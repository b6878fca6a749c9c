"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of terms it contains: its lower-cased words and their
beginnings of four to six letters, which catch inflected forms.  Terms are
hashed into a fixed number of buckets, and the buckets that tell the classes
apart best become the model's inputs.  Besides one weight per term, the machine
learns a small vector per term whose dot products weigh pairs of terms, so a
combination can count for more or less than its parts.

The model is trained on the Spark driver from a bounded sample of labelled
documents; scoring is one pass over the texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table
from plotspark.session import ensure_importable

BUCKETS = 1 << 20
WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)


def word_terms(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    raw = word.encode()
    found = [zlib.crc32(raw) % BUCKETS]
    return found + [zlib.crc32(b"^" + word[:n].encode()) % BUCKETS for n in STEMS if len(word) >= n]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct term buckets of a whole text, ascending."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((t for w in words for t in word_terms(w)), np.int32))


@dataclass
class FactorizationMachine:
    """``bias + sum(weights) + sum over pairs of dot(factors)`` over the present terms."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> float:
        """Probability of the positive class for indexes into ``buckets``."""
        v = self.factors[present]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        z = self.bias + float(self.weights[present].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def choose_buckets(terms: list[np.ndarray], labels: np.ndarray, inputs: int, support: int = 4) -> np.ndarray:
    """The buckets whose presence changes the odds of the positive class most surely."""
    seen = [np.bincount(np.concatenate([t for t, y in zip(terms, labels) if y == k] or [np.zeros(0, np.int64)]),
                        minlength=BUCKETS) for k in (0, 1)]
    n = [max(1, int((labels == k).sum())) for k in (0, 1)]
    rates = [(s + 0.5) / (m + 1) for s, m in zip(seen, n)]
    error = np.sqrt(1 / (seen[0] + 0.5) + 1 / (seen[1] + 0.5))
    sure = np.abs(np.log(rates[1] / rates[0])) / error * np.sqrt(np.abs(rates[1] - rates[0]))
    sure[seen[0] + seen[1] < support] = 0
    best = np.argsort(-sure, kind="stable")[:inputs]
    return np.sort(best[sure[best] > 0]).astype(np.int32)


def train(terms: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, inputs: int = 1024, rank: int = 4,
          steps: int = 300, rate: float = 0.05, shrink: float = 2e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by full-batch Adam on the logistic loss; ``weights`` scales each row's part of it.

    With rows of one class only, the result scores every text with that class's rate.
    """
    if len(set(labels.tolist())) < 2:
        p = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        return FactorizationMachine(np.zeros(0, np.int32), float(np.log(p / (1 - p))),
                                    np.zeros(0, np.float32), np.zeros((0, rank), np.float32))
    buckets = choose_buckets(terms, labels, inputs)
    x = np.zeros((len(terms), len(buckets)), np.float32)
    for i, t in enumerate(terms):
        x[i, np.isin(buckets, t, assume_unique=True)] = 1
    y = labels.astype(np.float32)
    share = (weights / weights.sum()).astype(np.float32)
    rng = np.random.default_rng(seed)
    state = [np.zeros(1, np.float32), np.zeros(len(buckets), np.float32),
             rng.normal(0, 0.01, (len(buckets), rank)).astype(np.float32)]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    for step in range(1, steps + 1):
        bias, w, v = state
        xv = x @ v
        z = bias[0] + x @ w + 0.5 * ((xv ** 2).sum(1) - x @ (v ** 2).sum(1))
        g = share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        gx = x.T @ g
        grads = [np.array([g.sum()], np.float32), gx + shrink * w,
                 x.T @ (g[:, None] * xv) - gx[:, None] * v + shrink * v]
        for i, grad in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad ** 2
            move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
            state[i] = state[i] - rate * move
    return FactorizationMachine(buckets, float(state[0][0]), state[1], state[2])


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, never takes part in training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 4000, **options: float) -> FactorizationMachine:
    """Train on labelled documents that aren't held out.

    At most ``max_per_class`` rows of either class are used, chosen by a hash of
    the id; both classes count alike in the loss up to a factor of four.
    Equal texts are used once.
    """
    ensure_importable(docs.sparkSession)
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    picked = None
    for value in (0, 1):
        part = usable.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(order).limit(max_per_class)
        picked = part if picked is None else picked.unionByName(part)
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["text", "toxic"])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [text_terms(t.as_py()).astype("<i4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(packed, pa.binary())],
                                             names=["toxic", "terms"])

    rows = chosen.select(F.col("toxic").cast("int"), "text").mapInArrow(terms, "toxic int, terms binary").collect()
    y = np.array([r[0] for r in rows], np.int32)
    found = [np.frombuffer(r[1], "<i4") for r in rows]
    positive = max(1, int(y.sum()))
    weight = np.where(y == 1, min(4.0, max(1.0, (len(y) - positive) / positive)), 1.0)
    return train(found, y, weight, **options)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; NULL and empty texts get the model's base rate.

    Repeated rows score alike; other columns are ignored.
    """
    ensure_importable(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {int(b): i for i, b in enumerate(model.buckets)}
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                present: set[int] = set()
                for word in set(WORD.findall((text.as_py() or "").lower())):
                    hits = known.get(word)
                    if hits is None:
                        hits = tuple({place[t] for t in word_terms(word) if t in place})
                        if len(known) >= 1_000_000:
                            known.clear()
                        known[word] = hits
                    if hits:
                        present.update(hits)
                scores.append(model.score(np.array(sorted(present), np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, and whether it was kept out of training."""
    docs = read_corpus_table(spark, tables, "documents")
    model = fit_toxicity(docs, read_corpus_table(spark, tables, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
