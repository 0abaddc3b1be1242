"""Toxicity scores by a factorization machine over hashed terms.

A linear model adds up one weight for each term. The factorization machine also
gives every term a short vector, and the product of two vectors scores the pair,
so that an insult next to a mention of a group can weigh more than both alone.
Terms are words and word beginnings, the latter for inflected forms, hashed into
a fixed number of buckets. All of them take part. How strongly one enters a text's
score grows with the evidence for it in the labelled documents, so that thousands
of neutral words do not make a long document drift.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, fold, id_and_text, labelled_sample, labels, map_batches

#: Lengths of the word beginnings that are terms too.
BEGINNINGS = (3, 4, 5, 6, 7)
BUCKET_BITS = 18
FACTORS = 4
#: Labelled documents of each class that the model is fitted to, at most.
PER_CLASS = 6_000
#: G statistic at which a term enters with a quarter of its full strength.
EVIDENCE = 20.0
#: Least strength of vectors, so that terms which tell nothing alone can still
#: tell something together.
LEAST_VECTOR = 0.03
TOXIC = 0.7

_TRIM = re.compile(r"^[\W_]+|[\W_]+$")
_MEMO_WORDS = 300_000


@lru_cache(_MEMO_WORDS)
def _word_terms(word: str) -> bytes:
    """Buckets of a word and its beginnings, without outer punctuation."""
    word = _TRIM.sub("", word)
    terms = [word, *("^" + word[:n] for n in BEGINNINGS if n <= len(word))] if word else []
    return np.array([crc32(t.encode()) >> 32 - BUCKET_BITS for t in terms], "<i4").tobytes()


def terms(text: str) -> np.ndarray:
    """The distinct buckets of the terms in a text."""
    return np.unique(np.frombuffer(b"".join(map(_word_terms, set(text.lower().split()))), "<i4"))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class FactorizationMachine:
    """Chance of label 1 from the set of terms in a text. ``rows`` holds each
    bucket's weight and vector."""

    def __init__(self, bias: float, rows: np.ndarray):
        self.bias, self.rows = bias, rows

    def score(self, present: np.ndarray) -> float:
        rows = self.rows[present]
        linear, *summed = rows.sum(0, dtype=float)
        pairs = 0.5 * (np.square(summed).sum() - np.square(rows[:, 1:], dtype=float).sum())
        return float(_sigmoid(self.bias + linear + pairs))


def strengths(present: np.ndarray, marks: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How strongly each bucket's weight and vector enter, from near 0 to 1, by the
    G statistic of its documents' labels. ``present`` and ``marks`` hold bucket and label of each
    term in each document, ``classes`` the number of documents of each label."""
    found = np.stack([np.bincount(present[marks == c], minlength=1 << BUCKET_BITS) for c in (0, 1)]).astype(float)
    share, evidence = found.sum(0) / max(1, classes.sum()), np.zeros(1 << BUCKET_BITS)
    for seen, size in zip(found, classes):
        for part, expected in ((seen, size * share), (size - seen, size * (1 - share))):
            evidence += 2 * part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, expected, 1))
    strength = (evidence / (evidence + EVIDENCE)) ** 2 + 1e-3
    return np.stack([strength, *[np.maximum(strength, LEAST_VECTOR)] * FACTORS], 1).astype(np.float32)


def fit(documents: list[np.ndarray], marks: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fits the machine to the documents' terms and labels by AdaGrad on the
    weighted log loss."""
    kept = [k for k, d in enumerate(documents) if len(d)]
    documents, marks = [documents[k] for k in kept], marks[kept].astype(np.float32)
    random = np.random.default_rng(seed)
    model = np.hstack([np.zeros((1 << BUCKET_BITS, 1)), random.normal(0, 0.01, (1 << BUCKET_BITS, FACTORS))]).astype(np.float32)
    if not documents:
        return FactorizationMachine(0.0, np.zeros_like(model))
    sizes = np.array([len(d) for d in documents])
    strength = strengths(np.concatenate(documents), np.repeat(marks, sizes), np.array([(marks == c).sum() for c in (0, 1)]))
    share = np.clip(marks.mean(), 0.01, 0.99)
    importance = np.where(marks == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    bias, bias_sum, squares = 0.0, 1e-8, np.full_like(model, 1e-8)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(marks)), max(1, len(marks) // 256)):
            present, n = np.concatenate([documents[k] for k in part]), sizes[part]
            entered = model[present] * strength[present]
            starts = np.cumsum(n) - n
            summed = np.add.reduceat(entered, starts)
            out = bias + summed[:, 0] + 0.5 * (summed[:, 1:] ** 2 - np.add.reduceat(entered[:, 1:] ** 2, starts)).sum(1)
            error = (_sigmoid(out) - marks[part]) * importance[part] / len(part)
            # A weight's slope is 1, a vector's the sum of the document's other vectors.
            slopes = np.repeat(summed, n, 0) - entered
            slopes[:, 0] = 1
            slopes *= np.repeat(error, n)[:, None]
            buckets, at = np.unique(present, return_inverse=True)
            slope = np.stack([np.bincount(at, s, len(buckets)) for s in slopes.T], 1).astype(np.float32) * strength[buckets]
            squares[buckets] += slope ** 2
            step = rate / np.sqrt(squares[buckets])
            model[buckets] = (model[buckets] - step * slope) * (1 - np.minimum(1, step * decay))
            bias_sum += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_sum)
    return FactorizationMachine(float(bias), model * strength)


def _terms():
    return lambda ids, texts, marks: (ids, [terms(t) for t in texts], marks)


def train(docs: DataFrame, known: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> FactorizationMachine:
    """A machine fitted to a bounded sample of the labelled documents."""
    sample = map_batches(labelled_sample(docs, known, label, per_class), _terms, "doc_id bigint, terms array<int>, label int").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    lists = [chunk for chunk in sample.column("terms").chunks if len(chunk)]
    found = [part for chunk in lists for part in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
    return fit(found, sample.column("label").to_numpy())


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, score) with score from 0 to 1, one for each row of ``docs``."""
    return map_batches(id_and_text(docs, id_col, text_col), lambda: lambda ids, texts: (ids, [model.score(terms(t)) for t in texts]),
                       "doc_id bigint, score double")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from two of three labelled ones."""
    docs, known = documents(spark, root), labels(spark, root)
    model = train(docs, known.where(fold(known.doc_id, 3) != 1))
    return score(docs, model).select("doc_id", fold(F.col("doc_id"), 3).eqNullSafe(1).alias("held_out"), "score",
                                     (F.col("score") >= TOXIC).cast("int").alias("predicted"))
