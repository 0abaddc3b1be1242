"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every
passage is encoded from its characters and words, a gated attention weighs the
passages, and the weighted mean of their codes is scored. Junk in one part of a
long document is thereby seen, and not averaged away.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, fold, id_and_text, labelled_sample, labels, map_batches

PASSAGE_WORDS = 100
HIDDEN = 16
#: Labelled documents of each class that the model is fitted to, at most.
PER_CLASS = 4_000
GOOD = 0.7

_BYTES = 129
_DIM = _BYTES + 5


def passages(text: str) -> np.ndarray:
    """One row of features for each passage of PASSAGE_WORDS words: shares of
    the ASCII characters and of all others, word length, and shares of distinct,
    repeated and upper-case words. A text without words is one row of zeros."""
    words = text.encode().split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), _DIM), np.float32)
    for row, k in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[k:k + PASSAGE_WORDS]
        joined = b"".join(part)
        points = np.minimum(np.frombuffer(joined, np.uint8), _BYTES - 1)
        row[:_BYTES] = 5 * np.sqrt(np.bincount(points, minlength=_BYTES) / len(points))
        row[_BYTES:] = (len(joined) / len(part) / 8, len(set(part)) / len(part), sum(a == b for a, b in zip(part, part[1:])) / len(part),
                        sum(map(bytes.isupper, part)) / len(part), len(part) / PASSAGE_WORDS)
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionPool:
    """Passage encoder, gated attention and scorer, with their gradients."""

    def __init__(self, seed: int = 7):
        draw = lambda *shape: np.random.default_rng(seed + sum(shape)).normal(0, shape[0] ** -0.5, shape)
        self.p = {"w": draw(_DIM, HIDDEN), "b": np.zeros(HIDDEN), "v": draw(HIDDEN, HIDDEN), "u": draw(HIDDEN, HIDDEN) * 0.5,
                  "a": np.zeros(HIDDEN), "c": np.zeros(HIDDEN), "c0": np.zeros(1)}

    def forward(self, x: np.ndarray, starts: np.ndarray):
        """``starts`` has the first passage of each document."""
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = np.exp(np.clip((t * g) @ p["a"], -30, 30))
        share = e / np.repeat(np.add.reduceat(e, starts), sizes)
        pooled = np.add.reduceat(share[:, None] * h, starts)
        return _sigmoid(pooled @ p["c"] + p["c0"]), (sizes, h, t, g, share, pooled)

    def gradients(self, x, starts, y, importance):
        p = self.p
        chance, (sizes, h, t, g, share, pooled) = self.forward(x, starts)
        d = (chance - y) * importance / len(y)
        dz = np.repeat(d, sizes)[:, None] * p["c"]
        ds = (dz * h).sum(1)
        de = share * (ds - np.repeat(np.add.reduceat(share * ds, starts), sizes))
        dt, dg = (de[:, None] * p["a"] * g * (1 - t * t), de[:, None] * p["a"] * t * g * (1 - g))
        dh = (share[:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ de, "c": pooled.T @ d, "c0": np.array([d.sum()])}

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, rate: float = 0.01, decay: float = 1e-4) -> AttentionPool:
        """Adam on the log loss, both classes weighing the same."""
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        importance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        random, step = np.random.default_rng(7), 0
        for _ in range(epochs):
            for part in np.array_split(random.permutation(len(y)), max(1, len(y) // 64)) if len(y) else []:
                x = np.concatenate([bags[i] for i in part])
                starts = np.cumsum([0, *(len(bags[i]) for i in part[:-1])])
                step += 1
                for k, g in self.gradients(x, starts, y[part], importance[part]).items():
                    g = g + decay * self.p[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train(docs: DataFrame, known: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> AttentionPool:
    """A model fitted to a bounded sample of the labelled documents."""
    def make():
        return lambda ids, texts, marks: (ids, [passages(t).tobytes() for t in texts], marks)
    sample = labelled_sample(docs, known, label, per_class)
    rows = map_batches(sample, make, "doc_id bigint, bag binary, label bigint").toPandas().sort_values(["doc_id", "label", "bag"])
    return AttentionPool().fit([np.frombuffer(b, np.float32).reshape(-1, _DIM) for b in rows["bag"]], rows["label"].to_numpy(float))


def score(docs: DataFrame, model: AttentionPool, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, score) with score from 0 to 1, one for each row of ``docs``."""
    def make():
        def work(ids, texts):
            out = []
            for k in range(0, len(texts), 256):
                bags = [passages(t) for t in texts[k:k + 256]]
                out += model.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))[0].tolist()
            return ids, out
        return work
    return map_batches(id_and_text(docs, id_col, text_col), make, "doc_id bigint, score double")


def passage_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from three of four labelled ones."""
    docs, known = documents(spark, root), labels(spark, root)
    model = train(docs, known.where(fold(known.doc_id, 4) != 2))
    return score(docs, model).select("doc_id", fold(F.col("doc_id"), 4).eqNullSafe(2).alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))
