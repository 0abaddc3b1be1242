"""Language identification: multinomial naive Bayes over hashed character
n-grams, trained on labelled documents and scored in batches."""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, fold, map_batches

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_PRIMES = (2654435761, 2246822519, 3266489917)
_SLICE = 1 << 20


@cache
def _lower_letters() -> np.ndarray:
    """Lower-case code point of each letter of the basic plane, a space for
    anything else."""
    # The lower case of a few letters has a second, combining code point.
    lower = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(1 << 16)]
    return np.array(lower, np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Hash buckets of the text's letter n-grams, repeats included; none if the
    text has no letter. Anything between letters counts as one space."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    letters = _lower_letters()[np.minimum(points, (1 << 16) - 1)] if len(points) else points
    astral = points >= 1 << 16
    if astral.any():
        letters[astral] = [p if chr(p).isalpha() else 32 for p in points[astral].tolist()]
    blank = letters == 32
    if blank.all():
        return np.zeros(0, np.int64)
    letters = letters[~(blank & np.roll(blank, 1))]
    out = []
    for order in ORDERS:
        n = len(letters) - order + 1
        if n > 0:
            h = np.full(n, order * 0x9E3779B9 & 0xFFFFFFFF, np.uint32)
            for k in range(order):
                h = (h ^ letters[k:k + n]) * np.uint32(_PRIMES[k])
            out.append(h >> np.uint32(32 - 14))
    return np.concatenate(out).astype(np.int64)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (bucket x language).

    N-grams are counted within tasks and summed over all documents with a
    language; the counts that reach the driver are at most BUCKETS for each
    language. Documents weigh by their length, languages equally.
    """
    def count(batches):
        import pyarrow as pa

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if lang not in sums:
                    sums[lang] = np.zeros(BUCKETS, np.int64)
                for k in range(0, len(text), _SLICE):
                    sums[lang] += np.bincount(ngrams(text[k:k + _SLICE]), minlength=BUCKETS)
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])

    labelled = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].cast("string").alias("text")).dropna()
    rows = labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[rows["bucket"].to_numpy(int), [langs.index(x) for x in rows["lang"]]] += rows["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(0)).astype(np.float32)


def log_likelihoods(texts: list[str | None], logs: np.ndarray) -> np.ndarray:
    """Each text's log-likelihood under each language: the sparse matrix of
    n-gram counts by text times ``logs``, about a million n-grams at a time."""
    totals, held, size = np.zeros((len(texts), logs.shape[1])), [], 0

    def add():
        rows, found = zip(*held)
        starts = np.cumsum([0, *map(len, found[:-1])])
        np.add.at(totals, list(rows), np.add.reduceat(logs[np.concatenate(found)], starts, dtype=np.float64))

    for row, text in enumerate(texts):
        for k in range(0, len(text or ""), _SLICE):
            if len(found := ngrams(text[k:k + _SLICE])):
                held.append((row, found))
                size += len(found)
            if size >= _SLICE:
                add()
                held, size = [], 0
    if held:
        add()
    return totals


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, lang_pred, score): the likeliest language and its share of
    the probability. A null text or one without letters gets "und" and 0."""
    langs, logs = model

    def likeliest(total):
        if not total.any():
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return langs[best], float(1 / np.exp(total - total[best]).sum())

    def work(ids, texts):
        found = [likeliest(total) for total in log_likelihoods(texts, logs)]
        return ids, [lang for lang, _ in found], [score for _, score in found]
    return map_batches(docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text")),
                       lambda: work, "doc_id bigint, lang_pred string, score double")


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three of four documents."""
    docs = documents(spark, root)
    model = train(docs.where(fold(docs.doc_id, 4) != 2))
    return predict(docs, model).select("doc_id", fold(F.col("doc_id"), 4).eqNullSafe(2).alias("held_out"), "lang_pred", "score")
