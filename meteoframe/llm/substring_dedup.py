"""Removes passages that an earlier document already holds, by parsing every
document relative to all others.

Each document is cut into blocks that are looked up in an index of all
documents' blocks. Unlike the factors of relative Lempel-Ziv, they are not
extended word by word against a reference, for which a task would have to hold
all earlier texts. Blocks end where the content says so: every window of ``window`` words has an anchor, the 8-word phrase in
it with the smallest hash, and the stretch of windows that share an anchor is a
block. Equal passages have equal anchors wherever they stand, so a long copied
passage is a run of blocks that the index holds whole. Only at the ends of such
a run does a block differ although its anchor is known. There, the windows are
compared one by one.

The index holds about one entry for 20 words. No document meets another one:
an entry keeps the smallest id that has it, so passages shared by many
documents cost as much as others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, id_and_text, map_batches
from meteoframe.session import stored

WINDOW = 50
_PHRASE = 8
_SLICE = 1 << 15


def _bounds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in the words joined by one space."""
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return np.concatenate([[0], ends[:-1] + 1]), ends


def _hashes(joined: bytes, starts, ends) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[s:e]) for s, e in zip(starts.tolist(), ends.tolist())], "<u8")


def parse(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(anchor, block, first) of each block of a document: hashes of the anchor
    and of the words that its windows cover, and the first window, named by its
    first word. A block ends where the next begins."""
    if len(words) < window:
        return tuple(np.zeros(0, "<i8") for _ in range(3))
    joined, (starts, ends) = b" ".join(words), _bounds(words)
    phrases = _hashes(joined, starts[:len(words) - _PHRASE + 1], ends[_PHRASE - 1:])
    choices = np.lib.stride_tricks.sliding_window_view(phrases, window - _PHRASE + 1)
    at = np.concatenate([choices[k:k + _SLICE].argmin(1) for k in range(0, len(choices), _SLICE)]) + np.arange(len(choices))
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    blocks = _hashes(joined, starts[first], ends[last + window - 1])
    return phrases[at[first]].view("<i8"), blocks.view("<i8"), first


def _parsed(window: int):
    def make():
        def work(ids, keys, texts):
            split = [t.encode().split() for t in texts]
            return ids, keys, [len(w) for w in split], [hashlib.sha256(b" ".join(w)).hexdigest() for w in split], \
                *([x.tolist() for x in column] for column in zip(*(parse(w, window) for w in split)))
        return work
    return make


def _boundary_windows(window: int):
    """(anchor, window hash, doc_id, key, first word) of the windows to check."""
    def make():
        def work(ids, keys, texts, _runs, anchors, firsts, lasts):
            out = [[], [], [], [], []]
            for i, key, text, *blocks in zip(ids, keys, texts, anchors, firsts, lasts):
                if not blocks[0]:
                    continue
                words = text.encode().split()
                joined, (starts, ends) = b" ".join(words), _bounds(words)
                for anchor, first, last in zip(*blocks):
                    found = _hashes(joined, starts[first:last + 1], ends[first + window - 1:last + window])
                    for column, values in zip(out, ([anchor] * len(found), found.view("<i8").tolist(), [i] * len(found),
                                                    [key] * len(found), range(first, last + 1))):
                        column.extend(values)
            return out
        return work
    return make


def _cleaned(window: int):
    def make():
        def one(text, runs, found):
            words = text.encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, np.array(runs[::2] + (found or []), int), 1)
            np.add.at(edges, np.array(runs[1::2] + (found or []), int) + window, -1)
            gone = np.cumsum(edges)[:-1] > 0
            left = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
            return len(words), int(gone.sum()), hashlib.sha256(left).hexdigest(), left.decode() if gone.any() else None

        def work(ids, *columns):
            return ids, *zip(*map(one, *columns))
        return work
    return make


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept_sha256, kept), one for each row.

    A word is removed if a window of ``window`` consecutive words covers it
    whose word sequence also starts in a document with a smaller doc_id.
    Windows are judged on the input, not on what is left. ``kept`` has the rest
    of a text that lost words, its words joined by one space; it is null where
    nothing was removed. Rows that repeat an id are judged one by one. Rows
    without an id stay whole and serve as no reference.
    """
    texts = id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("text").alias("key"), "text")
    parsed = stored(map_batches(
        texts, _parsed(window), "doc_id bigint, key bigint, n_words bigint, sha string, anchor array<bigint>, "
        "block array<bigint>, first array<int>"))
    after = F.array_append(F.slice("first", F.lit(2), F.size("first")), (F.col("n_words") - window + 1).cast("int"))
    entries = parsed.where(f"doc_id is not null and n_words >= {window}").withColumn("last", F.transform(after, lambda n: n - 1)) \
        .select("doc_id", "key", F.inline(F.arrays_zip("anchor", "block", "first", "last")))

    # Aggregates are stored before they are joined: Spark splits the join of a very
    # common passage only if both sides come straight from a shuffle.
    several = stored(entries.groupBy("anchor").count().where("count > 1").select("anchor"))
    entries = stored(entries.join(several, "anchor"))
    index = entries.groupBy("anchor", "block").agg(F.min("doc_id").alias("owner"))
    differing = index.groupBy("anchor").agg((F.min("owner") < F.max("owner")).alias("differs")).where("differs")
    judged = entries.join(stored(index.join(differing, "anchor", "left")), ["anchor", "block"]) \
        .withColumn("copied", F.col("owner") < F.col("doc_id")).where("copied or differs")
    # Each list holds a part of one document's own blocks.
    listed = judged.groupBy("doc_id", "key").agg(
        F.flatten(F.collect_list(F.when(F.col("copied"), F.array("first", "last")))).alias("runs"),
        F.collect_list(F.when(~F.col("copied"), F.struct("anchor", "first", "last"))).alias("check"))
    touched = stored(texts.join(listed, ["doc_id", "key"]).select(
        "doc_id", "key", "text", "runs", F.col("check.anchor").alias("anchor"), F.col("check.first").alias("first"), F.col("check.last").alias("last")))

    windows = map_batches(touched, _boundary_windows(window), "anchor bigint, hash bigint, doc_id bigint, key bigint, first bigint")
    owners = stored(windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                    .where("owner < last").drop("last"))
    found = windows.join(owners, ["anchor", "hash"]).where("owner < doc_id") \
        .groupBy("doc_id", "key").agg(F.collect_list("first").alias("found"))
    cleaned = map_batches(touched.join(found, ["doc_id", "key"], "left").select("doc_id", "text", "runs", "found"), _cleaned(window),
                          "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
    whole = parsed.join(touched.select("doc_id", "key").distinct(), ["doc_id", "key"], "left_anti").select(
        "doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), F.col("sha").alias("kept_sha256"), F.lit(None).cast("string").alias("kept"))
    return cleaned.union(whole)


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeats(documents(spark, root)).drop("kept")
