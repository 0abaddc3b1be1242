"""Packs documents' tokens into training sequences of fixed length.

Bounded-space online best-fit: documents come in a stream, a fixed number of
sequences stays open, and each piece goes where it leaves the least space. If
it fits nowhere a new sequence opens, and when too many are open the fullest
closes. Partitions are packed side by side, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meteoframe.llm.encoding import tokenizer_path, word_encoder
from meteoframe.llm.texts import documents, id_and_text, map_batches

LENGTH = 2048
OPEN_BINS = 512
END_ID = 0


class OpenBins:
    """Open sequences, found by their free space through one integer whose bit
    n says whether a sequence with n free places is open."""

    def __init__(self, length: int = LENGTH, most: int = OPEN_BINS, first_id: int = 0):
        self.length, self.most, self.next_id = length, most, first_id
        self.bits, self.count = 0, 0
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _put(self, free: int, bin_id: int) -> None:
        self.bins[free].append(bin_id)
        self.bits |= 1 << free
        self.count += 1

    def _take(self, free: int) -> int:
        bin_id = self.bins[free].pop()
        if not self.bins[free]:
            self.bits ^= 1 << free
        self.count -= 1
        return bin_id

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``length`` tokens."""
        fitting = self.bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(free)
        else:
            free, bin_id = self.length, self.next_id
            self.next_id += 1
        if free > size:
            if self.count == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self._put(free - size, bin_id)
        return bin_id, self.length - free


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, open_bins: int = OPEN_BINS,
         end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document, with its ids and its place.

    A document is its ids and ``end_id``. Only documents longer than ``length``
    are cut, into full pieces and a last one. ``sequence_id`` and ``offset``
    place a piece; a sequence's pieces leave no gap. An empty text is one piece
    that holds ``end_id`` alone.
    """
    path = tokenizer_path(tokenizer)

    def make():
        encoder = word_encoder(path)
        bins = OpenBins(length, open_bins, TaskContext.get().partitionId() << 40)

        def work(doc_ids, texts):
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((doc_id, piece, start, len(part), crc32(part.tobytes()), *bins.place(len(part)), part.tobytes()))
            return zip(*rows)
        return work
    return map_batches(id_and_text(docs, id_col, text_col), make, "doc_id bigint, piece int, start bigint, length bigint, "
                       "ids_crc32 bigint, sequence_id bigint, offset bigint, ids binary")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's pieces lie in the training sequences."""
    return pack(documents(spark, root)).drop("ids")
