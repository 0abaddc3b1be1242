"""Fill-in-the-middle samples: a document cut in three and put in another order.

Documents are cut between tokens into a prefix, a middle and a suffix, and the
middle goes last, so that a model trained left to right learns to fill gaps. A
document travels as pieces of bounded size, each keyed by its place in the
output. One exchange by document and a sort inside the partitions bring the
pieces into output order, where they stream past one at a time. Sorting the same
partitions once more, by the order read from the output's own marks, gives the
original text back without a second exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, id_and_text

#: The marks before prefix, middle and suffix, in the order of the original text.
MARKS = (b"<P>", b"<M>", b"<S>")
#: Order of the three sections in the output of each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Most bytes of text in a piece.
PIECE_BYTES = 1 << 16

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_DOCUMENT = "doc_id bigint, key bigint"
_SHAPE = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


def unit_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the ASCII white space before it, or
    white space at the end of the text."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    last_of_word = ~space
    last_of_word[:-1] &= space[1:]
    ends = np.flatnonzero(last_of_word) + 1
    return np.append(ends, len(text)) if len(text) and space[-1] else ends


def _chunks(text: bytes, ends: np.ndarray, start: int, stop: int) -> Iterator[bytes]:
    """``text[start:stop]`` in pieces that hold whole tokens, unless one token is
    larger than a piece."""
    while start < stop:
        end = min(start + PIECE_BYTES, stop)
        if end < stop:
            whole = ends[np.searchsorted(ends, end, "right") - 1] if ends[0] <= end else 0
            end = int(whole) if whole > start else end
        yield text[start:end]
        start = end


def cut(doc_id: int | None, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple[tuple, list[bytes]]:
    """A document's shape (n, form, prefix_chars, middle_chars) and its output in
    pieces."""
    ends = unit_ends(text)
    n = len(ends)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    a, b, chance, order = (int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))
    if not text or chance % 100 >= percent or any(mark in text for mark in MARKS):
        return (n, "plain", None, None), list(_chunks(text, ends, 0, len(text))) or [b""]
    form = "spm" if order % 100 < suffix_first else "psm"
    places = [0, *(int(ends[k - 1]) if k else 0 for k in sorted((a % (n + 1), b % (n + 1)))), len(text)]
    pieces = []
    for section in ORDERS[form]:
        first, *rest = list(_chunks(text, ends, places[section], places[section + 1])) or [b""]
        pieces += [MARKS[section] + first, *rest]
    chars = [len(text[places[k]:places[k + 1]].decode(errors="replace")) for k in (0, 1)]
    return (n, form, *chars), pieces


def pieces(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The output of every document as rows (doc_id, key, at, n, form,
    prefix_chars, middle_chars, piece) in order of ``at``, a document's rows all
    in one partition.

    ``percent`` of the documents are cut, ``suffix_first`` percent of those into
    the form suffix, prefix, middle (``spm``) and the rest into prefix, suffix,
    middle (``psm``). Others stay ``plain``, as do empty and null texts and texts
    that hold a mark. The choice hangs on the seed and the id alone; rows without
    an id share one choice. ``key`` tells texts of one id apart; rows equal in
    both follow each other piece by piece.
    """
    def emit(batches):
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                shape, parts = cut(doc_id, text, seed, percent, suffix_first)
                rows += [(doc_id, key, at, *shape, part) for at, part in enumerate(parts)]
            yield from _record(rows, schema)

    schema = f"{_DOCUMENT}, at bigint, {_SHAPE}, piece binary"
    texts = id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary"))
    return texts.mapInArrow(emit, schema).repartition("doc_id", "key").sortWithinPartitions("doc_id", "key", "at")


def transformed(pieces: DataFrame) -> DataFrame:
    """Rows (doc_id, form, text) with each document's output in one text."""
    def join(rows):
        for (doc_id, _), parts in groupby(rows, lambda r: r[:2]):
            held = []
            for row, times in _distinct(parts):
                held.append(row[-1])
            yield from repeat((doc_id, row[4], b"".join(held)), times)
    out = "doc_id bigint, form string, text binary"
    return pieces.mapInArrow(_streamed(join, out), out).withColumn("text", F.col("text").cast("string"))


def digests(pieces: DataFrame) -> DataFrame:
    """Rows (doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256): digests of each document's output and of the text restored
    from it. Neither is ever held whole."""
    def arrange(rows):
        """Gives each piece its place in the original text, read off the marks,
        and ends with the output's digest."""
        for (doc_id, key), parts in groupby(rows, lambda r: r[:2]):
            digest, section = sha256(), 0
            for (_, _, at, *shape, piece), times in _distinct(parts):
                digest.update(piece)
                if shape[1] != "plain" and piece[:3] in MARKS:
                    section, piece = MARKS.index(piece[:3]), piece[3:]
                yield doc_id, key, section, at, None, None, None, None, piece
            yield from repeat((doc_id, key, len(MARKS), 0, *shape, digest.hexdigest().encode()), times)

    def restore(rows):
        for (doc_id, _), parts in groupby(rows, lambda r: r[:2]):
            digest = sha256()
            for _, _, section, _, *shape, piece in parts:
                if section < len(MARKS):
                    digest.update(piece)
                else:
                    yield doc_id, *shape, piece.decode(), digest.hexdigest()

    placed = f"{_DOCUMENT}, section bigint, at bigint, {_SHAPE}, piece binary"
    out = f"doc_id bigint, {_SHAPE}, output_sha256 string, restored_sha256 string"
    return pieces.mapInArrow(_streamed(arrange, placed), placed) \
        .sortWithinPartitions("doc_id", "key", "section", "at").mapInArrow(_streamed(restore, out), out)


def _distinct(parts: Iterable[tuple]) -> Iterator[tuple[tuple, int]]:
    """A document's pieces, each once, with the number of its copies."""
    return ((next(same), 1 + sum(1 for _ in same)) for _, same in groupby(parts, lambda r: r[2]))


def _streamed(work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> Callable:
    """``work`` from rows to rows as a function of Arrow batches, holding a few
    megabytes at a time."""
    def run(batches):
        held, size = [], 0
        for row in work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            held.append(row)
            size += 100 + len(row[-1])
            if size > 1 << 23:
                yield from _record(held, schema)
                held, size = [], 0
        yield from _record(held, schema)
    return run


def _record(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(part.split() for part in schema.split(", ")))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names)


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with digests of its output and of the text
    restored from it."""
    return digests(pieces(documents(spark, root)))
