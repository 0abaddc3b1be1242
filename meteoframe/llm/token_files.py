"""Token ids on disk as Arrow files of equal-length sequences.

The corpus is one stream of ids in document order, cut into sequences of fixed
length. A file holds a range of documents: record batches of a fixed number of
sequences, each a fixed-size list of ids beside one of mask bits that are false
only on the padding after the file's last id. Any sequence can thus be reached
by arithmetic and read without copying. A second file lists the documents with
their places in the first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meteoframe.llm.encoding import tokenizer_path, word_encoder
from meteoframe.llm.texts import documents, id_and_text
from meteoframe.session import fresh_output
from meteoframe.storage import address as address
from meteoframe.storage import file_system

LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 1

_PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _sequences(ids: np.ndarray, filled: int, length: int) -> pa.RecordBatch:
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, np.arange(len(ids)) < filled)]
    return pa.RecordBatch.from_arrays(lists, ["ids", "mask"])


def write_file(path: str, rows: Iterator[tuple[int | None, np.ndarray]], dtype: np.dtype, length: int = LENGTH) -> tuple[int, int]:
    """Writes documents' ids to ``path`` and their places to ``path``.docs;
    returns the numbers of documents and ids. Memory holds one batch."""
    step = length * BATCH_SEQUENCES
    system, plain = file_system(path)
    schema = _sequences(np.zeros(length, dtype), 0, length).schema
    places, held, size, total, documents_seen = ([], [], []), [], 0, 0, 0
    with system.open_output_stream(plain) as a, pa.ipc.new_file(a, schema) as out, \
            system.open_output_stream(plain + ".docs") as b, pa.ipc.new_file(b, _PLACES) as index:
        for doc_id, ids in rows:
            for column, value in zip(places, (doc_id, total, len(ids))):
                column.append(value)
            held.append(ids)
            size, total, documents_seen = size + len(ids), total + len(ids), documents_seen + 1
            if size >= step:
                stream = np.concatenate(held)
                for k in range(0, size - step + 1, step):
                    out.write_batch(_sequences(stream[k:k + step], step, length))
                held, size = [stream[size - size % step:]], size % step
            if len(places[0]) == 10_000:
                index.write_batch(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in places], schema=_PLACES))
                places = ([], [], [])
        if size:
            stream = np.concatenate([*held, np.zeros(-size % length, dtype)])
            out.write_batch(_sequences(stream, size, length))
        index.write_batch(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in places], schema=_PLACES))
    return documents_seen, total


class TokenFile:
    """Random access to the ids and masks of one file."""

    def __init__(self, path: str):
        system, plain = file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        source = pa.memory_map(plain) if local else system.open_input_file(plain)
        self._file = pa.ipc.open_file(source)
        self._length = self._file.schema.field("ids").type.list_size
        self._at, self._batch = -1, None
        self._docs = pa.ipc.open_file(system.open_input_file(plain + ".docs"))

    def batch(self, k: int) -> np.ndarray:
        """Ids of the sequences in batch ``k``, one row each."""
        if k != self._at:
            ids = self._file.get_batch(k).column("ids").flatten().to_numpy()
            self._at, self._batch = k, ids.reshape(-1, self._length)
        return self._batch

    def sequence(self, n: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of sequence ``n``, both views of the file."""
        k, row = divmod(n, BATCH_SEQUENCES)
        return self.batch(k)[row], self._file.get_batch(k).column("mask")[row].values

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file's stream."""
        step, parts = self._length * BATCH_SEQUENCES, []
        while count:
            k, at = divmod(start, step)
            parts.append(self.batch(k).reshape(-1)[at:at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    def documents(self) -> Iterator[pa.RecordBatch]:
        """(doc_id, start, n_tokens) in batches."""
        return (self._docs.get_batch(k) for k in range(self._docs.num_record_batches))


def write_tokens(docs: DataFrame, out: str, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes ``docs`` under ``out`` in ascending order of doc_id and returns the
    files as rows (path, start, n_docs, n_tokens), start counting the ids in all
    files before.

    A text's ids are followed by ``end_id``; rows without an id come first, and
    rows that share one are ordered by text. Each attempt of a task writes files
    of its own, and only those of the attempt that succeeded are listed.
    """
    path = tokenizer_path(tokenizer)

    def write(batches):
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = word_encoder(path)

        def rows():
            for batch in (x for part in ([first], batches) for x in part):
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    yield doc_id, np.append(encoder.encode(text), np.array(end_id, encoder.dtype))

        name = f"{out}/{uuid.uuid4().hex}.arrow"
        n_docs, n_tokens = write_file(name, rows(), encoder.dtype, length)
        lowest = first.column(0)[0].as_py()
        yield pa.RecordBatch.from_pydict({"path": [name], "lowest": pa.array([lowest], pa.int64()), "n_docs": [n_docs], "n_tokens": [n_tokens]})

    spark = docs.sparkSession
    _make_folder(out)
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "path string, lowest bigint, n_docs bigint, n_tokens bigint").collect()  # a row a file
    start, files = 0, []
    for f in sorted(written, key=lambda f: (f.lowest is not None, f.lowest)):
        files.append((f.path, start, f.n_docs, f.n_tokens))
        start += f.n_tokens
    return spark.createDataFrame(files, "path string, start bigint, n_docs bigint, n_tokens bigint")


def _make_folder(out: str) -> None:
    system, plain = file_system(out)
    system.create_dir(plain, recursive=True)


def read_documents(files: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of the documents in ``files``,
    read from their ids on disk, one task for each file."""
    def read(batches):
        for batch in batches:
            for path, base in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                for docs in file.documents():
                    places = list(zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist()))
                    sums = [crc32(file.tokens(s, n).astype("<u4").tobytes()) for s, n in places]
                    yield pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id"), "start": pa.array([base + s for s, _ in places], pa.int64()),
                                                      "n_tokens": docs.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})
    # Spark merges small partitions unless their number is given.
    each = files.select("path", "start").repartitionByRange(max(1, files.count()), "path")
    return each.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's ids and returns what the files then hold."""
    return read_documents(write_tokens(documents(spark, root), fresh_output(spark, "tokens")))
