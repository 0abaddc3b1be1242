"""Finds passages of a benchmark in documents, also with small changes.

An item that occurs with at most k edits, cut into k + 1 pieces, has at least
one piece that occurs unchanged. All items' pieces are therefore searched at
once, and only around a piece that is found is the whole item compared, by
Myers' bit-parallel edit distance. Short items must occur unchanged and as whole
words, since any of them could be part of longer words by chance. Texts and items
are compared in lower case with single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, keyed_rows, keyed_texts, map_batches
from meteoframe.session import stored

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Shorter items count only where they occur unchanged between word boundaries.
EDIT_CHARS = 20
#: Characters of items that one pass over the documents searches.
BLOCK_CHARS = 8_000_000

#: Unicode's word boundary, which also parts the words of scripts without spaces.
_BOUNDARY = regex.compile(r"\b", regex.WORD | regex.V1)


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str, limit: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and where the
    first such part ends; None above ``limit``."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << size - 1
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, size, None
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = ((equal & up) + up ^ up | equal | down) & full
        more, fewer = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(more & top) - bool(fewer & top)
        more, fewer = more << 1 & full, fewer << 1 & full
        up, down = (fewer | ~(diagonal | more)) & full, more & diagonal
        if distance <= limit:
            best, limit = (distance, end), distance - 1
            if limit < 0:
                break
    return best


class ItemSearch:
    """Searches many texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items = [(item, text, int(error_rate * len(text)) if len(text) >= EDIT_CHARS else 0) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, (len(piece), where))
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, edits, end) of the best match of each item in ``text``."""
        if not len(self.pieces):
            return
        starts: dict[int, list[int]] = {}
        whole: set[int] = set()
        for end, (size, where) in self.pieces.iter(text):
            for n, at in where:
                item, pattern, _ = self.items[n]
                if len(pattern) >= EDIT_CHARS:
                    starts.setdefault(n, []).append(end + 1 - size - at)
                elif n not in whole and _BOUNDARY.match(text, end + 1 - size) and _BOUNDARY.match(text, end + 1):
                    whole.add(n)
                    yield item, 0, end + 1
        for n, places in starts.items():
            item, pattern, edits = self.items[n]
            best, reach = None, -1
            for start in sorted(places):
                low, high = max(0, start - edits), start + len(pattern) + edits
                if high <= reach:
                    continue
                # Places next to each other share one comparison.
                high, reach = high + edits, high + edits
                found = best_match(pattern, text[low:high], edits if best is None else best[0] - 1)
                if found:
                    best = found[0], low + found[1]
                    if not best[0]:
                        break
            if best:
                yield item, *best


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, edits, end_char): every benchmark item that a
    document holds, with the fewest edits and the match's end in the normalized
    text. Documents without any have no row.

    ``benchmark`` has item_id and text. It is read in blocks of bounded size,
    each searched in one pass over the documents, which are not shuffled. Null
    and empty items match nothing.
    """
    return _found(docs, benchmark, error_rate, id_col, text_col).drop("key")


def _found(docs: DataFrame, benchmark: DataFrame, error_rate: float, id_col: str, text_col: str) -> DataFrame:
    """``contaminated`` with the ``key`` of the row that holds the item."""
    def search(items):
        def make():
            block = ItemSearch(items, error_rate)

            def work(ids, keys, texts):
                rows = [(i, key, *hit) for i, key, text in zip(ids, keys, texts) for hit in block.find(normal(text))]
                return zip(*rows) if rows else ([],) * 5
            return work
        return map_batches(keyed_texts(docs, id_col, text_col), make, "doc_id bigint, key bigint, item_id bigint, edits int, end_char bigint")

    blocks, found = _blocks(benchmark), []
    items = next(blocks, [])
    for following in blocks:
        # Searched at once, so that the driver need not keep all blocks for later.
        found.append(stored(search(items)))
        items = following
    found.append(search(items))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item. Rows without an id or
    that repeat one are judged one by one."""
    leaks = _found(docs, benchmark, error_rate, id_col, text_col).select(F.struct("doc_id", "key").alias("at")).distinct()
    return keyed_rows(docs, id_col, text_col).join(leaks, "at", "left_anti").select("row.*")


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("bigint"), "text").dropna(subset=["text"]).toLocalIterator():
        text = normal(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def contaminated_job(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contaminated(documents(spark, root), benchmark(spark, root))
