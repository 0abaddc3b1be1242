"""Near-duplicate documents by SimHash and vantage-point trees.

Two 64-bit fingerprints are linked when few of their bits differ, and linked
documents form groups. Copies share a fingerprint, so the search runs over
distinct fingerprints only.

A vantage-point tree splits a metric space by distance to chosen points. Over
all 64 bits it would prune nothing: unrelated fingerprints lie 32 bits apart,
give or take 4, at the same distance from every vantage point. The search
therefore grows its trees over 16-bit segments. With a bound of 4 bits, two
linked fingerprints agree on one of the last three segments or differ by at
most one bit in the first, so each tree is searched with a radius of 0 or 1.
A tree covers all values of a segment, hence does not depend on the data, and
its leaves are the shards of the search. A fingerprint is sent to its own leaf
and to the leaves that its ball reaches over a boundary.

The leaves do not grow in number with the corpus, but each of them fills up. A
full leaf is searched with further trees, grown over the bits that it has not
been chosen by, so that a fingerprint is always compared with few others.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.components import components
from meteoframe.llm.texts import documents, id_and_text, keyed_rows, keyed_texts, map_batches
from meteoframe.session import stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = 4
_SEGMENT_BITS = 16
_LEAF_VALUES = 8
_FULL_SHARD = 1 << 15
_SMALL_GROUP = 1 << 8
_LEAST_BITS = 6
_SLICE = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit integer.

    Words are lower-cased in ASCII only. A bit is set if over half of the
    shingles' XXH64 values have it. A text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1:] or [len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(ends), _SLICE):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[k:k + _SLICE], ends[k:k + _SLICE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def _fingerprinted(shingle: int):
    """Replaces the last column, the texts, by their fingerprints."""
    def make():
        def work(*columns):
            *kept, texts = columns
            return *kept, np.array([fingerprint(t, shingle) for t in texts], "<u8").view("<i8")
        return work
    return make


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fp) with fp as a signed bigint, one for each input row."""
    return map_batches(id_and_text(docs, id_col, text_col), _fingerprinted(shingle), "doc_id bigint, fp bigint")


@cache
def segment_leaves(radius: int, bits: int = _SEGMENT_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A vantage-point tree over all values of ``bits`` bits, searched from each of them.

    Returns each value's own leaf, and the leaves that its ball of ``radius``
    reaches besides: a flat array, and for each value where its part begins.
    Of two values within the radius, only the one in the lower leaf is sent to
    the other, so that a pair meets once.
    """
    size = 1 << bits
    home, reached, leaves = np.zeros(size, np.int32), [], 0
    nodes = [(np.arange(size), np.arange(size))]
    while nodes:
        inside, queries = nodes.pop()
        if len(inside) <= _LEAF_VALUES:
            home[inside] = leaves
            met = queries[(np.bitwise_count(queries[:, None] ^ inside) <= radius).any(1)]
            reached.append((met, np.full(len(met), leaves, np.int32)))
            leaves += 1
            continue
        vantage = inside[0]
        near, asked = np.bitwise_count(inside ^ vantage), np.bitwise_count(queries ^ vantage)
        cut = min(int(np.median(near)), int(near.max()) - 1)
        # By the triangle inequality a ball meets the near side only if its
        # centre is within cut + radius, and the far side only beyond cut - radius.
        nodes.append((inside[near > cut], queries[asked + radius > cut]))
        nodes.append((inside[near <= cut], queries[asked.astype(int) - radius <= cut]))
    value, leaf = (np.concatenate(x) for x in zip(*reached))
    over = leaf > home[value]
    value, leaf = value[over], leaf[over]
    order = np.argsort(value, kind="stable")
    return home, leaf[order], np.searchsorted(value[order], np.arange(size + 1))


def _radii(max_bits: int) -> list[int]:
    """A radius for each segment, such that fingerprints within ``max_bits``
    are within the radius on at least one segment."""
    spare = max_bits - SEGMENTS + 1
    return [max(0, spare // SEGMENTS + (k < spare % SEGMENTS)) for k in range(SEGMENTS)]


def _trees(max_bits: int, bits: int = _SEGMENT_BITS) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The tree of each segment of ``bits`` bits."""
    return [segment_leaves(radius, bits) for radius in _radii(max_bits)]


def _dealt(values: np.ndarray, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bits: int):
    """For each of the lowest segments of ``bits`` bits and its tree: the leaves
    that the unsigned ``values`` are sent to, and the positions of those values."""
    every = np.arange(len(values))
    for k, (home, leaf, begin) in enumerate(trees):
        part = (values >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)).astype(np.int64)
        first, many = begin[part], begin[part + 1] - begin[part]
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        yield np.concatenate([home[part], leaf[at]]), np.concatenate([every, np.repeat(every, many)])


def _without_segment(values: np.ndarray, k: int, bits: int) -> np.ndarray:
    """``values`` without the bits of their segment ``k``."""
    low = values & np.uint64((1 << k * bits) - 1)
    return values >> np.uint64(k * bits) >> np.uint64(bits) << np.uint64(k * bits) | low


def _shards(max_bits: int):
    """Sends each fingerprint to its shards: (shard, fp)."""
    trees = _trees(max_bits)

    def make():
        def work(fps):
            fps = np.array(fps, "<i8")
            dealt = [(leaf + (k << _SEGMENT_BITS), fps[at])
                     for k, (leaf, at) in enumerate(_dealt(fps.view("<u8"), trees, _SEGMENT_BITS))]
            return [np.concatenate(x) for x in zip(*dealt)]
        return work
    return make


def shard_links(fps: np.ndarray, max_bits: int, segment: int = 0) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a shard of ``segment`` into the
    groups that all pairs within ``max_bits`` would form."""
    return _searched(fps, _without_segment(fps.view("<u8"), segment, _SEGMENT_BITS), max_bits, _SEGMENT_BITS)


def _searched(fps: np.ndarray, others: np.ndarray, max_bits: int, bits: int) -> list[tuple[int, int]]:
    """The links among ``fps``, which were chosen by a segment of ``bits`` bits;
    ``others`` are the bits that remain to tell them apart."""
    bits = bits * (SEGMENTS - 1) // SEGMENTS
    if len(fps) <= _FULL_SHARD or bits < _LEAST_BITS:
        return _compared(fps, max_bits)
    links = []
    for k, (leaf, at) in enumerate(_dealt(others, _trees(max_bits, bits), bits)):
        order = np.argsort(leaf, kind="stable")
        for group in np.split(at[order], np.flatnonzero(np.diff(leaf[order])) + 1):
            links += _searched(fps[group], _without_segment(others[group], k, bits), max_bits, bits)
    return links


def _compared(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """One link for each fingerprint but a group's first. Those already reached
    are not compared with each other again."""
    if len(fps) <= _SMALL_GROUP:
        # Most are close to themselves only and need no search.
        fps = fps[np.count_nonzero(np.bitwise_count((fps[:, None] ^ fps).view("<u8")) <= max_bits, axis=1) > 1]
    links, rest = [], fps
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reach = [root]
        while reach and len(rest):
            # Of signed numbers bitwise_count would take the absolute value.
            near = np.bitwise_count((rest ^ reach.pop()).view("<u8")) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                links += [(int(root), int(x)) for x in found]
                reach += list(found)
    return links


def _link_shards(max_bits: int):
    """Links within each shard, of rows sorted by shard."""
    def run(batches):
        import pyarrow as pa

        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in _and_end(batches):
            if batch is not None:
                shard, fp = (np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns))
                done = np.searchsorted(shard, shard[-1]) if len(shard) else 0  # the last shard may go on
            else:
                shard, fp = held
                done = len(shard)
            cuts = np.flatnonzero(np.diff(shard[:done])) + 1
            bounds = np.concatenate([[0], cuts, [done]])
            several = np.flatnonzero(np.diff(bounds) > 1)
            links = [x for i in several for x in shard_links(fp[bounds[i]:bounds[i + 1]], max_bits, int(shard[bounds[i]]) >> _SEGMENT_BITS)]
            held = shard[done:], fp[done:]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return run


def _and_end(batches):
    yield from batches
    yield None


def _linked(groups: DataFrame, max_bits: int) -> DataFrame:
    """Rows (fp, first, root) of ``groups``, rows (fp, first) with distinct
    fingerprints; those that links reach have the same root."""
    sent = map_batches(groups.select("fp"), _shards(max_bits), "shard int, fp bigint")
    dealt = sent.repartition("shard").sortWithinPartitions("shard", "fp")
    roots = components(dealt.mapInArrow(_link_shards(max_bits), "a bigint, b bigint"))
    return groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    differing bits reach. Texts without words have fingerprint 0 and link like
    any other. Rows with a null id take part and get their group's smallest id,
    which is null only if no row of the group has one.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col))
    linked = _linked(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits)
    # Stored, so that Spark can split the join where a group is very large.
    smallest = stored(linked.groupBy("root").agg(F.min("first").alias("component_id")))
    return marked.join(linked.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row with
    the smallest id stays, or one without an id if the group has no other. Rows
    that repeat an id are judged one by one."""
    marked = stored(map_batches(keyed_texts(docs, id_col, text_col), _fingerprinted(shingle), "doc_id bigint, key bigint, fp bigint"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    linked = _linked(marked.groupBy("fp").agg(F.min(order).alias("first")), max_bits)
    # The key is never null here, as in the rows: with equal types, the rows that
    # the join has dealt by ``at`` are not dealt again to drop repeated ones.
    key = F.coalesce("first.key", F.lit(0).cast("bigint")).alias("key")
    kept = linked.groupBy("root").agg(F.min("first").alias("first")).select(F.struct("first.doc_id", key).alias("at"))
    return keyed_rows(docs, id_col, text_col).join(kept, "at", "left_semi").dropDuplicates(["at"]).select("row.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(documents(spark, root))
