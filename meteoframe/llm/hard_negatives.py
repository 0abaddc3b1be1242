"""Hard negatives for contrastive training: rows of another label that score
nearly as high as a true match.

The search for the highest inner products is exact. Queries that point in
similar directions form a cluster. For a cluster, the rows are sorted once by the
highest score that any of its members could reach with them: the angle between
two vectors is at least the row's angle to the cluster's centre less the widest
angle of a member. Every member walks this shared list until no later row can
enter its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.session import stored

#: Queries searched in one pass over the rows; each task holds their vectors.
BLOCK_QUERIES = 16_384
#: Vector components are scaled by this and rounded down, which makes scores
#: integers and ties exact. Scores are exact below 2 ** 53.
SCALE = 256

_QUERY = ["anchor_id", "positive_id"]


def _matrix(column: pa.Array) -> np.ndarray:
    """Scaled vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    out = np.zeros((len(lengths), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def clusters(vectors: np.ndarray, rounds: int = 4) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, unit centre and widest angle of groups of vectors with similar
    directions."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = units[np.random.default_rng(0).permutation(len(units))[:max(1, int(len(units) ** 0.5) // 2)]]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.stack([units[nearest == k].sum(0) for k in range(len(centres))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    groups = ((np.flatnonzero(nearest == k), centre) for k, centre in enumerate(centres))
    return [(who, centre, float(_angles(units[who], np.ones(len(who)), centre).max())) for who, centre in groups if len(who)]


def _angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))


class SharedLists:
    """The ``k`` best rows of each query among all rows seen so far."""

    def __init__(self, queries: pa.Table, same_label: bool, k: int):
        queries = queries.combine_chunks()
        self.anchors, self.labels, self.low, self.high = (
            queries.column(c).to_numpy() for c in ("anchor_id", "label", "low", "high"))
        self.vectors = _matrix(queries.column("vector").combine_chunks())
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.groups, self.same_label, self.k = clusters(self.vectors), same_label, k
        #: Scores and ids of the results, best first.
        self.scores = np.full((len(self.vectors), k), -np.inf)
        self.ids = np.full((len(self.vectors), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        width = max(rows.shape[1], self.vectors.shape[1])
        rows, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, self.vectors))
        lengths = np.linalg.norm(rows, axis=1)
        # Single precision holds every integer up to 2 ** 24.
        kind = np.float32 if lengths.max() * self.lengths.max() < 1 << 24 else np.float64
        narrow, queries = rows.astype(kind), queries.astype(kind)
        for members, centre, widest in self.groups:
            centre = np.pad(centre, (0, width - len(centre)))
            # A little is added to angles and bounds to cover rounding.
            reach = lengths * np.cos(np.maximum(0, _angles(rows, lengths, centre) - widest - 1e-6)) + 1e-6
            order = np.lexsort((ids, -reach))
            at, step = 0, 64
            while at < len(order):
                needed = np.maximum(self.scores[members, -1], self.low[members])
                members = members[(reach[order[at]] * self.lengths[members] + 1e-3 >= needed) & (self.low[members] <= self.high[members])]
                if not len(members):
                    break
                part = order[at:at + step]
                self._offer(members, ids[part], labels[part], queries[members] @ narrow[part].T)
                at, step = at + step, min(4 * step, 8192)

    def _offer(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        """Takes over what belongs among the members' best of ``scores``."""
        last, low, high = (x[members, None] for x in (self.scores[:, -1], self.low, self.high))
        who, row = np.nonzero((scores >= np.maximum(last, low)) & (scores <= high))
        member, score = members[who], scores[who, row].astype(float)
        fits = ((self.labels[member] == labels[row]) == self.same_label) & (self.anchors[member] != ids[row])
        fits &= (score > self.scores[member, -1]) | (ids[row] < self.ids[member, -1])
        if not fits.any():
            return
        changed = np.unique(member[fits])
        query = np.concatenate([np.repeat(changed, self.k), member[fits]])
        score = np.concatenate([self.scores[changed].ravel(), score[fits]])
        found = np.concatenate([self.ids[changed].ravel(), ids[row[fits]]])
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        new = np.append(True, (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (found[1:] != found[:-1]))
        query, score, found = query[new], score[new], found[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.scores[changed], self.ids[changed] = -np.inf, np.iinfo(np.int64).max
        best = rank < self.k
        self.scores[query[best], rank[best]], self.ids[query[best], rank[best]] = score[best], found[best]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, row id and score of every result."""
        query, rank = np.nonzero(self.scores > -np.inf)
        return query, self.ids[query, rank], self.scores[query, rank].astype(np.int64)


def best_rows(rows: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Rows (anchor_id, positive_id, vec_id, score, rank): for each query the
    ``k`` highest scores from ``low`` to ``high`` among rows of the same label, or
    of another one, without the anchor itself; ties go to the smaller id.

    Queries are read in blocks of bounded size, each searched in one pass over
    the rows, which are not shuffled. Only results are.
    """
    queries = stored(queries)
    blocks, found = -(-queries.count() // BLOCK_QUERIES), None
    for b in range(max(1, blocks)):
        block = queries.where(F.pmod(F.xxhash64(*_QUERY), F.lit(max(1, blocks))) == b).toArrow()
        out = rows.mapInArrow(_search(block, same_label, k), "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
        # Searched at once, so that the driver need not keep all blocks for later.
        out = stored(out) if blocks > 1 else out
        found = out if found is None else found.union(out)
    order = Window.partitionBy(*_QUERY).orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(block: pa.Table, same_label: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = None
        for batch in batches:
            if batch.num_rows and block.num_rows:
                lists = lists or SharedLists(block, same_label, k)
                lists.add(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)))
        if lists:
            query, ids, scores = lists.results()
            keys = [block.column(c).take(pa.array(query)).combine_chunks() for c in _QUERY]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(ids), pa.array(scores)], [*_QUERY, "vec_id", "score"])
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the anchors among ``vectors`` (vec_id, embedding, label).

    An anchor's positives are the best other rows of its label. The negatives of
    a positive are the best rows of other labels that score at most as high as it
    and at least ``least_percent`` of that. Rows without an id or label, and
    vectors that are null or hold a null or non-finite component, take no part. A
    repeated row counts once. A shorter vector counts as if it ended in zeros.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").alias("vector"))
    anchors = stored(rows.where(is_anchor).distinct()).withColumnRenamed("vec_id", "anchor_id")
    any_score = [F.lit(None).cast("bigint").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    matches = stored(best_rows(rows, anchors.select("*", *any_score), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    low = F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low")
    queries = anchors.join(matches, "anchor_id").select(*anchors.columns, "positive_id", low, F.col("positive_score").cast("double").alias("high"))
    return best_rows(rows, queries, False, negatives).join(matches, _QUERY).select(
        *_QUERY, "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
