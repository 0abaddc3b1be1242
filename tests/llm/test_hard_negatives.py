"""Hard negatives against all pairs on built vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def by_all_pairs(rows) -> set:
    rows = {r[:3:2]: np.floor(256 * np.array(r[1], float)) for r in rows
            if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    width = max(map(len, rows.values()), default=0)
    rows = [(i, label, np.pad(v, (0, width - len(v)))) for (i, label), v in rows.items()]
    out = set()
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("block", [7, 10_000])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_QUERIES", block)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12))
    vectors = [(centres[k % 6] + random.normal(size=12) * 0.3) / 4 for k in range(400)]
    rows = [(k, [float(np.float32(x)) for x in v], int(random.integers(0, 3)), 0) for k, v in enumerate(vectors)]
    rows += [(1000 + k, rows[3][1], k % 3, 0) for k in range(60)]
    rows += [(2000, None, 1, 0), (2010, [None, 1.0], 1, 0), (2020, [float("nan")] * 12, 1, 0), (2030, [float("inf")] * 12, 1, 0),
             (2040, rows[0][1], None, 0), (2050, [0.0] * 12, 1, 0), (2060, [0.5, 0.5], 1, 0), (2070, [], 1, 0), rows[5], rows[10], rows[10]]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == by_all_pairs(rows)


def test_walk_stops_before_the_end(monkeypatch):
    """Rows in other directions are never scored."""
    import pyarrow as pa
    random = np.random.default_rng(0)
    near, far = random.normal(size=(2, 5000, 8)) * 0.02
    near[:, 0] += 1
    far[:, 1] += 1
    queries = pa.table({"anchor_id": [-1, -2], "label": [1, 1], "low": [-np.inf] * 2, "high": [np.inf] * 2, "vector": near[:2].tolist()})
    lists, scored = hn.SharedLists(queries, True, 5), []
    offer = lists._offer
    monkeypatch.setattr(lists, "_offer", lambda m, ids, labels, s: (scored.append(s.size), offer(m, ids, labels, s)))
    rows = np.floor(256 * np.concatenate([near, far]))
    lists.add(np.arange(10_000), np.ones(10_000, int), rows)
    assert sum(scored) <= 2 * 6000
    for q, ids in enumerate(lists.ids):
        best = sorted(range(10_000), key=lambda i: (-(lists.vectors[q] @ rows[i]), i))[:5]
        assert ids.tolist() == best


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 100 == 0).collect() == []
