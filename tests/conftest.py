from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pandas as pd
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="meteoframe-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("meteoframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.meteoframe.outputDir", f"{scratch}/output")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def _norm(v):
    if _is_missing(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def values_match(actual, expected, places: int | None = None, tol: float = 1e-9) -> bool:
    """Equal within ``tol``; for values rounded to ``places`` half to even,
    a tie (within 1e-9) may round either way."""
    a, e = _norm(actual), _norm(expected)
    if a is None or e is None:
        return a is None and e is None
    if isinstance(e, float) or isinstance(a, float):
        a, e = float(a), float(e)
        if places is None:
            return abs(a - e) <= tol * max(1.0, abs(e))
        scale = 10 ** places
        down = math.floor(e * scale) / scale
        up = math.ceil(e * scale) / scale
        frac = e * scale - math.floor(e * scale)
        candidates = [round(e, places)]
        if abs(frac - 0.5) < 1e-6:
            candidates += [down, up]
        return any(abs(a - c) <= 1e-9 for c in candidates)
    return a == e


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rounded: dict[str, int] | None = None, tol: float = 1e-9) -> None:
    rounded = rounded or {}
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual.copy()
    e = expected.copy()
    for df in (a, e):
        for k in keys:
            df[k] = df[k].map(_norm)
    a = a.set_index(keys).sort_index()
    e = e.set_index(keys).sort_index()
    assert a.index.equals(e.index), "key sets differ"
    bad = []
    for col in e.columns:
        for idx, av, ev in zip(e.index, a[col].tolist(), e[col].tolist()):
            if not values_match(av, ev, rounded.get(col), tol):
                bad.append((idx, col, av, ev))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
