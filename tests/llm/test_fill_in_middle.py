"""Fill-in-the-middle samples against a plain version on built texts."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import pytest

from meteoframe.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\t a", "one", "one ", " é two\x1cthree  \n", "has <P> in it", "ends <M>", "x" * 200_000 + " y", "né tö " * 40_000 + "\n"]


def plainly(doc_id, text) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    n, digest = len(units), sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    whole = sha256(text.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, whole, whole
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha256(out.encode()).hexdigest(), whole


@pytest.fixture(scope="module")
def rows() -> list:
    return [(10 * k + i, t) for k in range(12) for i, t in enumerate(TEXTS)] + [(7, "a b c"), (7, "a b c"), (7, "d e"), (None, "a b"), (None, "c d")]


@pytest.fixture(scope="module")
def pieces(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, at int, piece string").repartition(5)
    return fill_in_middle.pieces(docs)


def test_digests_match_plain_version(pieces, rows):
    got = Counter(map(tuple, fill_in_middle.digests(pieces).collect()))
    assert got == Counter(plainly(*r) for r in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_outputs_are_whole_texts(pieces, rows):
    got = Counter((r.doc_id, r.form, sha256(r.text.encode()).hexdigest()) for r in fill_in_middle.transformed(pieces).collect())
    assert got == Counter((r[0], r[2], r[5]) for r in (plainly(*r) for r in rows))


def test_empty_table(spark):
    pieces = fill_in_middle.pieces(spark.createDataFrame([], "doc_id long, text string"))
    assert fill_in_middle.digests(pieces).collect() == fill_in_middle.transformed(pieces).collect() == []
