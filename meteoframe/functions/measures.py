"""Measurement text from CSV archives read as numbers, with missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts (compared case-insensitively, after trimming) that mean "no value".
MISSING_TOKENS = ("", "na", "nan", "null", "n/a")

# A plain decimal number, optionally signed, optionally with an exponent,
# surrounded by any white space.
_NUMBER = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_measure(text) -> Column:
    """Double for number text; NULL for missing-value tokens and anything else.

    ``NaN`` and ``Infinity`` never reach the result: Spark's cast would turn
    them into non-finite doubles, which then poison sums and means.
    """
    return F.regexp_extract(_as_col(text), _NUMBER, 1).try_cast("double")


def measure_is_valid(text) -> Column:
    """True when the text is a number or one of the missing-value tokens."""
    t = _as_col(text)
    return t.rlike(_NUMBER) | F.lower(_stripped(t)).isin(*MISSING_TOKENS) | t.isNull()
