"""ISO-8601 instant parsing that does not depend on the session time zone.

Feeds write instants as ``YYYY-MM-DDTHH:MM:SS`` with ``T`` or a space, an
optional fraction and an optional offset (``Z``, ``+00:00``, ``-04:00``).
Text without an offset means UTC, so ``Z`` is appended before Spark's own
cast parses it; two spellings of one instant therefore give one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, 'T' or space, time with seconds, optional fraction,
# optional offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_is_valid(text) -> Column:
    """True when the trimmed text is an ISO-8601 date-time this module reads."""
    return F.trim(_as_col(text)).rlike(ISO_INSTANT)


def parse_instant(text) -> Column:
    """Timestamp for ISO-8601 text, or NULL when the text is not one."""
    t = F.trim(_as_col(text))
    # In text of the accepted layout a sign can only stand here if it begins an offset.
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-") | F.substring(t, -5, 1).isin("+", "-")
    with_zone = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def parse_instant_strict(text, what: str = "timestamp") -> Column:
    """Like :func:`parse_instant`, but a malformed value fails the job."""
    t = _as_col(text)
    malformed = F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(t, F.lit("NULL"))))
    return F.coalesce(parse_instant(t), malformed.cast("timestamp"))
