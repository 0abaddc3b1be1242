"""Sources: stored feed tables, saved payloads, the CSV history archive."""

from meteoframe.sources.archive import archive_quarantine, typed_archive
from meteoframe.sources.payloads import (
    keep_first,
    keep_latest,
    observation_entries,
    observations,
    payload_entries,
    reading_entries,
    readings,
)

__all__ = [
    "keep_first",
    "keep_latest",
    "observation_entries",
    "observations",
    "payload_entries",
    "reading_entries",
    "readings",
    "typed_archive",
]
