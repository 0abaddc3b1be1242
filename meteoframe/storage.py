"""Shared storage as tasks reach it with Arrow's file systems."""

from __future__ import annotations

import re

from pyarrow import fs

#: What Arrow calls the file systems that Spark knows by another name.
_SCHEMES = (("^(?:file:)?/+", "file:///"), ("^dbfs:/+", "file:///dbfs/"), ("^s3[an]:", "s3:"))


def address(path: str) -> str:
    """A Hadoop-style address as Arrow reads it."""
    for pattern, scheme in _SCHEMES:
        path = re.sub(pattern, scheme, path)
    return path


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a Hadoop-style address."""
    return fs.FileSystem.from_uri(address(path))
