"""File access from Python workers, which cannot use the JVM's file systems and use Arrow's instead."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_path_on_executor(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `uri` returned by `storage.absolute_path` to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_on_executor(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = resolve_path_on_executor(uri)
    return filesystem.open_input_file(path)
