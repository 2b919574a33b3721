"""Files written and read by tasks themselves, on any store that pyarrow knows (local and mounted folders, S3, GCS, HDFS)."""

from __future__ import annotations

from pyarrow import fs


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path within it. Hadoop's short spelling of local URIs (``file:/x``) is understood."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)
