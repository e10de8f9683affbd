"""Opening binary files of the shared folder from Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a Hadoop path, and the path inside it.

    Hadoop writes local paths as ``file:/folder``; Arrow reads ``file:///folder``.
    """
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
