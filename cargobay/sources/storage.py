"""Writing object bytes from executors, safely under task retries.

Bytes go to a temporary name beside the target and are then renamed over it,
so a retried or speculative task never leaves a partial object. Paths may be
local or any filesystem URI that ``pyarrow.fs`` resolves.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable

from pyarrow import fs as pafs


def resolve_path(path: str):
    """(filesystem, path inside it) for a local path or a filesystem URI."""
    if "://" in path and not path.startswith("file:"):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        return filesystem, inner
    return pafs.LocalFileSystem(), path.replace("file://", "", 1).replace("file:", "", 1)


# Names of writes in progress; a lost executor can leave one behind.
UNFINISHED = re.compile(r"\.[0-9a-f]{32}\.cargobay-tmp")


def write_bytes(path: str, data: bytes | Iterable[bytes]) -> None:
    """Write ``data`` (whole or in chunks) to ``path`` through a temporary name and a rename."""
    filesystem, inner = resolve_path(path)
    parent = os.path.dirname(inner)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    tmp = os.path.join(parent, f".{uuid.uuid4().hex}.cargobay-tmp")
    with filesystem.open_output_stream(tmp) as out:
        for chunk in [data] if isinstance(data, bytes) else data:
            out.write(chunk)
    filesystem.move(tmp, inner)


def read_bytes(path: str) -> bytes:
    """The bytes stored at ``path``."""
    filesystem, inner = resolve_path(path)
    with filesystem.open_input_stream(inner) as src:
        return src.read()
