"""Random access to files that are too large to be read whole, from within a task."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Hadoop's schemes of the stores that Arrow can open as well, with Arrow's names for them.
ARROW_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}

_BLOCK_BYTES = 8 << 20


class LazyFileBytes:
    """A file that is sliced like ``bytes``, with only the block last read in memory."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = _BLOCK_BYTES):
        self._file = file
        self._size = file.size()
        self._block_bytes = block_bytes
        self._start, self._block = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._block):
            length = min(max(stop - start, self._block_bytes), self._size - start)
            self._start, self._block = start, self._file.read_at(length, start)
        return self._block[start - self._start : stop - self._start]


@contextmanager
def open_bytes(path: str) -> Iterator[LazyFileBytes]:
    """Open a file by its qualified Hadoop path, whose scheme is one of ``ARROW_SCHEMES``."""
    scheme, _, rest = path.partition(":")
    system, name = FileSystem.from_uri(
        f"{ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"
    )
    with system.open_input_file(name) as file:
        yield LazyFileBytes(file)
