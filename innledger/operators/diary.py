"""In-memory interval index of one room's holds, for scans that update it incrementally."""

from bisect import bisect_left, insort
from collections.abc import Iterator


class IntervalIndex:
    """Entries of (check_in, check_out, tag) sorted by check_in, with dates as day numbers."""

    def __init__(self) -> None:
        self._entries: list[tuple] = []
        self._longest = 0

    def add(self, check_in: int, check_out: int, tag) -> None:
        insort(self._entries, (check_in, check_out, tag))
        self._longest = max(self._longest, check_out - check_in)

    def remove(self, check_in: int, check_out: int, tag) -> None:
        del self._entries[bisect_left(self._entries, (check_in, check_out, tag))]

    def overlapping(self, check_in: int, check_out: int) -> Iterator:
        """Yield the tags of entries that start before ``check_out`` and end after ``check_in``."""
        start_index = bisect_left(self._entries, (check_in - self._longest + 1,))
        for index in reversed(
            range(start_index, bisect_left(self._entries, (check_out,)))
        ):
            _, entry_end, tag = self._entries[index]
            if entry_end > check_in:
                yield tag
