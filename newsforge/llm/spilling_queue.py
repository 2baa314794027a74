"""A priority queue that may grow beyond memory."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

CHUNK = 4096


class SpillingQueue:
    """Tuples, smallest first. Beyond ``held`` of them, those held go to a temporary file in sorted order.

    Files are anonymous and end with the process; no other task reads them.
    """

    def __init__(self, held: int = 1 << 19):
        self.held = held
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # (first tuple left, number of the run, the others)
        self.spilled = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.held:
            run = self._written(sorted(self.heap))
            self.heap = []
            self.spilled += 1
            heapq.heappush(self.runs, (next(run), self.spilled, run))

    @staticmethod
    def _written(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for start in range(0, len(items), CHUNK):
            pickle.dump(items[start : start + CHUNK], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while True:
                    try:
                        yield from pickle.load(file)
                    except EOFError:
                        return

        return read()

    def first(self) -> tuple | None:
        """The smallest tuple, which stays."""
        tops = [*self.heap[:1], *(run[0] for run in self.runs[:1])]
        return min(tops, default=None)

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] <= self.runs[0][0]:
            return heapq.heappop(self.heap)
        item, number, run = self.runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, run))
        return item
