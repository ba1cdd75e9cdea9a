"""A priority queue whose entries may outgrow the memory of a task."""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count


class SpillingQueue:
    """Gives back entries smallest first and holds about ``held`` of them in memory.

    Beyond that, the larger half goes to disk as a sorted run, which is read back
    block by block when its entries are due. Runs are unnamed scratch files: they
    vanish with the task, and a task that starts over writes its own.
    """

    def __init__(self, held: int = 200_000, block: int = 1000):
        self.held, self.block = held, block
        self._near: list[tuple] = []
        self._runs: list[tuple] = []
        self._numbers = count()

    def __bool__(self) -> bool:
        return bool(self._near or self._runs)

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._near, entry)
        if len(self._near) > self.held:
            self._near.sort()
            middle = self.held // 2
            run = self._written(self._near[middle:])
            del self._near[middle:]
            heapq.heappush(self._runs, (next(run), next(self._numbers), run))

    def _written(self, entries: list[tuple]) -> Iterator[tuple]:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=folder if os.path.isdir(folder) else None)
        for start in range(0, len(entries), self.block):
            pickle.dump(entries[start:start + self.block], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, size, self.block):
                    yield from pickle.load(file)

        size = len(entries)
        return read()

    def _from_run(self) -> bool:
        return bool(self._runs) and (not self._near or self._runs[0][0] < self._near[0])

    def first(self) -> tuple:
        """The smallest entry, which stays in the queue."""
        return self._runs[0][0] if self._from_run() else self._near[0]

    def pop(self) -> tuple:
        if not self._from_run():
            return heapq.heappop(self._near)
        entry, number, run = self._runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self._runs)
        else:
            heapq.heapreplace(self._runs, (following, number, run))
        return entry
