"""Best-fit-decreasing packing of pieces into windows of fixed capacity."""

from __future__ import annotations

import numpy as np


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities.

    Each tree node tells whether any window below it is open, so the tightest window that still
    takes a piece is found in ``log2(capacity)`` steps, however many windows are open.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.at = [[] for _ in range(capacity + 1)]

    def add(self, window: int, room: int) -> None:
        self.at[room].append(window)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``length``, and that room."""
        node = length + self.leaves
        while not self.some[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.at[room].pop()
        while node and not (self.at[room] if node >= self.leaves else self.some[2 * node] or self.some[2 * node + 1]):
            self.some[node] = 0
            node >>= 1
        return window, room


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; longest pieces first, each to its tightest window.

    Every length must lie between 1 and ``capacity``. Equal lengths keep their given order.
    """
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    still_open, count = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = still_open.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        windows[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            still_open.add(found[0], found[1] - length)
    return windows, offsets


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: full windows, then the rest."""
    return [(at, min(capacity, total - at)) for at in range(0, total, capacity)]
