"""Karmarkar-Karp multiway differencing: items dealt over bins with near-equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def balanced_bins(sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin (0 to ``bins`` - 1) of each item.

    Every item starts as a partition of its own with one filled bin. The two
    partitions with the largest differences between their bins are merged, the
    fullest bins of one with the emptiest of the other, until one is left.
    """
    if bins <= 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    # A partition is kept as its bin sums in falling order, less the smallest of
    # them, and only as far as they are above zero. Merged partitions remember
    # where the bins of their two parts went.
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    sums = {i: np.array([s], np.int64) for i, s in enumerate(sizes)}
    parts: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        x, y = sums.pop(a), sums.pop(b)
        if len(x) + len(y) < bins:
            both = np.concatenate([x, y[::-1]])
            order = np.argsort(-both, kind="stable")
            merged = both[order]
            order[order >= len(x)] += bins - len(x) - len(y)
        else:
            both = np.zeros(bins, np.int64)
            both[: len(x)] = x
            both[bins - len(y) :] += y[::-1]
            order = np.argsort(-both, kind="stable")
            merged = both[order]
            if merged[-1]:
                merged -= merged[-1]
            merged = merged[: np.count_nonzero(merged)]
        whole = np.arange(bins)
        if len(order) < bins:
            used = np.zeros(bins, bool)
            used[order] = True
            order = np.concatenate([order, whole[~used]])
        new = len(sizes) + len(parts)
        parts.append((a, b, order))
        sums[new] = merged
        heapq.heappush(heap, (-int(merged[0]) if len(merged) else 0, new))
    places = {heap[0][1]: np.arange(bins)}
    chosen = np.empty(len(sizes), np.int64)
    for node in range(len(sizes) + len(parts) - 1, -1, -1):
        place = places.pop(node)
        if node < len(sizes):
            chosen[node] = place[0]
            continue
        a, b, order = parts[node - len(sizes)]
        back = np.empty(bins, np.int64)
        back[order] = place
        places[a], places[b] = back, back[::-1]
    return chosen
