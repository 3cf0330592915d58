"""Multiway number partitioning by Karmarkar and Karp's largest differencing method."""

from __future__ import annotations

import heapq

import numpy as np


def partition(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Deal positive ``sizes`` into ``parts`` sets of near-equal totals; returns each size's set.

    Every size starts as a partial partition of its own, with all other sets
    empty. The two partial partitions with the widest spread between their
    largest and smallest set are merged, the larger sets of one with the
    smaller sets of the other, until one is left.
    """
    count = len(sizes)
    if count == 0:
        return np.zeros(0, np.int64)
    # A partial partition: totals of its non-empty sets, largest first, and the node that holds each set's members.
    heap = [(-int(s), i, np.array([s], np.int64), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    joined, nodes = [], count
    while len(heap) > 1:
        _, _, a, at_a = heapq.heappop(heap)
        _, tie, b, at_b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - parts)
        totals = np.concatenate([a[: len(a) - shared], a[len(a) - shared :] + b[len(b) - shared :][::-1], b[: len(b) - shared]])
        new = np.arange(nodes, nodes + shared)
        if shared:
            joined.append((new, at_a[len(a) - shared :], at_b[len(b) - shared :][::-1]))
            nodes += shared
        owners = np.concatenate([at_a[: len(a) - shared], new, at_b[: len(b) - shared]])
        order = np.argsort(-totals, kind="stable")
        totals, owners = totals[order], owners[order]
        spread = totals[0] - (totals[-1] if len(totals) == parts else 0)
        heapq.heappush(heap, (-int(spread), tie, totals, owners))
    chosen = np.zeros(nodes, np.int64)
    chosen[heap[0][3]] = np.arange(len(heap[0][3]))
    for new, left, right in reversed(joined):
        chosen[left] = chosen[right] = chosen[new]
    return chosen[:count]


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Near-equal windows of at most ``capacity``; each size's window.

    Starts from the fewest windows that could hold the total; as long as the
    fullest one exceeds the capacity, there is one window more.
    """
    if len(sizes) and sizes.max() > capacity:
        raise ValueError("a size exceeds the capacity")
    parts = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        chosen = partition(sizes, parts)
        if not len(sizes) or np.bincount(chosen, sizes).max() <= capacity:
            return chosen
        parts += 1
