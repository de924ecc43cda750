"""Packing items of whole-number sizes into as few bins as possible.

Bin completion: each step takes the largest item left and decides what else
goes into its bin. Only the counts per size matter, so the work does not grow
with the number of items: a filling is used as often as its items allow.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Fillings tried for each largest item, and steps of the search before the best found so far is taken.
BRANCHES = 3
MAX_STEPS = 4_000


class Filling(NamedTuple):
    """Sizes that share a bin, largest first, and how many bins are filled so."""

    sizes: tuple[int, ...]
    bins: int


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Bins needed at least (Martello and Toth's bound, over all thresholds)."""
    number = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * np.arange(len(counts)))])
    half = capacity // 2
    best = -(-int(volume[-1]) // capacity)
    for small in range(1, half + 1):
        alone = number[-1] - number[capacity - small + 1]
        large = number[capacity - small + 1] - number[half + 1]
        room = large * capacity - (volume[capacity - small + 1] - volume[half + 1])
        rest = volume[half + 1] - volume[small] - room
        best = max(best, int(alone + large + max(0, -(-int(rest) // capacity))))
    return best


def _largest_up_to(counts: np.ndarray) -> np.ndarray:
    """For each room, the largest size left that fits; 0 if none does."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _completions(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste first.

    One item that leaves no more waste than several smaller ones dominates them: these can
    take its place elsewhere. While many small items fit, the largest goes in first.
    """
    counts, taken = counts.copy(), []
    while True:
        fits = _largest_up_to(counts)
        one = int(fits[room])
        if one == 0 or 3 * one >= room:
            break
        n = min(int(counts[one]), (room - 1) // one - 2)
        taken += [one] * max(n, 1)
        counts[one] -= max(n, 1)
        room -= one * max(n, 1)
    if one in (0, room):
        return [(*taken, *([one] if one else []))]
    found = {(one,): room - one}
    sizes = np.flatnonzero(counts[:room + 1])[::-1]
    partners = fits[np.minimum(room - sizes, sizes)]
    partners[(partners == sizes) & (counts[sizes] < 2)] = 0
    waste = room - sizes - partners
    for i in np.argsort(waste, kind="stable")[:BRANCHES]:
        if partners[i] and waste[i] < room - one:
            found[int(sizes[i]), int(partners[i])] = int(waste[i])
    if min(found.values()) > 0:
        for a in sizes[:64].tolist():
            thirds = fits[np.clip(np.minimum(room - a - sizes, sizes), 0, None)]
            usable = (sizes <= min(a, room - a)) & (thirds > 0)
            left = np.where(usable, room - a - sizes - thirds, room)
            i = int(left.argmin())
            three = (a, int(sizes[i]), int(thirds[i]))
            if left[i] < min(found.values()) and all(counts[size] >= three.count(size) for size in three):
                found[three] = int(left[i])
    return [(*taken, *items) for items in sorted(found, key=found.get)[:BRANCHES]]


def _best_fit(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """The filling that takes the largest item that fits, again and again."""
    counts, taken = counts.copy(), []
    while size := int(_largest_up_to(counts)[room]):
        n = min(int(counts[size]), room // size)
        taken += [size] * n
        counts[size] -= n
        room -= size * n
    return [tuple(taken)]


def pack(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fill bins of ``capacity`` with ``counts[size]`` items of each size from 1 to ``capacity``.

    Best-fit packing is the first solution. The search then goes deeper into the
    least wasteful completions first, leaves a branch when its waste rules out a
    better result, and ends at the lower bound or after ``MAX_STEPS``.
    """
    counts = np.asarray(counts, dtype=np.int64)
    volume, bound = int(counts @ np.arange(len(counts))), lower_bound(counts, capacity)
    best, fewest = None, None
    for complete in (_best_fit, _completions):
        waiting, steps = [(counts, 0, 0, None)], 0
        while waiting and steps < MAX_STEPS and (fewest is None or fewest > bound):
            left, bins, waste, path = waiting.pop()
            steps += 1
            if fewest is not None and volume + waste > (fewest - 1) * capacity:
                continue
            largest = int(_largest_up_to(left)[capacity])
            if largest == 0:
                if fewest is None or bins < fewest:
                    best, fewest = path, bins
                continue
            rest = left.copy()
            rest[largest] -= 1
            for items in reversed(complete(rest, capacity - largest)):
                sizes = (largest, *items)
                used = np.bincount(sizes, minlength=len(left))
                times = int((left[used > 0] // used[used > 0]).min())
                waiting.append((left - times * used, bins + times, waste + times * (capacity - sum(sizes)),
                                (Filling(tuple(sorted(sizes, reverse=True)), times), path)))
    fillings = []
    while best:
        filling, best = best
        fillings.append(filling)
    return fillings[::-1]
