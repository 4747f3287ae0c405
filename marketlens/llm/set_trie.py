"""Similar pairs of sets, found by walking a prefix tree."""

from __future__ import annotations

import numpy as np


def link_sets(sets: list[np.ndarray], num: int, den: int) -> np.ndarray:
    """For each set the smallest position that links lead to, its own included.

    Two sets link when ``den * |intersection| >= num * |union|``. ``sets``
    hold distinct integers.

    Elements are put in one order, those in most sets first, and the sets
    stored in a prefix tree along it, chains without a branch as one node.
    The walk carries, for all sets at once, how much of the path each holds,
    so sets with a common beginning share that count. A set leaves a subtree
    once the elements that remain there could not make it similar enough.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(n)
    if n < 2:
        return labels
    # An element of a single set adds to no intersection: only its set's size counts it.
    # Sets are looked up one by one, as only what they share needs room for all at once.
    values = np.concatenate(sets)
    values.sort()
    common, count = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
    del values
    rank = np.empty(len(common), np.int32)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(common))
    paths = [_ranks(s, common, rank) for s in sets]
    element = np.concatenate(paths)
    first = np.concatenate([[0], np.cumsum(np.bincount(element))])
    holders = np.repeat(labels.astype(np.int32), [len(p) for p in paths])[
        np.argsort(element, kind="stable")]
    del element
    order = sorted(range(n), key=lambda i: paths[i].astype(">i4").tobytes())
    paths = [paths[i] for i in order]
    lengths = np.array([len(p) for p in paths])
    shared = np.array([_shared_length(a, b) for a, b in zip(paths, paths[1:], strict=False)]
                      + [0])
    tree_sizes = sizes[order]

    stack = [(0, n, 0, np.arange(n), np.zeros(n, np.int64))]
    while stack:
        low, high, depth, probes, held = stack.pop()
        end = shared[low:high - 1].min() if high - low > 1 else lengths[low]
        if end > depth:
            span = paths[low][depth:end]
            members = holders[_ranges(first[span], first[span + 1])]
            held = held + np.bincount(members, minlength=n)[probes]
        remaining = lengths[low:high].max() - end
        need = num * (sizes[probes] + tree_sizes[low:high].min())
        reach = held + np.minimum(remaining, sizes[probes] - held)
        stay = (den + num) * reach >= need
        probes, held = probes[stay], held[stay]
        if len(probes) == 0 or (len(probes) == 1 and high - low == 1 and probes[0] == order[low]):
            continue
        ending = low
        while ending < high and lengths[ending] == end:
            near = (den + num) * held >= num * (sizes[probes] + tree_sizes[ending])
            _merge(labels, np.append(probes[near], order[ending]))
            ending += 1
        cuts = ending + 1 + np.flatnonzero(shared[ending:high - 1] == end)
        bounds = [ending, *cuts, high] if ending < high else []
        stack += [(a, b, end, probes, held) for a, b in zip(bounds, bounds[1:], strict=False)]
    return labels


def _ranks(values: np.ndarray, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The ranks of those ``values`` that are ``common``, ascending."""
    at = np.searchsorted(common, values)
    inside = at < len(common)
    at = at[inside]
    return np.sort(rank[at[common[at] == values[inside]]])


def _shared_length(a: np.ndarray, b: np.ndarray) -> int:
    m = min(len(a), len(b))
    differ = np.flatnonzero(a[:m] != b[:m])
    return int(differ[0]) if len(differ) else m


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges, one range after another."""
    counts = ends - starts
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _merge(labels: np.ndarray, members: np.ndarray) -> None:
    """Give everything linked with ``members`` one label, the smallest."""
    found = np.unique(labels[members])
    if len(found) > 1:
        labels[np.isin(labels, found[1:])] = found[0]
