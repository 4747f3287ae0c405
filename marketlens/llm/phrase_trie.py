"""Counting phrases in a HAT-trie: hash containers under a shallow trie of word ids.

The root leads from a phrase's first word to a hash container with the counts
of its continuations. A container that grows too large bursts: its entries move
to one container per second word. When the trie is full, the largest subtrees
leave it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 21                    # of a word id, so that three fit a 64-bit key
MASK = (1 << BITS) - 1
BURST = 4096                 # continuations in a container before it bursts


class _Node(dict):
    """A first word that has burst: second word -> container."""


class PhraseTrie:
    """Counts of three-word keys ``first << 42 | second << 21 | third``; 0 means no word."""

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.root: dict[int, dict] = {}
        self.sizes: dict[int, int] = {}     # entries below each first word
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct keys in ascending order."""
        firsts = keys >> (2 * BITS)
        starts = np.flatnonzero(np.diff(firsts, prepend=-1)).tolist()
        below = keys & ((1 << 2 * BITS) - 1)
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            suffixes, amounts = below[start:end].tolist(), counts[start:end].tolist()
            first = int(firsts[start])
            node = self.root.get(first)
            if node is None:
                node = self.root[first] = {}
                self.sizes[first] = 0
            before = self.sizes[first]
            if isinstance(node, _Node):
                grown = before
                for suffix, amount in zip(suffixes, amounts, strict=True):
                    container = node.setdefault(suffix >> BITS, {})
                    grown += suffix not in container
                    container[suffix] = container.get(suffix, 0) + amount
            else:
                for suffix, amount in zip(suffixes, amounts, strict=True):
                    node[suffix] = node.get(suffix, 0) + amount
                grown = len(node)
                if grown > self.burst:
                    self.root[first] = _burst(node)
            self.sizes[first] = grown
            self.size += grown - before

    def take(self, keep: int) -> Iterator[tuple[int, dict[int, int]]]:
        """Remove subtrees, largest first, until at most ``keep`` entries stay.

        Gives each removed container with its first word.
        """
        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.size <= keep:
                break
            self.size -= self.sizes.pop(first)
            node = self.root.pop(first)
            for container in node.values() if isinstance(node, _Node) else (node,):
                yield first, container


def _burst(container: dict[int, int]) -> _Node:
    node = _Node()
    for suffix, count in container.items():
        node.setdefault(suffix >> BITS, {})[suffix] = count
    return node


def entries(taken: Iterator[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of removed containers as one run, in ascending order of keys."""
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, container in taken:
        keys.append(np.fromiter(container.keys(), np.int64, len(container))
                    | (first << (2 * BITS)))
        counts.append(np.fromiter(container.values(), np.int64, len(container)))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    return keys[order], counts[order]
