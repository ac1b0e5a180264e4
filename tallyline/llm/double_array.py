"""A byte-level double-array trie (Aoe, 1989) with vectorized search from every text position."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
NONE = -1


class DoubleArray(NamedTuple):
    """A trie where node n transitions on byte b to ``t = base[n] + b`` if ``check[t] == n``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def find_all(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every key match. Matches never span two texts."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ends = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), ROOT, np.int32)
        matches = [(ends[:0], ends[:0], ends[:0])]
        length = 0
        while len(ends):
            length += 1
            children = self.base[nodes] + data[ends]
            valid = np.flatnonzero(self.check[children] == nodes)
            ends, nodes = ends[valid] + 1, children[valid]
            values = self.value[nodes]
            terminals = np.flatnonzero(values != NONE)
            matches.append(
                (ends[terminals] - length, ends[terminals], values[terminals])
            )
            in_bounds = np.flatnonzero(~is_boundary[ends])
            ends, nodes = ends[in_bounds], nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*matches)))


def build_double_array(values: Mapping[bytes, int]) -> DoubleArray:
    """Build a trie of non-empty keys breadth-first, using first-fit slot allocation."""
    bases, parents, terminal_values = {}, {}, {}
    occupied = bytearray(b"\1") + bytes(512)
    search_start = 1
    queue = deque([(ROOT, 0, sorted(values))])
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            terminal_values[node], keys = values[keys[0]], keys[1:]
        branches = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not branches:
            continue
        min_byte = min(branches)
        slot = occupied.index(0, max(search_start, min_byte))
        if len(branches) == 1:
            search_start = slot
        while any(occupied[slot - min_byte + byte] for byte in branches):
            slot = occupied.index(0, slot + 1)
        bases[node] = slot - min_byte
        occupied += bytes(max(0, slot + 1024 - len(occupied)))
        for byte, group in branches.items():
            child = bases[node] + byte
            occupied[child], parents[child] = 1, node
            queue.append((child, depth + 1, group))

    def to_dense(entries: dict[int, int], fill_value: int) -> np.ndarray:
        array = np.full(len(occupied), fill_value, np.int32)
        array[list(entries)] = list(entries.values())
        return array

    return DoubleArray(
        to_dense(bases, 0), to_dense(parents, NONE), to_dense(terminal_values, NONE)
    )
