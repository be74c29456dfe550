"""Suffix trees built from left to right, and longest common extensions by their Euler tours."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Tree of all suffixes of a list of letters (numbers below ``base``, the last one found nowhere else).

    Ukkonen's construction: each letter extends all leaves at once, and
    suffix links lead from one place where an edge must branch to the next.
    """

    def __init__(self, letters: list[int], base: int):
        self.base = base
        size = len(letters)
        # edge into each node (first letter, one past the last), letters above it, suffix link, suffix of a leaf
        first, last, depth, link, suffix = [0], [0], [0], [0], [-1]
        edges: dict[int, int] = {}
        node = edge = length = waiting = 0
        for at, letter in enumerate(letters):
            waiting += 1
            branched = 0
            while waiting:
                if not length:
                    edge = at
                key = node * base + letters[edge]
                child = edges.get(key)
                if child is not None:
                    span = last[child] - first[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if letters[first[child] + length] == letter:
                        length += 1
                        if branched:
                            link[branched] = node
                        break
                    parent = edges[key] = len(first)
                    first.append(first[child])
                    last.append(first[child] + length)
                    depth.append(depth[node] + length)
                    link.append(0)
                    suffix.append(-1)
                    first[child] += length
                    edges[parent * base + letters[first[child]]] = child
                    key = parent * base + letter
                else:
                    parent = node
                if branched:
                    link[branched] = parent
                branched = parent if parent != node else 0
                edges[key] = len(first)
                first.append(at)
                last.append(size)
                depth.append(size - at + waiting - 1)
                link.append(0)
                suffix.append(at - waiting + 1)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.suffix = suffix
        self.depth = np.array(depth)
        self.keys = np.fromiter(edges, np.int64, len(edges))
        self.nodes = np.fromiter(edges.values(), np.int64, len(edges))

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in the order of an Euler tour that visits children by ``order`` of their letters.

        Returns the suffixes, and for each the depth to which the tour rose
        before it: that of its lowest common ancestor with the suffix before.
        """
        parents, letters = np.divmod(self.keys, self.base)
        by = np.argsort(parents * self.base + order[letters])
        parents, children = parents[by], self.nodes[by]
        count = len(self.depth)
        begins = np.searchsorted(parents, np.arange(count + 1))
        above = np.full(count, -1)
        above[children] = self.depth[parents]
        above[children[begins[:-1][begins[:-1] < begins[1:]]]] = -1  # on the way down to a first child the tour doesn't rise
        stack, rise, suffix = [0], 0, self.suffix
        kids, begins, above = children[::-1].tolist(), (len(children) - begins).tolist(), above.tolist()
        found, rises = [], []
        while stack:
            node = stack.pop()
            if above[node] >= 0:
                rise = above[node]
            if suffix[node] >= 0:
                found.append(suffix[node])
                rises.append(rise)
            else:
                stack += kids[begins[node + 1] : begins[node]]
        return np.array(found), np.array(rises)


class Extensions:
    """How far two suffixes agree, in constant time: a range minimum over the tour's rises."""

    def __init__(self, suffixes: np.ndarray, rises: np.ndarray):
        self.rank = np.empty_like(suffixes)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.levels = [rises.astype(np.int32)]
        while 1 << len(self.levels) <= len(rises):
            half, below = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that the suffixes at ``a`` and at ``b`` have in common; a and b differ."""
        one, two = self.rank[a], self.rank[b]
        low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] - (1 << k)])
        return out
