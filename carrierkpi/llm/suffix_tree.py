"""Suffix trees of number sequences, and how far two suffixes agree, in constant time.

The tree is built by Ukkonen's algorithm in linear time. A tour around it
returns to a node between any two of its children; the depths of these returns,
one between each two neighbouring leaves, give the lowest common ancestor of
any two leaves as a range minimum, and its depth is the length that both
suffixes share.
"""

from __future__ import annotations

import numpy as np


def _ukkonen(text: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Parent, depth and first symbol of each node (0: the root), and the suffixes' leaves in order of their start.

    ``text`` ends with a symbol that occurs nowhere else. A depth counts the
    symbols from the root; a leaf's reaches to the end of the text.
    """
    n, symbols = len(text), max(text) + 1
    start, end, link, depth, parent = [0], [0], [0], [0], [0]
    leaves: list[int] = []
    children: dict[int, int] = {}
    node = edge = length = open_suffixes = 0
    for at, symbol in enumerate(text):
        open_suffixes += 1
        unlinked = 0
        while open_suffixes:
            if not length:
                edge = at
            key = node * symbols + text[edge]
            child = children.get(key)
            if child is None:
                above = node
            else:
                span = (at + 1 if end[child] > at else end[child]) - start[child]
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                inner = start[child] + length
                if text[inner] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                above = len(start)
                start.append(start[child])
                end.append(inner)
                link.append(0)
                depth.append(depth[node] + length)
                parent.append(node)
                children[key] = above
                start[child] = inner
                parent[child] = above
                key = above * symbols + text[inner]
                children[key] = child
            leaf = len(start)
            children[above * symbols + symbol] = leaf
            start.append(at)
            end.append(n)
            link.append(0)
            depth.append(n - len(leaves))
            parent.append(above)
            leaves.append(leaf)
            if unlinked:
                link[unlinked] = above
            unlinked = above if child is not None else 0
            open_suffixes -= 1
            if node == 0 and length:
                length -= 1
                edge = at - open_suffixes + 1
            else:
                node = link[node]
    return parent, depth, [text[s] for s in start], leaves


class SuffixTree:
    """Ranks of all suffixes of ``text`` (numbers above 0) and the lengths on which they agree.

    ``rank`` orders the suffixes with small numbers first, ``falling`` with
    large ones first; in both a suffix comes before those that it begins. Both
    also hold the empty suffix, whose rank is 0.
    """

    def __init__(self, text: np.ndarray):
        parent, depth, first, leaves = _ukkonen([*text.tolist(), 0])
        nodes = len(parent)
        by_depth = np.argsort(depth, kind="stable").tolist()
        size = [0] * nodes
        for leaf in leaves:
            size[leaf] = 1
        for node in reversed(by_depth[1:]):
            size[parent[node]] += size[node]
        above, symbol, sizes = np.array(parent), np.array(first), np.array(size)
        above[0] = -1
        shifts = []
        for direction in (symbol, np.where(symbol == 0, np.iinfo(np.int64).min, -symbol)):
            order = np.lexsort((direction, above))
            before = np.cumsum(sizes[order]) - sizes[order]
            opens = np.searchsorted(above[order], above[order])
            shift = np.empty(nodes, dtype=np.int64)
            shift[order] = before - before[opens]
            shifts.append(shift)
        up, down = (shift.tolist() for shift in shifts)
        for node in by_depth[1:]:
            over = parent[node]
            up[node] += up[over]
            down[node] += down[over]
        first_leaf = np.array(up)
        self.rank, self.falling = first_leaf[leaves], np.array(down)[leaves]
        returns = np.zeros(len(leaves), dtype=np.int32)
        later = np.flatnonzero(shifts[0])
        returns[first_leaf[later]] = np.array(depth)[above[later]]
        self._minima = [returns]
        step = 1
        while 2 * step <= len(returns):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def shared(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes from ``i`` and from ``j`` (never equal) have in common at their beginning."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            on = level == k
            out[on] = np.minimum(self._minima[k][low[on]], self._minima[k][high[on] - (1 << int(k))])
        return out
