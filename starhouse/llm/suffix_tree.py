"""Suffix trees of integer sequences, and the common prefix of any two suffixes in constant time."""

from __future__ import annotations

import numpy as np


def build_tree(text: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's tree: children by first symbol (None for leaves), and where each node's edge begins and ends.

    The last symbol must occur nowhere else, so that every suffix ends in a leaf.
    Edges of leaves end at the text's end. Node 0 is the root.
    """
    size = len(text)
    children: list[dict[int, int] | None] = [{}]
    first, last, link = [0], [0], [0]
    node, edge, length, pending = 0, 0, 0, 0  # the active point: ``length`` symbols below node, along text[edge]
    for end, symbol in enumerate(text):
        pending += 1
        inner = 0  # the inner node that still lacks its suffix link
        while pending:
            if not length:
                edge = end
            child = children[node].get(text[edge])
            if child is None:
                children[node][text[edge]] = len(first)
                children.append(None)
                first.append(end)
                last.append(size)
                link.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                start = first[child]
                span = min(last[child], end + 1) - start
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if text[start + length] == symbol:
                    if inner:
                        link[inner] = node
                    length += 1
                    break
                middle = len(first)
                children[node][text[edge]] = middle
                children += [{symbol: middle + 1, text[start + length]: child}, None]
                first += [start, end]
                last += [start + length, size]
                link += [0, 0]
                first[child] = start + length
                if inner:
                    link[inner] = middle
                inner = middle
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = end - pending + 1
    return children, first, last


class Suffixes:
    """The suffixes of a sequence in order, read from an Euler tour of its tree.

    The tour meets the leaves in the order of their suffixes. The lowest common
    ancestor of two leaves is the shallowest node met between them, so a table of
    minima over runs of powers of two answers each query with two look-ups.
    """

    def __init__(self, text: np.ndarray) -> None:
        """``text`` holds numbers of at least 0."""
        self.size = len(text)
        self.tree = build_tree([*text.tolist(), -1])
        starts, shallow = self._tour(descending=False)
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[starts] = np.arange(self.size + 1)
        self.minima = [np.array(shallow, np.int32)]
        while 2 << (len(self.minima) - 1) <= self.size + 1:
            row, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(row[:-step], row[step:]))

    def _tour(self, descending: bool) -> tuple[list[int], list[int]]:
        """Where the suffix of each leaf begins, and the least depth met since the leaf before it."""
        children, first, last = self.tree
        size, starts, shallow, least = self.size + 1, [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, turn = stack.pop()
            if turn >= 0:
                least = turn  # not its parent's first child: the tour has just been at the parent
            below = children[node]
            if below is None:
                starts.append(first[node] - above)
                shallow.append(least)
                continue
            depth = above + last[node] - first[node]
            symbols = sorted(below, reverse=not descending)  # the last one is visited first
            if descending and symbols[0] == -1:
                symbols.append(symbols.pop(0))
            for symbol in symbols[:-1]:
                stack.append((below[symbol], depth, depth))
            stack.append((below[symbols[-1]], depth, -1))
        return starts, shallow

    def reversed_rank(self) -> np.ndarray:
        """Ranks when greater symbols come first; a suffix still comes after its own prefixes."""
        rank = np.empty(self.size + 1, np.int64)
        rank[self._tour(descending=True)[0]] = np.arange(self.size + 1)
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes from a[k] and b[k], which differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out
