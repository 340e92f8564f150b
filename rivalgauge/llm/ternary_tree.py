"""Iterative ternary search tree, based on Bentley and Sedgewick (1997)."""

from collections.abc import Iterator

ROOT = 0

_NONE = -1


class TernaryTree:
    """A trie in which each node's children form a binary search tree keyed by symbol.

    A node's `equal` link points to that tree, and `lower` and `higher` point to its siblings. For
    each path, `trails` lists the node of every prefix, starting at the root.
    """

    def __init__(self, paths: list[list[int]]) -> None:
        """Insert the sorted `paths` in median-first order to balance the sibling trees."""
        self.symbols = [_NONE]
        self.lower = [_NONE]
        self.equal = [_NONE]
        self.higher = [_NONE]
        self.trails: list[list[int]] = [[] for _ in paths]
        ranges = [(0, len(paths))]
        while ranges:
            start, stop = ranges.pop()
            if start < stop:
                median = (start + stop) // 2
                self.trails[median] = self._insert(paths[median])
                ranges += (start, median), (median + 1, stop)

    def _insert(self, path: list[int]) -> list[int]:
        prefix_nodes = [ROOT]
        for symbol in path:
            links, parent = self.equal, prefix_nodes[-1]
            while (node := links[parent]) != _NONE and self.symbols[node] != symbol:
                links = self.lower if symbol < self.symbols[node] else self.higher
                parent = node
            if node == _NONE:
                node = links[parent] = len(self.symbols)
                self.symbols.append(symbol)
                for link_array in (self.lower, self.equal, self.higher):
                    link_array.append(_NONE)
            prefix_nodes.append(node)
        return prefix_nodes

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Yield each non-root node with its trie parent and depth, parents before children."""
        stack = [(self.equal[ROOT], ROOT, 1)]
        while stack:
            node, parent, depth = stack.pop()
            if node != _NONE:
                yield node, parent, depth
                stack += (self.higher[node], parent, depth), (
                    self.lower[node],
                    parent,
                    depth,
                )
                stack.append((self.equal[node], node, depth + 1))
