"""Prefix tree for the similarity join of shingle sets within a single task."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import accumulate, repeat


@dataclass(slots=True)
class _Node:
    """A radix tree node whose edge holds the tokens shared by all sets in its subtree."""

    edge: Sequence[int]
    weight: int
    # Subtree statistics: minimum set size, maximum weight after this edge, and a label if all sets are connected.
    smallest: int
    rest: int
    label: int | None
    children: dict[int, "_Node"] = field(default_factory=dict)
    # The size and label of each set that ends at this node.
    ends: list[tuple[int, int]] = field(default_factory=list)

    def split(self, prefix_length: int, prefix_weight: int) -> "_Node":
        """Split the edge after ``prefix_length`` tokens of total weight ``prefix_weight`` and return the new parent."""
        child = replace(
            self, edge=self.edge[prefix_length:], weight=self.weight - prefix_weight
        )
        suffix_weight = child.weight + child.rest
        return _Node(
            self.edge[:prefix_length],
            prefix_weight,
            self.smallest,
            suffix_weight,
            self.label,
            {child.edge[0]: child},
        )


class PrefixTree:
    """An index of weighted token sets that links each new set to all earlier ones meeting the Jaccard threshold.

    Tokens follow one global order. Only connected components are tracked, so subtrees already in the new set's
    component are skipped, which avoids quadratic cost on large clusters of near duplicates.
    """

    def __init__(self, threshold: Fraction) -> None:
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._top: dict[int, _Node] = {}
        self._parents: dict[int, int] = {}

    def add(
        self, label: int, size: int, tokens: Sequence[int], weights: Sequence[int]
    ) -> None:
        """Link and insert a set. ``tokens`` must be ascending; ``size`` also counts elements unique to this set."""
        suffix_weights = [*accumulate(reversed(weights), initial=0)][::-1]
        self._parents.setdefault(label, label)
        self._probe(label, size, tokens, dict(zip(tokens, weights)), suffix_weights)
        self._insert(label, size, tokens, suffix_weights)

    def links(self) -> list[tuple[int, int]]:
        """Return ``(label, root)`` for each non-root label, where the root is the smallest label in its component."""
        return [
            (label, root)
            for label in self._parents
            if (root := self._find(label)) != label
        ]

    def _probe(
        self,
        label: int,
        size: int,
        tokens: Sequence[int],
        token_weights: dict[int, int],
        suffix_weights: list[int],
    ) -> None:
        root = self._find(label)
        stack = [(node, 0) for node in reversed(self._top.values())]
        while stack:
            node, overlap = stack.pop()
            if node.label is not None and self._find(node.label) == root:
                continue
            overlap += sum(map(token_weights.get, node.edge, repeat(0)))
            max_overlap = overlap + min(
                node.rest, suffix_weights[bisect_right(tokens, node.edge[-1])]
            )
            if self._per_overlap * max_overlap < self._per_size * (
                size + node.smallest
            ):
                continue
            for other_size, other_label in node.ends:
                if self._per_overlap * overlap >= self._per_size * (size + other_size):
                    root, merged_root = sorted((root, self._find(other_label)))
                    self._parents[merged_root] = root
            stack.extend(zip(reversed(node.children.values()), repeat(overlap)))

    def _insert(
        self, label: int, size: int, tokens: Sequence[int], suffix_weights: list[int]
    ) -> None:
        children, depth = self._top, 0
        while depth < len(tokens):
            if (node := children.get(tokens[depth])) is None:
                node = children[tokens[depth]] = _Node(
                    tokens[depth:], suffix_weights[depth], size, 0, label
                )
            segment = tokens[depth : depth + len(node.edge)]
            if segment != node.edge:
                n_shared = next(
                    (i for i, token in enumerate(segment) if token != node.edge[i]),
                    len(segment),
                )
                node = children[tokens[depth]] = node.split(
                    n_shared, suffix_weights[depth] - suffix_weights[depth + n_shared]
                )
            depth += len(node.edge)
            node.smallest = min(node.smallest, size)
            node.rest = max(node.rest, suffix_weights[depth])
            if node.label is not None and self._find(node.label) != self._find(label):
                node.label = None
            children = node.children
        node.ends.append((size, label))

    def _find(self, label: int) -> int:
        while (parent := self._parents[label]) != label:
            self._parents[label] = label = self._parents[parent]
        return label
