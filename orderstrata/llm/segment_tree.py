"""A segment tree of character and token counts over the consecutive segments of one text."""

from collections.abc import Sequence
from dataclasses import dataclass

Segment = tuple[int, int]


@dataclass
class SegmentTree:
    """An array-backed segment tree. Node 1 is the root, and node ``n`` stores the sum of ``2n`` and ``2n + 1``.

    The second half of each array holds the leaves, some of which may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, segments: Sequence[Segment]) -> "SegmentTree":
        """Build a tree whose leaves are the given ``(characters, tokens)`` counts."""
        n_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        padding = [0] * (n_leaves - len(segments))
        return cls(
            *(
                _build_sum_tree([segment[field] for segment in segments] + padding)
                for field in (0, 1)
            )
        )

    @property
    def leaves(self) -> range:
        return range(len(self.chars) // 2, len(self.chars))

    def leaf_at(self, position: int) -> int:
        """Return the leaf containing the character at ``position``, or the nearest non-empty leaf if out of range."""
        node, first_leaf = 1, self.leaves.start
        position = max(0, min(position, self.chars[1] - 1))
        while node < first_leaf:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node

    def before(self, node: int) -> Segment:
        """Return the prefix sums of characters and tokens to the left of ``node``."""
        chars = tokens = 0
        while node > 1:
            if node % 2:
                chars = chars + self.chars[node - 1]
                tokens = tokens + self.tokens[node - 1]
            node //= 2
        return chars, tokens

    def update(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf's counts and propagate the change to its ancestors."""
        node = leaf
        char_delta = chars - self.chars[leaf]
        token_delta = tokens - self.tokens[leaf]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _build_sum_tree(level: list[int]) -> list[int]:
    nodes = level
    while len(level) > 1:
        level = [
            left + right for left, right in zip(level[::2], level[1::2], strict=True)
        ]
        nodes = level + nodes
    return [0, *nodes]
