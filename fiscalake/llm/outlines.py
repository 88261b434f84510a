"""Page outlines (DOM structure without text) and simple tree matching between them.

See Yang, "Identifying Syntactic Differences Between Two Programs" (1991) for the matching, and Zhai and
Liu, "Web Data Extraction Based on Partial Tree Alignment" (2005) for merging several trees into one.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce

from fiscalake.llm.memo import remembering


class Outline:
    """A tree serialized as one line per node: one space per depth level, then a label such as `div.post.wide`.

    Nodes are numbered in preorder, so a node's subtree is `range(node, ends[node])`.
    """

    def __init__(self, text: str):
        self.lines = text.split("\n")
        self.labels = [line.lstrip(" ") for line in self.lines]
        self.tags = [label.partition(".")[0] for label in self.labels]
        self.children, self.ends, ancestors = (
            [[] for _ in self.lines],
            [len(self.lines)] * len(self.lines),
            [],
        )
        for node, (line, label) in enumerate(zip(self.lines, self.labels)):
            while len(ancestors) > len(line) - len(label):
                self.ends[ancestors.pop()] = node
            if ancestors:
                self.children[ancestors[-1]].append(node)
            ancestors.append(node)

    def below(self, node: int) -> slice:
        """Return the slice covering a node and its descendants."""
        return slice(node, self.ends[node])


@remembering
def outline_of(text: str) -> Outline:
    """Parse a serialized outline. The result is cached and shared between callers, so do not mutate it."""
    return Outline(text)


def match_trees(left: Outline, right: Outline) -> dict[int, int]:
    """Return the maximum-weight node matching that preserves parent-child relationships and sibling order.

    Equal labels have weight 2. Nodes that share only a tag have weight 1, and match only if some children match.
    """

    @cache
    def build_dp_table(left_node: int, right_node: int) -> list[list[int]]:
        dp = [[0] * (len(right.children[right_node]) + 1)]
        for left_child in left.children[left_node]:
            row = [0]
            for j, right_child in enumerate(right.children[right_node]):
                row.append(
                    max(
                        row[j],
                        dp[-1][j + 1],
                        dp[-1][j] + compute_weight(left_child, right_child),
                    )
                )
            dp.append(row)
        return dp

    def compute_weight(left_node: int, right_node: int) -> int:
        if left.tags[left_node] != right.tags[right_node]:
            return 0
        child_weight = (
            build_dp_table(left_node, right_node)[-1][-1]
            if left.children[left_node] and right.children[right_node]
            else 0
        )
        return child_weight + (
            2
            if left.labels[left_node] == right.labels[right_node]
            else child_weight > 0
        )

    def backtrack(left_node: int, right_node: int) -> Iterator[tuple[int, int]]:
        yield left_node, right_node
        dp = build_dp_table(left_node, right_node)
        i = len(left.children[left_node])
        j = len(right.children[right_node])
        while dp[i][j]:
            if dp[i][j] == dp[i - 1][j]:
                i -= 1
            elif dp[i][j] == dp[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield from backtrack(
                    left.children[left_node][i], right.children[right_node][j]
                )

    return (
        {node: node for node in range(len(left.lines))}
        if left.lines == right.lines
        else dict(backtrack(0, 0))
    )


@remembering
def align(outline: str, wrapper: str) -> dict[int, int]:
    """Map each matched outline node to its wrapper node. Cached because a host's pages have few distinct outlines."""
    return match_trees(outline_of(outline), outline_of(wrapper))


def merge_outlines(outlines: Sequence[str]) -> str:
    """Merge all outlines into the first, inserting each unmatched subtree before its next matched sibling."""

    def merge_pair(seed: Outline, other: Outline) -> Outline:
        matches = match_trees(seed, other)

        def iter_merged_lines(node: int) -> Iterator[str]:
            yield seed.lines[node]
            cursor = matches[node] + 1
            for child in seed.children[node]:
                if child in matches:
                    yield from other.lines[cursor : matches[child]]
                    yield from iter_merged_lines(child)
                    cursor = other.ends[matches[child]]
                else:
                    yield from seed.lines[seed.below(child)]
            yield from other.lines[cursor : other.ends[matches[node]]]

        return Outline("\n".join(iter_merged_lines(0)))

    return "\n".join(reduce(merge_pair, map(Outline, outlines)).lines)
