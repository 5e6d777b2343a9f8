"""Deep-shallow suffix sorting with longest common prefix (LCP) lengths.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort separates most suffixes within their first bytes, but would repeatedly
scan groups with a long common prefix. Those groups are sorted with a blind trie, which inspects
only the branching bytes and needs just one full comparison per suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

SHALLOW_DEPTH = 16

# Multikey quicksort compares one machine word at a time.
_KEY_BYTES = 8


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> Iterator[tuple[int, int]]:
    """Yield each suffix's index and LCP length with its predecessor, in ascending suffix order."""
    previous = b""
    for group in _multikey_quicksort(suffixes, shallow_depth):
        for index, lcp in _blind_trie_sort(suffixes, group):
            yield index, (
                common_prefix_length(previous, suffixes[index]) if lcp is None else lcp
            )
        previous = suffixes[index]


def _multikey_quicksort(
    suffixes: Sequence[bytes], shallow_depth: int
) -> Iterator[list[int]]:
    """Yield index groups of suffixes that are equal up to ``shallow_depth``, in ascending order."""
    stack = [(list(range(len(suffixes))), 0)] if suffixes else []
    while stack:
        group, depth = stack.pop()
        if len(group) == 1 or depth >= shallow_depth:
            yield group
            continue
        keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
        pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
        less, equal, greater = [], [], []
        for index, key in zip(group, keys):
            (less if key < pivot else equal if key == pivot else greater).append(index)
        partitions = (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
        stack += [partition for partition in partitions if partition[0]]


class _TrieNode:
    """A trie node whose suffixes share a ``depth``-byte prefix; ``sample`` is any one of them.

    Children are keyed by the next byte, or by empty bytes for a suffix that ends at this node. A
    leaf is a list of the indices of equal suffixes.
    """

    __slots__ = ("depth", "sample", "children")

    def __init__(self, depth: int, sample: bytes, children: dict):
        self.depth = depth
        self.sample = sample
        self.children = children


def _blind_trie_sort(
    suffixes: Sequence[bytes], group: list[int]
) -> Iterator[tuple[int, int | None]]:
    """Yield a group's ``(index, lcp)`` pairs in suffix order. The first LCP is ``None``."""
    stack = [(_build_trie(suffixes, group), None)]
    while stack:
        node, lcp = stack.pop()
        if isinstance(node, _TrieNode):
            *other_keys, min_key = sorted(node.children, reverse=True)
            stack += [(node.children[byte], node.depth) for byte in other_keys]
            stack.append((node.children[min_key], lcp))
        else:
            for index in node:
                yield index, lcp
                lcp = len(suffixes[index])


def _build_trie(suffixes: Sequence[bytes], group: list[int]) -> _TrieNode | list[int]:
    sentinel = {None: group[:1]}
    for index in group[1:]:
        suffix, path = suffixes[index], [(sentinel, None)]

        # Descend on the branching bytes only, skipping the bytes between them.
        node = sentinel[None]
        while isinstance(node, _TrieNode):
            byte = suffix[node.depth : node.depth + 1]
            if byte not in node.children:
                break
            path.append((node.children, byte))
            node = node.children[byte]

        # A single full comparison finds where the suffix diverges from that path.
        nearest = node.sample if isinstance(node, _TrieNode) else suffixes[node[0]]
        if nearest == suffix:
            node.append(index)
            continue
        depth = common_prefix_length(nearest, suffix)
        for siblings, byte in path:
            node = siblings[byte]
            if not isinstance(node, _TrieNode) or node.depth >= depth:
                break
        if not isinstance(node, _TrieNode) or node.depth > depth:
            node = siblings[byte] = _TrieNode(
                depth, nearest, {nearest[depth : depth + 1]: node}
            )
        node.children[suffix[depth : depth + 1]] = [index]
    return sentinel[None]
