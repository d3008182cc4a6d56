"""Deep-shallow sorting of strings, with their longest common prefixes.

Multikey quicksort orders strings by their first bytes, eight at a time. Those
that still agree at the shallow depth go into a blind trie, which finds the
place of a string by looking at branching bytes only and comparing it with one
other string.
"""

from __future__ import annotations

SHALLOW = 32


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Nodes are [depth, {byte: child}]; leaves are lists of equal strings'
    indexes. A string that ends at a node's depth has the byte -1 there."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def insert(self, index: int) -> None:
        text = self.strings[index]
        if self.root is None:
            self.root = ([index], None)
            return
        node = self.root
        while node[1] is not None:
            byte = text[node[0]] if node[0] < len(text) else -1
            node = node[1].get(byte) or next(iter(node[1].values()))
        other = self.strings[node[0][0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node[0].append(index)
            return
        parent, node = None, self.root
        while node[1] is not None and node[0] < depth:
            parent = (node, text[node[0]])
            node = node[1][text[node[0]]]
        byte = text[depth] if depth < len(text) else -1
        if node[1] is not None and node[0] == depth:
            node[1][byte] = ([index], None)
            return
        split = (depth, {byte: ([index], None), other[depth] if depth < len(other) else -1: node})
        if parent is None:
            self.root = split
        else:
            parent[0][1][parent[1]] = split

    def ordered(self) -> tuple[list[int], list[int]]:
        """Indexes in order, and for each the prefix shared with the one before."""
        order, shared, stack = [], [], [(self.root, 0)]
        while stack:
            node, before = stack.pop()
            if node[1] is None:
                order += node[0]
                shared += [before] + [len(self.strings[node[0][0]])] * (len(node[0]) - 1)
            else:
                for rank, byte in reversed(list(enumerate(sorted(node[1])))):
                    stack.append((node[1][byte], node[0] if rank else before))
        return order, shared


def sort_strings(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Indexes of the strings in order, and for each the length of the prefix
    that it shares with the one before (0 for the first)."""
    order: list[int] = []
    shared: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if not group:
            continue
        if len(group) == 1 or depth >= SHALLOW:
            trie = BlindTrie(strings)
            for index in group:
                trie.insert(index)
            indexes, prefixes = trie.ordered()
            prefixes[0] = common_prefix(strings[order[-1]], strings[indexes[0]]) if order else 0
            order += indexes
            shared += prefixes
            continue
        keys = [strings[i][depth : depth + 8] for i in group]
        pivot = keys[len(keys) // 2]
        parts: tuple[list[int], list[int], list[int]] = ([], [], [])
        for index, key in zip(group, keys, strict=True):
            parts[(key > pivot) + (key >= pivot)].append(index)
        # A key of fewer than eight bytes ends its string, so nothing is left to compare.
        stack += [(parts[2], depth), (parts[1], depth + 8 if len(pivot) == 8 else SHALLOW), (parts[0], depth)]
    return order, shared
