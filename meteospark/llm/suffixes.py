"""Sorting suffixes that share long prefixes: deep-shallow sorting.

Multikey quicksort orders suffixes by a few bytes at a time, down to a shallow depth.  Those
still equal there share a long prefix and would cost it many steps; blind tries order them.
Such a trie knows only the bytes at which its members part, so adding one takes a walk over
a few bytes and a single comparison with the member that the walk ends at.
"""

from __future__ import annotations

#: Bytes compared at once, and the depth from which on tries take over.
STEP = 8
SHALLOW = 24


def common(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    return n if a == b else n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class Branch:
    """Members that are equal up to ``depth``, by the byte there; the end of a string is b""."""

    __slots__ = ("below", "depth")

    def __init__(self, depth: int, below: dict[bytes, Branch | list[int]]):
        self.depth, self.below = depth, below


def blind_order(rows: list[int], texts: list[bytes]) -> list[int]:
    """The rows in the order of their texts, from a blind trie; its leaves are rows with equal texts."""
    top: Branch | list[int] = [rows[0]]
    for row in rows[1:]:
        text, node = texts[row], top
        while isinstance(node, Branch):
            node = node.below.get(text[node.depth : node.depth + 1]) or next(iter(node.below.values()))
        leaf = texts[node[0]]
        shared = common(text, leaf)
        if shared == len(text) == len(leaf):
            node.append(row)
            continue
        parent, edge, node = None, b"", top
        while isinstance(node, Branch) and node.depth < shared:
            parent, edge = node, text[node.depth : node.depth + 1]
            node = node.below[edge]
        if isinstance(node, Branch) and node.depth == shared:
            node.below[text[shared : shared + 1]] = [row]
            continue
        branch = Branch(shared, {leaf[shared : shared + 1]: node, text[shared : shared + 1]: [row]})
        if parent is None:
            top = branch
        else:
            parent.below[edge] = branch
    order, todo = [], [top]
    while todo:
        node = todo.pop()
        if isinstance(node, Branch):
            todo += [node.below[b] for b in sorted(node.below, reverse=True)]
        else:
            order += node
    return order


def suffix_order(texts: list[bytes]) -> list[int]:
    """Row numbers in the order of their texts; equal texts stand together."""
    order, todo = [], [(list(range(len(texts))), 0)]
    while todo:
        rows, depth = todo.pop()
        if len(rows) == 1:
            order += rows
        elif depth >= SHALLOW:
            order += blind_order(rows, texts)
        elif rows:
            parts = [texts[r][depth : depth + STEP] for r in rows]
            pivot = parts[len(parts) // 2]
            more = [r for r, part in zip(rows, parts) if part > pivot]
            equal = [r for r, part in zip(rows, parts) if part == pivot]
            less = [r for r, part in zip(rows, parts) if part < pivot]
            todo += [(more, depth), (equal, depth + STEP), (less, depth)]
    return order
