"""Deep-shallow suffix sorting.

Multikey quicksort orders suffixes to a shallow depth, eight bytes at a time.
Groups that agree so far, or are small, are ordered by a blind trie each: it
branches only where suffixes differ, so long common prefixes cost one
comparison per suffix.
"""

from __future__ import annotations

import numpy as np

#: Depth in bytes at which tries take over, and the group size at which they do so earlier.
SHALLOW_BYTES = 16
SMALL_GROUP = 64


def deep_shallow_order(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix (suffixes cut at one length, a
    multiple of eight) and, for each place in it, how many first bytes the row
    shares with the one before (0 for the first)."""
    rows, length = suffixes.shape
    words = np.ascontiguousarray(suffixes).view(">u8").astype(np.uint64)
    order, common = [], []

    def add(group: np.ndarray) -> None:
        for row, shared in _trie_order(group, suffixes):
            if order and shared < 0:
                a, b = suffixes[order[-1]], suffixes[row]
                shared = int(np.argmax(a != b)) if (a != b).any() else length
            order.append(row)
            common.append(max(shared, 0))

    stack = [(np.arange(rows), 0)] if rows else []
    while stack:
        group, depth = stack.pop()
        if len(group) <= SMALL_GROUP or depth >= SHALLOW_BYTES // 8:
            add(group)
            continue
        keys = words[group, depth]
        pivot = np.partition(keys, len(keys) // 2)[len(keys) // 2]
        # Popped in rising order: smaller, equal (one word deeper), greater.
        for part, deeper in ((keys > pivot, 0), (keys == pivot, 1), (keys < pivot, 0)):
            if part.any():
                stack.append((group[part], depth + deeper))
    return np.array(order, np.int64), np.array(common, np.int64)


def _trie_order(group: np.ndarray, suffixes: np.ndarray) -> list[tuple[int, int]]:
    """Rows in order with the bytes shared with the row before, -1 for the
    first.  A node is [depth, children by byte, any row below]; a leaf is the
    list of its equal rows."""
    length = suffixes.shape[1]
    texts = [x.tobytes() for x in suffixes[group]]
    root, members = None, {}
    numbers = {}
    for row, text in zip(group.tolist(), texts):
        if text in members:
            members[text].append(row)
            continue
        members[text], numbers[text] = [row], int.from_bytes(text, "big")
        if root is None:
            root = text
            continue
        node = root
        while isinstance(node, list):
            node = node[1].get(text[node[0]], node[2])
        # The leaf reached shares as many bytes as any, which fixes where to branch.
        shared = length - ((numbers[node] ^ numbers[text]).bit_length() + 7) // 8
        parent, node = None, root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == shared:
            node[1][text[shared]] = text
            continue
        below = node[2] if isinstance(node, list) else node
        branch = [shared, {below[shared]: node, text[shared]: text}, below]
        if parent is None:
            root = branch
        else:
            parent[1][text[parent[0]]] = branch
    out, stack = [], [(root, -1)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, list):
            children = [child for _, child in sorted(node[1].items(), key=lambda x: x[0])]
            stack += [(child, node[0]) for child in reversed(children[1:])] + [(children[0], shared)]
        else:
            first, *equal = members[node]
            out += [(first, shared), *((row, length) for row in equal)]
    return out
