"""Sort suffixes of a byte string deep-shallow, and find those that begin alike.

Suffixes are ordered by multikey quicksort to a shallow depth, eight bytes to
a key: each pass sorts the groups that still tie by their next key. Groups
that tie beyond that depth share long prefixes, for which key by key sorting
is slow; a blind trie orders each of them. Such a trie holds only the depths
at which suffixes part, so adding one costs a descent and one comparison.
"""

from __future__ import annotations

import numpy as np

KEY_BYTES = 8
SHALLOW_KEYS = 4


def _shallow(text: np.ndarray, starts: np.ndarray, keys: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in order of their first ``keys`` keys, and a group number that ties share."""
    words = np.zeros(text.size + KEY_BYTES, np.uint64)
    padded = np.concatenate((text, np.zeros(2 * KEY_BYTES, np.uint8)))
    for i in range(KEY_BYTES):
        words = (words << np.uint64(8)) | padded[i : i + words.size]
    order = starts.copy()
    group = np.zeros(order.size, np.int64)
    tied = np.arange(order.size)
    for depth in range(keys):
        at = np.minimum(order[tied] + depth * KEY_BYTES, words.size - 1)
        key = words[at]
        ranked = np.lexsort((key, group[tied]))
        order[tied] = order[tied[ranked]]
        key = key[ranked]
        parts = np.ones(tied.size, bool)
        parts[1:] = (key[1:] != key[:-1]) | (group[tied[1:]] != group[tied[:-1]])
        group[tied] = tied[np.maximum.accumulate(np.where(parts, np.arange(tied.size), 0))]
        alone = parts & np.append(parts[1:], True)
        tied = tied[~alone]
        if not tied.size:
            break
    return order, group


def _blind_trie(text: bytes, suffixes: list[int], limit: int) -> list[list[int]]:
    """``suffixes`` in the order of their first ``limit`` bytes; those that agree in all of them lie in one list."""
    root: list | None = None  # an inner node is [depth, {byte: node}], a leaf is a list of suffixes under depth -1
    for s in suffixes:
        if root is None:
            root = [-1, [s]]
            continue
        node = root
        while node[0] >= 0:
            kids = node[1]
            node = kids.get(text[s + node[0]]) or next(iter(kids.values()))
        other = node[1][0]
        mine, theirs = text[s : s + limit], text[other : other + limit]
        if mine == theirs:
            node[1].append(s)
            continue
        differ = int.from_bytes(mine, "big") ^ int.from_bytes(theirs, "big")
        depth = limit - (differ.bit_length() + 7) // 8
        parent, node = None, root
        while 0 <= node[0] < depth:
            parent, node = node, node[1][text[s + node[0]]]
        leaf = [-1, [s]]
        if node[0] == depth:
            node[1][text[s + depth]] = leaf
            continue
        fork = [depth, {text[other + depth]: node, text[s + depth]: leaf}]
        if parent is None:
            root = fork
        else:
            parent[1][text[s + parent[0]]] = fork
    ordered, waiting = [], [root] if root else []
    while waiting:
        node = waiting.pop()
        if node[0] < 0:
            ordered.append(node[1])
        else:
            waiting.extend(node[1][c] for c in sorted(node[1], reverse=True))
    return ordered


def sort_suffixes(text: bytes, starts: np.ndarray, limit: int, shallow_keys: int = SHALLOW_KEYS) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``starts`` by their first ``limit`` bytes.

    Every start must have ``limit`` bytes after it. Returns the starts in
    order, and for each whether its ``limit`` bytes also begin another start.
    """
    keys = min(shallow_keys, limit // KEY_BYTES)
    order, group = _shallow(np.frombuffer(text, np.uint8), np.asarray(starts, np.int64), keys)
    repeated = np.zeros(order.size, bool)
    first = np.flatnonzero(np.diff(group, prepend=-1) != 0)
    ends = np.append(first[1:], order.size)
    for lo, hi in zip(first[ends - first > 1].tolist(), ends[ends - first > 1].tolist(), strict=True):
        at = lo
        for alike in _blind_trie(text, order[lo:hi].tolist(), limit):
            order[at : at + len(alike)] = alike
            if len(alike) > 1:
                repeated[at : at + len(alike)] = True
            at += len(alike)
    return order, repeated
