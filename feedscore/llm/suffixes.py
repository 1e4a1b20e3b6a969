"""Suffixes of a byte array in the order of their first bytes."""

from __future__ import annotations

import numpy as np


def heads(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes."""
    out = np.zeros(len(at), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | text[at + k]
    return out


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their next ``depth`` bytes, and the group each belongs to.

    Suffixes that agree in all those bytes share a group. Groups are formed by the first eight
    bytes and split by the following eight as long as they hold more than one suffix. ``text``
    needs eight bytes of padding; reads past it see the last bytes.
    """
    last = len(text) - 8
    keys = heads(text, starts)
    by_key = np.argsort(keys)
    order, keys = starts[by_key], keys[by_key]
    new = np.ones(len(order), np.int64)
    new[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(new)
    for seen in [*range(8, depth - 7, 8), *([depth - 8] if depth % 8 else [])]:
        tied = np.zeros(len(order), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        rest = np.flatnonzero(tied)
        if not len(rest):
            break
        keys = heads(text, np.minimum(order[rest] + seen, last))
        inner = np.lexsort((keys, group[rest]))
        order[rest] = order[rest[inner]]
        keys, owner = keys[inner], group[rest]
        new[1:] = group[1:] != group[:-1]
        new[rest[1:]] |= (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        group = np.cumsum(new)
    return order, group
