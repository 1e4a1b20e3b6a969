"""Suffix arrays by Lyndon grouping, in linear time and without recursion.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all its own suffixes;
it ends where the next smaller suffix starts. Suffixes are first grouped by Lyndon prefix, then
each group is put in the order of the suffixes that follow those prefixes.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """(group of each suffix, its previous smaller suffix or -1, groups in ascending order).

    Groups start as single bytes and are finished from the greatest down. Every suffix of a
    finished group lengthens the prefix of the nearest unfinished suffix before it, its
    previous smaller one, which moves to a new group just above its old one.
    """
    group = list(text)
    before, after = list(range(-1, len(text))), list(range(1, len(text) + 3))
    members: list[list[int]] = [[] for _ in range(256)]
    for at, byte in enumerate(text):
        members[byte].append(at)
    below, above = list(range(-1, 255)), list(range(1, 257))

    def lengthen(parents: list[int]) -> None:
        moved: dict[int, int] = {}
        for parent in parents:
            old = group[parent]
            if old in moved:
                group[parent] = new = moved[old]
                members[new].append(parent)
            else:
                group[parent] = new = moved[old] = len(members)
                members.append([parent])
                over = above[old]
                below.append(old)
                above.append(over)
                below[over] = above[old] = new

    finished, now = [], 255
    while now >= 0:
        parents, copies, last = [], {}, -1
        for at in members[now]:
            if group[at] == now:
                parent, following = before[at], after[at]
                after[parent], before[following] = following, parent
                if parent != last:
                    parents.append(parent)
                    last = parent
                elif parent >= 0:
                    copies[parent] = copies.get(parent, 1) + 1
        if copies:  # a prefix lengthened by more copies is the greater
            levels: dict[int, list[int]] = {}
            for parent, count in copies.items():
                levels.setdefault(count, []).append(parent)
            for count in sorted(levels, reverse=True):
                lengthen(levels[count])
            parents = [parent for parent in parents if parent not in copies]
        if parents:
            lengthen(parents)
        finished.append(now)
        now = below[now]
    return group, before, finished[::-1]


def suffix_array(text: bytes) -> np.ndarray:
    """The places of ``text`` in the order of the suffixes that start there."""
    group, smaller, ascending = _lyndon_groups(text)
    order: list[list[int]] = [[] for _ in ascending]
    # When a suffix has its place, so have those whose Lyndon prefix ends at it: next in their group.
    at = len(text) - 1
    while at >= 0:
        order[group[at]].append(at)
        at = smaller[at]
    out: list[int] = []
    for name in ascending:
        for start in order[name]:
            at, last = start - 1, smaller[start]
            while at != last:
                order[group[at]].append(at)
                at = smaller[at]
        out += order[name]
    return np.array(out, np.int64)


def equal_heads(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes of ``order`` agree with the one before them in their first ``depth`` bytes."""
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for k in range(depth):
        left = left[text[order[left] + k] == text[order[left - 1] + k]]
    same[left] = True
    return same
