"""Suffix sorting by linear grouping.

Every suffix begins with a longest Lyndon word, its Lyndon prefix. Suffixes with
the same prefix form a group, and groups in the order of their prefixes are the
suffix array up to the order within groups.

The first phase finds the groups. They start as equal first symbols and are taken
in descending order. Each suffix of the current group has a previous smaller
suffix, found by following pointers over the greater ones between. That suffix's
prefix ends where the current one begins, so it grows by the current prefix, once
for each suffix that points to it; those that grew are split from their group as
a greater one. The second phase walks the suffix array from its start. What follows
a suffix's Lyndon prefix decides its place in its group, so each suffix reached
places those whose prefix ends just before it. No part is sorted again or renamed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an integer sequence in ascending order; a suffix that is a prefix of another comes first."""
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    sizes = np.diff(np.append(heads, n))
    first = np.empty(n, np.int64)
    first[order] = np.repeat(heads, sizes)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)

    members, group, place = order.tolist(), first.tolist(), place.tolist()
    size = dict(zip(heads.tolist(), sizes.tolist()))
    length, smaller = [1] * n, [-1] * n

    end = n
    while end:
        current = group[members[end - 1]]
        own = sorted(members[current:end])
        grown: dict[int, int] = defaultdict(int)
        for i in own:
            before = i - 1
            while before >= 0 and group[before] >= current:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                grown[before] += 1
        added = length[own[0]]
        by_count: dict[int, list[int]] = defaultdict(list)
        for i, times in grown.items():
            length[i] += times * added
            by_count[times].append(i)
        for times in sorted(by_count, reverse=True):
            split: dict[int, list[int]] = defaultdict(list)
            for i in by_count[times]:
                split[group[i]].append(i)
            for old, moved in split.items():
                last = old + size[old]
                start = last - len(moved)
                if start == old:
                    continue  # the whole group grew alike
                for i in moved:
                    last -= 1
                    other, at = members[last], place[i]
                    members[at], members[last] = other, i
                    place[other], place[i] = at, last
                for i in moved:
                    group[i] = start
                size[old], size[start] = start - old, len(moved)
        end = current

    result, free = [0] * n, list(range(n))
    reached = -1
    after = n
    while True:
        i = after - 1
        while i >= 0 and i + length[i] == after:
            head = group[i]
            result[free[head]] = i
            free[head] += 1
            i = smaller[i]
        reached += 1
        if reached == n:
            return np.array(result, np.int64)
        after = result[reached]
