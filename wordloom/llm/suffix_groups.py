"""Suffix sorting by linear grouping.

Suffixes are first grouped by their longest prefix that is a Lyndon word.  The
groups are visited from the highest down; each suffix of a group points to the
nearest one before it in a lower group, whose own prefix therefore reaches over
it.  The suffixes pointed to move to a new group above their old one, those
pointed to most often the highest.  The final groups then hand out the order
directly: a suffix that gets its place gives the next place in their groups to
the one before it and along the pointers from there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes of a sequence of integers, in lexicographic order."""
    values = np.asarray(symbols, np.int64)
    n = len(values)
    if not n:
        return []
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], np.diff(values[order]) != 0])
    first = np.flatnonzero(new)
    # Position 0 is that of the end of the sequence, a suffix below all others.
    starts = np.zeros(n, np.int64)
    starts[order] = first[np.cumsum(new) - 1] + 1
    group = [*starts.tolist(), 0]
    members = [n, *order.tolist()]
    place = [0] * (n + 1)
    for k, i in enumerate(members):
        place[i] = k
    before = _group_by_lyndon_prefix(group, members, place)

    following = list(range(n + 1))
    result = [-1] * (n + 1)
    placed = bytearray(n + 1)
    result[0], placed[n], following[0] = n, 1, 1
    for k in range(n + 1):
        i = result[k] - 1
        while i >= 0 and not placed[i]:
            at = following[group[i]]
            following[group[i]] = at + 1
            result[at], placed[i] = i, 1
            i = before[i]
    return result[1:]


def _group_by_lyndon_prefix(group: list[int], members: list[int], place: list[int]) -> list[int]:
    """Refine ``group``, the place where each suffix's group starts; returns the pointers.

    ``members`` lists the suffixes by group, and ``place`` says where each one stands there.
    """
    before = [-1] * len(group)
    ends = {}
    for k, i in enumerate(members):
        ends[group[i]] = k + 1
    end = len(members)
    while end > 0:
        start = group[members[end - 1]]
        pointed: Counter[int] = Counter()
        for i in sorted(members[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] += 1
        # The most pointed-to suffixes leave first and end up highest.
        by_count: dict[int, list[int]] = {}
        for j, times in pointed.items():
            by_count.setdefault(times, []).append(j)
        for times in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for j in by_count[times]:
                old = group[j]
                last = ends[old] - moved.get(old, 0) - 1
                other, at = members[last], place[j]
                members[at], members[last] = other, j
                place[other], place[j] = at, last
                moved[old] = moved.get(old, 0) + 1
            for old, count in moved.items():
                stop = ends[old]
                ends[old] = stop - count
                if stop - count > old:
                    ends[stop - count] = stop
                    for k in range(stop - count, stop):
                        group[members[k]] = stop - count
                else:
                    ends[old] = stop
        end = start
    return before
