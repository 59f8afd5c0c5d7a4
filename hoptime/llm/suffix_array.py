"""Suffix array by linear grouping.

First, suffixes are grouped by their longest Lyndon prefix. Groups are
processed from the largest to the smallest: each suffix finds the nearest one
before it that lies in a smaller group, and these are moved to new groups
right behind their old ones, further the more suffixes pointed at them. Then a
single pass from the smallest suffix up puts every suffix into its final place
in its group; nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order."""
    n = len(text)
    first, total = [0] * 256, 0
    sizes = Counter(text)
    size = [0] * (n + 1)
    for symbol in sorted(sizes):
        first[symbol], size[total] = total, sizes[symbol]
        total += sizes[symbol]
    group = [first[c] for c in text]
    group.append(-1)  # reached from the first suffix: smaller than all groups
    place, order, fill = [0] * n, [0] * n, first.copy()
    for i, c in enumerate(text):
        place[i] = fill[c]
        order[fill[c]] = i
        fill[c] += 1

    smaller = list(range(-1, n - 1))  # nearest earlier suffix in a smaller group, once its group is done
    end = n
    while end > 0:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in order[start:end]:
            j = smaller[i]
            while group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = start
        if not pointed:
            continue
        most = max(pointed.values())
        layers = [list(pointed)] if most == 1 else [[j for j, times in pointed.items() if times == layer]
                                                    for layer in range(most, 0, -1)]
        for layer in layers:
            for j in layer:  # to the end of its group
                old = group[j]
                size[old] -= 1
                last, at = old + size[old], place[j]
                other = order[last]
                order[at], order[last], place[other], place[j] = other, j, at, last
            new = [group[j] + size[group[j]] for j in layer]
            for j, start_of in zip(layer, new):
                group[j] = start_of
                size[start_of] += 1

    result, free, placed = [0] * n, list(range(n + 1)), [False] * n + [True]
    i = n - 1  # the empty suffix comes first; the suffixes it follows come next
    for at in range(-1, n):
        if at >= 0:
            i = result[at] - 1
        while i >= 0 and not placed[i]:
            result[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = smaller[i]
    return result
