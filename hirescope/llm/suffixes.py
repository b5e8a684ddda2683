"""Suffix arrays by linear grouping.

Suffixes are grouped by the longest Lyndon word that they begin with.  Groups are taken in descending order:
each member is taken out of a linked list of positions, whose entry to the left is then the previous smaller
suffix, and suffixes so reached move up into new groups.  The finished groups give the order directly; no
names are assigned and nothing is sorted again.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order.  The last symbol must be smaller than all others."""
    n = len(text)
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        if symbol in members:
            members[symbol].append(i)
        else:
            members[symbol] = [i]
    # A group is named by the first place of its range in the result; ``top`` finds it by its last place.
    group, top, last, place = [0] * n, [0] * n, [0] * n, 0
    listed: list[list[int] | None] = [None] * n
    for symbol in sorted(members):
        own = members[symbol]
        for i in own:
            group[i] = place
        listed[place] = own
        end = place + len(own) - 1
        top[end], last[place] = place, end
        place = end + 1
    left, right = list(range(-1, n)), list(range(1, n + 2))
    end = n - 1
    while end >= 0:
        start = top[end]
        if start == end:
            # One member: its previous smaller suffix moves up alone.
            for i in reversed(listed[start]):
                if group[i] == start:
                    break
            p, q = left[i], right[i]
            left[q] = p
            if p >= 0:
                right[p] = q
                old = group[p]
                final = last[old]
                if final != old:
                    last[old] = final - 1
                    top[final - 1] = old
                    top[final] = last[final] = final
                    group[p] = final
                    listed[final] = [p]
            end = start - 1
            continue
        reached: dict[int, int] = {}
        for i in sorted([i for i in listed[start] if group[i] == start]):
            p, q = left[i], right[i]
            left[q] = p
            if p >= 0:
                right[p] = q
                reached[p] = reached.get(p, 0) + 1
        # Suffixes of one group that are followed by more members of this one are larger.
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in reached.items():
            key = (group[p], -times)
            if key in moves:
                moves[key].append(p)
            else:
                moves[key] = [p]
        for old, times in sorted(moves) if len(moves) > 1 else moves:
            moved = moves[old, times]
            final = last[old]
            new = final - len(moved) + 1
            if new > old:
                last[old] = new - 1
                top[new - 1] = old
                top[final], last[new] = new, final
                for p in moved:
                    group[p] = new
                listed[new] = moved
        end = start - 1
    # ``left`` of a suffix taken out is its previous smaller suffix.  Within a group, suffixes come in the order
    # of what follows their Lyndon word, so each one found places those that end where it begins.
    order, free, done = [0] * n, list(range(n)), bytearray(n)
    order[0] = n - 1
    done[n - 1] = 1
    for k in range(n):
        i = order[k] - 1
        while i >= 0 and not done[i]:
            done[i] = 1
            own = group[i]
            order[free[own]] = i
            free[own] += 1
            i = left[i]
    return order
