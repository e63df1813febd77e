"""Suffix order and common prefixes of integer sequences, vectorised with NumPy.

Several sequences are handled in one call by laying them end to end, each
closed by a symbol that occurs nowhere else; no repeat then crosses a border.
"""

from __future__ import annotations

import numpy as np


def suffix_order(
    symbols: np.ndarray, depth: int | None = None, width: int = 1
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, with the ranks after each doubling.

    Ranks of level ``k`` compare the first ``2**k`` symbols. Only suffixes that
    still tie are sorted again. The last symbol must be unique. With ``depth``,
    suffixes are ordered by at least their first ``depth`` positions. Symbols may
    overlap: with ``width``, each stands for so many positions from its own on, and
    level ``k`` compares ``width * 2**k``.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots = np.arange(n)
    head = np.ones(n, dtype=bool)
    head[1:] = symbols[order[1:]] != symbols[order[:-1]]
    start = np.maximum.accumulate(np.where(head, slots, 0))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = start
    levels = [rank]
    while depth is None or width < depth:
        last = np.ones(n, dtype=bool)
        last[:-1] = head[1:]
        tied = slots[~(head & last)]
        if not len(tied):
            break
        suffixes = order[tied]
        after = suffixes + width
        key = start[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        key = key[by]
        order[tied] = suffixes[by]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        head[tied] = new
        start[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank = rank.copy()
        rank[order[tied]] = start[tied]
        levels.append(rank)
        width *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in suffix order."""
    n = len(order)
    lcp = np.zeros(n, dtype=np.int64)
    pair = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    left, right = order[pair - 1], order[pair]
    length = np.zeros(len(pair), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(left, right) + length < n
        at = np.where(inside, length, 0)
        same = inside & (levels[k][left + at] == levels[k][right + at])
        length += same.astype(np.int64) << k
    lcp[pair] = length
    return lcp


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string from there that occurs elsewhere too.

    This is the height of the deepest common-prefix interval that holds the suffix.
    """
    order, levels = suffix_order(symbols)
    lcp = common_prefixes(order, levels)
    repeat = np.empty(len(symbols), dtype=np.int64)
    repeat[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Mask of the positions inside the union of the given spans."""
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def earlier_matches(order: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Sorted positions whose string also starts at a smaller position.

    ``same`` tells for each place in suffix order whether the suffix there agrees
    with the one before it for the wanted length. Places that agree form runs; the
    previous or next smaller position within its run is a suffix's earlier match.
    """
    if not len(order):
        return order
    smallest = np.minimum.reduceat(order, np.flatnonzero(~same))
    return np.sort(order[order > smallest[np.cumsum(~same) - 1]])
