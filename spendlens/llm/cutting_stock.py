"""Cutting stock: fill bins of one width from a histogram of lengths with little waste.

The linear program chooses how often to use each pattern (a multiset of lengths
that fits the width).  Its columns are generated: a knapsack dynamic program
finds the pattern worth most at the current dual prices.  Whole uses of the
patterns are taken, and the few lengths left over are filled greedily.  Memory
depends on the width only, not on how many items the histogram counts.
"""

import numpy as np

TOLERANCE = 1e-3


def fill_patterns(demand: np.ndarray, width: int, tolerance: float = TOLERANCE) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({length: copies}, times)`` that use up ``demand[length]`` items exactly.

    ``tolerance`` is the share of bins above the volume bound at which the
    linear program may stop early.
    """
    left = demand.astype(np.int64).copy()
    out = []
    for copies, times in _relaxed(left, width, tolerance):
        lengths = np.nonzero(copies)[0]
        times = min(int(times + 1e-9), int((left[lengths] // copies[lengths]).min()))
        if times > 0:
            left[lengths] -= copies[lengths] * times
            out.append(({int(n): int(copies[n]) for n in lengths}, times))
    while left.any():
        pattern = _best_fit(left, width)
        times = min(left[n] // k for n, k in pattern.items())
        for n, k in pattern.items():
            left[n] -= k * times
        out.append((pattern, int(times)))
    return out


def _best_fit(left: np.ndarray, width: int) -> dict[int, int]:
    """Longest item left, then the longest that still fits, until none does."""
    pattern, room = {}, width
    lengths = np.nonzero(left)[0][::-1]
    for n in lengths:
        if n <= room:
            k = int(min(left[n], room // n))
            pattern[int(n)] = k
            room -= k * int(n)
    return pattern


def _relaxed(demand: np.ndarray, width: int, tolerance: float) -> list[tuple[np.ndarray, float]]:
    """Solve the linear program by the revised simplex method over generated columns."""
    sizes = np.nonzero(demand)[0]
    if not len(sizes):
        return []
    wanted, bound = demand[sizes].astype(float), float(demand[sizes] @ sizes) / width
    per_bin = width // sizes
    columns = np.diag(per_bin.astype(float))
    inverse = np.diag(1.0 / per_bin)
    amounts = wanted / per_bin
    while amounts.sum() > bound * (1 + tolerance):
        prices = inverse.sum(axis=0)
        column = _knapsack(sizes, prices, width)
        if prices @ column <= 1 + 1e-7:
            break
        step = inverse @ column
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        amounts -= ratios[out] * step
        amounts[out] = ratios[out]
        amounts = np.maximum(amounts, 0)
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
        columns[:, out] = column
    found = []
    for i in np.argsort(-amounts):
        if amounts[i] >= 1:
            copies = np.zeros(len(demand), np.int64)
            copies[sizes] = columns[:, i].round().astype(np.int64)
            found.append((copies, amounts[i]))
    return found


def _knapsack(sizes: np.ndarray, prices: np.ndarray, width: int) -> np.ndarray:
    """Copies of each size with the greatest total price that fit ``width``."""
    useful = prices > 1e-12
    own, worth = sizes[useful], prices[useful]
    column = np.zeros(len(sizes))
    if not len(own):
        return column
    best, last = np.zeros(width + 1), np.full(width + 1, -1)
    fits = np.searchsorted(own, np.arange(width + 1), side="right")
    for room in range(int(own[0]), width + 1):
        values = best[room - own[: fits[room]]] + worth[: fits[room]]
        i = values.argmax()
        if values[i] > best[room - 1]:
            best[room], last[room] = values[i], i
        else:
            best[room] = best[room - 1]
    room, index = width, np.nonzero(useful)[0]
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            column[index[last[room]]] += 1
            room -= int(own[last[room]])
    return column
