"""Cut a series into the periods that explain it best."""

from __future__ import annotations

import numpy as np


def best_periods(rows: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where each period starts, for the cut with the smallest squared deviation from the periods' means plus ``penalty`` per period.

    The series is given by the count, sum and sum of squares of each of its steps. All cuts are compared: the best cut of the first
    ``j`` steps is the best one of some shorter start and one period more. Equally good cuts go to fewer periods.
    """
    n, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (rows, sums, squares))
    cost, periods, start = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    for j in range(1, len(n)):
        within = (q[j] - q[:j]) - (s[j] - s[:j]) ** 2 / (n[j] - n[:j])
        total = cost[:j] + np.maximum(within, 0.0) + penalty
        near = np.flatnonzero(total <= total.min() + 1e-9 * max(abs(q[-1]), 1e-300))
        start[j] = near[np.argmin(periods[near])]
        cost[j], periods[j] = total[start[j]], periods[start[j]] + 1
    cuts, j = [], len(n) - 1
    while j:
        j = int(start[j])
        cuts.append(j)
    return cuts[::-1]
