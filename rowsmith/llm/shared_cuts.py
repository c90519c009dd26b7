"""Where two ways of cutting the same bytes into tokens cut at the same places."""

from __future__ import annotations

import numpy as np


def shared_cuts(a_cuts: np.ndarray, b_cuts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Indices of all cuts in ``a_cuts`` that are in ``b_cuts`` too, in order.

    Both are ascending places and start at 0. ``low`` and ``high`` bound intervals
    of ``a_cuts`` that begin and end at shared cuts. Each interval is divided at a
    shared cut near its middle, and both halves are treated the same way; an
    interval without one inside is done. All intervals of a depth are divided at once.
    """
    found = np.zeros(len(a_cuts), bool)
    found[low] = found[high] = True
    while len(low):
        divisible = high - low > 1
        low, high = low[divisible], high[divisible]
        middle = (low + high) // 2
        cut = _next_shared(a_cuts, b_cuts, middle, high)
        none = cut >= high
        cut[none] = _last_shared(a_cuts, b_cuts, middle[none] - 1, low[none])
        inside = cut > low
        low, cut, high = low[inside], cut[inside], high[inside]
        found[cut] = True
        low, high = np.column_stack([low, cut]).ravel(), np.column_stack([cut, high]).ravel()  # in order, which bisecting is fastest for
    return np.flatnonzero(found)


def _next_shared(a_cuts: np.ndarray, b_cuts: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """First shared cut from ``at`` on, or a cut not before ``end``; bisects both sides in turn."""
    at = at.copy()
    open_ = np.flatnonzero(at < end)
    while len(open_):
        place = a_cuts[at[open_]]
        met = b_cuts[np.searchsorted(b_cuts, place)]
        open_, met = open_[met != place], met[met != place]
        at[open_] = np.searchsorted(a_cuts, met)
        open_ = open_[at[open_] < end[open_]]
    return at


def _last_shared(a_cuts: np.ndarray, b_cuts: np.ndarray, at: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Last shared cut up to ``at``, or a cut not after ``start``."""
    at = at.copy()
    open_ = np.flatnonzero(at > start)
    while len(open_):
        place = a_cuts[at[open_]]
        met = b_cuts[np.searchsorted(b_cuts, place, "right") - 1]
        open_, met = open_[met != place], met[met != place]
        at[open_] = np.searchsorted(a_cuts, met, "right") - 1
        open_ = open_[at[open_] > start[open_]]
    return at
