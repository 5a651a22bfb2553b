"""Weeks in which a database's activity moved to a lasting new level.

The weeks of a database are cut into stretches of a steady level.  Every
division has a cost: how far the weeks lie from the level of their stretch, and
a price for each cut that grows with the usual change from week to week.
Dynamic programming finds the division of least cost among all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .activity import weekly_activity

# Costs that differ by a smaller share count as equal.
_EQUAL = 1e-9


def level_changes(counts: np.ndarray, shortest: int) -> list[int]:
    """Where to cut ``counts`` into stretches of at least ``shortest`` values;
    of divisions that cost the same, the one with the earliest last cut."""
    n = len(counts)
    if n < 2 * shortest:
        return []
    # Near zero, so that squares lose no digits.
    centred = counts - counts.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (centred, centred ** 2))
    price = np.mean(np.diff(counts) ** 2) * np.log(n)
    cost, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    # Before the first stretch there is no cut to pay for.
    cost[0] = -price
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        options = cost[start] + np.maximum(spread, 0) + price
        least = options.min()
        before[end] = np.flatnonzero(options <= least + _EQUAL * max(abs(least), 1e-300))[0]
        cost[end] = options[before[end]]
    cuts, end = [], before[n]
    while end:
        cuts.append(int(end))
        end = before[end]
    return cuts[::-1]


def activity_change_points(hist: DataFrame, as_of, min_weeks: int = 8) -> DataFrame:
    """One row for each lasting change in a database's rows per week: the first
    week after it, and the mean of the stretches before and after.

    Weeks run without gaps up to ``as_of``, and a stretch has at least
    ``min_weeks``.  Rows are counted per week first, so a database comes down
    to some hundred numbers whatever its size.
    """
    def changes(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start")
        counts = weeks["rows"].to_numpy(dtype=float)
        cuts = level_changes(counts, min_weeks)
        levels = [part.mean() for part in np.split(counts, cuts)] if len(counts) else []
        return pd.DataFrame({"db": weeks["db"].iloc[0], "week_start": weeks["week_start"].iloc[cuts].to_numpy(),
                             "level_before": levels[:-1], "level_after": levels[1:]})

    return weekly_activity(hist, as_of).groupBy("db").applyInPandas(
        changes, "db string, week_start date, level_before double, level_after double")
