"""Lasting changes of level against every possible division of short series."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from sumario.operators.change_points import activity_change_points, level_changes


def _every_division(counts: list[int], shortest: int) -> list[int]:
    """The cheapest division, all costs worked out one by one."""
    n, best = len(counts), None
    if n < 2:
        return []
    price = sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) * math.log(n)
    for number in range(n // shortest):
        for cuts in combinations(range(1, n), number):
            parts = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, parts)) < shortest:
                continue
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + price * number
            # The last cut decides between equal costs, then the one before.
            key = cuts[::-1]
            if best is None or cost < best[0] * (1 - 1e-9) or cost <= best[0] * (1 + 1e-9) and key < best[1]:
                best = (cost, key)
    return list(best[1][::-1]) if best else []


@pytest.mark.parametrize("seed", range(40))
def test_division_is_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 40, 4), rng.integers(2, 6, 4))
    counts = levels + rng.integers(0, 1 + seed % 4, len(levels))
    want = _every_division(counts.tolist(), 3)
    assert level_changes(counts.astype(float), 3) == want
    assert level_changes(counts * 1000.0, 3) == want


def test_level_series_without_noise_and_ties():
    assert level_changes(np.full(20, 7.0), 3) == []
    assert level_changes(np.array([], dtype=float), 3) == level_changes(np.array([5.0]), 1) == []
    series = [0, 1, 0, 1, 0, 1, 0, 1, 0]
    assert level_changes(np.array(series, dtype=float), 2) == _every_division(series, 2)


def test_weeks_of_a_database_that_loses_half_its_rows(spark):
    # Made-up history: 10 rows a week, then 4 from 2024-06-03 on, one week 30.
    monday, rows = dt.date(2024, 1, 1), []
    for week in range(50):
        day = monday + dt.timedelta(weeks=week)
        rows += [("one", day.strftime("%Y%m%d"))] * (30 if week == 10 else 10 + week % 2 if week < 22 else 4 + week % 2)
    rows += [("two", "20240101"), ("two", None), ("two", "2024-01-01")]
    got = activity_change_points(spark.createDataFrame(rows, "db string, febo string"), monday + dt.timedelta(weeks=50)).collect()
    got = sorted(got)
    # A single row costs so little that its stretch ends as early as it may.
    assert [(r.db, r.week_start) for r in got] == [("one", dt.date(2024, 6, 3)), ("two", dt.date(2024, 2, 26))]
    assert got[0].level_after == pytest.approx(4.5) and got[0].level_before == pytest.approx((21 * 10.5 - 0.5 + 30.5) / 22, abs=0.1)
    assert activity_change_points(spark.createDataFrame([], "db string, febo string"), "2024-01-01").count() == 0
