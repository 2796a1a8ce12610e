"""Dates on which a series of daily totals moves to a new lasting level."""

from __future__ import annotations

import heapq
import math
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.operators.facts import DAY

#: Fewest totals in a run.
SHORTEST = 7
SHIFTS = "table_name string, start_date string, end_date string, days long, level double, shift double"


class _Run:
    """The totals since a start, as two heaps around their median, with the sum of distances from it."""

    def __init__(self, best: tuple[float, int, tuple[int, ...]]):
        self.best, self.low, self.high, self.sums = best, [], [], [0.0, 0.0]

    def add(self, value: float) -> float:
        heapq.heappush(self.low, -value)
        moved = -heapq.heappop(self.low)
        heapq.heappush(self.high, moved)
        self.sums[0] += value - moved
        self.sums[1] += moved
        if len(self.high) > len(self.low):
            moved = heapq.heappop(self.high)
            heapq.heappush(self.low, -moved)
            self.sums[0] += moved
            self.sums[1] -= moved
        middle = -self.low[0]
        return self.sums[1] - self.sums[0] + middle * (len(self.low) - len(self.high))


def split_levels(totals: list[float], shortest: int = SHORTEST) -> list[int]:
    """Starts of the runs with the least sum of distances from their medians, plus a penalty for each run.

    The penalty grows with the usual change from one total to the next. Of equal sums, the fewest runs
    count, then the earliest starts. A start is given up once another split does better up to some later
    total, as it then can't win any more; so the work grows little more than with the number of totals.
    """
    n = len(totals)
    if n < shortest:
        return [0] if n else []
    penalty = math.log(n) * median(abs(b - a) for a, b in zip(totals, totals[1:]))
    runs = {0: _Run((0.0, 0, ()))}
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {}
    beaten: dict[int, int] = {}
    for end, total in enumerate(totals, 1):
        costs = {start: run.best[0] + run.add(total) for start, run in runs.items()}
        ways = [
            (costs[start] + penalty, run.best[1] + 1, (*run.best[2], start))
            for start, run in runs.items() if end - start >= shortest
        ]
        if ways:
            best[end] = min(ways)
            for start, cost in costs.items():
                if cost > best[end][0]:
                    beaten.setdefault(start, end)
        # From `end` on, a new run is only whole after `shortest` totals; until then a beaten start can win.
        for start in [s for s, since in beaten.items() if s in runs and end - since >= shortest - 1]:
            del runs[start]
        if end in best and n - end >= shortest:
            runs[end] = _Run(best[end])
    return list(best[n][2])


def level_shifts(stats: DataFrame) -> DataFrame:
    """The runs of each target's daily totals (total_value) with their median level and its change.

    Dates without a finite total are left out. A target has one total a day, so its series fits a task.
    """

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        dates, totals = series["date"].tolist(), series["total_value"].tolist()
        starts = split_levels(totals)
        rows, last = [], None
        for start, end in zip(starts, [*starts[1:], len(totals)]):
            level = median(totals[start:end])
            shift = None if last is None else level - last
            rows.append((series["table_name"].iloc[0], dates[start], dates[end - 1], end - start, level, shift))
            last = level
        return pd.DataFrame(rows, columns=[field.split()[0] for field in SHIFTS.split(", ")])

    finite = F.col("total_value").isNotNull() & ~F.isnan("total_value") & (F.abs("total_value") != math.inf)
    return stats.where(finite).select(*DAY, "total_value").groupBy("table_name").applyInPandas(runs, SHIFTS)
