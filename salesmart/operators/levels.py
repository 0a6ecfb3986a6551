"""Days on which a series moved to a different level, by an exact search over all ways to cut it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.days import days_between, is_well_formed_day

LEVELS = "product_category string, first_day string, last_day string, mean_revenue double"
_ROUNDING = 1e-9  # relative difference at which two costs count as equal


def cut_into_levels(values: np.ndarray, shortest: int) -> list[int]:
    """Where each level of a series starts, so that the levels fit it at the least cost.

    The cost is the sum of squared differences from the levels' means, and for each cut ``3 v ln(n)``, where ``v`` is half
    the mean squared step from one value to the next.  Levels have at least ``shortest`` values.  Of equally good
    ways the one with fewer cuts is taken, then the one with earlier cuts.
    """
    n = len(values)
    values = values - values.mean()
    steps = np.diff(values)
    noise = (steps @ steps) / (2 * len(steps)) if len(steps) else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    penalty, tolerance = 3 * noise * np.log(n), _ROUNDING * (values @ values)
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])

    def misfit(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # From the last start to the first: the best cost of all that follows, its cuts, and where the next level starts.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        total = misfit(start, ends)
        total[:-1] += penalty + cost[ends[:-1]]
        number = np.append(cuts[ends[:-1]] + 1, 0)
        best = np.flatnonzero(total <= total.min() + tolerance)
        chosen = best[np.lexsort((ends[best], number[best]))[0]]
        cost[start], cuts[start], following[start] = total[chosen], number[chosen], ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _levels_of(days: list[str], shortest: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        series = rows.set_index("purchase_date")["revenue"].reindex(days, fill_value=0.0).to_numpy(float)
        starts = cut_into_levels(series, shortest)
        ends = [*starts[1:], len(days)]
        return pd.DataFrame(
            {
                "product_category": rows["product_category"].iloc[0],
                "first_day": [days[s] for s in starts],
                "last_day": [days[e - 1] for e in ends],
                "mean_revenue": [series[s:e].mean() for s, e in zip(starts, ends, strict=True)],
            }
        )

    return search


def revenue_levels(sales: DataFrame, first: str, last: str, shortest: int = 28) -> DataFrame:
    """The levels of each category's daily revenue from ``first`` to ``last``; each but a category's first marks a shift.

    Days without sales count as zero.  Sales are summed before a category is searched, so a task holds one number for each day.
    """
    days = days_between(first, last)
    within = is_well_formed_day("purchase_date") & F.col("purchase_date").between(first, last)
    revenue = F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("double").alias("revenue")
    daily = sales.where(within).groupBy("product_category", "purchase_date").agg(revenue)
    return daily.groupBy("product_category").applyInPandas(_levels_of(days, shortest), LEVELS)
