"""Queries on buyers, names and levels against SQL, plain versions and bounds."""

from __future__ import annotations

import itertools
from decimal import Decimal

import numpy as np
import pytest
from salesmart.operators import levels, names


def plain_levels(values, shortest):
    """The best cuts among all there are."""
    n, v = len(values), np.square(np.diff(values)).mean() / 2
    best = None
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *cuts, n]
            if all(e - s >= shortest for s, e in itertools.pairwise(edges)):
                cost = sum(np.square(values[s:e] - values[s:e].mean()).sum() for s, e in itertools.pairwise(edges)) + 3 * v * np.log(n) * count
                if best is None or cost < best[0] - 1e-7:
                    best = (cost, [0, *cuts])
    return best[1]


def test_levels_equal_an_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(60):
        values = np.repeat(rng.integers(0, 12, 5), rng.integers(1, 5, 5)).astype(float) + rng.integers(0, 3)
        if len(values) >= 6 and np.diff(values).any():
            assert levels.cut_into_levels(values, 2) == plain_levels(values, 2), values
    assert levels.cut_into_levels(np.full(90, 19.99), 28) == [0]
    assert levels.cut_into_levels(np.arange(5.0), 28) == [0]


def test_level_shifts_cover_every_day(spark):
    rows = [("Tea", f"2024-01-{d:02}", Decimal(5 if d < 16 else 50)) for d in range(1, 32)]
    rows += [(None, "2024-01-03", Decimal(1)), ("Old", "2023-01-03", Decimal(1)), ("Bad", "2024-01-03T00:00:00", Decimal(1)), ("Nothing", "2024-01-09", None)]
    sales = spark.createDataFrame(rows, "product_category string, purchase_date string, total_revenue decimal(18,2)")
    found = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in levels.revenue_levels(sales, "2024-01-01", "2024-01-31", 7).collect()}
    assert found[("Tea", "2024-01-01")] == ("2024-01-15", 5.0) and found[("Tea", "2024-01-16")] == ("2024-01-31", 50.0)
    assert found[("Nothing", "2024-01-01")] == ("2024-01-31", 0.0) and {c for c, _ in found} == {"Tea", None, "Nothing"}


@pytest.mark.parametrize("short", [40, 6])
def test_near_names_equal_all_pairs(spark, monkeypatch, short):
    monkeypatch.setattr(names, "SHORT_NAME", short)  # the lower limit sends most names through their parts
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list("abé "), rng.integers(1, 14))).strip() or "a" for _ in range(150)] + ["a", "ab", "🙂🙂", "🙂", "x" * 60, "x" * 59 + "y"]
    table = spark.createDataFrame([(n,) for n in made] + [(None,)], "name string")

    def edits(a, c):
        row = list(range(len(c) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(c, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    want = {(a, c): edits(a, c) for a, c in itertools.combinations(sorted(set(made), key=lambda n: n.encode()), 2) if edits(a, c) <= 2}
    assert {(r.a, r.b): r.name_distance for r in names.near_names(table).collect()} == want


def test_keys_of_names_are_not_broadcast(spark, capsys):
    names.near_names(spark.range(9).selectExpr("string(id) as name")).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
