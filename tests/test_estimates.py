"""Approximate and learned queries, checked against exact answers, bounds and held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from salesmart.operators.transforms import sales_rows, with_valid_days
from salesmart.plans import reports
from salesmart.sources.tables import Sources


def test_approx_distinct_buyers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r[0]: r[1] for r in reports.approx_distinct_buyers_by_day(spark, folder).collect()}
    purchases = with_valid_days(Sources(spark, folder).purchases()).where(F.col("user_id").isNotNull())
    exact = {r[0]: r[1] for r in purchases.groupBy("purchase_date").agg(F.count_distinct("user_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_rank_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = reports.approx_order_value_quantiles(spark, folder).collect()
    src = Sources(spark, folder)
    sales = sales_rows(src.purchases(), src.products()).where(F.col("total_revenue").isNotNull())
    values = {}
    for r in sales.select("product_category", "total_revenue").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {(r.product_category, r.q) for r in got} == {(c, q) for c in values for q in (0.5, 0.9, 0.99)}
    for r in got:
        vals = sorted(values[r.product_category])
        n = len(vals)
        below = sum(1 for v in vals if v < r.revenue_quantile)
        at_or_below = sum(1 for v in vals if v <= r.revenue_quantile)
        # Some rank of the value (ties share ranks below..at_or_below) lies in the band.
        lo, hi = (r.q - 0.01) * n, (r.q + 0.01) * n
        assert at_or_below >= lo and below + 1 <= hi + 1


def test_heavy_hitters_are_exact_top_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = reports.approx_top_products(spark, folder, k=20).collect()
    purchases = Sources(spark, folder).purchases().where(F.col("product_id").isNotNull())
    n = purchases.count()
    counts = {r[0]: r[1] for r in purchases.groupBy("product_id").count().collect()}
    assert len(got) <= 20 and len({r.product_id for r in got}) == len(got)
    assert all(abs(r.estimated_rows - counts[r.product_id]) <= 0.001 * n for r in got)
    heavy = {p for p, c in counts.items() if c > n / 20}
    assert heavy <= {r.product_id for r in got}


def test_sample_is_reproducible_and_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = reports.stratified_sample_by_category(spark, folder, fraction=0.1, seed=3)
    b = reports.stratified_sample_by_category(spark, folder, fraction=0.1, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    src = Sources(spark, folder)
    sales = sales_rows(src.purchases(), src.products())
    sizes = {r[0]: r[1] for r in sales.groupBy("product_category").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("product_category").count().collect()}
    for cat, n in sizes.items():
        nf = n * 0.1
        assert nf - 4 * math.sqrt(nf) - 1 <= kept.get(cat, 0) <= nf + 4 * math.sqrt(nf) + 1


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    folder = f"{data_dir}/sf0.01"

    def sample():
        return sorted(map(str, reports.stratified_sample_by_category(spark, folder, fraction=0.1, seed=3).collect()))

    whole = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        assert sample() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
