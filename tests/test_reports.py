"""Every read-only report against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from oracle import compare
from salesmart.plans import reports as r

REPORTS = [
    ("scan_table", r.scan_table, r.SCAN_TABLE_SQL, ()),
    ("filter_day", r.filter_purchases_day, r.FILTER_DAY_SQL, ()),
    ("project_columns", r.project_purchase_columns, r.PROJECT_COLUMNS_SQL, ()),
    ("cast_to_text", r.cast_to_text, r.CAST_TO_TEXT_SQL, ()),
    ("format_day_key", r.format_day_key, r.FORMAT_DAY_KEY_SQL, ()),
    ("enrich", r.enrich_purchases_with_products, r.ENRICH_PURCHASES_WITH_PRODUCTS_SQL, ()),
    ("sum_by_category", r.category_revenue, r.SUM_REVENUE_BY_CATEGORY_SQL, ()),
    ("validate", r.validate_purchases, r.VALIDATE_PURCHASES_SQL, ()),
    ("drop_duplicates", r.drop_exact_duplicate_purchases, r.DROP_EXACT_DUPLICATE_PURCHASES_SQL, ()),
    ("latest_versions", r.latest_purchase_versions, r.LATEST_PURCHASE_VERSIONS_SQL, ()),
    ("duplicate_listings", r.duplicate_product_listings, r.DUPLICATE_PRODUCT_LISTINGS_SQL, ()),
    ("orphans", r.orphan_purchases, r.ORPHAN_PURCHASES_SQL, ()),
    ("unsold", r.unsold_products, r.UNSOLD_PRODUCTS_SQL, ()),
    ("spelling", r.category_spelling_variants, r.CATEGORY_SPELLING_VARIANTS_SQL, ()),
    ("price_mismatch", r.revenue_price_mismatch, r.REVENUE_PRICE_MISMATCH_SQL, ()),
    ("profile", r.purchase_column_profile, r.PURCHASE_COLUMN_PROFILE_SQL, ()),
    ("header_drift", r.csv_header_drift, r.CSV_HEADER_DRIFT_SQL, ()),
    ("late_arrivals", r.late_arrivals_by_day, r.LATE_ARRIVALS_BY_DAY_SQL, ()),
    ("delay_histogram", r.arrival_delay_histogram, r.ARRIVAL_DELAY_HISTOGRAM_SQL, ("row_share",)),
    ("reconcile", r.reconcile_source_with_warehouse, r.RECONCILE_SOURCE_WITH_WAREHOUSE_SQL, ()),
    ("history_day_counts", r.history_day_counts, r.HISTORY_DAY_COUNTS_SQL, ()),
    ("check_row_counts", r.check_row_counts, r.CHECK_ROW_COUNTS_SQL, ()),
    ("diff_tables", r.diff_tables, r.DIFF_TABLES_SQL, ()),
    ("current_products", r.products_current_from_updates, r.PRODUCTS_CURRENT_FROM_UPDATES_SQL, ()),
    ("scd2", r.product_versions_scd2, r.PRODUCT_VERSIONS_SCD2_SQL, ()),
    ("as_of", r.enrich_as_of_product_version, r.ENRICH_AS_OF_PRODUCT_VERSION_SQL, ()),
    ("recategorized", r.recategorized_products, r.RECATEGORIZED_PRODUCTS_SQL, ()),
    ("restate", r.restate_mart_current_categories, r.RESTATE_MART_CURRENT_CATEGORIES_SQL, ()),
    ("daily_revenue", r.daily_revenue_by_category, r.DAILY_REVENUE_BY_CATEGORY_SQL, ()),
    ("rollup", r.monthly_revenue_rollup, r.MONTHLY_REVENUE_ROLLUP_SQL, ()),
    ("by_product", r.revenue_by_product, r.REVENUE_BY_PRODUCT_SQL, ()),
    ("top_products", r.top_products_per_category, r.TOP_PRODUCTS_PER_CATEGORY_SQL, ()),
    ("distinct_buyers", r.distinct_buyers_by_category, r.DISTINCT_BUYERS_BY_CATEGORY_SQL, ()),
    ("running", r.running_revenue_by_category, r.RUNNING_REVENUE_BY_CATEGORY_SQL, ()),
    ("day_over_day", r.day_over_day_category_change, r.DAY_OVER_DAY_CATEGORY_CHANGE_SQL, ()),
    ("share", r.category_revenue_share, r.CATEGORY_REVENUE_SHARE_SQL, ("revenue_share",)),
    ("user_spend", r.user_spend_summary, r.USER_SPEND_SUMMARY_SQL, ()),
    ("new_vs_returning", r.new_vs_returning_buyers, r.NEW_VS_RETURNING_BUYERS_SQL, ()),
    ("pairs", r.co_purchased_product_pairs, r.CO_PURCHASED_PRODUCT_PAIRS_SQL, ()),
    ("late_rows", r.late_rows_beyond_bound, r.LATE_ROWS_BEYOND_BOUND_SQL, ()),
    ("cohorts", r.buyer_cohort_retention, r.BUYER_COHORT_RETENTION_SQL, ("retention",)),
    ("corrected_daily", r.corrected_daily_revenue, r.CORRECTED_DAILY_REVENUE_SQL, ()),
    ("late_corrections", r.late_correction_audit, r.LATE_CORRECTION_AUDIT_SQL, ()),
    ("top_products_by_rows", r.approx_top_products, r.APPROX_TOP_PRODUCTS_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,floats", REPORTS, ids=[x[0] for x in REPORTS])
def test_report_matches_sql(spark, data_dir, scale, name, fn, sql, floats):
    folder = f"{data_dir}/{scale}" if scale != "odd" else f"{data_dir.rstrip('/')}/odd"
    problems = compare(fn(spark, folder), folder, sql, float_cols=floats)
    assert not problems, problems


def test_product_versions_do_not_follow_the_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = r.enrich_as_of_product_version(spark, folder).drop("recorded_at").where(
            "purchase_date in ('2023-03-12', '2023-11-05', '2024-03-10', '2024-11-03')"
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = r.enrich_as_of_product_version(spark, folder).drop("recorded_at").where(
        "purchase_date in ('2023-03-12', '2023-11-05', '2024-03-10', '2024-11-03')"
    )
    assert sorted(map(str, rows)) == sorted(map(str, want.collect()))


def test_pairs_with_split_baskets_match_sql(spark, data_dir):
    from salesmart.operators.analytics import co_purchased_pairs
    from salesmart.operators.transforms import with_valid_days
    from salesmart.sources.tables import Sources

    folder = f"{data_dir}/sf0.01"
    purchases = with_valid_days(Sources(spark, folder).purchases())
    # A tiny threshold makes most baskets count as large, so the split path is exercised.
    split = co_purchased_pairs(purchases, min_baskets=2, heavy_basket=2)
    problems = compare(split, folder, r.CO_PURCHASED_PRODUCT_PAIRS_SQL)
    assert not problems, problems


def test_tasks_of_the_pairs_follow_their_number(spark, capsys):
    from salesmart.operators.analytics import co_purchased_pairs

    # Two baskets of 40 products, one of them with a repeated row, among many that make no pair.
    rows = [(u, "2024-01-01", p) for u in (1, 2) for p in range(40)] + [(1, "2024-01-01", 7)] + [(u, "2024-01-02", 7) for u in range(500)]
    purchases = spark.createDataFrame(rows, "user_id long, purchase_date string, product_id long")
    found = co_purchased_pairs(purchases, task_pairs=100)
    found.explain()
    assert ", 16), REPARTITION_BY_NUM" in capsys.readouterr().out  # 1,560 pairs
    assert sorted(map(tuple, found.collect())) == [(a, b, 2) for a in range(40) for b in range(a + 1, 40)]
