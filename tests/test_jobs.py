"""Every warehouse job against a DuckDB statement of the table it must leave behind."""

from __future__ import annotations

import pytest

from oracle import compare
from salesmart.plans import jobs as j

JOBS = [
    ("load_products_snapshot", j.load_products_snapshot, j.LOAD_PRODUCTS_SNAPSHOT_SQL),
    ("load_purchases_day", j.load_purchases_day, j.LOAD_PURCHASES_DAY_SQL),
    ("create_table_if_absent", j.create_table_if_absent, j.CREATE_TABLE_IF_ABSENT_SQL),
    ("create_table_as_if_absent", j.create_table_as_if_absent, j.CREATE_TABLE_AS_IF_ABSENT_SQL),
    ("clear_staging_tables", j.clear_staging_tables, j.CLEAR_STAGING_TABLES_SQL),
    ("run_sql_statements", j.run_sql_statements, j.RUN_SQL_STATEMENTS_SQL),
    ("append_history_batch", j.append_history_batch, j.APPEND_HISTORY_BATCH_SQL),
    ("delete_history_day", j.delete_history_day, j.DELETE_HISTORY_DAY_SQL),
    ("replace_history_day", j.replace_history_day, j.REPLACE_HISTORY_DAY_SQL),
    ("rebuild_category_mart", j.rebuild_category_mart, j.REBUILD_CATEGORY_MART_SQL),
    ("daily_sales_run", j.daily_sales_run, j.DAILY_SALES_RUN_SQL),
    ("backfill_day_range", j.backfill_day_range, j.BACKFILL_DAY_RANGE_SQL),
    ("upsert", j.upsert_purchases_into_history, j.UPSERT_PURCHASES_INTO_HISTORY_SQL),
    ("reload_mismatched_days", j.reload_mismatched_days, j.RELOAD_MISMATCHED_DAYS_SQL),
    ("load_by_recorded_window", j.load_by_recorded_window, j.LOAD_BY_RECORDED_WINDOW_SQL),
    ("compact_history_days", j.compact_history_days, j.COMPACT_HISTORY_DAYS_SQL),
    ("export_mart_files", j.export_mart_files, j.EXPORT_MART_FILES_SQL),
    ("quarantine", j.quarantine_invalid_purchases, j.QUARANTINE_INVALID_PURCHASES_SQL),
    ("read_purchases_csv", j.read_purchases_csv, j.READ_PURCHASES_CSV_SQL),
    ("backfill_resume_check", j.backfill_resume_check, j.BACKFILL_RESUME_CHECK_SQL),
    ("continue_incremental_loads", j.continue_incremental_loads, j.CONTINUE_INCREMENTAL_LOADS_SQL),
    ("load_partner_exports", j.load_partner_exports, j.LOAD_PARTNER_EXPORTS_SQL),
    ("anonymise_inactive_buyers", j.anonymise_inactive_buyers, j.ANONYMISE_INACTIVE_BUYERS_SQL),
    ("daily_run_mart_change", j.daily_run_mart_change, j.DAILY_RUN_MART_CHANGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[x[0] for x in JOBS])
def test_job_matches_sql(spark, data_dir, scale, name, fn, sql):
    folder = f"{data_dir.rstrip('/')}/{scale}"
    problems = compare(fn(spark, folder), folder, sql)
    assert not problems, problems
