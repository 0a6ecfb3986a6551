"""The daily run and the backfill on small hand-made tables covering reruns and failures."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import PRODUCTS, RECORDED_PURCHASES

# Made-up catalog and purchases: a NULL category, an unknown product, a NULL
# product key, a NULL revenue, a discount, an exact repeat and a row without a day.
PRODUCT_ROWS = [
    (1, "Kettle", "Kitchen"),
    (2, "Lamp", "Home"),
    (3, "Mystery box", None),
    (4, "Spade", "Garden"),
    (5, "Voucher", "Gifts"),
]


def _d(x):
    return None if x is None else Decimal(x)


PURCHASE_ROWS = [
    (101, "2024-03-01", 7, 1, _d("20.00"), 2, _d("40.00")),
    (102, "2024-03-01", 8, 2, _d("15.50"), 1, _d("15.50")),
    (102, "2024-03-01", 8, 2, _d("15.50"), 1, _d("15.50")),
    (103, "2024-03-01", 9, 99, _d("5.00"), 1, _d("5.00")),
    (104, "2024-03-02", 7, 3, _d("3.00"), 1, _d("3.00")),
    (105, "2024-03-02", 7, None, _d("2.00"), 1, _d("2.00")),
    (106, "2024-03-02", 8, 5, None, 1, None),
    (107, "2024-03-02", 9, 1, _d("20.00"), 3, _d("54.00")),
    (108, None, 9, 1, _d("20.00"), 1, _d("20.00")),
]


@pytest.fixture()
def tables(spark):
    import datetime as dt

    at = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)
    purchases = spark.createDataFrame([r + (at,) for r in PURCHASE_ROWS], RECORDED_PURCHASES)
    products = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    return purchases, products


def mart(wh: Warehouse) -> dict:
    return {r[0]: (None if r[1] is None else float(r[1])) for r in wh.read(pipeline.MART).collect()}


def history_count(wh: Warehouse) -> int:
    return wh.read(pipeline.HISTORY).count()


def test_rerun_empty_day_failure_recategorise_and_removal(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "scenario")

    pipeline.run_day(wh, purchases, products, "2024-03-01")
    assert history_count(wh) == 4
    assert mart(wh) == {"Kitchen": 40.0, "Home": 31.0, None: 5.0}

    pipeline.run_day(wh, purchases, products, "2024-03-02")
    assert history_count(wh) == 8
    expected = {"Kitchen": 94.0, "Home": 31.0, "Gifts": None, None: 10.0}
    assert mart(wh) == expected

    pipeline.run_day(wh, purchases, products, "2024-03-01")
    assert history_count(wh) == 8 and mart(wh) == expected

    pipeline.run_day(wh, purchases, products, "2024-03-03")
    assert history_count(wh) == 8 and mart(wh) == expected

    failing = purchases.withColumn(
        "total_revenue",
        F.when(F.col("purchase_id") == 101, F.raise_error(F.lit("source failed"))).otherwise(
            F.col("total_revenue")
        ),
    )
    with pytest.raises(Exception):
        pipeline.run_day(wh, failing, products, "2024-03-01")
    assert history_count(wh) == 8 and mart(wh) == expected

    moved = products.withColumn(
        "product_category",
        F.when(F.col("product_id") == 1, F.lit("Appliances")).otherwise(F.col("product_category")),
    )
    pipeline.run_day(wh, purchases, moved, "2024-03-02")
    assert history_count(wh) == 8
    assert mart(wh) == {"Kitchen": 40.0, "Appliances": 54.0, "Home": 31.0, "Gifts": None, None: 10.0}

    pipeline.run_day(wh, purchases.where(F.col("purchase_date") != "2024-03-01"), moved, "2024-03-01")
    assert history_count(wh) == 4
    assert mart(wh) == {"Appliances": 54.0, "Gifts": None, None: 5.0}


def test_duplicate_listing_multiplies_rows(spark, tables):
    purchases, products = tables
    doubled = products.unionByName(products.where(F.col("product_id") == 2))
    wh = Warehouse.fresh(spark, "dup_listing")
    pipeline.run_day(wh, purchases, doubled, "2024-03-01")
    assert history_count(wh) == 6
    assert mart(wh)["Home"] == 62.0


@pytest.mark.parametrize("bad", ["2024-3-1", "2024/03/01", " 2024-03-01", "2024-02-30", "", "2024-03-01T00:00:00"])
def test_run_day_rejects_malformed_days(spark, tables, bad):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "bad_day")
    with pytest.raises(ValueError):
        pipeline.run_day(wh, purchases, products, bad)


def test_backfill_equals_daily_runs_and_resumes(spark, tables):
    purchases, products = tables
    daily = Warehouse.fresh(spark, "daily")
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        pipeline.run_day(daily, purchases, products, day)
    filled = Warehouse.fresh(spark, "filled")
    pipeline.run_day(filled, purchases, products, "2024-02-29")
    pipeline.backfill(filled, purchases, products, "2024-03-01", "2024-03-03", run_id="r1", days_per_job=1)
    rows = sorted(map(tuple, filled.read(pipeline.HISTORY).collect()), key=str)
    assert rows == sorted(map(tuple, daily.read(pipeline.HISTORY).collect()), key=str)
    assert mart(filled) == mart(daily)
    assert pipeline.completed_days(filled, "r1") == {"2024-03-01", "2024-03-02", "2024-03-03"}
    # Running the same backfill again resumes past finished days and changes nothing.
    pipeline.backfill(filled, purchases, products, "2024-03-01", "2024-03-03", run_id="r1", days_per_job=1)
    assert sorted(map(tuple, filled.read(pipeline.HISTORY).collect()), key=str) == rows


def test_replace_days_refuses_rows_of_other_days(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "refuse")
    pipeline.run_day(wh, purchases, products, "2024-03-01")
    before = history_count(wh)
    batch = wh.read(pipeline.HISTORY)
    with pytest.raises(ValueError, match="other days"):
        wh.replace_days(batch, pipeline.HISTORY, ["2024-03-02"])
    assert history_count(wh) == before


def test_delete_absent_day_changes_nothing(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "delete")
    pipeline.run_day(wh, purchases, products, "2024-03-01")
    wh.delete_days(pipeline.HISTORY, ["2024-04-01"])
    assert history_count(wh) == 4
    wh.delete_days(pipeline.HISTORY, ["2024-03-01"])
    wh.delete_days(pipeline.HISTORY, ["2024-03-01"])
    assert history_count(wh) == 0


def test_history_requires_dynamic_overwrite(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "static")
    spark.sql(
        f"CREATE TABLE {wh.name('plain_history')} (purchase_id bigint, purchase_date string) "
        "USING parquet PARTITIONED BY (purchase_date)"
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        wh.replace_days(purchases.select("purchase_id", "purchase_date"), "plain_history", ["2024-03-01"])


def test_compaction_keeps_rows_and_never_adds_files(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "compact")
    for day in ("2024-03-01", "2024-03-02"):
        pipeline.run_day(wh, purchases, products, day)
        wh.append(wh.read(pipeline.HISTORY).where(F.col("purchase_date") == day), pipeline.HISTORY)
    before_rows = sorted(map(tuple, wh.read(pipeline.HISTORY).collect()), key=str)
    before_files = {r[0]: r[1] for r in pipeline.files_per_day(wh).collect()}
    pipeline.compact_days(wh)
    after_files = {r[0]: r[1] for r in pipeline.files_per_day(wh).collect()}
    assert sorted(map(tuple, wh.read(pipeline.HISTORY).collect()), key=str) == before_rows
    assert after_files.keys() == before_files.keys()
    assert all(after_files[d] <= before_files[d] for d in after_files)
    assert all(after_files[d] == 1 for d in after_files)


def test_mart_follows_every_change_of_the_history(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "mart_source")
    pipeline.backfill(wh, purchases, products, "2024-03-01", "2024-03-03")
    before = mart(wh)
    # A row written by a user's own statement, and one without a day.
    for day in ("'2024-03-02'", "NULL"):
        insert = f"INSERT INTO products_sales (purchase_id, purchase_date, total_revenue, product_category) VALUES (900, {day}, 40.00, 'Kitchen')"
        wh.run_sql([insert])
    pipeline.run_day(wh, purchases, products, "2024-03-01")
    assert mart(wh)["Kitchen"] == before["Kitchen"] + 80.0


def test_mart_survives_a_stop_during_the_swap(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "mart_swap")
    pipeline.run_day(wh, purchases, products, "2024-03-01")
    before = mart(wh)
    wh._rename(pipeline.MART, f"{pipeline.MART}__old")  # as if the run had ended here
    failing = wh.read(pipeline.HISTORY).select(F.raise_error(F.lit("failed")).cast("string").alias("x"))
    with pytest.raises(Exception, match="failed"):
        wh.rebuild(failing, pipeline.MART)
    assert mart(wh) == before


def test_backfill_loads_again_what_changed_since(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "refill")
    span = ("2024-03-01", "2024-03-03")
    pipeline.backfill(wh, purchases, products, *span)
    n = history_count(wh)
    wh.delete_days(pipeline.HISTORY, ["2024-03-02"])
    late = purchases.where("purchase_date = '2024-03-01'").limit(1)
    pipeline.backfill(wh, purchases.unionByName(late), products, *span)
    assert history_count(wh) == n + 1


def test_stopped_backfill_resumes_with_its_id_and_a_finished_one_starts_over(spark, tables):
    purchases, products = tables
    wh = Warehouse.fresh(spark, "stopped")
    seen: list[list[str]] = []

    def stop(chunk):
        seen.append(chunk)
        if len(seen) == 1:
            raise RuntimeError("stopped")

    def run():
        pipeline.backfill(wh, purchases, products, "2024-03-01", "2024-03-03", run_id="r", days_per_job=1, after_chunk=stop)

    with pytest.raises(RuntimeError, match="stopped"):
        run()
    run()
    assert seen == [["2024-03-01"], ["2024-03-02"], ["2024-03-03"]]
    run()
    assert len(seen) == 6
