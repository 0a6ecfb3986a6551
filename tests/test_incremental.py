"""Incremental loads, repairs and exports on small hand-made tables: rerun and order laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.checks import differing_days
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import CATEGORY_MART, PRODUCTS, PRODUCTS_SALES, RECORDED_PURCHASES
from salesmart.sources.csv_files import read_csv

UTC = dt.timezone.utc


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# Made-up purchases: a correction recorded later, a late row, a repeat, a bad day.
PURCHASES = [
    (1, "2024-01-02", 10, 1, Decimal("5.00"), 1, Decimal("5.00"), at(2)),
    (1, "2024-01-02", 10, 1, Decimal("5.00"), 2, Decimal("10.00"), at(9)),
    (2, "2024-01-02", 11, 2, Decimal("7.00"), 1, Decimal("7.00"), at(3)),
    (2, "2024-01-02", 11, 2, Decimal("7.00"), 1, Decimal("7.00"), at(3)),
    (3, "2024-01-03", None, 1, Decimal("5.00"), 1, Decimal("5.00"), at(4)),
    (4, "2024-01-01", 12, 3, Decimal("1.00"), 3, Decimal("3.00"), at(6)),
    (5, "2024/01/04", 12, 3, Decimal("1.00"), 1, Decimal("1.00"), at(4)),
]
PRODUCTS_ROWS = [(1, "Kettle", "Kitchen"), (2, "Lamp", "Home"), (3, "Spade", "Garden")]
# Made-up rows of an earlier warehouse load: day 2024-01-02 loaded before the correction.
LEGACY = [
    (1, "2024-01-02", 10, 1, Decimal("5.00"), 1, Decimal("5.00"), "Kettle", "Kitchen"),
    (2, "2024-01-02", 11, 2, Decimal("7.00"), 1, Decimal("7.00"), "Lamp", "Home"),
    (9, "2023-12-31", 13, 2, Decimal("7.00"), 1, Decimal("7.00"), "Lamp", "Home"),
]


def frames(spark):
    return (
        spark.createDataFrame(PURCHASES, RECORDED_PURCHASES),
        spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS),
        spark.createDataFrame(LEGACY, PRODUCTS_SALES),
    )


def rows(wh: Warehouse) -> list:
    return sorted(map(tuple, wh.read(pipeline.HISTORY).collect()), key=str)


def test_upsert_twice_equals_once(spark):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "upsert")
    pipeline.import_history(wh, legacy)
    touched = pipeline.upsert_increment(wh, purchases, products, at(1, 0), at(10, 0))
    once = rows(wh)
    pipeline.upsert_increment(wh, purchases, products, at(1, 0), at(10, 0))
    assert rows(wh) == once
    assert "2024-01-02" in touched
    ids = [(r[0], r[5]) for r in once]
    # Purchase 1 keeps only its correction; 9 is untouched; 5 (bad day) is not loaded.
    assert (1, 2) in ids and (1, 1) not in ids and (9, 1) in ids and all(i != 5 for i, _ in ids)


def test_window_load_is_idempotent_and_stores_next_start(spark):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "window")
    pipeline.import_history(wh, legacy)
    assert pipeline.next_window_start(wh) is None
    touched = pipeline.load_recorded_window(wh, purchases, products, at(1, 0), at(5, 0))
    first = rows(wh)
    assert touched == ["2024-01-02", "2024-01-03"]
    assert pipeline.next_window_start(wh).timestamp() == at(5, 0).timestamp()
    pipeline.load_recorded_window(wh, purchases, products, at(1, 0), at(5, 0))
    assert rows(wh) == first
    # Day 2024-01-02 now holds what had arrived by the window end: the first version and the repeat.
    day2 = [r for r in first if r[1] == "2024-01-02"]
    assert len(day2) == 3 and {r[5] for r in day2 if r[0] == 1} == {1}


def test_reload_writes_the_days_it_replaced(spark):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "reload")
    pipeline.import_history(wh, legacy)
    days = pipeline.reload_mismatched_days(wh, purchases, products, "2024-01-01", "2024-01-31")
    assert days == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert sorted(r[0] for r in wh.read("reloaded_days").collect()) == days
    again = pipeline.reload_mismatched_days(wh, purchases, products, "2024-01-01", "2024-01-31")
    assert again == []
    assert [r for r in rows(wh) if r[1] == "2023-12-31"] == [tuple(LEGACY[2])]


def test_days_differ_by_copies_moved_values_and_missing_rows(spark):
    left = [("same", 1, None), ("same", 2, 3), ("copies", 1, 1), ("copies", 1, 1), ("copies", 2, 2), ("moved", 4, None), ("gone", 1, 1), (None, 1, 1)]
    right = [("same", 2, 3), ("same", 1, None), ("copies", 1, 1), ("copies", 2, 2), ("copies", 2, 2), ("moved", None, 4), ("new", 1, 1), (None, 1, 1)]
    schema = "purchase_date string, a int, b int"
    a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    assert {r[0] for r in differing_days(a, b).collect()} == {"copies", "moved", "gone", "new"}
    assert differing_days(a, a).isEmpty() and differing_days(a.limit(0), b.limit(0)).isEmpty()


def test_day_order_does_not_matter(spark):
    purchases, products, _ = frames(spark)
    forward, backward = Warehouse.fresh(spark, "fwd"), Warehouse.fresh(spark, "bwd")
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    for d in days:
        pipeline.run_day(forward, purchases, products, d)
    for d in reversed(days):
        pipeline.run_day(backward, purchases, products, d)
    assert rows(forward) == rows(backward)
    total = forward.read(pipeline.HISTORY).agg(F.sum("total_revenue")).first()[0]
    mart_total = forward.read(pipeline.MART).agg(F.sum("total_revenue_category")).first()[0]
    assert total == mart_total


def test_export_rerun_replaces_files(spark):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "export")
    pipeline.import_history(wh, legacy)
    pipeline.rebuild_mart(wh)
    folder = pipeline.export_mart(wh)
    pipeline.run_day(wh, purchases, products, "2024-01-02")
    assert pipeline.export_mart(wh) == folder
    exported = {r[0]: r[1] for r in read_csv(spark, folder, schema=CATEGORY_MART).collect()}
    assert exported == {r[0]: r[1] for r in wh.read(pipeline.MART).collect()}
    header = spark.read.text(folder).first()[0]
    assert header == "product_category,total_revenue_category"


def test_partition_health_counts_rows_and_files(spark, data_dir):
    from salesmart.plans import jobs
    from salesmart.sources.tables import Sources

    folder = f"{data_dir}/sf0.01"
    health = {r.purchase_date: r for r in jobs.history_partition_health(spark, folder).collect()}
    legacy = Sources(spark, folder).legacy_products_sales()
    counts = {r[0]: r[1] for r in legacy.groupBy("purchase_date").count().collect()}
    assert {d: h.row_count for d, h in health.items()} == counts
    assert all(h.files >= 1 and h.needs_compaction == (h.files > 1) for h in health.values())


def test_rerun_of_an_older_window_keeps_newer_rows(spark):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "older_window")
    pipeline.import_history(wh, legacy)
    pipeline.load_recorded_window(wh, purchases, products, at(1, 0), at(5, 0))
    pipeline.load_recorded_window(wh, purchases, products, at(5, 0), at(10, 0))
    done = rows(wh)
    pipeline.load_recorded_window(wh, purchases, products, at(1, 0), at(5, 0))
    assert rows(wh) == done


def test_loads_continue_from_the_stored_mark(spark):
    purchases, products, legacy = frames(spark)
    results = []
    for days in (1, 4):
        wh = Warehouse.fresh(spark, "continued")
        pipeline.import_history(wh, legacy)
        pipeline.store_mark(wh, "purchases", at(2, 0))
        ends = pipeline.continue_loads(wh, purchases, products, dt.timedelta(days=days))
        assert ends[-1] > at(9) and not pipeline.continue_loads(wh, purchases, products, dt.timedelta(days=1))
        results.append(rows(wh))
    assert results[0] == results[1]


def test_failed_reload_logs_no_day(spark):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "reload_fails")
    pipeline.import_history(wh, legacy)
    wh.replace_days = lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped"))
    try:
        pipeline.reload_mismatched_days(wh, purchases, products, "2024-01-01", "2024-01-03")
    except RuntimeError:
        pass
    assert not wh.exists("reloaded_days")


HEADER = "purchase_id,purchase_date,user_id,product_id,unit_price,quantity,total_revenue"
# Made-up export lines: a sale equal to one in history, one sent twice, one new, and two that can't be read.
EXPORT = [HEADER, "9,2023-12-31,13,2,7.00,1,7.00", "20,2024-01-02,12,1,5.00,1,5.00", "20,2024-01-02,12,1,5.00,1,5.00", "21,2024-01-02,,2,7,1,7", "", "x,y", ",2024-01-02,1,1,1,1,1"]


def exports(spark):
    return spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(EXPORT, 1)], "file_name string, line_no long, line string")


def exported_ids(wh) -> list:
    return sorted(r[0] for r in rows(wh))


def test_exports_stay_beside_equal_sales_and_load_once(spark):
    _, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "exports")
    pipeline.import_history(wh, legacy)
    for _ in range(2):
        pipeline.load_exports(wh, exports(spark), products)
        assert exported_ids(wh) == [1, 2, 9, 9, 20, 21]
    rejected = {(r.line_no, r.reason) for r in wh.read(pipeline.REJECTED_LINES).collect()}
    assert {n for n, _ in rejected} == {7, 8} and (8, "no_purchase_id") in rejected


@pytest.mark.parametrize("after", ["append_history", "append"])
def test_a_stopped_export_load_is_finished(spark, monkeypatch, after):
    """The first load stops when the rows are in history, before or after some of them are noted as loaded."""
    _, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "exports")
    pipeline.import_history(wh, legacy)
    target = pipeline if after == "append_history" else Warehouse
    whole = getattr(target, after)

    def stop(*args, **kwargs):
        whole(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(target, after, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.load_exports(wh, exports(spark), products)
    pipeline.load_exports(wh, exports(spark), products)
    assert exported_ids(wh) == [1, 2, 9, 9, 20, 21]


def stored_buyers(spark, wh) -> set:
    """Every buyer in any table of the warehouse."""
    tables = [wh.read(t.name) for t in spark.catalog.listTables(wh.database)]
    return {r[0] for t in tables if "user_id" in t.columns for r in t.select("user_id").distinct().collect()} - {None}


def test_no_table_holds_a_removed_buyer(spark, monkeypatch):
    purchases, products, legacy = frames(spark)
    wh = Warehouse.fresh(spark, "removed")
    pipeline.import_history(wh, legacy)
    pipeline.compact_days(wh)
    pipeline.run_day(wh, purchases, products, "2024-01-01")
    assert stored_buyers(spark, wh) == {10, 11, 12, 13}
    before = len(rows(wh))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the run stops during the swap, and the next one finishes it
        patch.setattr(Warehouse, "replace_days", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.anonymise_buyers(wh, purchases, "2024-01-02")
    pipeline.anonymise_buyers(wh, purchases, "2024-01-02")
    assert stored_buyers(spark, wh) == {10, 11} and len(rows(wh)) == before
