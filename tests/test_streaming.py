"""The stream into the warehouse's history, on purchases made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import RECORDED_PURCHASES
from salesmart.session import run_folder
from salesmart.streaming import changes
from salesmart.streaming import jobs as streams

AT = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


def _land(spark, landing, *rows):
    full = [(pid, day, 1, 7, Decimal(5), 1, Decimal(5), AT) for pid, day in rows]
    spark.createDataFrame(full, RECORDED_PURCHASES).coalesce(1).write.mode("append").parquet(landing)


def test_a_replayed_batch_adds_its_rows_once(spark, monkeypatch):
    base = run_folder(spark, "replay")
    warehouse = Warehouse.fresh(spark, "replay")
    pipeline.ensure_history(warehouse)
    products = spark.sql("SELECT 7L AS product_id, 'Kettle' AS product_name, 'Kitchen' AS product_category")

    def run():
        stream = streams.purchase_stream(spark, f"{base}/landing")
        streams.stream_into_warehouse(stream, products, warehouse, f"{base}/quarantine", f"{base}/checkpoint")

    _land(spark, f"{base}/landing", (1, "2024-03-10"), (1, "2024-03-10"), (2, "10.03.2024"), (3, None))
    run()
    _land(spark, f"{base}/landing", (4, "2024-03-10"), (5, "2024-03-11"))
    replace = Warehouse.replace_days

    def replace_and_stop(self, *args, **kwargs):
        replace(self, *args, **kwargs)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace_days", replace_and_stop)
        with pytest.raises(Exception, match="stopped before"):
            run()
    run()
    run()
    history = warehouse.read(pipeline.HISTORY).collect()
    assert sorted((r.purchase_id, r.purchase_date, r.product_category) for r in history) == [
        (1, "2024-03-10", "Kitchen"),
        (1, "2024-03-10", "Kitchen"),
        (4, "2024-03-10", "Kitchen"),
        (5, "2024-03-11", "Kitchen"),
    ]
    assert sorted(r.purchase_id for r in spark.read.parquet(f"{base}/quarantine").collect()) == [2, 3]
    assert not [t.name for t in spark.catalog.listTables(warehouse.database) if t.name.startswith("stg_stream")]


def test_a_new_stream_does_not_take_an_older_ones_batch(spark, monkeypatch):
    """The first stream stops before its batch is committed, and another begins in the same place from the start."""
    base = run_folder(spark, "restarted")
    warehouse = Warehouse.fresh(spark, "restarted")
    pipeline.ensure_history(warehouse)
    products = spark.sql("SELECT 7L AS product_id, 'Kettle' AS product_name, 'Kitchen' AS product_category")

    def run(checkpoint):
        stream = streams.purchase_stream(spark, f"{base}/landing", 10)
        streams.stream_into_warehouse(stream, products, warehouse, f"{base}/quarantine_{checkpoint}", f"{base}/{checkpoint}")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the swap")

    _land(spark, f"{base}/landing", (1, "2024-03-10"))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace_days", stop)
        with pytest.raises(Exception, match="stopped before"):
            run("first")
    _land(spark, f"{base}/landing", (2, "2024-03-10"), (3, "2024-03-11"))
    run("second")
    assert sorted(r.purchase_id for r in warehouse.read(pipeline.HISTORY).collect()) == [1, 2, 3]


def test_distinct_rows_fill_one_file_a_day(spark):
    base = run_folder(spark, "files")
    rows = [(i, "2024-03-11", 1, 7, Decimal(5), 1, Decimal(5), AT + i % 3 * dt.timedelta(days=1)) for i in range(60)]
    spark.createDataFrame(rows, RECORDED_PURCHASES).write.parquet(f"{base}/landing")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # as with large batches, whose tasks are not merged
    try:
        streams.stream_dedupe(streams.purchase_stream(spark, f"{base}/landing", 100), f"{base}/out", f"{base}/checkpoint")
    finally:
        spark.conf.unset(setting)
    assert len(spark.read.parquet(f"{base}/out").inputFiles()) == 3
    assert streams.read_deduplicated(spark, f"{base}/out").count() == 60


CHANGED = "product_id long, changed_at timestamp, change_type string, product_name string, product_category string"


@pytest.mark.parametrize("ahead", ["purchases", "changes"])
def test_purchases_meet_changes_whichever_comes_first(spark, ahead):
    base = run_folder(spark, "changes")
    day = dt.timedelta(days=1)
    bought = [(i, "2024-03-11", 1, 7 if i < 9 else None, Decimal(5), 1, Decimal(5), AT + i * day) for i in range(11)]
    changed = [(7, AT + 2 * day, "update", "Kettle", "Kitchen"), (7, AT + 3 * day, "delete", None, None), (8, AT, "insert", "Pan", None)]
    rows = {
        "purchases": spark.createDataFrame([*bought, bought[3]], RECORDED_PURCHASES),
        "changes": spark.createDataFrame([*changed, changed[0]], CHANGED),
    }

    def run():
        streams_in = streams.purchase_stream(spark, f"{base}/purchases", 10), changes.change_stream(spark, f"{base}/changes", 10)
        changes.stream_purchases_after_changes(*streams_in, f"{base}/out", f"{base}/checkpoint", span="2 days")

    for name in sorted(rows, key=lambda n: n != ahead):
        rows[name].coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        for other in rows:
            rows[other].limit(0).coalesce(1).write.mode("append").parquet(f"{base}/{other}")
        run()
    run()
    found = sorted((r.purchase_id, r.change_type) for r in changes.read_matches(spark, f"{base}/out").collect())
    assert found == [(2, "update"), (3, "delete"), (3, "update"), (4, "delete")]
