"""Warehouse table operations on hand-made rows: named schemas, create-as, clear and bound SQL."""

from __future__ import annotations

from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import PURCHASES


def test_staging_table_takes_base_schema_and_create_is_idempotent(spark):
    wh = Warehouse.fresh(spark, "schemas")
    wh.create("stg_purchases")
    assert spark.table(wh.name("stg_purchases")).schema.simpleString() == PURCHASES.simpleString()
    wh.append(spark.createDataFrame([(1, "2024-03-15", None, 5, None, 1, None)], PURCHASES), "stg_purchases")
    wh.create("stg_purchases")
    assert wh.read("stg_purchases").count() == 1
    wh.clear("stg_purchases")
    assert wh.read("stg_purchases").count() == 0
    assert spark.table(wh.name("stg_purchases")).schema.simpleString() == PURCHASES.simpleString()


def test_create_as_does_nothing_when_the_table_exists(spark):
    wh = Warehouse.fresh(spark, "ctas")
    assert wh.create_as(spark.createDataFrame([(1,)], "x int"), "t")
    assert not wh.create_as(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    assert [r[0] for r in wh.read("t").collect()] == [1]


def test_sql_steps_bind_the_day_as_a_value(spark):
    wh = Warehouse.fresh(spark, "sql")
    statements = [
        "CREATE TABLE days (purchase_date string) USING parquet",
        "INSERT INTO days VALUES ('2024-03-15'), ('2024-03-16')",
        "SELECT count(*) AS n FROM days WHERE purchase_date = :ds",
    ]
    assert wh.run_sql(statements, {"ds": "2024-03-15"}).first().n == 1
    # A value that would change the statement if it were pasted into the text.
    injected = "2024-03-15' OR '1'='1"
    assert wh.run_sql(statements[2:], {"ds": injected}).first().n == 0
