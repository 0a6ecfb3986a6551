"""Loads from the source into warehouse staging tables.

* ``load_snapshot``: the whole product catalog replaces the staged copy.
* ``load_day``: only the run day's purchases replace the staged purchases;
  the day filter is part of the source read, so it reaches Parquet or JDBC.
* ``transfer``: any source query's result is appended to a warehouse table;
  executors read and write, nothing passes through the driver.
* ``seed``: a CSV file replaces a table's rows and schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.operators.transforms import filter_day
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS
from salesmart.sources.csv_files import read_csv

STG_PURCHASES = "stg_purchases"
STG_PRODUCTS = "stg_products"
STG_JOIN = "stg_join_purchases_with_products"


def load_snapshot(warehouse: Warehouse, products: DataFrame, table: str = STG_PRODUCTS) -> None:
    """Replace the staged catalog with every source row, unchanged."""
    warehouse.overwrite(products.select(*PRODUCT_COLUMNS), table)


def load_day(
    warehouse: Warehouse, purchases: DataFrame, day: str, table: str = STG_PURCHASES
) -> None:
    """Replace staged purchases with the source rows whose day equals ``day`` as text."""
    warehouse.overwrite(filter_day(purchases, day).select(*PURCHASE_COLUMNS), table)


def transfer(warehouse: Warehouse, rows: DataFrame, table: str) -> None:
    """Append a source query's rows to a warehouse table, matching columns by name."""
    if not warehouse.exists(table):
        warehouse.create(table)
    warehouse.append(rows, table)


def seed(
    spark: SparkSession,
    warehouse: Warehouse,
    csv_path: str,
    table: str,
    schema: T.StructType | None = None,
) -> None:
    """Replace ``table``, rows and schema, with the contents of a headed CSV file.

    With ``schema`` the columns are typed as declared; without it the header
    names the columns and every value stays text.
    """
    df = read_csv(spark, csv_path, schema=schema)
    warehouse.rebuild(df, table)
