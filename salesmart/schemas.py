"""Declared shapes of the warehouse's tables.

Every column is nullable and no table has keys. Ids are 64-bit, money is
``decimal(18,2)`` so sums do not depend on row order, and the purchase day is
``yyyy-MM-dd`` text, the value that slices the facts and names a history
partition.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# The seven columns of a purchase as the shop's source database records it.
PURCHASE_COLUMNS = [
    "purchase_id",
    "purchase_date",
    "user_id",
    "product_id",
    "unit_price",
    "quantity",
    "total_revenue",
]

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_revenue", MONEY),
    ]
)

# The exported source table also carries the time each row arrived.
RECORDED_PURCHASES = T.StructType(
    PURCHASES.fields + [T.StructField("recorded_at", T.TimestampType())]
)
RECORDED_PURCHASE_COLUMNS = PURCHASE_COLUMNS + ["recorded_at"]

PRODUCT_COLUMNS = ["product_id", "product_name", "product_category"]

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)

PRODUCT_UPDATES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)

PURCHASE_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# History and the staged join: the purchase columns, then the product
# attributes as they were when the day was loaded.
SALES_COLUMNS = PURCHASE_COLUMNS + ["product_name", "product_category"]

PRODUCTS_SALES = T.StructType(
    PURCHASES.fields
    + [
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)

CATEGORY_MART = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("total_revenue_category", MONEY_SUM),
    ]
)

# Named schemas that the warehouse can create tables from.  A ``stg_`` table
# takes the schema of the table it stages.
TABLE_SCHEMAS = {
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "products_sales": PRODUCTS_SALES,
    "join_purchases_with_products": PRODUCTS_SALES,
    "agg_sales_category": CATEGORY_MART,
}

# The history is partitioned by day; every other named table is flat.
PARTITION_COLUMNS = {"products_sales": ["purchase_date"]}

SOURCE_SCHEMAS = {
    "purchases": RECORDED_PURCHASES,
    "products": PRODUCTS,
    "product_updates": PRODUCT_UPDATES,
    "purchase_csv_lines": PURCHASE_CSV_LINES,
    "legacy_products_sales": PRODUCTS_SALES,
}


def schema_for(table_name: str) -> T.StructType:
    """Schema of a named table; ``stg_x`` resolves to the schema of ``x``."""
    base = table_name[4:] if table_name.startswith("stg_") else table_name
    if base not in TABLE_SCHEMAS:
        raise KeyError(f"no schema is declared for table {table_name!r}")
    return TABLE_SCHEMAS[base]


def partition_columns_for(table_name: str) -> list[str]:
    """Partition columns of a named table; staging tables are never partitioned."""
    if table_name.startswith("stg_"):
        return []
    return PARTITION_COLUMNS.get(table_name, [])
