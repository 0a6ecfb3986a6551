"""Reading stored tables: the source exports in a folder, and catalog tables.

Each source table is one Parquet dataset named ``<folder>/<table>.parquet``.
Reads select the declared columns in declared order and cast them to the
declared types; on files that already carry those types the casts are
removed by the optimizer, so column pruning and filter pushdown still reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import SOURCE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, with its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {df.columns}")
    return df.select(
        *[
            F.col(f.name) if df.schema[f.name].dataType == f.dataType
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table from ``folder``, conformed to its declared schema."""
    df = spark.read.parquet(source_path(folder, table))
    return conform(df, SOURCE_SCHEMAS[table])


class Sources:
    """The shop's source tables, as exported into one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def purchases(self) -> DataFrame:
        return self.table("purchases")

    def products(self) -> DataFrame:
        return self.table("products")

    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    def purchase_csv_lines(self) -> DataFrame:
        return self.table("purchase_csv_lines")

    def legacy_products_sales(self) -> DataFrame:
        return self.table("legacy_products_sales")
