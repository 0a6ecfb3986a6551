"""Relational building blocks of the sales pipeline.

They take and return DataFrames and accept column names, so they work on any
fact and dimension pair.  Nothing here collects, loops over rows or calls
Python per row; each function only extends the logical plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.days import check_day, is_well_formed_day
from salesmart.schemas import PRODUCT_COLUMNS, PURCHASE_COLUMNS, SALES_COLUMNS


def filter_day(df: DataFrame, day: str, col: str = "purchase_date") -> DataFrame:
    """Rows whose day column equals ``day`` exactly as text; NULL never matches.

    The day is a bound literal, so the equality reaches the Parquet or JDBC
    scan as a pushed filter.
    """
    return df.where(F.col(col) == F.lit(check_day(day)))


def filter_day_range(df: DataFrame, first: str, last: str, col: str = "purchase_date") -> DataFrame:
    """Rows whose day is a well-formed day between ``first`` and ``last`` inclusive.

    The text range is pushed to the scan; the well-formedness check then drops
    values such as ``2024-03-1`` that sort inside the range without being days.
    """
    c = F.col(col)
    return df.where(
        c.between(F.lit(check_day(first)), F.lit(check_day(last))) & is_well_formed_day(c)
    )


def with_valid_days(df: DataFrame, col: str = "purchase_date") -> DataFrame:
    """Rows whose day column is a well-formed ``yyyy-MM-dd`` date."""
    return df.where(is_well_formed_day(col))


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    key: str = "product_id",
    attrs: Sequence[str] = ("product_name", "product_category"),
    fact_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Left outer equi-join of facts to a dimension, adding its attributes.

    Every fact row is kept; no match or a NULL key gives NULL attributes, and
    a key listed twice in the dimension gives two rows.  Only the key and the
    attributes are read from the dimension.  The join strategy is left to the
    optimizer: a broadcast hash join when the dimension's estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold``, else a sort-merge join in
    which adaptive execution splits a hot key's partition of the fact side.
    """
    fact_columns = list(fact_columns) if fact_columns is not None else list(fact.columns)
    d = dim.select(F.col(key).alias("__dim_key"), *attrs)
    joined = fact.join(d, fact[key] == d["__dim_key"], "left")
    return joined.select(*[fact[c] for c in fact_columns], *[d[a] for a in attrs])


def enrich_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with product name and category, in the history's nine columns."""
    return enrich(purchases, products, "product_id", PRODUCT_COLUMNS[1:], PURCHASE_COLUMNS)


def sales_rows(
    purchases: DataFrame,
    products: DataFrame,
    keep: Iterable[str] = PURCHASE_COLUMNS,
) -> DataFrame:
    """Purchases on well-formed days, enriched with product name and category.

    Repeats and correction versions count as stored.
    """
    keep = list(keep)
    valid = with_valid_days(purchases).select(*keep)
    return enrich(valid, products, "product_id", PRODUCT_COLUMNS[1:], keep)


def sum_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``select key, sum(value) as name group by key``.

    NULL keys form one group, NULL values are skipped and an all-NULL group
    sums to NULL.  Spark aggregates partially before the shuffle, so a hot key
    costs one row per task, not one row per purchase.
    """
    return df.groupBy(key).agg(F.sum(value).alias(name))


def sum_revenue_by_category(sales: DataFrame) -> DataFrame:
    """The revenue-by-category mart over enriched sales rows."""
    return sum_by(sales, "product_category", "total_revenue", "total_revenue_category")


def history_rows(df: DataFrame) -> DataFrame:
    """The nine history columns in order."""
    return df.select(*SALES_COLUMNS)
