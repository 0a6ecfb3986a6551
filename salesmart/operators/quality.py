"""Data-quality reports on the source tables.

Every report is one or two aggregations.  Reports over whole purchase rows
group by all columns (NULL equal to NULL), which Spark pre-aggregates on each
task before the shuffle, so repeated rows cost one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.days import MICROS_PER_DAY, day_start, is_well_formed_day, utc_timestamp_text
from salesmart.functions.text import label_normal_form
from salesmart.schemas import RECORDED_PURCHASE_COLUMNS

VALIDATION_RULES = [
    "null_day",
    "malformed_day",
    "null_product",
    "unknown_product",
    "null_price",
    "null_quantity",
    "null_revenue",
    "nonpositive_quantity",
    "repeated_row",
]

# Reasons a purchase is held back from loading, in the order they are listed.
QUARANTINE_REASONS = ["bad_day", "null_product", "null_revenue", "null_quantity"]


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of one column, for existence tests."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def validation_report(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rows breaking each validation rule; all rules present, zero included.

    Whole rows are first collapsed to (row, copies), which both counts repeats
    and shrinks the input; the product lookup is a left join against the
    distinct catalog ids.
    """
    cols = [c for c in purchases.columns]
    grouped = purchases.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    known = distinct_keys(products, "product_id").withColumn("known", F.lit(True))
    g = grouped.join(known, "product_id", "left")
    day = F.col("purchase_date")
    rules: dict[str, Column] = {
        "null_day": day.isNull(),
        "malformed_day": day.isNotNull() & ~is_well_formed_day(day),
        "null_product": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("known").isNull(),
        "null_price": F.col("unit_price").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "null_revenue": F.col("total_revenue").isNull(),
        "nonpositive_quantity": F.col("quantity") <= 0,
    }
    sums = [
        F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).alias(name)
        for name, cond in rules.items()
    ]
    sums.append(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"))
    wide = g.agg(*sums)
    stacked = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return wide.selectExpr(f"stack({len(VALIDATION_RULES)}, {stacked}) as (rule, failing_rows)").select(
        "rule", F.col("failing_rows").cast("bigint").alias("failing_rows")
    )


def quarantine_reasons(df: DataFrame) -> Column:
    """Comma-joined reasons a purchase cannot be loaded, or NULL when it is clean."""
    checks = {
        "bad_day": ~is_well_formed_day("purchase_date"),
        "null_product": F.col("product_id").isNull(),
        "null_revenue": F.col("total_revenue").isNull(),
        "null_quantity": F.col("quantity").isNull(),
    }
    parts = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]))
    return F.when(F.size(parts) > 0, F.array_join(parts, ","))


def mark_quarantine(purchases: DataFrame) -> DataFrame:
    """Every purchase with ``quarantined`` and ``reasons``; repeats kept."""
    reasons = quarantine_reasons(purchases)
    return purchases.withColumn("reasons", reasons).select(
        *purchases.columns,
        F.col("reasons").isNotNull().alias("quarantined"),
        "reasons",
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL."""
    return df.dropDuplicates()


def latest_versions(purchases: DataFrame, key: str = "purchase_id", order: str = "recorded_at") -> DataFrame:
    """The row with the greatest ``order`` for each ``key``, columns unchanged.

    Nearly every key has one row, so reducing rows before the shuffle would not
    pay: they are dealt and sorted by key once, and both the newest time and the
    removal of its copies use that order.
    """
    newest = F.max(order).over(Window.partitionBy(key))
    return (
        purchases.withColumn("__newest", newest)
        .where(F.col(order).eqNullSafe(F.col("__newest")))
        .drop("__newest")
        .dropDuplicates([key])
    )


def duplicate_listings(products: DataFrame) -> DataFrame:
    """Products listed two or more times, and how their listings differ."""
    per_listing = products.groupBy("product_id", "product_name", "product_category").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_listing.groupBy("product_id")
        .agg(
            F.sum("copies").alias("listings"),
            F.count_distinct("product_name").alias("distinct_names"),
            F.count(F.lit(1)).alias("distinct_rows"),
            # NULL counts as one more category value.
            (
                F.count_distinct("product_category")
                + F.max(F.col("product_category").isNull().cast("int"))
            ).alias("distinct_categories"),
        )
        .where(F.col("listings") >= 2)
        .select(
            "product_id",
            F.col("listings").cast("bigint").alias("listings"),
            F.col("distinct_names").cast("bigint").alias("distinct_names"),
            F.col("distinct_categories").cast("bigint").alias("distinct_categories"),
            (F.col("distinct_rows") == 1).alias("exact_repeats"),
        )
    )


def orphan_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchased product ids missing from the catalog, with counts, revenue and day range."""
    orphans = purchases.where(F.col("product_id").isNotNull()).join(
        distinct_keys(products, "product_id"), "product_id", "left_anti"
    )
    good_day = F.when(is_well_formed_day("purchase_date"), F.col("purchase_date"))
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.sum("total_revenue").alias("revenue"),
        F.min(good_day).alias("first_day"),
        F.max(good_day).alias("last_day"),
    )


def unsold_listings(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct catalog listings whose product id occurs in no purchase."""
    return (
        products.join(distinct_keys(purchases, "product_id"), "product_id", "left_anti")
        .dropDuplicates()
        .select("product_id", "product_name", "product_category")
    )


def spelling_variants(*label_frames: DataFrame, col: str = "product_category") -> DataFrame:
    """Normal forms that have two or more distinct raw labels across the inputs."""
    labels = reduce(
        lambda a, b: a.unionByName(b),
        [f.select(F.col(col).alias("label")).where(F.col("label").isNotNull()) for f in label_frames],
    )
    per_label = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_label.withColumn("normal_form", label_normal_form("label"))
        .groupBy("normal_form")
        .agg(
            F.array_sort(F.collect_list("label")).alias("variants"),
            F.sum("rows").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n") >= 2)
        .select("normal_form", "variants", "row_count")
    )


def price_mismatches(purchases: DataFrame) -> DataFrame:
    """Purchases whose revenue differs from unit price times quantity, compared exactly."""
    expected = (F.col("unit_price") * F.col("quantity").cast(T.DecimalType(10, 0))).cast(
        T.DecimalType(38, 2)
    )
    return (
        purchases.where(
            F.col("unit_price").isNotNull()
            & F.col("quantity").isNotNull()
            & F.col("total_revenue").isNotNull()
        )
        .withColumn("expected_revenue", expected)
        .where(F.col("total_revenue") != F.col("expected_revenue"))
        .select(
            "purchase_id",
            "purchase_date",
            "unit_price",
            "quantity",
            "total_revenue",
            "expected_revenue",
            (F.col("total_revenue") - F.col("expected_revenue"))
            .cast(T.DecimalType(38, 2))
            .alias("difference"),
        )
    )


def _as_profile_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_text(col)
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, exact distinct count, minimum and maximum as text.

    Each column is read by itself and reduced to its distinct values with their
    row counts, on the tasks that read it first; the profile then follows from those.
    """

    def profile(f: T.StructField) -> DataFrame:
        value = F.col("value")
        values = df.select(F.col(f.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        return values.agg(
            F.coalesce(F.sum(F.when(value.isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            _as_profile_text(F.min(value), f.dataType).alias("min_value"),
            _as_profile_text(F.max(value), f.dataType).alias("max_value"),
        ).select(F.lit(f.name).alias("column_name"), "*")

    return reduce(DataFrame.unionAll, [profile(f) for f in df.schema.fields])


EXPECTED_CSV_HEADER = RECORDED_PURCHASE_COLUMNS[:-1]


def csv_header_report(lines: DataFrame, expected: list[str] = EXPECTED_CSV_HEADER) -> DataFrame:
    """Per export file: its header, whether it matches, and how often it repeats.

    The header is found with ``min_by`` per file (a hash aggregate), then joined
    back to count later lines equal to it; no file is gathered in one place.
    """
    clean = lines.select(
        "file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("text")
    )
    headers = clean.groupBy("file_name").agg(
        F.min_by("text", "line_no").alias("header_line"),
        F.min("line_no").alias("header_no"),
    )
    repeats = (
        clean.join(headers, "file_name")
        .where((F.col("line_no") > F.col("header_no")) & (F.col("text") == F.col("header_line")))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("repeated_headers"))
    )
    exp = F.array(*[F.lit(c) for c in expected])
    header = F.split(F.col("header_line"), ",", -1)
    return (
        headers.join(repeats, "file_name", "left")
        .select(
            "file_name",
            header.alias("header"),
            (header == exp).alias("in_order"),
            (
                (F.size(header) == len(expected))
                & (F.array_sort(header) == F.array_sort(exp))
            ).alias("same_names"),
            F.coalesce(F.col("repeated_headers"), F.lit(0)).cast("bigint").alias("repeated_headers"),
        )
    )


def late_corrections(purchases: DataFrame, history: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Purchases whose newest version came after their day was loaded, and the revenue the load missed.

    A day is loaded ``grace_hours`` after it ends, if ``history`` has rows of it.
    """
    loaded = history.where(is_well_formed_day("purchase_date")).select("purchase_date").distinct()
    micros = F.unix_micros(day_start("purchase_date")) + F.lit(MICROS_PER_DAY + grace_hours * 3_600_000_000)
    newest = purchases.groupBy("purchase_id").agg(
        F.min("recorded_at").alias("first_at"),
        F.max_by(F.struct("purchase_date", "recorded_at", "total_revenue"), "recorded_at").alias("v"),
    )
    late = (
        newest.where(F.col("first_at") < F.col("v.recorded_at"))  # one version needs no look
        .select("purchase_id", "v.purchase_date", F.col("v.recorded_at").alias("corrected_at"), F.col("v.total_revenue").alias("corrected_revenue"))
        .join(loaded, "purchase_date")
        .withColumn("loaded_at", F.timestamp_micros(micros))
        .where("corrected_at > loaded_at")
    )
    versions = purchases.select(
        F.col("purchase_id").alias("o_id"), F.col("purchase_date").alias("o_day"), F.col("recorded_at").alias("o_at"), "total_revenue"
    )
    known = (F.col("purchase_id") == F.col("o_id")) & (F.col("purchase_date") == F.col("o_day")) & (F.col("o_at") <= F.col("loaded_at"))
    found = late.join(versions, known, "left").groupBy("purchase_id", "purchase_date", "corrected_at", "corrected_revenue").agg(
        F.max_by("total_revenue", "o_at").alias("loaded_revenue")
    )
    missed = F.coalesce("corrected_revenue", F.lit(0)) - F.coalesce("loaded_revenue", F.lit(0))
    return found.select(
        "purchase_id", "purchase_date", "corrected_at", "loaded_revenue", "corrected_revenue", missed.cast("decimal(19,2)").alias("missed_revenue")
    )
