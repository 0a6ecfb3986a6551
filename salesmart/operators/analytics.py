"""Revenue and buyer analytics over enriched sales rows.

Aggregations run as partial (map-side) plus final hash aggregates.  Window
functions only run after data has been reduced to one row per (category, day)
or per (category, product), or over what one buyer bought on one day, so window
partitions stay small, and top-k ranks behind a partial per-task limit.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.days import day_start, is_well_formed_day, repaired_day, whole_days_between
from salesmart.schemas import MONEY_SUM

MICROS_PER_HOUR = 3_600_000_000


def daily_category_totals(sales: DataFrame) -> DataFrame:
    """Rows, units and revenue per (day, category)."""
    return sales.groupBy("purchase_date", "product_category").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.sum("quantity").alias("units"),
        F.sum("total_revenue").alias("revenue"),
    )


def corrected_totals(versions: DataFrame, labels: DataFrame) -> DataFrame:
    """Purchases, units and revenue per repaired day and current category label.

    ``versions`` holds each purchase once, ``labels`` each product once.  Purchases are summed
    per day and product before the labels are joined, so a much-bought product is one row a day.
    """
    sums = [F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue")]
    per_product = versions.groupBy(repaired_day("purchase_date").alias("sale_day"), "product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("quantity").alias("units"), F.sum("total_revenue").alias("revenue")
    )
    return (
        per_product.join(labels, "product_id", "left")
        .groupBy("sale_day", "category")
        .agg(F.sum("purchase_count").alias("purchase_count"), *sums)
    )


def monthly_rollup(sales: DataFrame) -> DataFrame:
    """Revenue per (month, category), per month, and overall, with a ``grain`` label.

    Rows are summed per month and category first, so that ``rollup`` copies
    those sums for its three grains and not the sales; ``grouping_id`` tells a
    subtotal apart from a NULL category.
    """
    monthly = sales.groupBy(F.substring("purchase_date", 1, 7).alias("purchase_month"), "product_category").agg(
        F.sum("total_revenue").alias("revenue")
    )
    rolled = monthly.rollup("purchase_month", "product_category").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.grouping_id().alias("gid")
    )
    grain = (
        F.when(F.col("gid") == 0, "month_category")
        .when(F.col("gid") == 1, "month")
        .otherwise("all")
    )
    return rolled.select(grain.alias("grain"), "purchase_month", "product_category", "revenue")


def product_totals(purchases: DataFrame) -> DataFrame:
    """Rows, units and revenue per product id, NULL one group."""
    return purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.sum("quantity").alias("units"),
        F.sum("total_revenue").alias("revenue"),
    )


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """Products ranked by revenue within each category, keeping ranks up to ``k``.

    ``revenue_rank`` is 1 plus the number of products of the category with
    strictly greater revenue, so ties share a rank and may give more than k
    rows.  Revenue is first reduced to one row per (category, product) by a
    partial-then-final aggregate.  The rank filter lets Spark insert a partial
    window group limit before the shuffle by category, so every task sends at
    most k rows (plus ties) per category and one large category is never
    ranked from all of its products in one task.
    """
    totals = (
        sales.groupBy("product_category", "product_id")
        .agg(F.sum("total_revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc())
    return (
        totals.withColumn("revenue_rank", F.rank().over(w))
        .where(F.col("revenue_rank") <= k)
        .select("product_category", "product_id", "revenue", "revenue_rank")
    )


def distinct_buyers(sales: DataFrame) -> DataFrame:
    """Exact distinct buyers and guest rows per category."""
    return sales.groupBy("product_category").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_if(F.col("user_id").isNull()).alias("guest_rows"),
    )


def _day_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per (category, day) with NULL revenue counted as 0."""
    return sales.groupBy("product_category", "purchase_date").agg(
        F.sum(F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(18,2)"))).alias("revenue")
    )


def running_revenue(sales: DataFrame) -> DataFrame:
    """Each category's revenue per day and its cumulative sum over days."""
    daily = _day_category_revenue(sales)
    w = (
        Window.partitionBy("product_category")
        .orderBy("purchase_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "product_category",
        "purchase_date",
        F.col("revenue").alias("day_revenue"),
        F.sum("revenue").over(w).cast(T.DecimalType(38, 2)).alias("cumulative_revenue"),
    )


def day_over_day(sales: DataFrame) -> DataFrame:
    """Each category's revenue change from the previous calendar day (0 if it had none)."""
    by_day = Window.partitionBy("product_category").orderBy("purchase_date")
    earlier = F.lag(F.struct("purchase_date", "revenue")).over(by_day)
    yesterday = F.date_format(F.date_sub(F.to_date("purchase_date"), 1), "yyyy-MM-dd")
    prev_revenue = F.when(F.col("earlier.purchase_date") == yesterday, F.col("earlier.revenue")).otherwise(
        F.lit(0).cast(MONEY_SUM)
    )
    return (
        _day_category_revenue(sales)
        .withColumn("earlier", earlier)
        .select("product_category", "purchase_date", "revenue", prev_revenue.alias("prev_revenue"))
        .withColumn("revenue_change", (F.col("revenue") - F.col("prev_revenue")).cast(T.DecimalType(29, 2)))
    )


def revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's share of its day's revenue; NULL when the day's total is 0."""
    daily = _day_category_revenue(sales)
    w = Window.partitionBy("purchase_date")
    total = F.sum("revenue").over(w)
    return daily.select(
        "purchase_date",
        "product_category",
        "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("revenue_share"),
    )


def user_spend(purchases: DataFrame) -> DataFrame:
    """Per buyer: rows, distinct purchases, revenue, first and last day, active days."""
    # Days are aggregated as dates: text order equals date order for
    # well-formed days, and fixed-width values keep the aggregate hash-based.
    day = F.to_date("purchase_date")
    return (
        purchases.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_rows"),
            F.count_distinct("purchase_id").alias("distinct_purchases"),
            F.sum("total_revenue").alias("revenue"),
            F.date_format(F.min(day), "yyyy-MM-dd").alias("first_day"),
            F.date_format(F.max(day), "yyyy-MM-dd").alias("last_day"),
            F.count_distinct(day).alias("active_days"),
        )
    )


def new_and_returning(purchases: DataFrame) -> DataFrame:
    """Per day: buyers on their first day, buyers who came back, and guest rows.

    Purchases are read once and reduced to a row count per buyer and day.  The
    NULL buyer's counts are the guest rows.  Days are well-formed, so their text
    sorts as the dates do.
    """
    visits = purchases.groupBy("user_id", "purchase_date").agg(F.count(F.lit(1)).alias("rows"))
    first_day = F.min("purchase_date").over(Window.partitionBy("user_id"))
    buyer, new = F.col("user_id").isNotNull(), F.col("purchase_date") == F.col("first_day")
    return (
        visits.withColumn("first_day", first_day)
        .groupBy("purchase_date")
        .agg(
            F.count_if(buyer & new).alias("new_buyers"),
            F.count_if(buyer & ~new).alias("returning_buyers"),
            F.sum(F.when(buyer, 0).otherwise(F.col("rows"))).alias("guest_rows"),
        )
    )


def co_purchased_pairs(purchases: DataFrame, min_baskets: int = 2, heavy_basket: int = 2000, task_pairs: int = 1_000_000) -> DataFrame:
    """Unordered product pairs bought by one buyer on one day, in at least ``min_baskets`` baskets.

    A basket is the set of distinct products of a (buyer, day).  Most hold one
    product and make no pair, so they are left out first.  A pair can only
    reach ``min_baskets`` if each of its products does, so products below that
    support among the remaining baskets are removed before these are joined
    with themselves on (buyer, day); the pair counts are then a partial plus
    final aggregate.

    Small baskets can make many pairs, so the join has a task for about every
    ``task_pairs`` pairs to come, however small its input is.
    A basket of more than ``heavy_basket`` products would put all of its pairs
    in one task, so its work is split: its left rows are salted by product
    into ``ceil(size / heavy_basket)`` groups and its right rows are copied
    into every group, so each pair is still produced exactly once and each
    task sees at most ``heavy_basket`` left rows of the basket.  Only the
    large baskets are copied.  The baskets with pairs are checkpointed into
    the shared folder so the steps that read them do not each recompute them.
    """
    basket = Window.partitionBy("user_id", "purchase_date")
    before = F.lag("product_id").over(basket.orderBy("product_id"))  # equal products of a basket follow each other
    items = (
        purchases.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "purchase_date", "product_id", before.alias("__before"))
        .where(F.col("__before").isNull() | (F.col("__before") != F.col("product_id")))
        .select("user_id", "purchase_date", "product_id", F.count(F.lit(1)).over(basket).alias("__size"))
        .where(F.col("__size") > 1)
        .checkpoint()
    )
    n_pairs = items.agg(F.sum((F.col("__size") - 1) / 2)).first()[0] or 0
    tasks = max(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(n_pairs / task_pairs))
    frequent = (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_baskets)
        .select("product_id")
    )
    groups = F.greatest(F.lit(1), F.ceil(F.col("__size") / F.lit(heavy_basket))).cast("int")
    tagged = items.join(frequent, "product_id", "left_semi").withColumn("__groups", groups)
    a = tagged.select(
        "user_id",
        "purchase_date",
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("__groups")).cast("int").alias("__salt"),
    )
    b = tagged.select(
        "user_id",
        "purchase_date",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("__groups") - 1)).alias("__salt"),
    )
    key = ["user_id", "purchase_date", "__salt"]
    pairs = a.repartition(tasks, *key).join(b.repartition(tasks, *key), key).where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def history_day_counts(history: DataFrame) -> DataFrame:
    """Rows, distinct purchases and revenue per history day."""
    return history.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("purchase_id").alias("distinct_purchases"),
        F.sum("total_revenue").alias("day_revenue"),
    )


def late_arrivals(purchases: DataFrame, grace_hours: float = 2.0) -> DataFrame:
    """Per well-formed day: its rows, rows recorded after the next day's start plus grace, and their revenue."""
    grace = int(round(grace_hours * MICROS_PER_HOUR))
    p = purchases.where(is_well_formed_day("purchase_date"))
    cutoff = F.unix_micros(day_start("purchase_date")) + F.lit(86_400_000_000 + grace)
    late = F.unix_micros("recorded_at") > cutoff
    return p.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col("total_revenue"))).alias("late_revenue"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def arrival_delay_histogram(purchases: DataFrame) -> DataFrame:
    """Rows per whole-day arrival delay, and each bucket's share of the rows."""
    counted = purchases.where(is_well_formed_day("purchase_date")).select(
        whole_days_between("purchase_date", "recorded_at").alias("delay_days")
    )
    buckets = counted.groupBy("delay_days").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per delay value, bounded by the arrival span, so one window partition suffices.
    total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))
    return buckets.select(
        "delay_days", "row_count", (F.col("row_count") / total).cast("double").alias("row_share")
    )


def rows_beyond_lateness(sales: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per (day, category): sales rows recorded at or after the day's end plus ``lateness_days``.

    These are the rows a streaming total with that lateness bound leaves out.
    """
    bound = F.unix_micros(day_start("purchase_date")) + F.lit((1 + lateness_days) * 86_400_000_000)
    late = sales.where(F.unix_micros("recorded_at") >= bound)
    return late.groupBy("purchase_date", "product_category").agg(
        F.count(F.lit(1)).alias("dropped_rows"),
        F.sum("total_revenue").alias("dropped_revenue"),
    )


def compare_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Category totals of two marts side by side, with the change (a missing side counts as 0)."""
    b = before.select(F.col("product_category").alias("b_cat"), F.col("total_revenue_category").alias("revenue_before"))
    a = after.select(F.col("product_category").alias("a_cat"), F.col("total_revenue_category").alias("revenue_after"))
    j = b.join(a, F.col("b_cat").eqNullSafe(F.col("a_cat")), "full")
    zero = F.lit(0).cast("decimal(28,2)")
    return j.select(
        F.coalesce("b_cat", "a_cat").alias("product_category"),
        "revenue_before",
        "revenue_after",
        (F.coalesce("revenue_after", zero) - F.coalesce("revenue_before", zero)).cast(T.DecimalType(29, 2)).alias(
            "revenue_change"
        ),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: buyers active, their share of the cohort, and revenue.

    Purchases are first summed per buyer and month, so a busy buyer costs one row per task and month.
    """
    months = (
        purchases.where(F.col("user_id").isNotNull() & is_well_formed_day("purchase_date"))
        .groupBy("user_id", F.substring("purchase_date", 1, 7).alias("month"))
        .agg(F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("revenue"))
    )
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    first = Window.partitionBy("user_id")
    cohorts = (
        months.withColumn("number", number)
        .withColumn("cohort_month", F.min("month").over(first))
        .withColumn("months_since", F.col("number") - F.min("number").over(first))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .withColumn("cohort_buyers", F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month")))
    )
    return cohorts.select(
        "cohort_month", "months_since", "cohort_buyers", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention"), "revenue",
    )
