"""Checks of loaded data: table diffs, row-count reports and source reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.days import days_between, is_well_formed_day


class SchemaMismatch(ValueError):
    """Two tables differ in column names or types, so their rows cannot be compared."""


def schema_differences(actual: DataFrame, expected: DataFrame) -> list[str]:
    """Human-readable differences in column names, order and types."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.schema.fields]
    e = [(f.name, f.dataType.simpleString()) for f in expected.schema.fields]
    if a == e:
        return []
    out = []
    a_names, e_names = dict(a), dict(e)
    for name in e_names.keys() - a_names.keys():
        out.append(f"missing column {name} {e_names[name]}")
    for name in a_names.keys() - e_names.keys():
        out.append(f"unexpected column {name} {a_names[name]}")
    for name in a_names.keys() & e_names.keys():
        if a_names[name] != e_names[name]:
            out.append(f"column {name}: {a_names[name]} instead of {e_names[name]}")
    if not out:
        out.append(f"column order {[n for n, _ in a]} instead of {[n for n, _ in e]}")
    return out


def diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables, with side and copies.

    Schemas are compared first and a difference raises ``SchemaMismatch``.
    Rows are then compared as multisets, NULL equal to NULL: both sides are
    tagged +1 / -1 and summed per distinct row in one aggregation, which Spark
    pre-aggregates before the shuffle.  Rows occurring equally often cancel.
    """
    problems = schema_differences(actual, expected)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    cols = actual.columns
    tagged = actual.select(*cols, F.lit(1).alias("__n")).unionByName(
        expected.select(*cols, F.lit(-1).alias("__n"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("__n").alias("__net")).where(F.col("__net") != 0)
    return net.select(
        F.when(F.col("__net") > 0, "actual_only").otherwise("expected_only").alias("side"),
        F.abs("__net").cast("bigint").alias("copies"),
        *cols,
    )


def differing_days(actual: DataFrame, expected: DataFrame, day: str = "purchase_date") -> DataFrame:
    """The distinct days on which two tables differ as multisets.

    No row is shuffled: each task sums up its rows of a day to their number and the
    sums of two 64-bit hashes, and a day differs if any of the three does.  A change that
    leaves all of them as they were is as unlikely as a collision of 128-bit checksums.
    """
    problems = schema_differences(actual, expected)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    # The hash passes over NULLs, so that a value moved to the next column would not show without the flags.
    values = [v for c in actual.columns for v in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    added = actual.select(day, F.lit(1).alias("__n"), hashes[0].alias("__a"), hashes[1].alias("__b"))
    removed = expected.select(day, F.lit(-1).alias("__n"), (-hashes[0]).alias("__a"), (-hashes[1]).alias("__b"))
    net = added.union(removed).groupBy(day).agg(*[F.sum(c).alias(c) for c in ("__n", "__a", "__b")])
    return net.where("__n != 0 or __a != 0 or __b != 0").select(day)


def row_count_report(
    spark: SparkSession, frames: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """One row per stage: expected count, actual count and whether they agree.

    Each count is a distributed aggregate; the report is their union, built
    without bringing any stage's rows to the driver.
    """
    parts = []
    for stage, df in frames.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("actual")).select(
                F.lit(stage).alias("stage"),
                F.lit(int(expected[stage])).cast("bigint").alias("expected"),
                F.col("actual").cast("bigint").alias("actual"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("actual") == F.col("expected"))


def reconcile_days(
    source: DataFrame, warehouse: DataFrame, first: str, last: str
) -> DataFrame:
    """Per day in ``[first, last]``: rows and revenue in the source and in the warehouse, with a status.

    ``missing``: warehouse has no rows; ``extra`` / ``short``: it has more /
    fewer rows; ``match``: counts and revenues equal (NULL equal to NULL);
    otherwise ``revenue_differs``.  Each side is aggregated to one row per day
    before the full outer join.
    """
    def per_day(df: DataFrame, prefix: str) -> DataFrame:
        d = F.col("purchase_date")
        return (
            df.where(d.between(F.lit(first), F.lit(last)) & is_well_formed_day(d))
            .groupBy("purchase_date")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_rows"),
                F.sum("total_revenue").alias(f"{prefix}_revenue"),
            )
        )

    s = per_day(source, "source")
    w = per_day(warehouse, "warehouse")
    j = s.join(w, "purchase_date", "full")
    src_rows = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    wh_rows = F.coalesce("warehouse_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(wh_rows == 0, "missing")
        .when(wh_rows > src_rows, "extra")
        .when(wh_rows < src_rows, "short")
        .when(F.col("source_revenue").eqNullSafe(F.col("warehouse_revenue")), "match")
        .otherwise("revenue_differs")
    )
    return j.select(
        "purchase_date",
        src_rows.alias("source_rows"),
        wh_rows.alias("warehouse_rows"),
        F.col("source_revenue").cast(T.DecimalType(28, 2)).alias("source_revenue"),
        F.col("warehouse_revenue").cast(T.DecimalType(28, 2)).alias("warehouse_revenue"),
        status.alias("status"),
    )


def compare_days(left: DataFrame, right: DataFrame, first: str, last: str) -> DataFrame:
    """Rows per calendar day of ``first`` to ``last`` in two histories, and how many have no partner in the other."""
    columns = left.columns
    sides = left.withColumn("n", F.lit(1)).unionByName(right.withColumn("n", F.lit(-1)))
    rows = sides.where(F.col("purchase_date").between(first, last)).groupBy(*columns).agg(
        F.count_if(F.col("n") > 0).alias("l"), F.count_if(F.col("n") < 0).alias("r")
    )
    days = rows.groupBy("purchase_date").agg(
        F.sum("l").alias("l"), F.sum("r").alias("r"), F.sum(F.abs(F.col("l") - F.col("r"))).alias("d")
    )
    calendar = left.sparkSession.createDataFrame([(d,) for d in days_between(first, last)], "purchase_date string")
    return calendar.join(days, "purchase_date", "left").select(
        "purchase_date",
        F.coalesce("l", F.lit(0)).alias("resumed_rows"),
        F.coalesce("r", F.lit(0)).alias("uninterrupted_rows"),
        F.coalesce("d", F.lit(0)).alias("differing_rows"),
    )
