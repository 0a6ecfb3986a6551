"""Approximate and sampled answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key``.

    With ``rsd=0.01`` the standard error is 1%, so a 5% bound is five standard errors.
    Sketches merge on each task before the shuffle, so state per key is a few
    kilobytes whatever the group's size.
    """
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("estimated_buyers")
    )


def approx_quantiles(
    df: DataFrame, key: str, value: str, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``, one row per (key, q).

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    1/accuracy of the group's size (0.01% here, against a 1% allowance).
    """
    qs = list(quantiles)
    per_group = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.percentile_approx(value, qs, accuracy).alias("__q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__q").alias("v"))
    return per_group.select(key, F.explode(pairs).alias("__p")).select(
        key, F.col("__p.q").cast("double").alias("q"), F.col("__p.v").alias("revenue_quantile")
    )


def heavy_hitters(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` with their row counts.

    Counts are exact: a partial aggregate per task leaves one row per key, and
    the global top k keeps k rows per partition before merging, so the error
    allowance is never used and no group is gathered in one place.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.orderBy(F.col("estimated_rows").desc(), F.col(key)).limit(k)


def _drawn(rows: DataFrame, seed: int, name: str) -> DataFrame:
    """Every row with a number from 0 to 1 drawn by its values and copy number."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    numbered = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__copy", *rows.columns), 11) / F.lit(float(1 << 53))
    return numbered.select(*rows.columns, draw.alias(name))


def sample_enriched(
    purchases: DataFrame,
    products: DataFrame,
    fraction: float,
    seed: int,
    key: str = "product_id",
    attrs=("product_name", "product_category"),
) -> DataFrame:
    """Keep each enriched row independently with probability ``fraction``, reproducibly.

    Each purchase row draws ``u1`` and each catalog listing ``u2`` from a hash of the
    seed, the row's values and, for repeated rows, the number of the copy, so a draw does
    not depend on how the input is split.  A joined row is kept when
    ``frac(u1 + u2) < fraction``: that is uniform for every joined row and
    independent between the two rows a listed-twice product gives, which a
    draw per purchase alone would not be.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    p = _drawn(purchases, seed, "__u1")
    d = _drawn(products.select(F.col(key).alias("__dim_key"), *attrs), seed + 1, "__u2")
    joined = p.join(d, p[key] == d["__dim_key"], "left")
    u = F.col("__u1") + F.coalesce(F.col("__u2"), F.lit(0.0))
    draw = u - F.floor(u)
    return joined.where(draw < F.lit(fraction)).select(*purchases.columns, *attrs)
