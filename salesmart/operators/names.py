"""Finding nearly equal names without comparing each with every other.

Two names are within ``distance`` edits only if deleting up to that many characters from each can make them equal.  So short names are
looked up by all they can be shortened to, which hardly any unrelated names share.  Long names have too many of these.
They are cut into ``distance + 1`` parts instead: an edit touches one part, so at least one is found whole in the other
name, at most ``distance`` places away.  Every pair found is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import label_normal_form

SHORT_NAME = 40  # characters


def _shortened(name: Column, distance: int) -> Column:
    """``name`` and all that is left of it after deleting up to ``distance`` characters."""
    found = F.array(name)
    for _ in range(distance):
        found = F.array_distinct(
            F.flatten(
                F.transform(
                    found,
                    lambda v: F.concat(
                        F.array(v),
                        F.transform(
                            F.filter(F.sequence(F.lit(0), F.length(v)), lambda i: i > 0),
                            lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.length(v))),
                        ),
                    ),
                )
            )
        )
    return found


def _part(name: Column, length: Column, i: int, parts: int, shift: Column) -> Column:
    """The hash of part ``i`` of a name of ``length``, as it stands in ``name`` ``shift`` places further on."""
    start, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
    return F.xxhash64(F.lit(i), length, F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int")))


def near_names(names: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of different names in the column ``name`` that are at most ``distance`` edits apart."""
    names = names.select("name").where(F.col("name").isNotNull()).distinct()
    name, length, parts = F.col("name"), F.length("name"), distance + 1
    by_deletion = names.where(length <= SHORT_NAME + distance).select(
        "name", F.explode(F.transform(_shortened(name, distance), lambda v: F.xxhash64(F.lit(-1), v))).alias("key")
    )
    long = names.where(length > SHORT_NAME)
    whole = long.select("name", F.explode(F.array(*[_part(name, length, i, parts, F.lit(0)) for i in range(parts)])).alias("key"))
    shifts = [F.lit(s) for s in range(-distance, distance + 1)]
    looked_up = long.select(
        "name",
        F.explode(
            F.array_distinct(F.array(*[_part(name, length - less, i, parts, s) for less in range(distance + 1) for i in range(parts) for s in shifts]))
        ).alias("key"),
    )
    pairs = [(by_deletion, by_deletion), (whole, looked_up)]
    found = None
    # A name has hundreds of keys, far more than Spark expects; broadcast, they would fill the driver.
    for left, right in pairs:
        a, b = left.select(F.col("name").alias("x"), "key"), right.select(F.col("name").alias("y"), "key")
        met = a.join(b.hint("merge"), "key").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        found = met if found is None else found.union(met)
    measured = found.distinct().withColumn("name_distance", F.levenshtein("a", "b", distance))
    return measured.where("name_distance >= 0")


def similar_listings(products: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of products with names at most ``distance`` edits apart, letter case and extra white space aside.

    Returns ``product_a`` < ``product_b`` and ``name_distance``, the least over all names that the two are listed under.
    """
    listed = products.select("product_id", label_normal_form("product_name").alias("name")).where("name != ''").distinct()
    near = near_names(listed, distance)
    a, b = (listed.select(F.col("product_id").alias(f"id_{s}"), F.col("name").alias(s)) for s in "ab")
    equal = listed.select(F.col("product_id").alias("id_a"), "name").join(listed.select(F.col("product_id").alias("id_b"), "name"), "name")
    pairs = near.join(a, "a").join(b, "b").select("id_a", "id_b", "name_distance")
    pairs = pairs.union(equal.where("id_a < id_b").select("id_a", "id_b", F.lit(0)))
    ordered = pairs.where("id_a != id_b").groupBy(F.least("id_a", "id_b").alias("product_a"), F.greatest("id_a", "id_b").alias("product_b"))
    return ordered.agg(F.min("name_distance").alias("name_distance"))
