"""Purchases that follow a change of their product, matched while both arrive.

Both streams are remembered only as long as they can still match: a change for ``span`` after it, and a purchase until the
changes have caught up with it.  So the state depends on the traffic of a week, not on the length of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import PRODUCT_UPDATES, RECORDED_PURCHASES

PURCHASE = ["purchase_id", "recorded_at", "product_id", "quantity", "total_revenue"]
CHANGE = ["changed_at", "change_type", "product_category"]
MATCHES = T.StructType([RECORDED_PURCHASES[c] for c in PURCHASE] + [PRODUCT_UPDATES[c] for c in CHANGE])


def change_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Catalog changes arriving as Parquet files in ``landing_dir``."""
    return spark.readStream.schema(PRODUCT_UPDATES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)


def stream_purchases_after_changes(
    purchases: DataFrame, changes: DataFrame, out_path: str, checkpoint_dir: str, span: str = "7 days", disorder: str = "1 hour"
) -> None:
    """Write each purchase with every change of its product that came less than ``span`` before it was recorded.

    Either stream may run ahead of the other.  Within one stream, rows may be out of order by ``disorder``.  The
    file sink notes which batches are complete, so a restart neither loses nor repeats matches.
    """
    bought = purchases.select(*PURCHASE).where(F.col("product_id").isNotNull()).withWatermark("recorded_at", disorder)
    changed = changes.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("changed_product"), *CHANGE)
    changed = changed.withWatermark("changed_at", disorder)
    soon_after = F.expr(f"product_id = changed_product AND recorded_at >= changed_at AND recorded_at < changed_at + INTERVAL {span}")
    query = (
        bought.join(changed, soon_after)
        .select(*MATCHES.fieldNames())
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_matches(spark: SparkSession, out_path: str) -> DataFrame:
    """All matches so far; a row that a source sent twice counts once."""
    matches = spark.read.schema(MATCHES).parquet(out_path)
    return matches.dropDuplicates(["purchase_id", "recorded_at", "product_id", "changed_at"])
