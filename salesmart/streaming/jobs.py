"""Structured Streaming jobs over purchases arriving as files.

Every stream keeps its progress and state in a checkpoint folder, so a
restart resumes where the last committed micro-batch ended.  Sinks are
exactly-once as read: the Parquet file sink records committed files in its
own log, and readers of ``foreachBatch`` output keep one copy per batch id.

Sinks never delete: a ``foreachBatch`` writer appends its rows under its
batch id, and a batch replayed after a failure appends the same rows again,
which the readers drop as copies.

The jobs run with an ``availableNow`` trigger by default: they process
everything that has arrived, in bounded micro-batches, and stop.  Scheduled
runs then behave like an always-on stream without holding a cluster.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.days import MICROS_PER_DAY, day_key, day_start, is_well_formed_day
from salesmart.operators.transforms import enrich, enrich_purchases
from salesmart.plans.pipeline import HISTORY
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import MONEY_SUM, PRODUCTS_SALES, PURCHASE_COLUMNS, RECORDED_PURCHASES


def purchase_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Purchases arriving as Parquet files in ``landing_dir``, with the declared schema."""
    return (
        spark.readStream.schema(RECORDED_PURCHASES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_into_history(
    stream: DataFrame,
    products: DataFrame,
    history_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
) -> None:
    """Append arriving purchases, enriched with products, to the day-partitioned history.

    Rows with a well-formed day go to their own day partition (late rows
    included); others go to the quarantine folder.  Both sinks are Parquet
    file sinks, whose commit log makes a restart neither lose nor repeat rows.
    """
    valid = stream.where(is_well_formed_day("purchase_date"))
    enriched = enrich_purchases(valid.select(*PURCHASE_COLUMNS), products)
    history = (
        enriched.writeStream.format("parquet")
        .partitionBy("purchase_date")
        .option("path", history_path)
        .option("checkpointLocation", f"{checkpoint_dir}/history")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = _quarantine(stream.where(~is_well_formed_day("purchase_date")), quarantine_path, checkpoint_dir)
    _run(history)
    _run(quarantine)


def stream_into_warehouse(
    stream: DataFrame, products: DataFrame, warehouse: Warehouse, quarantine_path: str, checkpoint_dir: str
) -> None:
    """Add arriving purchases, enriched with products, to the warehouse's one history.

    Streamed days are then summed, replaced, deleted and compacted like loaded ones.
    Rows without a well-formed day go to the quarantine folder.

    Real repeats must stay and a replayed batch must not add its rows again, so a
    batch is staged together with the present rows of its days and replaces those
    days.  A batch replayed after a failure finds the staged table and swaps the same rows in once more.  The table
    bears the stream's own id and is dropped once the batch is committed, so no other stream can take it for its own.
    Restart a failed stream before other jobs change the days it was writing.  Each batch
    rewrites the days it touches, so few large batches cost less than many small ones.
    """
    progress = f"{checkpoint_dir}/history"

    def staged_names() -> str:
        """What the names of this stream's staged tables begin with."""
        stream_id = json.loads(warehouse.spark.read.text(f"{progress}/metadata").first()[0])["id"]
        return f"stg_stream_{stream_id.replace('-', '')}_"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = f"{staged_names()}{batch_id}"
        warehouse.drop_all(staged_names(), but=staged)  # a batch begins when the ones before it are committed
        if not warehouse.exists(staged):
            days = [r[0] for r in batch.select("purchase_date").distinct().collect()]
            present = warehouse.read(HISTORY).where(F.col("purchase_date").isin(days))
            warehouse.stage(present.unionByName(enrich_purchases(batch, products)), staged)
        warehouse.replace_days(warehouse.read(staged), HISTORY, None, already_staged=True)

    valid = is_well_formed_day("purchase_date")
    history = (
        stream.where(valid)
        .select(*PURCHASE_COLUMNS)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    _run(history)
    warehouse.drop_all(staged_names())
    _run(_quarantine(stream.where(~valid), quarantine_path, checkpoint_dir))


def _quarantine(rows: DataFrame, path: str, checkpoint_dir: str) -> StreamingQuery:
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )


def read_stream_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history a stream wrote, with the day kept as text, columns in history order."""
    return spark.read.schema(PRODUCTS_SALES).parquet(history_path).select(*PRODUCTS_SALES.fieldNames())


def stream_dedupe(stream: DataFrame, out_path: str, checkpoint_dir: str) -> None:
    """Emit each distinct purchase row once, in whatever order and however late rows arrive.

    Rows equal in (purchase_id, recorded_at) are copies.  The output is kept by
    day of ``recorded_at``, so a batch is compared with what earlier batches
    wrote for its own days only, and no state has to be forgotten.
    """
    key = ["purchase_id", "recorded_at"]
    stored = T.StructType(
        RECORDED_PURCHASES.fields
        + [T.StructField("batch_id", T.LongType()), T.StructField("recorded_day", T.StringType())]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(key).withColumn("recorded_day", day_key("recorded_at"))
        if batch_id > 0:
            new.persist()
            days = [r[0] for r in new.select("recorded_day").distinct().collect()]
            earlier = batch.sparkSession.read.schema(stored).parquet(out_path)
            seen = earlier.where((F.col("batch_id") < batch_id) & F.col("recorded_day").isin(days)).select(*key)
            _append(new.join(seen, key, "left_anti").select(*new.columns), out_path, batch_id, "recorded_day")
            new.unpersist()
        else:
            _append(new, out_path, batch_id, "recorded_day")

    _run(
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _append(batch: DataFrame, out_path: str, batch_id: int, *partition_by: str) -> None:
    """Add a batch's rows to its folder; each value of ``partition_by`` is gathered first, or every task would write a file for it."""
    if partition_by:
        batch = batch.hint("rebalance", *partition_by)
    batch.write.partitionBy(*partition_by).mode("append").parquet(f"{out_path}/batch_id={batch_id}")


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """The rows ``stream_dedupe`` emitted; a batch that was replayed after a failure counts once."""
    rows = spark.read.schema(RECORDED_PURCHASES).parquet(path).select(*RECORDED_PURCHASES.fieldNames())
    return rows.dropDuplicates(["purchase_id", "recorded_at"])


def stream_category_totals(
    stream: DataFrame, products: DataFrame, out_path: str, checkpoint_dir: str
) -> None:
    """Keep revenue per stored category over every arriving purchase.

    The aggregation state (one row per category) lives in the checkpoint.
    Each micro-batch appends the complete totals under its batch id; the
    latest batch is the current answer.
    """
    enriched = enrich(
        stream.select("product_id", "total_revenue"), products, "product_id", ["product_category"],
        ["product_id", "total_revenue"],
    )
    totals = enriched.groupBy("product_category").agg(F.sum("total_revenue").alias("total_revenue_category"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_path}/batch_id={batch_id}")

    _run(
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_complete_batch(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch a complete-mode stream wrote."""
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(out_path)
    newest = df.agg(F.max("batch_id")).first()[0]
    # A replayed batch appends the same rows again; keep one copy.
    return df.where(F.col("batch_id") == F.lit(newest)).select(*schema.fieldNames()).dropDuplicates()


# -- revenue per day with a lateness bound --------------------------------------

DAY_TOTALS = T.StructType(
    [
        T.StructField("purchase_date", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("purchase_rows", T.LongType()),
        T.StructField("revenue", MONEY_SUM),
        T.StructField("newest", T.TimestampType()),
    ]
)


def stream_daily_revenue(
    stream: DataFrame,
    products: DataFrame,
    out_path: str,
    checkpoint_dir: str,
    lateness: _dt.timedelta = _dt.timedelta(days=2),
) -> None:
    """Revenue and rows per (day, category), counting rows recorded before the day's end plus ``lateness``.

    A row of day d counts when ``recorded_at < d + 1 day + lateness``; later
    rows and rows without a well-formed day are left out.  That depends on the row
    alone, so files may land in any order.  The state is one small row per day and
    category; each micro-batch appends the totals it changed under its batch id,
    and the newest totals per key are the current answer.
    """
    counted = stream.where(is_well_formed_day("purchase_date") & (F.col("recorded_at") < _bound(lateness)))
    columns = ["purchase_date", "product_id", "recorded_at", "total_revenue"]
    totals = (
        enrich(counted.select(*columns), products, "product_id", ["product_category"], columns)
        .groupBy("purchase_date", "product_category")
        .agg(
            F.count(F.lit(1)).alias("purchase_rows"),
            F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"),
            F.max("recorded_at").alias("newest"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_path}/batch_id={batch_id}")

    _run(
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _bound(lateness: _dt.timedelta) -> Column:
    """When a purchase day stops accepting rows."""
    late = MICROS_PER_DAY + int(lateness.total_seconds() * 1_000_000)
    return F.timestamp_micros(F.unix_micros(day_start("purchase_date")) + F.lit(late))


def read_daily_revenue(
    spark: SparkSession, out_path: str, lateness: _dt.timedelta = _dt.timedelta(days=2)
) -> DataFrame:
    """Newest totals per (day, category) written by ``stream_daily_revenue``.

    ``final`` says that a purchase recorded after the day's bound has been seen.
    """
    schema = T.StructType(DAY_TOTALS.fields + [T.StructField("batch_id", T.LongType())])
    written = spark.read.schema(schema).parquet(out_path)
    newest = written.groupBy("purchase_date", "product_category").agg(
        F.max_by(F.struct("purchase_rows", "revenue"), "batch_id").alias("t")
    )
    seen = F.broadcast(written.agg(F.max("newest").alias("seen")))  # one row
    return newest.join(seen).select(
        "purchase_date", "product_category", "t.purchase_rows", "t.revenue", (F.col("seen") >= _bound(lateness)).alias("final")
    )
