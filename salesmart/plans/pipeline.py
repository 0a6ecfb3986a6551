"""The warehouse jobs: daily run, backfill, repairs, incremental loads, upkeep.

History (``products_sales``) holds the purchase columns plus the product
name and category as they were when the day was loaded, partitioned by day.
Every job that changes history computes the new rows of the days it touches,
stages them, and swaps them in with ``Warehouse.replace_days``; days it does
not touch are never rewritten.

The category mart is always summed from the history itself, so it is right
however the history was changed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.days import check_day, days_between, is_well_formed_day
from salesmart.operators.checks import differing_days
from salesmart.operators.quality import latest_versions
from salesmart.operators.transforms import enrich_purchases, filter_day_range, history_rows
from salesmart.plans.loads import STG_JOIN, STG_PRODUCTS, STG_PURCHASES, load_day, load_snapshot
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import CATEGORY_MART, MONEY_SUM, PURCHASE_COLUMNS, SALES_COLUMNS
from salesmart.session import fresh_name
from salesmart.sources.csv_files import write_csv
from salesmart.sources.csv_lines import parse_purchase_lines

HISTORY = "products_sales"
MART = "agg_sales_category"
LOAD_LOG = "load_log"
WATERMARKS = "load_watermarks"
EXPORT_LINES = "stg_export_lines"
EXPORT_ROWS = "stg_export_rows"
LOADED_EXPORTS = "loaded_export_rows"
REJECTED_LINES = "rejected_export_lines"
STG_ANONYMISED = "stg_anonymised_days"
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def ensure_history(warehouse: Warehouse) -> None:
    """Create the day-partitioned history and the staging tables if absent."""
    for t in (HISTORY, STG_PURCHASES, STG_PRODUCTS, STG_JOIN):
        warehouse.create(t)


def append_history(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append rows to the history, keeping duplicates."""
    warehouse.append(history_rows(rows), HISTORY)


def import_history(warehouse: Warehouse, rows: DataFrame, stored: bool = False) -> list[str]:
    """Adopt rows written by a previous warehouse job as the history, day by day.

    Only the days present in ``rows`` are replaced; each holds exactly its
    imported rows afterwards, repeats included.  ``stored`` says ``rows`` is a
    plain scan of stored files: it is then inserted directly instead of being
    copied to staging first, which saves one full copy of the history.
    """
    ensure_history(warehouse)
    return warehouse.replace_days(
        history_rows(rows), HISTORY, None, staging="stg_history_import", already_staged=stored
    )


def rebuild_mart(warehouse: Warehouse) -> None:
    """Replace the revenue-by-category mart with sums over the whole history.

    Two columns of the history are read, and each task sends one row per category.
    """
    sales = warehouse.read(HISTORY, ["product_category", "total_revenue"])
    mart = sales.groupBy("product_category").agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue_category")
    )
    warehouse.rebuild(mart.select(*CATEGORY_MART.fieldNames()), MART)


def run_day(
    warehouse: Warehouse, purchases: DataFrame, products: DataFrame, day: str, clear_staging: bool = False
) -> list[str]:
    """One daily run: stage the day's purchases and the catalog, enrich, replace the day, rebuild the mart.

    Staging is overwritten on every run, so it holds the current run only.  The
    day's history is replaced only after its new rows are written, so a failed
    run leaves the previous copy of the day; a day with no source rows ends
    empty.  Running a day again gives the same history.
    """
    check_day(day)
    ensure_history(warehouse)
    load_day(warehouse, purchases, day)
    load_snapshot(warehouse, products)
    enriched = enrich_purchases(warehouse.read(STG_PURCHASES), warehouse.read(STG_PRODUCTS))
    warehouse.overwrite(enriched, STG_JOIN)
    loaded = warehouse.replace_days(warehouse.read(STG_JOIN), HISTORY, [day], already_staged=True)
    rebuild_mart(warehouse)
    if clear_staging:
        warehouse.clear(STG_PURCHASES, STG_PRODUCTS, STG_JOIN)
    return loaded


def _log_loaded(warehouse: Warehouse, run_id: str, days: list[str]) -> None:
    if not warehouse.exists(LOAD_LOG):
        warehouse.spark.sql(
            f"CREATE TABLE {warehouse.name(LOAD_LOG)} (run_id string, purchase_date string, "
            "loaded_at timestamp) USING parquet"
        )
    rows = warehouse.spark.createDataFrame([(run_id, d) for d in days], "run_id string, purchase_date string")
    warehouse.append(rows.withColumn("loaded_at", F.current_timestamp()), LOAD_LOG)


def completed_days(warehouse: Warehouse, run_id: str) -> set[str]:
    """Days a backfill run has already swapped into history."""
    if not warehouse.exists(LOAD_LOG):
        return set()
    rows = warehouse.read(LOAD_LOG, ["run_id", "purchase_date"]).where(F.col("run_id") == run_id)
    return {r[1] for r in rows.collect()}


def backfill(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    first: str,
    last: str,
    run_id: str | None = None,
    days_per_job: int | None = None,
    after_chunk: Callable[[list[str]], None] | None = None,
) -> list[str]:
    """Load every day of ``[first, last]`` into history, then rebuild the mart.

    The whole range is one filter, one join and one multi-day replacement;
    with ``days_per_job`` it is cut into chunks, each swapped in by its own
    job.  Finished chunks are recorded in a load log under ``run_id``.  A run that
    stopped partway resumes when it is called again with its id; every other
    call loads all days again, also one with the id of a finished run.  Every
    chunk replaces its days, so redoing one never doubles rows.  ``after_chunk``
    is called with the days of each chunk once they are in history.
    Range days without purchases end empty; days outside the range are not
    touched.
    """
    days = days_between(first, last)
    run_id = run_id or fresh_name("backfill")
    ensure_history(warehouse)
    done = completed_days(warehouse, run_id)
    if done >= set(days):
        done = set()
    size = days_per_job or len(days)
    chunks = [days[i : i + size] for i in range(0, len(days), size)]
    for chunk in chunks:
        if set(chunk) <= done:
            continue
        batch_purchases = filter_day_range(purchases, chunk[0], chunk[-1]).select(*PURCHASE_COLUMNS)
        warehouse.overwrite(batch_purchases, STG_PURCHASES)
        load_snapshot(warehouse, products)
        enriched = enrich_purchases(warehouse.read(STG_PURCHASES), warehouse.read(STG_PRODUCTS))
        warehouse.overwrite(enriched, STG_JOIN)
        warehouse.replace_days(warehouse.read(STG_JOIN), HISTORY, chunk, already_staged=True)
        _log_loaded(warehouse, run_id, chunk)
        if after_chunk:
            after_chunk(chunk)
    rebuild_mart(warehouse)
    return days


def upsert_increment(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    recorded_from: _dt.datetime,
    recorded_to: _dt.datetime,
) -> list[str]:
    """Merge purchases recorded in ``[recorded_from, recorded_to)`` into history by purchase id.

    The increment keeps each id's latest version with a well-formed day.  Every
    history row of those ids is removed, wherever its day, and the enriched
    increment is added under its own day.  Only days holding an increment row
    or a replaced row are rewritten; rerunning the same increment changes
    nothing.  Earlier rows of the ids are looked up within the increment's id
    range only, which the Parquet scan answers from row-group statistics.
    """
    window = (F.col("recorded_at") >= F.lit(recorded_from)) & (F.col("recorded_at") < F.lit(recorded_to))
    latest = latest_versions(purchases.where(window))
    kept = latest.where(is_well_formed_day("purchase_date")).select(*PURCHASE_COLUMNS)
    enriched = enrich_purchases(kept, products)
    warehouse.overwrite(enriched, STG_JOIN)
    staged = warehouse.read(STG_JOIN)
    ids = staged.select("purchase_id").distinct()
    history = warehouse.read(HISTORY)
    # Ids outside the increment's id range cannot match; the range filter is
    # pushed to the Parquet scan, whose row-group statistics skip the files of
    # older days, since purchase ids rise with arrival time.
    lo, hi = staged.agg(F.min("purchase_id"), F.max("purchase_id")).first()
    if lo is None:
        return []
    candidates = history.where(F.col("purchase_id").between(F.lit(lo), F.lit(hi)))
    replaced_days = candidates.join(ids, "purchase_id", "left_semi").select("purchase_date")
    touched = [
        r[0]
        for r in replaced_days.unionByName(staged.select("purchase_date")).distinct().collect()
        if r[0] is not None
    ]
    if not touched:
        return []
    kept_old = (
        history.where(F.col("purchase_date").isin(touched))
        .join(ids, "purchase_id", "left_anti")
        .select(*SALES_COLUMNS)
    )
    warehouse.replace_days(kept_old.unionByName(staged), HISTORY, touched, staging="stg_upsert")
    return sorted(touched)


def reload_mismatched_days(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    first: str,
    last: str,
    log_table: str = "reloaded_days",
) -> list[str]:
    """Reload each day of ``[first, last]`` whose history differs from a fresh load.

    History and fresh rows of the range are compared by one checksum a day;
    only differing days are rewritten, and their list is written to ``log_table``.
    """
    fresh = enrich_purchases(filter_day_range(purchases, first, last).select(*PURCHASE_COLUMNS), products)
    warehouse.overwrite(fresh, STG_JOIN)
    staged = warehouse.read(STG_JOIN)
    history = warehouse.read(HISTORY).where(F.col("purchase_date").between(first, last))
    days = sorted(r[0] for r in differing_days(history, staged).collect() if r[0] is not None)
    if days:
        batch = staged.where(F.col("purchase_date").isin(days))
        warehouse.replace_days(batch, HISTORY, days, already_staged=True)
    log = warehouse.spark.createDataFrame([(d,) for d in days], "purchase_date string")
    warehouse.rebuild(log, log_table)
    return days


def load_recorded_window(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    window_start: _dt.datetime,
    window_end: _dt.datetime,
    source: str = "purchases",
) -> list[str]:
    """Reload every day touched by rows recorded in ``[window_start, window_end)``.

    Each touched day is replaced by all its purchases recorded before the
    window's end, so late rows and corrections reach history.  If later windows
    have been loaded already, rows up to the latest of their ends stay too, so
    rerunning an older window changes nothing.  The window end is stored as the
    next run's start once the days are in history.
    """
    mark = next_window_start(warehouse, source)
    upto = window_end if mark is None else max(window_end, mark)
    arrived = purchases.where(
        (F.col("recorded_at") >= F.lit(window_start)) & (F.col("recorded_at") < F.lit(window_end))
    )
    touched = sorted(
        r[0]
        for r in arrived.where(is_well_formed_day("purchase_date")).select("purchase_date").distinct().collect()
    )
    if touched:
        rows = purchases.where(
            F.col("purchase_date").isin(touched) & (F.col("recorded_at") < F.lit(upto))
        ).select(*PURCHASE_COLUMNS)
        warehouse.overwrite(enrich_purchases(rows, products), STG_JOIN)
        warehouse.replace_days(warehouse.read(STG_JOIN), HISTORY, touched, already_staged=True)
    store_mark(warehouse, source, window_end)
    return touched


def store_mark(warehouse: Warehouse, source: str, end: _dt.datetime) -> None:
    """Remember ``end`` as the start of the next load of ``source``."""
    if not warehouse.exists(WATERMARKS):
        warehouse.spark.sql(
            f"CREATE TABLE {warehouse.name(WATERMARKS)} (source string, next_start timestamp, "
            "stored_at timestamp) USING parquet"
        )
    row = warehouse.spark.createDataFrame([(source, end)], "source string, next_start timestamp")
    warehouse.append(row.withColumn("stored_at", F.current_timestamp()), WATERMARKS)


def next_window_start(warehouse: Warehouse, source: str = "purchases") -> _dt.datetime | None:
    """Where the next incremental load of ``source`` starts, or None before the first."""
    if not warehouse.exists(WATERMARKS):
        return None
    row = (
        warehouse.read(WATERMARKS, ["source", "next_start"])
        .where(F.col("source") == source)
        .agg(F.unix_micros(F.max("next_start")))
        .first()
    )
    return None if row[0] is None else _EPOCH + _dt.timedelta(microseconds=row[0])


def continue_loads(
    warehouse: Warehouse,
    purchases: DataFrame,
    products: DataFrame,
    step: _dt.timedelta,
    source: str = "purchases",
) -> list[_dt.datetime]:
    """Load window after window of ``step`` from the stored mark, until no later purchase is left.

    Returns the windows' ends.  A window that fails leaves the mark where it
    was, so the next call covers its rows.
    """
    ends = []
    while True:
        start = next_window_start(warehouse, source)
        if start is None:
            raise ValueError(f"no load of {source} has stored where the next one starts")
        if purchases.where(F.col("recorded_at") >= F.lit(start)).isEmpty():
            return ends
        ends.append(start + step)
        load_recorded_window(warehouse, purchases, products, start, ends[-1], source)


def load_exports(warehouse: Warehouse, lines: DataFrame, products: DataFrame) -> None:
    """Add the purchases of CSV export lines to history, each once, and rebuild the mart.

    A purchase needs an id and a day.  A digest of every loaded purchase is kept, so exports can be loaded again; a purchase of
    the shop's own that happens to be equal stays beside it.  A load that stopped while it changed history is finished first.
    Lines that do not parse are kept with their reason in ``rejected_export_lines``, blank ones aside.
    """
    ensure_history(warehouse)
    if not warehouse.exists(LOADED_EXPORTS):
        warehouse.create(LOADED_EXPORTS, T.StructType([T.StructField("digest", T.StringType())]), partition_by=[])
    if warehouse.exists(EXPORT_ROWS):
        _add_export_rows(warehouse)
    unfilled = F.when(F.col("purchase_id").isNull(), "no_purchase_id").when(F.col("purchase_date").isNull(), "no_purchase_date")
    warehouse.rebuild(parse_purchase_lines(lines).withColumn("reason", F.coalesce("reason", unfilled)), EXPORT_LINES)
    parsed = warehouse.read(EXPORT_LINES)
    rejected = parsed.where(F.col("reason").isNotNull() & F.col("line").rlike(r"\S"))
    warehouse.rebuild(rejected.select("file_name", "line_no", "line", "reason"), REJECTED_LINES)
    accepted = parsed.where(F.col("reason").isNull()).select(*PURCHASE_COLUMNS).distinct()
    new = accepted.withColumn("digest", _purchase_digest()).join(warehouse.read(LOADED_EXPORTS), "digest", "left_anti")
    rows = enrich_purchases(new.select(*PURCHASE_COLUMNS), products)
    days = [r[0] for r in accepted.select("purchase_date").distinct().collect()]
    wanted = _copies(warehouse.read(HISTORY).where(F.col("purchase_date").isin(days)), rows)
    warehouse.stage(wanted.where("added > 0").select(*SALES_COLUMNS, (F.col("present") + F.col("added")).alias("copies")), EXPORT_ROWS)
    _add_export_rows(warehouse)
    warehouse.drop(EXPORT_LINES)
    rebuild_mart(warehouse)


def _purchase_digest() -> Column:
    return F.sha2(F.to_json(F.struct(*PURCHASE_COLUMNS)), 256)


def _copies(history: DataFrame, added: DataFrame, copies: Column | None = None) -> DataFrame:
    """Each distinct row with how often it is ``present`` in history and how often it is ``added``."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = history.select(*SALES_COLUMNS, one.alias("present"), none.alias("added")).union(
        added.select(*SALES_COLUMNS, none, one if copies is None else copies)
    )
    return both.groupBy(*SALES_COLUMNS).agg(F.sum("present").alias("present"), F.sum("added").alias("added"))


def _add_export_rows(warehouse: Warehouse) -> None:
    """Bring history to the staged number of copies of each exported row, and remember the rows as loaded.

    Only what is missing is added, so this can be repeated after a stop at any point.
    """
    staged = warehouse.read(EXPORT_ROWS)
    days = [r[0] for r in staged.select("purchase_date").distinct().collect()]
    found = _copies(warehouse.read(HISTORY).where(F.col("purchase_date").isin(days)), staged, F.col("copies"))
    missing = found.where("added > present").withColumn("copy", F.explode(F.sequence(F.col("present") + 1, F.col("added"))))
    warehouse.overwrite(missing.select(*SALES_COLUMNS), STG_JOIN)
    append_history(warehouse, warehouse.read(STG_JOIN).hint("rebalance", "purchase_date"))
    warehouse.append(staged.select(_purchase_digest().alias("digest")).distinct(), LOADED_EXPORTS)
    warehouse.clear(STG_JOIN)
    warehouse.drop(EXPORT_ROWS)


def anonymise_buyers(warehouse: Warehouse, purchases: DataFrame, active_from: str) -> list[str]:
    """Remove from history the ids of buyers without a purchase on or after ``active_from``.

    Their rows stay, as those of guests.  Only days that hold such buyers are rewritten, from a
    staged copy without the ids; the old files go with the swap.  If a run stops during the swap,
    the next one first finishes it from that copy, so run it again before other jobs change history.
    The staging tables of earlier loads are emptied, as they hold such ids too.
    Returns the rewritten days.
    """
    if warehouse.exists(STG_ANONYMISED):
        _swap_anonymised(warehouse)
    warehouse.clear(*[t for t in (STG_PURCHASES, STG_JOIN) if warehouse.exists(t)])
    recent = is_well_formed_day("purchase_date") & (F.col("purchase_date") >= F.lit(check_day(active_from)))
    active = purchases.where(recent & F.col("user_id").isNotNull()).select("user_id").distinct()
    history = warehouse.read(HISTORY)
    named = F.col("user_id").isNotNull()
    inactive = history.where(named).join(active, "user_id", "left_anti")
    days = [r[0] for r in inactive.select("purchase_date").distinct().collect()]
    if not days:
        return []
    touched = F.col("purchase_date").isin([d for d in days if d is not None])
    rows = history.where(touched | F.col("purchase_date").isNull() if None in days else touched)
    # Guests stay out of the join, where their missing ids would all meet in one task.
    checked = rows.where(named).join(active.withColumn("active", F.lit(True)), "user_id", "left")
    checked = checked.withColumn("user_id", F.when(F.col("active"), F.col("user_id"))).select(*SALES_COLUMNS)
    warehouse.stage(checked.union(rows.where(~named)), STG_ANONYMISED)
    return _swap_anonymised(warehouse)


def _swap_anonymised(warehouse: Warehouse) -> list[str]:
    days = warehouse.replace_days(warehouse.read(STG_ANONYMISED, SALES_COLUMNS), HISTORY, None, already_staged=True)
    warehouse.drop(STG_ANONYMISED)
    return days


def compact_days(warehouse: Warehouse, table: str = HISTORY, rows_per_file: int = 5_000_000) -> list[str]:
    """Rewrite each day's files into fewer, larger ones without changing any row.

    A day with ``n`` rows in ``f`` files gets ``min(f, ceil(n / rows_per_file))``
    buckets; rows go to a bucket by a hash of their content, and the rewrite
    hash-partitions by (day, bucket), so each bucket becomes exactly one file
    and no day ends with more files than before.  The rows are staged first
    (a table cannot be overwritten while it is read), then swapped in per day
    by a dynamic overwrite, so a reader sees either a day's old files or its
    new ones.  Per-day statistics are one row per day, bounded by the
    calendar span, and are broadcast.
    """
    warehouse._require_dynamic(table)
    hist = warehouse.spark.table(warehouse.name(table))
    cols = hist.columns
    stats = (
        hist.select("purchase_date", F.input_file_name().alias("__file"))
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("__rows"), F.count_distinct("__file").alias("__files"))
        .select(
            "purchase_date",
            F.least(F.col("__files"), F.ceil(F.col("__rows") / F.lit(rows_per_file))).alias("__target"),
        )
    )
    planned = hist.join(F.broadcast(stats), "purchase_date").select(
        *cols, F.pmod(F.xxhash64(*cols), F.col("__target")).alias("__bucket")
    )
    staging = "stg_compact"
    warehouse.spark.sql(f"DROP TABLE IF EXISTS {warehouse.name(staging)}")
    planned.write.format("parquet").partitionBy("purchase_date").saveAsTable(warehouse.name(staging))
    days = [d for d in warehouse.day_partitions(staging) if d is not None]
    staged = warehouse.spark.table(warehouse.name(staging))
    (
        staged.repartition(F.col("purchase_date"), F.col("__bucket"))
        .select(*cols)
        .write.insertInto(warehouse.name(table), overwrite=True)
    )
    warehouse.drop(staging)
    return sorted(days)


def files_per_day(warehouse: Warehouse, table: str = HISTORY) -> DataFrame:
    """Number of data files behind each day of a table."""
    hist = warehouse.spark.table(warehouse.name(table))
    files = hist.select("purchase_date", F.input_file_name().alias("file"))
    return files.groupBy("purchase_date").agg(F.count_distinct("file").alias("files"))


def partition_health(warehouse: Warehouse, table: str = HISTORY, max_files: int = 1) -> DataFrame:
    """Files and rows behind each day of a day-partitioned table, and whether it needs compaction.

    A day needs compaction when it has more than ``max_files`` files.  One
    aggregation over the file-name column and the day; no row leaves its task.
    """
    files = warehouse.spark.table(warehouse.name(table)).select(
        "purchase_date", F.input_file_name().alias("file")
    )
    per_day = files.groupBy("purchase_date").agg(
        F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("row_count")
    )
    return per_day.select("purchase_date", "files", "row_count", (F.col("files") > max_files).alias("needs_compaction"))


def export_mart(warehouse: Warehouse, name: str = "agg_sales_category_csv") -> str:
    """Write the category mart as one headed CSV file into the warehouse's export folder ``name``.

    The folder belongs to the warehouse, so a rerun replaces the files of the
    previous export there.  Returns the folder's path for a dashboard to read.
    """
    folder = warehouse.own_folder(f"exports/{name}")
    write_csv(warehouse.read(MART), folder, files=1, replace=True)
    return folder
