"""Warehouse jobs run end to end on the shop's source tables.

Each job is a function of ``(spark, source_dir)``.  It opens a new warehouse
(a catalog database in its own folder under the shared folder), runs the
job's steps on the source tables, and returns the table it produced, read
back.  The warehouse is left in place, because the returned DataFrame is
lazy and reads it when it is evaluated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.analytics import compare_marts
from salesmart.operators.checks import compare_days
from salesmart.operators.quality import mark_quarantine
from salesmart.operators.transforms import enrich_purchases, filter_day
from salesmart.plans import pipeline
from salesmart.plans.loads import STG_JOIN, STG_PRODUCTS, STG_PURCHASES, load_day, load_snapshot
from salesmart.plans.warehouse import Warehouse
from salesmart.plans.reports import ENRICHED_SQL, VALID_DAY_SQL
from salesmart.schemas import CATEGORY_MART, RECORDED_PURCHASE_COLUMNS, SALES_COLUMNS
from salesmart.sources.csv_files import read_csv
from salesmart.sources.csv_lines import PARSED_COLUMNS, parse_purchase_lines, split_parsed_lines
from salesmart.sources.tables import Sources

UTC = _dt.timezone.utc


def _start(spark: SparkSession, source_dir: str, label: str) -> tuple[Warehouse, Sources]:
    return Warehouse.fresh(spark, label), Sources(spark, source_dir)


def with_legacy_history(spark: SparkSession, source_dir: str, label: str) -> tuple[Warehouse, Sources]:
    """A new warehouse whose history holds the legacy rows, and the source tables."""
    wh, src = _start(spark, source_dir, label)
    pipeline.import_history(wh, src.legacy_products_sales(), stored=True)
    return wh, src


def _enriched_day(src: Sources, day: str) -> DataFrame:
    return enrich_purchases(filter_day(src.purchases(), day), src.products())


# -- staging loads ------------------------------------------------------------


def load_products_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the catalog into staging twice; staging holds one copy."""
    wh, src = _start(spark, source_dir, "snapshot")
    load_snapshot(wh, src.products())
    load_snapshot(wh, src.products())
    return wh.read(STG_PRODUCTS)


LOAD_PRODUCTS_SNAPSHOT_SQL = "SELECT product_id, product_name, product_category FROM products"


def load_purchases_day(spark: SparkSession, source_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Stage the next day, then the run day; staging holds only the run day's purchases."""
    wh, src = _start(spark, source_dir, "stage_day")
    following = (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()
    load_day(wh, src.purchases(), following)
    load_day(wh, src.purchases(), day)
    return wh.read(STG_PURCHASES)


LOAD_PURCHASES_DAY_SQL = """SELECT purchase_id, purchase_date, user_id, product_id, unit_price, quantity, total_revenue
FROM purchases WHERE purchase_date = '2024-03-15'"""

# The enriched rows of one day, as history stores them.
ENRICHED_DAY_SQL = f"SELECT * FROM ({ENRICHED_SQL}) WHERE purchase_date = '{{day}}'"


# -- table operations -----------------------------------------------------------


def create_table_if_absent(spark: SparkSession, source_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Create the history, append a day's enriched rows, create it again: the rows stay."""
    wh, src = _start(spark, source_dir, "create")
    wh.create("products_sales")
    wh.append(_enriched_day(src, day), "products_sales")
    wh.create("products_sales")
    return wh.read("products_sales")


CREATE_TABLE_IF_ABSENT_SQL = ENRICHED_DAY_SQL.format(day="2024-03-15")


def create_table_as_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialise one day's enriched rows as a table; a second attempt with another day does nothing."""
    wh, src = _start(spark, source_dir, "ctas")
    wh.create_as(_enriched_day(src, "2024-03-15"), "day_sales")
    wh.create_as(_enriched_day(src, "2024-03-16"), "day_sales")
    return wh.read("day_sales", SALES_COLUMNS)


CREATE_TABLE_AS_IF_ABSENT_SQL = ENRICHED_DAY_SQL.format(day="2024-03-15")


def clear_staging_tables(spark: SparkSession, source_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Fill the three staging tables for a day, empty them, and report their counts."""
    wh, src = _start(spark, source_dir, "clear")
    pipeline.ensure_history(wh)
    load_day(wh, src.purchases(), day)
    load_snapshot(wh, src.products())
    wh.overwrite(enrich_purchases(wh.read(STG_PURCHASES), wh.read(STG_PRODUCTS)), STG_JOIN)
    tables = [STG_PURCHASES, STG_PRODUCTS, STG_JOIN]
    before = {t: wh.read(t).count() for t in tables}
    wh.clear(*tables)
    after = {t: wh.read(t).count() for t in tables}
    rows = [(t, before[t], after[t]) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


CLEAR_STAGING_TABLES_SQL = f"""SELECT 'stg_purchases' AS table_name, count(*) AS rows_before, 0 AS rows_after
FROM purchases WHERE purchase_date = '2024-03-15'
UNION ALL SELECT 'stg_products', count(*), 0 FROM products
UNION ALL SELECT 'stg_join_purchases_with_products', count(*), 0 FROM ({ENRICHED_DAY_SQL.format(day="2024-03-15")})"""


# Statements a user might run for a day: a day's revenue per category into a table.
DAY_CATEGORY_STATEMENTS = [
    "CREATE TABLE IF NOT EXISTS day_category_revenue "
    "(purchase_date string, product_category string, purchase_rows bigint, revenue decimal(28,2)) USING parquet",
    "INSERT INTO day_category_revenue "
    "SELECT p.purchase_date, d.product_category, count(*), sum(p.total_revenue) "
    "FROM purchases p LEFT JOIN products d ON p.product_id = d.product_id "
    "WHERE p.purchase_date = :ds GROUP BY p.purchase_date, d.product_category",
    "SELECT * FROM day_category_revenue",
]


def run_sql_statements(
    spark: SparkSession, source_dir: str, day: str = "2024-03-15", statements=None
) -> DataFrame:
    """Run a list of SQL statements on a warehouse with the run day bound as ``:ds``.

    The source tables are visible to the statements under their own names.
    Returns the last statement's result.
    """
    wh, src = _start(spark, source_dir, "sql")
    for name in ("purchases", "products", "legacy_products_sales"):
        src.table(name).createOrReplaceTempView(name)
    return wh.run_sql(statements or DAY_CATEGORY_STATEMENTS, {"ds": day})


RUN_SQL_STATEMENTS_SQL = f"""SELECT purchase_date, product_category, count(*) AS purchase_rows, sum(total_revenue) AS revenue
FROM ({ENRICHED_DAY_SQL.format(day="2024-03-15")}) GROUP BY 1, 2"""


# -- history changes ----------------------------------------------------------------


def append_history_batch(spark: SparkSession, source_dir: str, day: str = "2024-01-05") -> DataFrame:
    """Append one day's enriched rows to the legacy history, keeping every row."""
    wh, src = with_legacy_history(spark, source_dir, "append")
    batch = _enriched_day(src, day)
    # Columns are matched by name: a batch in another column order lands right.
    pipeline.append_history(wh, batch.select(*reversed(batch.columns)))
    return wh.read(pipeline.HISTORY)


APPEND_HISTORY_BATCH_SQL = f"""SELECT * FROM legacy_products_sales
UNION ALL {ENRICHED_DAY_SQL.format(day="2024-01-05")}"""


def delete_history_day(spark: SparkSession, source_dir: str, day: str = "2023-06-15") -> DataFrame:
    """Remove one day from the legacy history."""
    wh, _ = with_legacy_history(spark, source_dir, "delete")
    wh.delete_days(pipeline.HISTORY, [day])
    return wh.read(pipeline.HISTORY)


DELETE_HISTORY_DAY_SQL = "SELECT * FROM legacy_products_sales WHERE purchase_date <> '2023-06-15'"


def replace_history_day(spark: SparkSession, source_dir: str, day: str = "2023-06-15") -> DataFrame:
    """Replace one day of the legacy history with a fresh enriched batch, twice; one copy remains."""
    wh, src = with_legacy_history(spark, source_dir, "replace")
    for _ in range(2):
        wh.replace_days(_enriched_day(src, day), pipeline.HISTORY, [day])
    return wh.read(pipeline.HISTORY)


REPLACE_HISTORY_DAY_SQL = f"""SELECT * FROM legacy_products_sales WHERE purchase_date <> '2023-06-15'
UNION ALL {ENRICHED_DAY_SQL.format(day="2023-06-15")}"""


def rebuild_category_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the revenue-by-category mart from the legacy history, then rebuild it."""
    wh, _ = with_legacy_history(spark, source_dir, "mart")
    pipeline.rebuild_mart(wh)
    pipeline.rebuild_mart(wh)
    return wh.read(pipeline.MART)


REBUILD_CATEGORY_MART_SQL = """SELECT product_category, sum(total_revenue) AS total_revenue_category
FROM legacy_products_sales GROUP BY 1"""


def daily_run_mart_change(spark: SparkSession, source_dir: str, day: str = "2023-06-15") -> DataFrame:
    """How one daily run changes the category mart of the legacy history, per category."""
    wh, src = with_legacy_history(spark, source_dir, "mart_change")
    pipeline.rebuild_mart(wh)
    wh.rebuild(wh.read(pipeline.MART), "agg_sales_category_before")
    pipeline.run_day(wh, src.purchases(), src.products(), day)
    return compare_marts(wh.read("agg_sales_category_before", CATEGORY_MART.fieldNames()), wh.read(pipeline.MART))


DAILY_RUN_MART_CHANGE_SQL = f"""WITH b AS (
  SELECT product_category, sum(total_revenue) AS revenue_before FROM legacy_products_sales GROUP BY 1
), a AS (
  SELECT product_category, sum(total_revenue) AS revenue_after FROM (
    SELECT * FROM legacy_products_sales WHERE purchase_date <> '2023-06-15'
    UNION ALL {ENRICHED_DAY_SQL.format(day="2023-06-15")}
  ) GROUP BY 1
)
SELECT coalesce(b.product_category, a.product_category) AS product_category, b.revenue_before, a.revenue_after,
       coalesce(a.revenue_after, 0) - coalesce(b.revenue_before, 0) AS revenue_change
FROM b FULL JOIN a ON b.product_category IS NOT DISTINCT FROM a.product_category"""


def daily_sales_run(spark: SparkSession, source_dir: str, days=("2024-03-15", "2024-03-16", "2024-03-15")) -> DataFrame:
    """Daily runs applied in order to an empty warehouse; the mart after the last."""
    wh, src = _start(spark, source_dir, "daily")
    for day in days:
        pipeline.run_day(wh, src.purchases(), src.products(), day)
    return wh.read(pipeline.MART)


DAILY_SALES_RUN_SQL = f"""SELECT product_category, sum(total_revenue) AS total_revenue_category
FROM ({ENRICHED_SQL}) WHERE purchase_date IN ('2024-03-15', '2024-03-16') GROUP BY 1"""


def backfill_day_range(
    spark: SparkSession, source_dir: str, first: str = "2024-03-01", last: str = "2024-03-31"
) -> DataFrame:
    """Backfill a range into a history that already holds days inside and outside it."""
    wh, src = _start(spark, source_dir, "backfill")
    before = (_dt.date.fromisoformat(first) - _dt.timedelta(days=1)).isoformat()
    for day in (before, first):
        pipeline.run_day(wh, src.purchases(), src.products(), day)
    pipeline.backfill(wh, src.purchases(), src.products(), first, last)
    return wh.read(pipeline.HISTORY).where(F.col("purchase_date").between(first, last))


BACKFILL_DAY_RANGE_SQL = f"""SELECT * FROM ({ENRICHED_SQL})
WHERE purchase_date BETWEEN '2024-03-01' AND '2024-03-31' AND {VALID_DAY_SQL}"""


def upsert_purchases_into_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge purchases recorded in January 2024 into the legacy history by purchase id."""
    wh, src = with_legacy_history(spark, source_dir, "upsert")
    start, end = _dt.datetime(2024, 1, 1, tzinfo=UTC), _dt.datetime(2024, 2, 1, tzinfo=UTC)
    pipeline.upsert_increment(wh, src.purchases(), src.products(), start, end)
    return wh.read(pipeline.HISTORY)


UPSERT_PURCHASES_INTO_HISTORY_SQL = f"""WITH inc AS (
  SELECT * FROM purchases
  WHERE recorded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND recorded_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
), kept AS (SELECT * FROM inc WHERE {VALID_DAY_SQL})
SELECT * FROM legacy_products_sales WHERE purchase_id NOT IN (SELECT purchase_id FROM kept)
UNION ALL
SELECT k.purchase_id, k.purchase_date, k.user_id, k.product_id, k.unit_price, k.quantity, k.total_revenue,
       d.product_name, d.product_category
FROM kept k LEFT JOIN products d ON k.product_id = d.product_id"""


def reload_mismatched_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload every 2023 day of the legacy history that differs from a fresh load."""
    wh, src = with_legacy_history(spark, source_dir, "reload")
    pipeline.reload_mismatched_days(wh, src.purchases(), src.products(), "2023-01-01", "2023-12-31")
    return wh.read(pipeline.HISTORY)


RELOAD_MISMATCHED_DAYS_SQL = f"""SELECT * FROM legacy_products_sales WHERE purchase_date NOT BETWEEN '2023-01-01' AND '2023-12-31'
UNION ALL SELECT * FROM ({ENRICHED_SQL}) WHERE purchase_date BETWEEN '2023-01-01' AND '2023-12-31' AND {VALID_DAY_SQL}"""


def load_by_recorded_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the days touched by purchases recorded in the first week of 2024."""
    wh, src = with_legacy_history(spark, source_dir, "window")
    start, end = _dt.datetime(2024, 1, 1, tzinfo=UTC), _dt.datetime(2024, 1, 8, tzinfo=UTC)
    pipeline.load_recorded_window(wh, src.purchases(), src.products(), start, end)
    return wh.read(pipeline.HISTORY)


LOAD_BY_RECORDED_WINDOW_SQL = f"""WITH touched AS (
  SELECT DISTINCT purchase_date FROM purchases
  WHERE recorded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND recorded_at < TIMESTAMPTZ '2024-01-08 00:00:00+00'
    AND {VALID_DAY_SQL}
)
SELECT * FROM legacy_products_sales WHERE purchase_date NOT IN (SELECT purchase_date FROM touched)
UNION ALL
SELECT p.purchase_id, p.purchase_date, p.user_id, p.product_id, p.unit_price, p.quantity, p.total_revenue,
       d.product_name, d.product_category
FROM purchases p LEFT JOIN products d ON p.product_id = d.product_id
WHERE p.purchase_date IN (SELECT purchase_date FROM touched) AND p.recorded_at < TIMESTAMPTZ '2024-01-08 00:00:00+00'"""


def continue_incremental_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the legacy history up to date from the start of 2024 on, a quarter at a time."""
    wh, src = with_legacy_history(spark, source_dir, "continued")
    pipeline.store_mark(wh, "purchases", _dt.datetime(2024, 1, 1, tzinfo=UTC))
    pipeline.continue_loads(wh, src.purchases(), src.products(), _dt.timedelta(days=91))
    return wh.read(pipeline.HISTORY)


CONTINUE_INCREMENTAL_LOADS_SQL = f"""WITH touched AS (
  SELECT DISTINCT purchase_date FROM purchases WHERE recorded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND {VALID_DAY_SQL}
)
SELECT * FROM legacy_products_sales WHERE purchase_date NOT IN (SELECT purchase_date FROM touched)
UNION ALL SELECT * FROM ({ENRICHED_SQL}) WHERE purchase_date IN (SELECT purchase_date FROM touched)"""


class BackfillStopped(Exception):
    """Raised to stop a backfill between two chunks."""


def backfill_resume_check(
    spark: SparkSession, source_dir: str, first: str = "2023-01-01", last: str = "2023-12-31", chunks_before_stop: int = 2
) -> DataFrame:
    """Per day, how a backfill that was stopped and resumed differs from one that ran through."""
    resumed, src = with_legacy_history(spark, source_dir, "resumed")
    through, _ = with_legacy_history(spark, source_dir, "through")
    pipeline.backfill(through, src.purchases(), src.products(), first, last)
    loaded: list[list[str]] = []

    def stop(chunk: list[str]) -> None:
        loaded.append(chunk)
        if len(loaded) == chunks_before_stop:
            raise BackfillStopped

    def run(after_chunk=None) -> None:
        pipeline.backfill(
            resumed, src.purchases(), src.products(), first, last, run_id="yearly", days_per_job=92, after_chunk=after_chunk
        )

    try:
        run(stop)
    except BackfillStopped:
        run()
    return compare_days(resumed.read(pipeline.HISTORY), through.read(pipeline.HISTORY), first, last)


BACKFILL_RESUME_CHECK_SQL = f"""SELECT strftime(d, '%Y-%m-%d') AS purchase_date, count(purchase_id) AS resumed_rows,
       count(purchase_id) AS uninterrupted_rows, 0 AS differing_rows
FROM generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) t(d)
LEFT JOIN ({ENRICHED_SQL}) e ON e.purchase_date = strftime(d, '%Y-%m-%d') GROUP BY 1"""


def compact_history_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact every day of the legacy history into fewer files."""
    wh, _ = with_legacy_history(spark, source_dir, "compact")
    pipeline.compact_days(wh)
    return wh.read(pipeline.HISTORY)


COMPACT_HISTORY_DAYS_SQL = "SELECT * FROM legacy_products_sales"


def history_partition_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and rows per day of the legacy history as loaded, flagging days to compact."""
    wh, _ = with_legacy_history(spark, source_dir, "health")
    return pipeline.partition_health(wh)


def export_mart_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the legacy history's category mart as headed CSV twice, and read the folder back."""
    wh, _ = with_legacy_history(spark, source_dir, "export")
    pipeline.rebuild_mart(wh)
    pipeline.export_mart(wh)
    folder = pipeline.export_mart(wh)
    return read_csv(spark, folder, schema=CATEGORY_MART)


EXPORT_MART_FILES_SQL = REBUILD_CATEGORY_MART_SQL


# -- cleaning and parsing ------------------------------------------------------------


def quarantine_invalid_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined purchases to separate tables; return both, marked."""
    wh, src = _start(spark, source_dir, "quarantine")
    marked = mark_quarantine(src.purchases())
    marked.where(~F.col("quarantined")).select(*RECORDED_PURCHASE_COLUMNS).write.saveAsTable(
        wh.name("clean_purchases")
    )
    marked.where(F.col("quarantined")).select(*RECORDED_PURCHASE_COLUMNS, "reasons").write.saveAsTable(
        wh.name("quarantined_purchases")
    )
    clean = wh.read("clean_purchases", RECORDED_PURCHASE_COLUMNS).select(
        "*", F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reasons")
    )
    held = wh.read("quarantined_purchases", RECORDED_PURCHASE_COLUMNS + ["reasons"]).select(
        *RECORDED_PURCHASE_COLUMNS, F.lit(True).alias("quarantined"), "reasons"
    )
    return clean.unionByName(held)


QUARANTINE_INVALID_PURCHASES_SQL = f"""WITH r AS (
  SELECT *, nullif(concat_ws(',',
      CASE WHEN NOT coalesce({VALID_DAY_SQL}, false) THEN 'bad_day' END,
      CASE WHEN product_id IS NULL THEN 'null_product' END,
      CASE WHEN total_revenue IS NULL THEN 'null_revenue' END,
      CASE WHEN quantity IS NULL THEN 'null_quantity' END), '') AS reasons
  FROM purchases
)
SELECT purchase_id, purchase_date, user_id, product_id, unit_price, quantity, total_revenue, recorded_at,
       reasons IS NOT NULL AS quarantined, reasons
FROM r"""


def read_purchases_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse partner CSV lines into typed purchases; quarantined lines go to their own table."""
    wh, src = _start(spark, source_dir, "partner_csv")
    parse_purchase_lines(src.purchase_csv_lines()).write.saveAsTable(wh.name("partner_lines"))
    accepted, quarantined = split_parsed_lines(wh.read("partner_lines"))
    accepted.write.saveAsTable(wh.name("partner_purchases"))
    quarantined.write.saveAsTable(wh.name("partner_purchases_quarantine"))
    return wh.read("partner_purchases", PARSED_COLUMNS)


def _csv_field_sql(column: str, kind: str) -> tuple[str, str]:
    raw = f"regexp_replace(coalesce(f[list_position(hdr, '{column}')], ''), '^\\s+|\\s+$', '', 'g')"
    if kind == "day":
        parsed = f"CASE WHEN {VALID_DAY_SQL.replace('purchase_date', raw)} THEN {raw} END"
    else:
        pattern = "-?[0-9]+" if kind in ("bigint", "integer") else "-?[0-9]+(\\.[0-9]{1,2})?"
        target = "DECIMAL(18,2)" if kind == "money" else kind.upper()
        parsed = f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN TRY_CAST({raw} AS {target}) END"
    value = f"CASE WHEN {raw} <> '' THEN {parsed} END"
    ok = f"({raw} = '' OR ({parsed}) IS NOT NULL)"
    return value, ok


def _read_purchases_csv_sql() -> str:
    kinds = {
        "purchase_id": "bigint", "purchase_date": "day", "user_id": "bigint", "product_id": "bigint",
        "unit_price": "money", "quantity": "integer", "total_revenue": "money",
    }
    names = "['purchase_id','purchase_date','user_id','product_id','unit_price','quantity','total_revenue']"
    fields = {c: _csv_field_sql(c, k) for c, k in kinds.items()}
    values = ",\n  ".join(f"{v} AS {c}" for c, (v, _) in fields.items())
    oks = " AND ".join(ok for _, ok in fields.values())
    return f"""WITH c AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM purchase_csv_lines),
h AS (SELECT file_name, arg_min(text, line_no) AS header_line, min(line_no) AS header_no FROM c GROUP BY 1),
ok AS (SELECT *, string_split(header_line, ',') AS hdr FROM h
       WHERE len(string_split(header_line, ',')) = 7 AND list_sort(string_split(header_line, ',')) = list_sort({names})),
body AS (
  SELECT c.file_name, c.line_no, string_split(c.text, ',') AS f, ok.hdr FROM c JOIN ok ON c.file_name = ok.file_name
  WHERE c.line_no > ok.header_no AND c.text <> ok.header_line
    AND regexp_replace(c.text, '^\\s+|\\s+$', '', 'g') <> '' AND len(string_split(c.text, ',')) = 7
)
SELECT file_name, line_no,
  {values}
FROM body WHERE {oks}"""


READ_PURCHASES_CSV_SQL = _read_purchases_csv_sql()


def load_partner_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the partner's CSV exports into the legacy history, twice; each exported purchase is there once."""
    wh, src = with_legacy_history(spark, source_dir, "exports")
    for _ in range(2):
        pipeline.load_exports(wh, src.purchase_csv_lines(), src.products())
    return wh.read(pipeline.HISTORY)


LOAD_PARTNER_EXPORTS_SQL = f"""SELECT * FROM legacy_products_sales
UNION ALL
SELECT e.*, d.product_name, d.product_category FROM (
  SELECT DISTINCT purchase_id, purchase_date, user_id, product_id, unit_price, quantity, total_revenue
  FROM ({READ_PURCHASES_CSV_SQL}) WHERE purchase_id IS NOT NULL AND purchase_date IS NOT NULL
) e LEFT JOIN products d ON e.product_id = d.product_id"""


def anonymise_inactive_buyers(spark: SparkSession, source_dir: str, active_from: str = "2024-01-01") -> DataFrame:
    """Remove the identity of buyers who stopped buying before ``active_from`` from the legacy history."""
    wh, src = with_legacy_history(spark, source_dir, "anonymise")
    pipeline.anonymise_buyers(wh, src.purchases(), active_from)
    return wh.read(pipeline.HISTORY)


ANONYMISE_INACTIVE_BUYERS_SQL = f"""SELECT purchase_id, purchase_date,
  CASE WHEN user_id IN (
    SELECT user_id FROM purchases WHERE user_id IS NOT NULL AND purchase_date >= '2024-01-01' AND {VALID_DAY_SQL}
  ) THEN user_id END AS user_id, product_id, unit_price, quantity, total_revenue, product_name, product_category
FROM legacy_products_sales"""
