"""Read-only reports over the shop's source tables.

Each report is a function of ``(spark, source_dir)``: it reads the source
tables from that folder and returns a lazy DataFrame; nothing is written.
Beside each report, ``*_SQL`` states the same result in DuckDB's dialect,
over views named after the source tables; the test suite runs both and
compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.days import as_text, day_key
from salesmart.operators import analytics, approx, checks, quality, versions
from salesmart.operators.transforms import (
    enrich_purchases,
    filter_day,
    sales_rows,
    sum_revenue_by_category,
    with_valid_days,
)
from salesmart.schemas import PURCHASE_COLUMNS, RECORDED_PURCHASE_COLUMNS
from salesmart.session import shared_dir
from salesmart.sources.tables import Sources

# A purchase day is well formed: exactly yyyy-MM-dd in digits, a real date.
VALID_DAY_SQL = (
    "(regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(purchase_date, '%Y-%m-%d') IS NOT NULL)"
)

# Purchases on well-formed days left-joined to the catalog.
SALES_CTE_SQL = f"""sales AS (
  SELECT p.*, d.product_name, d.product_category
  FROM purchases p LEFT JOIN products d ON p.product_id = d.product_id
  WHERE {VALID_DAY_SQL.replace('purchase_date', 'p.purchase_date')}
)"""

ENRICHED_SQL = """SELECT p.purchase_id, p.purchase_date, p.user_id, p.product_id, p.unit_price,
       p.quantity, p.total_revenue, d.product_name, d.product_category
FROM purchases p LEFT JOIN products d ON p.product_id = d.product_id"""


# -- scans, filters, projections and casts --------------------------------


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row and column of the stored purchases table, unchanged."""
    return Sources(spark, source_dir).purchases()


SCAN_TABLE_SQL = "SELECT * FROM purchases"


def filter_purchases_day(spark: SparkSession, source_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Purchases whose day equals ``day`` exactly as text; the filter reaches the scan."""
    return filter_day(Sources(spark, source_dir).purchases(), day)


FILTER_DAY_SQL = "SELECT * FROM purchases WHERE purchase_date = '2024-03-15'"


def project_purchase_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase column, then the product's name and category under new names."""
    src = Sources(spark, source_dir)
    p = src.purchases().alias("p")
    d = src.products().select("product_id", "product_name", "product_category").alias("d")
    joined = p.join(d, F.col("p.product_id") == F.col("d.product_id"), "left")
    return joined.select(
        "p.*",
        F.col("d.product_name").alias("item_name"),
        F.col("d.product_category").alias("category_label"),
    )


PROJECT_COLUMNS_SQL = """SELECT p.*, d.product_name AS item_name, d.product_category AS category_label
FROM purchases p LEFT JOIN products d ON p.product_id = d.product_id"""


def cast_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase id, quantity, day and arrival day as text."""
    p = Sources(spark, source_dir).purchases()
    return p.select(
        "purchase_id",
        as_text("purchase_id").alias("purchase_id_text"),
        as_text("quantity").alias("quantity_text"),
        as_text("purchase_date").alias("purchase_date_text"),
        day_key("recorded_at").alias("recorded_day_text"),
    )


CAST_TO_TEXT_SQL = """SELECT purchase_id, CAST(purchase_id AS VARCHAR) AS purchase_id_text,
       CAST(quantity AS VARCHAR) AS quantity_text, CAST(purchase_date AS VARCHAR) AS purchase_date_text,
       strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS recorded_day_text
FROM purchases"""


def format_day_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase rows per UTC arrival day, keyed ``yyyy-MM-dd``."""
    p = Sources(spark, source_dir).purchases()
    return p.groupBy(day_key("recorded_at").alias("day_key")).agg(F.count(F.lit(1)).alias("row_count"))


FORMAT_DAY_KEY_SQL = """SELECT strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_key, count(*) AS row_count
FROM purchases GROUP BY 1"""


def enrich_purchases_with_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase, any day, left-joined to the catalog: the history's nine columns."""
    src = Sources(spark, source_dir)
    return enrich_purchases(src.purchases(), src.products())


ENRICH_PURCHASES_WITH_PRODUCTS_SQL = ENRICHED_SQL


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per stored category over every purchase enriched with products."""
    src = Sources(spark, source_dir)
    sales = enrich_purchases(src.purchases(), src.products())
    return sum_revenue_by_category(sales)


SUM_REVENUE_BY_CATEGORY_SQL = f"""SELECT product_category, sum(total_revenue) AS total_revenue_category
FROM ({ENRICHED_SQL}) GROUP BY product_category"""


# -- data quality ------------------------------------------------------------


def validate_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each validation rule."""
    src = Sources(spark, source_dir)
    return quality.validation_report(src.purchases(), src.products())


VALIDATE_PURCHASES_SQL = f"""WITH g AS (
  SELECT purchase_id, purchase_date, user_id, product_id, unit_price, quantity, total_revenue, recorded_at,
         count(*) AS copies
  FROM purchases GROUP BY ALL
), k AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
j AS (SELECT g.*, k.product_id IS NOT NULL AS known FROM g LEFT JOIN k ON g.product_id = k.product_id)
SELECT rule, failing_rows FROM (
  SELECT 'null_day' AS rule, coalesce(sum(copies) FILTER (WHERE purchase_date IS NULL), 0) AS failing_rows FROM j
  UNION ALL SELECT 'malformed_day', coalesce(sum(copies) FILTER (WHERE purchase_date IS NOT NULL AND NOT coalesce({VALID_DAY_SQL}, false)), 0) FROM j
  UNION ALL SELECT 'null_product', coalesce(sum(copies) FILTER (WHERE product_id IS NULL), 0) FROM j
  UNION ALL SELECT 'unknown_product', coalesce(sum(copies) FILTER (WHERE product_id IS NOT NULL AND NOT known), 0) FROM j
  UNION ALL SELECT 'null_price', coalesce(sum(copies) FILTER (WHERE unit_price IS NULL), 0) FROM j
  UNION ALL SELECT 'null_quantity', coalesce(sum(copies) FILTER (WHERE quantity IS NULL), 0) FROM j
  UNION ALL SELECT 'null_revenue', coalesce(sum(copies) FILTER (WHERE total_revenue IS NULL), 0) FROM j
  UNION ALL SELECT 'nonpositive_quantity', coalesce(sum(copies) FILTER (WHERE quantity <= 0), 0) FROM j
  UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM j
)"""


def drop_exact_duplicate_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct purchases row."""
    return quality.drop_exact_duplicates(Sources(spark, source_dir).purchases())


DROP_EXACT_DUPLICATE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"


def latest_purchase_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest-recorded version of each purchase id."""
    return quality.latest_versions(Sources(spark, source_dir).purchases())


LATEST_PURCHASE_VERSIONS_SQL = """SELECT DISTINCT * FROM purchases
QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY purchase_id)"""


def duplicate_product_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products listed more than once in the snapshot and how their listings differ."""
    return quality.duplicate_listings(Sources(spark, source_dir).products())


DUPLICATE_PRODUCT_LISTINGS_SQL = """SELECT product_id, count(*) AS listings,
       count(DISTINCT product_name) AS distinct_names,
       count(DISTINCT product_category) + max(CASE WHEN product_category IS NULL THEN 1 ELSE 0 END) AS distinct_categories,
       count(DISTINCT (product_name, product_category)) = 1 AS exact_repeats
FROM products GROUP BY product_id HAVING count(*) >= 2"""


def orphan_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchased product ids missing from the catalog."""
    src = Sources(spark, source_dir)
    return quality.orphan_products(src.purchases(), src.products())


ORPHAN_PURCHASES_SQL = f"""SELECT product_id, count(*) AS purchase_rows, sum(total_revenue) AS revenue,
       min(CASE WHEN {VALID_DAY_SQL} THEN purchase_date END) AS first_day,
       max(CASE WHEN {VALID_DAY_SQL} THEN purchase_date END) AS last_day
FROM purchases
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id"""


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalog listings never purchased."""
    src = Sources(spark, source_dir)
    return quality.unsold_listings(src.products(), src.purchases())


UNSOLD_PRODUCTS_SQL = """SELECT DISTINCT product_id, product_name, product_category FROM products
WHERE product_id NOT IN (SELECT product_id FROM purchases WHERE product_id IS NOT NULL)"""


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category labels that differ only in case or white space."""
    src = Sources(spark, source_dir)
    return quality.spelling_variants(src.products(), src.product_updates())


CATEGORY_SPELLING_VARIANTS_SQL = r"""WITH labels AS (
  SELECT product_category AS label FROM products WHERE product_category IS NOT NULL
  UNION ALL SELECT product_category FROM product_updates WHERE product_category IS NOT NULL
), per AS (SELECT label, count(*) AS n FROM labels GROUP BY label),
norm AS (SELECT lower(regexp_replace(regexp_replace(label, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS normal_form, label, n FROM per)
SELECT normal_form, list_sort(list(label)) AS variants, sum(n) AS row_count
FROM norm GROUP BY normal_form HAVING count(*) >= 2"""


def revenue_price_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases whose revenue differs from price times quantity."""
    return quality.price_mismatches(Sources(spark, source_dir).purchases())


REVENUE_PRICE_MISMATCH_SQL = """SELECT purchase_id, purchase_date, unit_price, quantity, total_revenue,
       CAST(unit_price * quantity AS DECIMAL(38,2)) AS expected_revenue,
       CAST(total_revenue - unit_price * quantity AS DECIMAL(38,2)) AS difference
FROM purchases
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND total_revenue IS NOT NULL
  AND total_revenue <> unit_price * quantity"""


def purchase_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, exact distinct count, minimum and maximum of every purchases column."""
    return quality.column_profile(Sources(spark, source_dir).purchases())


def _profile_text_sql(column: str, value: str) -> str:
    if column == "recorded_at":
        return f"strftime({value} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({value} AS VARCHAR)"


def _profile_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count, {_profile_text_sql(c, f'min({c})')} AS min_value, "
        f"{_profile_text_sql(c, f'max({c})')} AS max_value FROM purchases"
        for c in RECORDED_PURCHASE_COLUMNS
    ]
    return "\nUNION ALL ".join(parts)


PURCHASE_COLUMN_PROFILE_SQL = _profile_sql()


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partner export file: its header, whether it matches, and how often it repeats."""
    return quality.csv_header_report(Sources(spark, source_dir).purchase_csv_lines())


CSV_HEADER_DRIFT_SQL = """WITH c AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM purchase_csv_lines
), h AS (SELECT file_name, arg_min(text, line_no) AS header_line, min(line_no) AS header_no FROM c GROUP BY file_name)
SELECT h.file_name, string_split(header_line, ',') AS header,
       string_split(header_line, ',') = ['purchase_id','purchase_date','user_id','product_id','unit_price','quantity','total_revenue'] AS in_order,
       len(string_split(header_line, ',')) = 7 AND list_sort(string_split(header_line, ',')) = list_sort(['purchase_id','purchase_date','user_id','product_id','unit_price','quantity','total_revenue']) AS same_names,
       (SELECT count(*) FROM c WHERE c.file_name = h.file_name AND c.line_no > h.header_no AND c.text = h.header_line) AS repeated_headers
FROM h"""


def late_arrivals_by_day(spark: SparkSession, source_dir: str, grace_hours: float = 2.0) -> DataFrame:
    """Per purchase day: rows recorded after the day's load cutoff."""
    return analytics.late_arrivals(Sources(spark, source_dir).purchases(), grace_hours)


LATE_ARRIVALS_BY_DAY_SQL = f"""WITH p AS (
  SELECT *, recorded_at > (CAST(purchase_date AS DATE) + INTERVAL 1 DAY + INTERVAL 2 HOUR)::TIMESTAMP AT TIME ZONE 'UTC' AS late
  FROM purchases WHERE {VALID_DAY_SQL}
)
SELECT purchase_date, count(*) AS day_rows, count(*) FILTER (WHERE late) AS late_rows,
       sum(total_revenue) FILTER (WHERE late) AS late_revenue, max(recorded_at) AS last_recorded_at
FROM p GROUP BY purchase_date"""


def arrival_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rows per whole-day arrival delay."""
    return analytics.arrival_delay_histogram(Sources(spark, source_dir).purchases())


ARRIVAL_DELAY_HISTOGRAM_SQL = f"""WITH p AS (
  SELECT CAST(floor(epoch_us(recorded_at) / 86400000000.0) - (CAST(purchase_date AS DATE) - DATE '1970-01-01') AS INTEGER) AS delay_days
  FROM purchases WHERE {VALID_DAY_SQL}
)
SELECT delay_days, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM p GROUP BY delay_days"""


def reconcile_source_with_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per 2023 day: source and legacy warehouse rows and revenue, with a reload status."""
    src = Sources(spark, source_dir)
    return checks.reconcile_days(src.purchases(), src.legacy_products_sales(), "2023-01-01", "2023-12-31")


RECONCILE_SOURCE_WITH_WAREHOUSE_SQL = f"""WITH s AS (
  SELECT purchase_date, count(*) AS n, sum(total_revenue) AS r FROM purchases
  WHERE {VALID_DAY_SQL} AND purchase_date BETWEEN '2023-01-01' AND '2023-12-31' GROUP BY 1
), w AS (
  SELECT purchase_date, count(*) AS n, sum(total_revenue) AS r FROM legacy_products_sales
  WHERE {VALID_DAY_SQL} AND purchase_date BETWEEN '2023-01-01' AND '2023-12-31' GROUP BY 1
)
SELECT coalesce(s.purchase_date, w.purchase_date) AS purchase_date,
       coalesce(s.n, 0) AS source_rows, coalesce(w.n, 0) AS warehouse_rows,
       s.r AS source_revenue, w.r AS warehouse_revenue,
       CASE WHEN coalesce(w.n, 0) = 0 THEN 'missing'
            WHEN coalesce(w.n, 0) > coalesce(s.n, 0) THEN 'extra'
            WHEN coalesce(w.n, 0) < coalesce(s.n, 0) THEN 'short'
            WHEN s.r IS NOT DISTINCT FROM w.r THEN 'match'
            ELSE 'revenue_differs' END AS status
FROM s FULL JOIN w ON s.purchase_date = w.purchase_date"""


def history_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct purchases and revenue per day of the legacy history."""
    return analytics.history_day_counts(Sources(spark, source_dir).legacy_products_sales())


HISTORY_DAY_COUNTS_SQL = """SELECT purchase_date, count(*) AS row_count, count(DISTINCT purchase_id) AS distinct_purchases,
       sum(total_revenue) AS day_revenue
FROM legacy_products_sales GROUP BY purchase_date"""


def check_row_counts(spark: SparkSession, source_dir: str, day: str = "2024-03-15", expected=None) -> DataFrame:
    """Each staging step's row count for one run day against its expected number.

    By default the catalog stage expects one row per distinct product id and
    the purchase and join stages one row per distinct purchase id of the day.
    """
    src = Sources(spark, source_dir)
    stg_purchases = filter_day(src.purchases(), day).select(*PURCHASE_COLUMNS)
    stg_products = src.products()
    stg_join = enrich_purchases(stg_purchases, stg_products)
    if expected is None:
        ids = stg_purchases.select(F.count_distinct("purchase_id")).first()[0]
        products = stg_products.select(F.count_distinct("product_id")).first()[0]
        expected = {"stg_purchases": ids, "stg_products": products, "stg_join": ids}
    frames = {"stg_purchases": stg_purchases, "stg_products": stg_products, "stg_join": stg_join}
    return checks.row_count_report(spark, frames, expected)


CHECK_ROW_COUNTS_SQL = """WITH sp AS (SELECT * FROM purchases WHERE purchase_date = '2024-03-15'),
sj AS (SELECT sp.* FROM sp LEFT JOIN products d ON sp.product_id = d.product_id),
e AS (SELECT (SELECT count(DISTINCT purchase_id) FROM sp) AS ids, (SELECT count(DISTINCT product_id) FROM products) AS prods)
SELECT 'stg_purchases' AS stage, ids AS expected, (SELECT count(*) FROM sp) AS actual, ids = (SELECT count(*) FROM sp) AS ok FROM e
UNION ALL SELECT 'stg_products', prods, (SELECT count(*) FROM products), prods = (SELECT count(*) FROM products) FROM e
UNION ALL SELECT 'stg_join', ids, (SELECT count(*) FROM sj), ids = (SELECT count(*) FROM sj) FROM e"""


def diff_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy history against a fresh rebuild of its days: differing rows with side and copies."""
    src = Sources(spark, source_dir)
    actual = src.legacy_products_sales()
    days = actual.select("purchase_date").distinct()
    purchases = src.purchases().join(days, "purchase_date", "left_semi")
    expected = enrich_purchases(purchases, src.products())
    return checks.diff(actual, expected)


DIFF_TABLES_SQL = f"""WITH expected AS (
  SELECT * FROM ({ENRICHED_SQL}) WHERE purchase_date IN (SELECT purchase_date FROM legacy_products_sales)
), a AS (SELECT *, count(*) AS n FROM legacy_products_sales GROUP BY ALL),
e AS (SELECT *, count(*) AS n FROM expected GROUP BY ALL),
j AS (
  SELECT coalesce(a.n, 0) - coalesce(e.n, 0) AS net,
         coalesce(a.purchase_id, e.purchase_id) AS purchase_id, coalesce(a.purchase_date, e.purchase_date) AS purchase_date,
         coalesce(a.user_id, e.user_id) AS user_id, coalesce(a.product_id, e.product_id) AS product_id,
         coalesce(a.unit_price, e.unit_price) AS unit_price, coalesce(a.quantity, e.quantity) AS quantity,
         coalesce(a.total_revenue, e.total_revenue) AS total_revenue, coalesce(a.product_name, e.product_name) AS product_name,
         coalesce(a.product_category, e.product_category) AS product_category
  FROM a FULL JOIN e ON a.purchase_id IS NOT DISTINCT FROM e.purchase_id AND a.purchase_date IS NOT DISTINCT FROM e.purchase_date
   AND a.user_id IS NOT DISTINCT FROM e.user_id AND a.product_id IS NOT DISTINCT FROM e.product_id
   AND a.unit_price IS NOT DISTINCT FROM e.unit_price AND a.quantity IS NOT DISTINCT FROM e.quantity
   AND a.total_revenue IS NOT DISTINCT FROM e.total_revenue AND a.product_name IS NOT DISTINCT FROM e.product_name
   AND a.product_category IS NOT DISTINCT FROM e.product_category
)
SELECT CASE WHEN net > 0 THEN 'actual_only' ELSE 'expected_only' END AS side, abs(net) AS copies,
       purchase_id, purchase_date, user_id, product_id, unit_price, quantity, total_revenue, product_name, product_category
FROM j WHERE net <> 0"""


# -- catalog versions ---------------------------------------------------------


def products_current_from_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's current listings after the change log."""
    src = Sources(spark, source_dir)
    return versions.current_products(src.products(), src.product_updates())


_LATEST_CHANGE_SQL = """latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM product_updates)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC) = 1
)"""

PRODUCTS_CURRENT_FROM_UPDATES_SQL = f"""WITH {_LATEST_CHANGE_SQL}
SELECT product_id, product_name, product_category, CAST(NULL AS TIMESTAMPTZ) AS last_changed_at FROM products
WHERE product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, product_name, product_category, changed_at FROM latest WHERE change_type <> 'delete'"""


def product_versions_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each product's name and category."""
    src = Sources(spark, source_dir)
    return versions.product_versions(src.products(), src.product_updates())


_VERSIONS_SQL = """versions AS (
  SELECT DISTINCT product_id, product_name, product_category, TIMESTAMPTZ '2023-01-01 00:00:00+00' AS valid_from, false AS is_deleted
  FROM products
  UNION ALL
  SELECT product_id,
         CASE WHEN change_type = 'delete' THEN NULL ELSE product_name END,
         CASE WHEN change_type = 'delete' THEN NULL ELSE product_category END,
         changed_at, change_type = 'delete'
  FROM (SELECT * FROM product_updates QUALIFY row_number() OVER (PARTITION BY product_id, changed_at) = 1)
), starts AS (
  SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
  FROM (SELECT DISTINCT product_id, valid_from FROM versions)
), intervals AS (
  SELECT v.product_id, v.product_name, v.product_category, v.valid_from, s.valid_to, v.is_deleted
  FROM versions v JOIN starts s ON v.product_id = s.product_id AND v.valid_from = s.valid_from
)"""

PRODUCT_VERSIONS_SCD2_SQL = f"""WITH {_VERSIONS_SQL}
SELECT *, valid_to IS NULL AS is_current FROM intervals"""


def enrich_as_of_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with the product version in force on their day."""
    src = Sources(spark, source_dir)
    return versions.enrich_as_of(src.purchases(), src.products(), src.product_updates())


ENRICH_AS_OF_PRODUCT_VERSION_SQL = f"""WITH {_VERSIONS_SQL},
p AS (SELECT *, (CAST(purchase_date AS DATE) + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS as_of FROM purchases WHERE {VALID_DAY_SQL})
SELECT p.purchase_id, p.purchase_date, p.user_id, p.product_id, p.unit_price, p.quantity, p.total_revenue, p.recorded_at,
       i.product_name, i.product_category
FROM p LEFT JOIN intervals i ON p.product_id = i.product_id AND i.valid_from < p.as_of
  AND (i.valid_to IS NULL OR i.valid_to >= p.as_of)"""


def recategorized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot products whose category changed, with old and current category."""
    src = Sources(spark, source_dir)
    return versions.recategorized(src.products(), src.product_updates())


RECATEGORIZED_PRODUCTS_SQL = f"""WITH {_LATEST_CHANGE_SQL}
SELECT DISTINCT p.product_id, p.product_category AS old_category, l.product_category AS new_category, l.changed_at
FROM products p JOIN latest l ON p.product_id = l.product_id
WHERE l.change_type <> 'delete' AND p.product_category IS DISTINCT FROM l.product_category"""


def restate_mart_current_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy category revenue under current categories, beside the stored totals."""
    src = Sources(spark, source_dir)
    return versions.restated_category_revenue(
        src.legacy_products_sales(), src.products(), src.product_updates()
    )


RESTATE_MART_CURRENT_CATEGORIES_SQL = f"""WITH {_LATEST_CHANGE_SQL},
cur AS (
  SELECT product_id, product_category FROM products WHERE product_id NOT IN (SELECT product_id FROM latest)
  UNION ALL SELECT product_id, product_category FROM latest WHERE change_type <> 'delete'
), r AS (
  SELECT c.product_category, sum(h.total_revenue) AS restated_revenue
  FROM legacy_products_sales h LEFT JOIN cur c ON h.product_id = c.product_id GROUP BY 1
), s AS (SELECT product_category, sum(total_revenue) AS stored_revenue FROM legacy_products_sales GROUP BY 1)
SELECT coalesce(s.product_category, r.product_category) AS product_category, s.stored_revenue, r.restated_revenue
FROM s FULL JOIN r ON s.product_category IS NOT DISTINCT FROM r.product_category"""


# -- revenue and buyer analytics -----------------------------------------------


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return sales_rows(src.purchases(), src.products())


def daily_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, units and revenue per day and category: the dashboard's main series."""
    return analytics.daily_category_totals(_sales(spark, source_dir))


DAILY_REVENUE_BY_CATEGORY_SQL = f"""WITH {SALES_CTE_SQL}
SELECT purchase_date, product_category, count(*) AS purchase_rows, sum(quantity) AS units, sum(total_revenue) AS revenue
FROM sales GROUP BY 1, 2"""


def monthly_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with month subtotals and a grand total."""
    return analytics.monthly_rollup(_sales(spark, source_dir))


MONTHLY_REVENUE_ROLLUP_SQL = f"""WITH {SALES_CTE_SQL}
SELECT 'month_category' AS grain, substr(purchase_date, 1, 7) AS purchase_month, product_category, sum(total_revenue) AS revenue
FROM sales GROUP BY 2, 3
UNION ALL SELECT 'month', substr(purchase_date, 1, 7), NULL, sum(total_revenue) FROM sales GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, sum(total_revenue) FROM sales"""


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, rows and revenue per product."""
    return analytics.product_totals(with_valid_days(Sources(spark, source_dir).purchases()))


REVENUE_BY_PRODUCT_SQL = f"""SELECT product_id, count(*) AS purchase_rows, sum(quantity) AS units, sum(total_revenue) AS revenue
FROM purchases WHERE {VALID_DAY_SQL} GROUP BY product_id"""


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue within each category, ties kept."""
    return analytics.top_products(_sales(spark, source_dir), k)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {SALES_CTE_SQL},
t AS (SELECT product_category, product_id, sum(total_revenue) AS revenue FROM sales GROUP BY 1, 2 HAVING sum(total_revenue) IS NOT NULL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM t)
WHERE revenue_rank <= 5"""


def distinct_buyers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buyers and guest rows per category."""
    return analytics.distinct_buyers(_sales(spark, source_dir))


DISTINCT_BUYERS_BY_CATEGORY_SQL = f"""WITH {SALES_CTE_SQL}
SELECT product_category, count(DISTINCT user_id) AS buyers, count(*) FILTER (WHERE user_id IS NULL) AS guest_rows
FROM sales GROUP BY 1"""


def running_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue per category over days."""
    return analytics.running_revenue(_sales(spark, source_dir))


RUNNING_REVENUE_BY_CATEGORY_SQL = f"""WITH {SALES_CTE_SQL},
d AS (SELECT product_category, purchase_date, sum(coalesce(total_revenue, 0)) AS day_revenue FROM sales GROUP BY 1, 2)
SELECT product_category, purchase_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY product_category ORDER BY purchase_date) AS cumulative_revenue
FROM d"""


def day_over_day_category_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue change from the previous calendar day."""
    return analytics.day_over_day(_sales(spark, source_dir))


DAY_OVER_DAY_CATEGORY_CHANGE_SQL = f"""WITH {SALES_CTE_SQL},
d AS (SELECT product_category, purchase_date, sum(coalesce(total_revenue, 0)) AS revenue FROM sales GROUP BY 1, 2)
SELECT d.product_category, d.purchase_date, d.revenue, coalesce(p.revenue, 0) AS prev_revenue,
       d.revenue - coalesce(p.revenue, 0) AS revenue_change
FROM d LEFT JOIN d p ON d.product_category IS NOT DISTINCT FROM p.product_category
  AND p.purchase_date = strftime(CAST(d.purchase_date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')"""


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of the day's revenue."""
    return analytics.revenue_share(_sales(spark, source_dir))


CATEGORY_REVENUE_SHARE_SQL = f"""WITH {SALES_CTE_SQL},
d AS (SELECT purchase_date, product_category, sum(coalesce(total_revenue, 0)) AS revenue FROM sales GROUP BY 1, 2)
SELECT purchase_date, product_category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY purchase_date) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY purchase_date) AS DOUBLE) END AS revenue_share
FROM d"""


def user_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-buyer activity and spend over the whole span."""
    return analytics.user_spend(with_valid_days(Sources(spark, source_dir).purchases()))


USER_SPEND_SUMMARY_SQL = f"""SELECT user_id, count(*) AS purchase_rows, count(DISTINCT purchase_id) AS distinct_purchases,
       sum(total_revenue) AS revenue, min(purchase_date) AS first_day, max(purchase_date) AS last_day,
       count(DISTINCT purchase_date) AS active_days
FROM purchases WHERE {VALID_DAY_SQL} AND user_id IS NOT NULL GROUP BY user_id"""


def new_vs_returning_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, first-time and returning buyers, and guest rows."""
    return analytics.new_and_returning(with_valid_days(Sources(spark, source_dir).purchases()))


NEW_VS_RETURNING_BUYERS_SQL = f"""WITH p AS (SELECT * FROM purchases WHERE {VALID_DAY_SQL}),
f AS (SELECT user_id, min(purchase_date) AS first_day FROM p WHERE user_id IS NOT NULL GROUP BY 1)
SELECT p.purchase_date,
       count(DISTINCT p.user_id) FILTER (WHERE p.purchase_date = f.first_day) AS new_buyers,
       count(DISTINCT p.user_id) FILTER (WHERE p.purchase_date > f.first_day) AS returning_buyers,
       count(*) FILTER (WHERE p.user_id IS NULL) AS guest_rows
FROM p LEFT JOIN f ON p.user_id = f.user_id GROUP BY 1"""


def co_purchased_product_pairs(spark: SparkSession, source_dir: str, min_baskets: int = 2) -> DataFrame:
    """Product pairs bought by one buyer on one day, in at least ``min_baskets`` baskets."""
    shared_dir(spark)
    return analytics.co_purchased_pairs(
        with_valid_days(Sources(spark, source_dir).purchases()), min_baskets
    )


CO_PURCHASED_PRODUCT_PAIRS_SQL = f"""WITH b AS (
  SELECT DISTINCT user_id, purchase_date, product_id FROM purchases
  WHERE {VALID_DAY_SQL} AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS baskets
FROM b a JOIN b c ON a.user_id = c.user_id AND a.purchase_date = c.purchase_date AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""


def late_rows_beyond_bound(spark: SparkSession, source_dir: str, lateness_days: int = 2) -> DataFrame:
    """Per day and category, the sales rows a lateness bound of ``lateness_days`` leaves out."""
    src = Sources(spark, source_dir)
    sales = sales_rows(src.purchases(), src.products(), keep=RECORDED_PURCHASE_COLUMNS)
    return analytics.rows_beyond_lateness(sales, lateness_days)


LATE_ROWS_BEYOND_BOUND_SQL = f"""WITH {SALES_CTE_SQL}
SELECT purchase_date, product_category, count(*) AS dropped_rows, sum(total_revenue) AS dropped_revenue
FROM sales
WHERE recorded_at >= (CAST(purchase_date AS DATE) + INTERVAL 3 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
GROUP BY 1, 2"""


# -- approximate answers -------------------------------------------------------


def approx_distinct_buyers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per day (HyperLogLog++, 1% standard error)."""
    p = with_valid_days(Sources(spark, source_dir).purchases())
    return approx.approx_distinct_by(p, "purchase_date", "user_id")


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase revenue per category."""
    sales = _sales(spark, source_dir)
    return approx.approx_quantiles(sales, "product_category", "total_revenue")


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The most frequently purchased products."""
    return approx.heavy_hitters(Sources(spark, source_dir).purchases(), "product_id", k)


# The counts are exact, ties broken by the smaller product id.
APPROX_TOP_PRODUCTS_SQL = """SELECT product_id, count(*) AS estimated_rows FROM purchases
WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY estimated_rows DESC, product_id LIMIT 20"""


def stratified_sample_by_category(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A reproducible sample of enriched purchases, each row kept with probability ``fraction``."""
    src = Sources(spark, source_dir)
    purchases = with_valid_days(src.purchases()).select(*PURCHASE_COLUMNS)
    return approx.sample_enriched(purchases, src.products(), fraction, seed)


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by month of first purchase: how many buy in each later month, and what they spend."""
    return analytics.cohort_retention(Sources(spark, source_dir).purchases())


BUYER_COHORT_RETENTION_SQL = f"""WITH m AS (
  SELECT user_id, purchase_date[:7] AS month, coalesce(sum(total_revenue), 0) AS revenue
  FROM purchases WHERE user_id IS NOT NULL AND {VALID_DAY_SQL} GROUP BY 1, 2
), c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
g AS (
  SELECT cohort_month, date_diff('month', (cohort_month || '-01')::DATE, (month || '-01')::DATE) AS months_since,
         count(*) AS active_buyers, sum(revenue) AS revenue
  FROM c GROUP BY 1, 2
)
SELECT cohort_month, months_since, max(active_buyers) FILTER (months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_buyers,
       active_buyers, active_buyers / max(active_buyers) FILTER (months_since = 0) OVER (PARTITION BY cohort_month) AS retention, revenue
FROM g"""


def late_correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections that came after their day was loaded into the legacy history, with the revenue it missed."""
    src = Sources(spark, source_dir)
    return quality.late_corrections(src.purchases(), src.legacy_products_sales())


LATE_CORRECTION_AUDIT_SQL = f"""WITH n AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
      AND min(recorded_at) OVER (PARTITION BY purchase_id) < recorded_at
), l AS (
  SELECT n.*, (purchase_date::DATE + INTERVAL 26 HOUR)::TIMESTAMP AT TIME ZONE 'UTC' AS loaded_at FROM n
  WHERE {VALID_DAY_SQL} AND purchase_date IN (SELECT purchase_date FROM legacy_products_sales)
), r AS (
  SELECT l.purchase_id, l.purchase_date, l.recorded_at AS corrected_at, l.total_revenue AS corrected_revenue,
    (SELECT arg_max_null(p.total_revenue, p.recorded_at) FROM purchases p WHERE p.purchase_id = l.purchase_id
       AND p.purchase_date = l.purchase_date AND p.recorded_at <= l.loaded_at) AS loaded_revenue
  FROM l WHERE l.recorded_at > l.loaded_at
)
SELECT purchase_id, purchase_date, corrected_at, loaded_revenue, corrected_revenue,
       coalesce(corrected_revenue, 0) - coalesce(loaded_revenue, 0) AS missed_revenue
FROM r"""


def corrected_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per category from each purchase's newest version, with days and category labels repaired."""
    src = Sources(spark, source_dir)
    columns = ["purchase_id", "purchase_date", "product_id", "quantity", "total_revenue", "recorded_at"]
    newest = quality.latest_versions(src.purchases().select(*columns))
    return analytics.corrected_totals(newest, versions.current_labels(src.products(), src.product_updates()))


_LABEL_SQL = r"nullif(lower(trim(regexp_replace(product_category, '\s+', ' ', 'g'))), '')"

CORRECTED_DAILY_REVENUE_SQL = rf"""WITH n AS (
  SELECT *, regexp_replace(purchase_date, '^\s+|\s+$', '', 'g') AS t FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
), d AS (
  SELECT *, strftime(CASE
      WHEN regexp_full_match(t, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN try_strptime(t, '%Y-%m-%d')
      WHEN regexp_full_match(t, '\d{{4}}/\d\d/\d\d') THEN try_strptime(t, '%Y/%m/%d')
      WHEN regexp_full_match(t, '\d\d-\d\d-\d{{4}}') THEN try_strptime(t, '%d-%m-%Y')
      WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
    END, '%Y-%m-%d') AS sale_day FROM n
), u AS (
  SELECT product_id, {_LABEL_SQL} AS label FROM product_updates WHERE change_type <> 'delete'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC) = 1
), l AS (SELECT product_id, min({_LABEL_SQL}) AS label FROM products GROUP BY 1)
SELECT sale_day, CASE WHEN u.product_id IS NOT NULL THEN u.label ELSE l.label END AS category,
       count(*) AS purchase_count, coalesce(sum(quantity), 0) AS units, coalesce(sum(total_revenue), 0) AS revenue
FROM d LEFT JOIN u ON d.product_id = u.product_id LEFT JOIN l ON d.product_id = l.product_id GROUP BY 1, 2"""
