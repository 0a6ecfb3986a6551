"""Parsing partner CSV exports that arrive as one row per line.

Each file starts with a header naming the seven purchase columns in any
order; fields map to columns by name.  Values are parsed against the declared
types with strict patterns, never inferred: ids as 64-bit and quantities as
32-bit integers, money as a decimal with at most two fraction digits, days as
real ``yyyy-MM-dd`` dates.  Lines that do not parse are kept aside with a
reason.

All parsing is column expressions on the lines; the only join is each line
with its file's header row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.days import is_well_formed_day
from salesmart.schemas import MONEY, PURCHASE_COLUMNS

INTEGER_PATTERN = r"^-?[0-9]+$"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# How each purchase column is parsed.
_TYPES = {
    "purchase_id": "long",
    "purchase_date": "day",
    "user_id": "long",
    "product_id": "long",
    "unit_price": "money",
    "quantity": "int",
    "total_revenue": "money",
}

PARSED_COLUMNS = ["file_name", "line_no"] + PURCHASE_COLUMNS


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Each line with the seven purchase columns, or with the ``reason`` it does not parse.

    Headers, their repeats and blank lines of a well-headed file are skipped; a file
    with another header is quarantined whole, with every line it has.
    """
    clean = lines.select(
        "file_name", "line_no", "line", F.regexp_replace("line", r"\r\z", "").alias("text")
    )
    headers = clean.groupBy("file_name").agg(
        F.min_by("text", "line_no").alias("header_line"),
        F.min("line_no").alias("header_no"),
    )
    header = F.split(F.col("header_line"), ",", -1)
    expected = F.array(*[F.lit(c) for c in sorted(PURCHASE_COLUMNS)])
    headers = headers.select(
        "file_name",
        "header_line",
        "header_no",
        ((F.size(header) == len(PURCHASE_COLUMNS)) & (F.array_sort(header) == expected)).alias(
            "header_ok"
        ),
        *[F.array_position(header, c).cast("int").alias(f"__pos_{c}") for c in PURCHASE_COLUMNS],
    )
    j = clean.join(headers, "file_name")
    body = j.where(
        ~F.col("header_ok")
        | (
            (F.col("line_no") > F.col("header_no"))
            & (F.col("text") != F.col("header_line"))
            & (_strip(F.col("text")) != "")
        )
    )
    fields = F.split(F.col("text"), ",", -1)
    parsed = body.withColumn("__fields", fields)
    values, oks = {}, {}
    for c in PURCHASE_COLUMNS:
        pos = F.col(f"__pos_{c}")
        raw = _strip(F.when(pos > 0, F.try_element_at(F.col("__fields"), pos)))
        kind = _TYPES[c]
        if kind == "long":
            v = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(T.LongType()))
        elif kind == "int":
            v = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(T.IntegerType()))
        elif kind == "money":
            v = F.when(raw.rlike(MONEY_PATTERN), raw.try_cast(MONEY))
        else:
            v = F.when(is_well_formed_day(raw), raw)
        values[c] = F.when(raw != "", v)
        oks[c] = (raw == "") | v.isNotNull()
    count_ok = F.size(F.col("__fields")) == len(PURCHASE_COLUMNS)
    field_problems = F.array_compact(
        F.array(*[F.when(~oks[c], F.lit(f"bad_{c}")) for c in PURCHASE_COLUMNS])
    )
    reason = (
        F.when(~F.col("header_ok"), F.lit("bad_header"))
        .when(~count_ok, F.lit("field_count"))
        .when(F.size(field_problems) > 0, F.array_join(field_problems, ","))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        *[F.when(F.col("header_ok") & count_ok, values[c]).alias(c) for c in PURCHASE_COLUMNS],
    )


def split_parsed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)``: typed purchase rows, and the other lines with their reason."""
    accepted = parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    return accepted, parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
