"""Day functions, label normal forms and the partner CSV line parser on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.functions import day_key, is_well_formed_day, label_normal_form, utc_timestamp_text
from salesmart.schemas import PURCHASE_CSV_LINES
from salesmart.sources.csv_lines import parse_purchase_lines, split_parsed_lines

DAYS = [
    ("2023-05-01", True),
    ("2024-02-29", True),
    ("2023-02-29", False),
    ("2023-02-30", False),
    ("2023/05/01", False),
    ("01-05-2023", False),
    (" 2023-05-01", False),
    ("2023-05-01 ", False),
    ("2023-5-1", False),
    ("", False),
    ("2023-05-01T00:00:00", False),
    ("２０２３-05-01", False),
    (None, False),
]


def test_well_formed_day(spark):
    df = spark.createDataFrame([(d,) for d, _ in DAYS], "d string")
    got = dict(df.select("d", is_well_formed_day("d").alias("ok")).collect())
    assert got == dict(DAYS)


def test_utc_day_key_and_text_ignore_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 15, 23, 30, 5, 123456, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.createDataFrame([(ts,)], "t timestamp").select(
            day_key("t").alias("k"), utc_timestamp_text("t").alias("s")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.k == "2024-03-15"
    assert row.s == "2024-03-15 23:30:05.123456"


def test_label_normal_form(spark):
    labels = ["Toys", " toys", "TOYS  ", "Pet  Supplies", "pet supplies", "Électroménager", "\tGames\n"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r[0] for r in df.select(label_normal_form("l")).collect()]
    assert got == ["toys", "toys", "toys", "pet supplies", "pet supplies", "électroménager", "games"]


# Made-up partner export lines: CRLF endings, a repeated header, blank and junk
# lines, an extra field, unparsable values and a file with a broken header.
HEADER = "purchase_id,purchase_date,user_id,product_id,unit_price,quantity,total_revenue"
SHUFFLED = "user_id,product_id,purchase_date,unit_price,purchase_id,total_revenue,quantity"
LINES = [
    ("a/2023-01-02/f1.csv", 1, HEADER + "\r"),
    ("a/2023-01-02/f1.csv", 2, "1,2023-01-02,7,100,75,2,150.0\r"),
    ("a/2023-01-02/f1.csv", 3, "\r"),
    ("a/2023-01-02/f1.csv", 4, HEADER + "\r"),
    ("a/2023-01-02/f1.csv", 5, "2,2023-01-02,,101,19.99,1,19.99\r"),
    ("a/2023-01-02/f1.csv", 6, "3,2023-01-02,7,100,$19.99,1,19.99\r"),
    ("a/2023-01-02/f1.csv", 7, "4,2023-01-02,7,100,12,50,1,12.50\r"),
    ("a/2023-01-02/f1.csv", 8, "5,2023-02-30,7,100,1.00,1,1.00\r"),
    ("a/2023-01-02/f1.csv", 9, "6,2023-01-02,7,100,NaN,two,1.00\r"),
    ("a/2023-01-02/f1.csv", 10, "#EOF\r"),
    ("a/2023-01-03/f2.csv", 1, SHUFFLED),
    ("a/2023-01-03/f2.csv", 2, " 8 ,101,2023-01-03,3.5,7,7.00,2"),
    ("a/2023-01-03/f2.csv", 3, ",,,,,,"),
    ("a/2023-01-04/f3.csv", 1, "purchase_id;purchase_date;user_id"),
    ("a/2023-01-04/f3.csv", 2, "9,2023-01-04,7,100,1.00,1,1.00"),
]


def test_parse_purchase_lines(spark):
    lines = spark.createDataFrame(LINES, PURCHASE_CSV_LINES)
    accepted, quarantined = split_parsed_lines(parse_purchase_lines(lines))
    got = {(r.file_name[-6:], r.line_no): tuple(r)[2:] for r in accepted.collect()}
    assert got == {
        ("f1.csv", 2): (1, "2023-01-02", 7, 100, Decimal("75.00"), 2, Decimal("150.00")),
        ("f1.csv", 5): (2, "2023-01-02", None, 101, Decimal("19.99"), 1, Decimal("19.99")),
        ("f2.csv", 2): (7, "2023-01-03", 8, 101, Decimal("3.50"), 2, Decimal("7.00")),
        ("f2.csv", 3): (None, None, None, None, None, None, None),
    }
    reasons = {(r.file_name[-6:], r.line_no): r.reason for r in quarantined.collect()}
    assert reasons[("f1.csv", 6)] == "bad_unit_price"
    assert reasons[("f1.csv", 7)] == "field_count"
    assert reasons[("f1.csv", 8)] == "bad_purchase_date"
    assert reasons[("f1.csv", 9)] == "bad_unit_price,bad_quantity"
    assert reasons[("f1.csv", 10)] == "field_count"
    assert reasons[("f3.csv", 1)] == "bad_header"
    assert reasons[("f3.csv", 2)] == "bad_header"
    assert ("f1.csv", 3) not in reasons and ("f1.csv", 4) not in reasons


def test_every_line_of_a_file_with_a_bad_header_is_quarantined(spark):
    # Made-up file: the header is repeated, one line is blank and one ends in two carriage returns.
    texts = ["id,day", "id,day", "", "1,2023-01-02\r\r"]
    lines = spark.createDataFrame([("bad.csv", i + 1, t) for i, t in enumerate(texts)], PURCHASE_CSV_LINES)
    accepted, quarantined = split_parsed_lines(parse_purchase_lines(lines))
    assert accepted.count() == 0
    assert sorted((r.line_no, r.line) for r in quarantined.collect()) == [(i + 1, t) for i, t in enumerate(texts)]


def test_only_one_carriage_return_is_removed(spark):
    from salesmart.operators.quality import csv_header_report

    lines = spark.createDataFrame([("f.csv", 1, HEADER + "\r\r"), ("g.csv", 1, HEADER + "\r")], PURCHASE_CSV_LINES)
    found = {r[0]: str(r) for r in csv_header_report(lines).collect()}
    assert "\\r" in found["f.csv"] and "\\r" not in found["g.csv"]


@pytest.mark.parametrize("value,ok", [("75", True), ("150.0", True), ("19.99", True), ("1.999", False), ("1e3", False)])
def test_money_values(spark, value, ok):
    lines = spark.createDataFrame(
        [("f.csv", 1, HEADER), ("f.csv", 2, f"1,2023-01-02,7,100,{value},1,1.00")], PURCHASE_CSV_LINES
    )
    accepted, _ = split_parsed_lines(parse_purchase_lines(lines))
    assert (accepted.count() == 1) == ok


def test_no_python_udf_in_report_plans(spark, data_dir):
    from salesmart.plans import reports

    folder = f"{data_dir}/sf0.001"
    for fn in (reports.daily_revenue_by_category, reports.validate_purchases, reports.enrich_as_of_product_version):
        plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_day_filter_reaches_the_scan(spark, data_dir):
    from salesmart.plans import reports

    df = reports.filter_purchases_day(spark, f"{data_dir}/sf0.001").select("purchase_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(purchase_date,2024-03-15)" in plan
    assert "ReadSchema: struct<purchase_id:bigint,purchase_date:string>" in plan


def test_category_sum_is_partial_then_final(spark, data_dir):
    from salesmart.plans import reports

    plan = reports.category_revenue(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
