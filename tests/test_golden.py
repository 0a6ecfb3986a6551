"""A three-day run over a small CSV sample, checked against totals worked out by hand."""

from __future__ import annotations

import os
import tempfile

from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import PRODUCTS, PURCHASES
from salesmart.sources.csv_files import read_csv

# Made-up sales of a garden shop over one week of May.
PURCHASES_CSV = """purchase_id,purchase_date,user_id,product_id,unit_price,quantity,total_revenue
8101,2022-05-02,61,31,12.5,4,50.0
8102,2022-05-02,62,34,18,1,18
8103,2022-05-04,61,33,6.25,2,12.5
8104,2022-05-04,,31,12.5,1,12.5
8105,2022-05-04,64,39,9,1,9
8106,2022-05-07,65,34,18,3,49.5
"""
PRODUCTS_CSV = """product_id,product_name,product_category
31,Rose bush,Plants
33,Basil pot,Plants
34,Hand rake,Tools
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_three_daily_runs_match_hand_totals(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    purchases = read_csv(spark, _write(folder, "purchases", PURCHASES_CSV), schema=PURCHASES)
    products = read_csv(spark, _write(folder, "products", PRODUCTS_CSV), schema=PRODUCTS)
    wh = Warehouse.fresh(spark, "golden")
    expected = {
        "2022-05-02": (2, {"Plants": 50.0, "Tools": 18.0}),
        "2022-05-04": (5, {"Plants": 75.0, "Tools": 18.0, None: 9.0}),
        "2022-05-07": (6, {"Plants": 75.0, "Tools": 67.5, None: 9.0}),
    }
    for day, (rows, mart) in expected.items():
        pipeline.run_day(wh, purchases, products, day)
        assert wh.read(pipeline.HISTORY).count() == rows
        assert {r[0]: float(r[1]) for r in wh.read(pipeline.MART).collect()} == mart
    assert wh.read("stg_purchases").count() == 1
    assert wh.read("stg_products").count() == 3
