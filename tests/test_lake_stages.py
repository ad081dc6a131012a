"""Build every zone from small made-up tables and compare totals with plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tidewater.operators import catalog, insights, quality
from tidewater.plans import stages
from tidewater.schemas import CRM_CUSTOMERS, INVENTORY_PRODUCTS, POS_TRANSACTIONS
from tidewater.session import new_work_dir
from tidewater.sources.lake import Lake, catalog_records

DRAW = random.Random(11)
SHELVES = {"P1": "toys", "P2": "toys", "P3": "garden tools", "P4": None}
#: A third of the sales are of one product and one customer; some fields are missing.
SALES = [(i, DRAW.choice(["C1", "C1", "C2", "C3", None]), datetime(2025, 1, 1) + timedelta(hours=7 * i), DRAW.choice(["P1", "P1", "P2", "P3", "P4", "P9"]),
          DRAW.choice([None, 0.004, -3.5, 19.99, 20.0, 51.25]), DRAW.choice(["cash", "credit card", "voucher"]), "f.csv", datetime(2026, 1, 1)) for i in range(300)]


@pytest.fixture(scope="module")
def lake(spark):
    lake = Lake(spark, new_work_dir(spark, "stage-lake"))
    customers = [(f"C{i}", "Ann" if i else None, "Lee", f"c{i}@example.com", "2020-02-02", "UK") for i in range(4)]
    products = [(key, f"Thing {key}", shelf, 10.0, True) for key, shelf in SHELVES.items()]
    stages.ingest_raw_zone(lake, spark.createDataFrame(SALES, POS_TRANSACTIONS), spark.createDataFrame(customers, CRM_CUSTOMERS), spark.createDataFrame(products, INVENTORY_PRODUCTS))
    stages.process_zone_build(lake)
    stages.access_zone_build(lake)
    return lake


def test_published_totals(lake):
    tables = stages.read_access_tables(lake)
    by_month, by_product = defaultdict(Decimal), defaultdict(Decimal)
    for _, _, at, product, amount, *_ in SALES:
        by_product[product] += Decimal(str(amount or 0))
        if SHELVES.get(product):
            by_month[SHELVES[product].title(), f"{at:%Y-%m}"] += Decimal(str(amount or 0))
    assert {(r.product_category, r.month_year): r.total_sales for r in tables["sales_by_category"].collect()} == {k: float(v) for k, v in by_month.items()}
    assert {r.product_id: r.total_revenue for r in tables["product_performance"].collect()} == {k: float(v) for k, v in by_product.items()}


def test_governance_logs(lake):
    assert quality.quality_report(lake.quality_records()).count() > 0
    kinds = {(r.source_bucket, r.object_name): r.data_classification for r in catalog.metadata_catalog(catalog_records(lake)).collect()}
    assert len(kinds) == 11
    assert kinds["raw-ingestion-zone", stages.RAW_CUSTOMERS] == "confidential" and kinds["raw-ingestion-zone", stages.RAW_PRODUCTS] == "internal"


def test_trends_name_the_empty_category_apart(spark):
    sales = spark.createDataFrame([("2025-01", "", 1.0), ("2025-01", "(Blank)", 2.0), ("2025-02", "Toys", 3.0)], "month_year string, product_category string, total_sales double")
    first = insights.category_trends(sales).first()
    assert (first["(blank 2)"], first["(Blank)"], first["Toys"]) == (1.0, 2.0, 0.0)
