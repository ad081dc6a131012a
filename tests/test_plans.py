"""Plan checks: no Python evaluation, pruned scans and pushed filters."""

import contextlib
import io
import re

import pytest

from tidewater.plans import jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas"]

PURE_JOBS = ["standardize_transactions", "current_transactions", "enrich_customers", "standardize_products",
             "transaction_product_view", "sales_by_category", "approx_sales_by_category", "late_arrivals",
             "customer_summary", "product_performance", "zone_inventory", "check_no_nulls", "check_unique",
             "check_foreign_keys", "quality_report", "quality_pass_rate", "failed_checks", "metadata_catalog",
             "retention_expiry", "lineage_current_edges", "lineage_trace", "segment_analysis",
             "segment_lifetime_value", "category_efficiency", "rfm_segment_analysis", "top_products",
             "top_rfm_segments", "recommendations", "access_audit", "mask_customer_columns",
             "transaction_csv_scan", "crm_csv_scan", "governance_json_records", "category_trends"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [node for node in PYTHON_NODES if node in text]


def scan_schemas(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [re.search(r"ReadSchema: (.*)", b).group(1) for b in blocks
            if f"{table}.parquet" in b and "ReadSchema" in b]


def test_sales_by_category_prunes_and_pushes_down(spark, sf001):
    text = plan_text(jobs.sales_by_category(spark, sf001))
    (schema,) = scan_schemas(text, "pos_transactions")
    for unused in ("customer_id", "payment_method", "source_file", "loaded_at"):
        assert unused not in schema
    assert "IsNotNull(transaction_date)" in text and "IsNotNull(product_id)" in text


def test_uniqueness_check_reads_only_checked_columns(spark, sf001):
    text = plan_text(jobs.check_unique(spark, sf001))
    assert "struct<transaction_id:bigint>" in scan_schemas(text, "pos_transactions")
