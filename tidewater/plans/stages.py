"""Zone stage jobs: ingest to raw, raw to process, process to access, governance and insights.

Each stage reads what the previous one stored, writes whole datasets
(overwriting), records one metadata record per write and logs one lineage
edge per real input.  Data is written before its governance records, and
logs are append-only, so a failed stage never leaves a record pointing at
data that was not written.  Quality checks run on the stored Parquet
datasets, reading only the checked columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import lookup
from tidewater.operators import access, catalog, insights, lineage, policy, process, quality
from tidewater.schemas import CRM_CUSTOMERS, INVENTORY_PRODUCTS, POS_TRANSACTIONS
from tidewater.sources.lake import (ACCESS_ZONE, METADATA_ZONE, PROCESS_ZONE, RAW_ZONE, SECURITY_ZONE,
                                    Lake)

RAW_TRANSACTIONS = "sales/transactions.csv"
RAW_CUSTOMERS = "crm/customers.csv"
RAW_PRODUCTS = "inventory/products.csv"
PROCESSED_TRANSACTIONS = "sales/transactions.parquet"
PROCESSED_CUSTOMERS = "crm/customers.parquet"
PROCESSED_PRODUCTS = "inventory/products.parquet"
TRANSACTION_PRODUCT_VIEW = "integrated/transaction_product_view.parquet"
SALES_BY_CATEGORY = "analytics/sales_by_category.parquet"
SALES_BY_CATEGORY_CSV = "analytics/sales_by_category.csv"
CUSTOMER_SUMMARY = "analytics/customer_summary.parquet"
PRODUCT_PERFORMANCE = "analytics/product_performance.parquet"

# What each stored dataset is made from.
SOURCES = {
    RAW_TRANSACTIONS: ["pos_transactions"], RAW_CUSTOMERS: ["crm_customers"], RAW_PRODUCTS: ["inventory_products"],
    PROCESSED_TRANSACTIONS: [RAW_TRANSACTIONS], PROCESSED_CUSTOMERS: [RAW_CUSTOMERS], PROCESSED_PRODUCTS: [RAW_PRODUCTS],
    TRANSACTION_PRODUCT_VIEW: [PROCESSED_TRANSACTIONS, PROCESSED_PRODUCTS],
    SALES_BY_CATEGORY: [TRANSACTION_PRODUCT_VIEW], SALES_BY_CATEGORY_CSV: [SALES_BY_CATEGORY],
    CUSTOMER_SUMMARY: [PROCESSED_TRANSACTIONS, PROCESSED_CUSTOMERS],
    PRODUCT_PERFORMANCE: [PROCESSED_TRANSACTIONS, PROCESSED_PRODUCTS],
}


def dataset_tags(name: str, df: DataFrame) -> dict:
    """Tags that follow from a dataset: its sources, the domain that owns it, and confidential if it holds addresses."""
    sources = ", ".join(SOURCES[name])
    return {"description": f"{name} made from {sources}", "source_system": sources, "data_owner": name.split("/")[0], "update_frequency": "every run",
            "data_classification": "confidential" if "email" in df.columns else "internal"}


def _written(spark: SparkSession, records: list[dict], with_format: bool = False) -> DataFrame:
    rows = [(r["source_bucket"], r["object_name"], r["format"], r["rows"]) for r in records]
    out = spark.createDataFrame(rows, "zone string, object_name string, format string, row_count bigint")
    return out if with_format else out.drop("format")


def ingest_raw_zone(lake: Lake, transactions: DataFrame, customers: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Write the three source tables to the raw zone as CSV datasets and confirm the listing.

    Returns (zone, object_name, format, row_count, listed).
    """
    records = [lake.write(df, RAW_ZONE, name, "csv", dataset_tags(name, df))
               for df, name in ((transactions, RAW_TRANSACTIONS), (customers, RAW_CUSTOMERS),
                                (products, RAW_PRODUCTS))]
    written = _written(lake.spark, records, with_format=True)
    found = listed_datasets(lake, RAW_ZONE)
    return (written.join(found, on="object_name", how="left")
            .select("zone", "object_name", "format", "row_count",
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def listed_datasets(lake: Lake, zone: str) -> DataFrame:
    """Distinct dataset folders (``domain/name.ext``) found by a file listing of a zone."""
    marker = f"/{zone}/"
    rel = F.substring_index(F.col("path"), marker, -1)
    name = F.regexp_extract(rel, r"^(.+?\.(csv|parquet))/", 1)
    return (lake.list_objects(zone).select(name.alias("object_name"))
            .where(F.col("object_name") != "").distinct().withColumn("listed", F.lit(True)))


def raw_prefix_report(lake: Lake, prefixes=("sales", "crm", "inventory")) -> DataFrame:
    """Files per expected raw-zone prefix; prefixes without files are reported as empty."""
    marker = f"/{RAW_ZONE}/"
    prefix = F.substring_index(F.substring_index(F.col("path"), marker, -1), "/", 1)
    counts = lake.list_objects(RAW_ZONE).groupBy(prefix.alias("prefix")).agg(
        F.count(F.lit(1)).alias("file_count"))
    wanted = lake.spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    return (wanted.join(counts, on="prefix", how="left")
            .select("prefix", F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"))
            .withColumn("is_empty", F.col("file_count") == 0))


def process_zone_build(lake: Lake) -> DataFrame:
    """Raw CSV to process Parquet: clean, store, validate, build the view and log lineage.

    Returns (zone, object_name, row_count) of the four stored datasets.
    """
    raw_tx = lake.read(RAW_ZONE, RAW_TRANSACTIONS, "csv", POS_TRANSACTIONS)
    raw_customers = lake.read(RAW_ZONE, RAW_CUSTOMERS, "csv", CRM_CUSTOMERS)
    raw_products = lake.read(RAW_ZONE, RAW_PRODUCTS, "csv", INVENTORY_PRODUCTS)
    outputs = [
        (process.standardize_transactions(raw_tx), PROCESSED_TRANSACTIONS),
        (process.enrich_customers(raw_customers), PROCESSED_CUSTOMERS),
        (process.standardize_products(raw_products), PROCESSED_PRODUCTS),
    ]
    records = [lake.write(df, PROCESS_ZONE, name, "parquet", dataset_tags(name, df)) for df, name in outputs]
    tx = lake.read(PROCESS_ZONE, PROCESSED_TRANSACTIONS, "parquet")
    products = lake.read(PROCESS_ZONE, PROCESSED_PRODUCTS, "parquet")
    stored = {"processed_transactions": tx,
              "processed_customers": lake.read(PROCESS_ZONE, PROCESSED_CUSTOMERS, "parquet"),
              "processed_products": products}
    lake.append_quality_runs(quality.validation_runs(stored))
    view = process.transaction_product_view(tx, products)
    records.append(lake.write(view, PROCESS_ZONE, TRANSACTION_PRODUCT_VIEW, "parquet",
                              dataset_tags(TRANSACTION_PRODUCT_VIEW, view)))
    lake.log_lineage([
        (RAW_ZONE, RAW_TRANSACTIONS, PROCESS_ZONE, PROCESSED_TRANSACTIONS, "Standardized transactions"),
        (RAW_ZONE, RAW_CUSTOMERS, PROCESS_ZONE, PROCESSED_CUSTOMERS, "Enriched customers"),
        (RAW_ZONE, RAW_PRODUCTS, PROCESS_ZONE, PROCESSED_PRODUCTS, "Standardized products"),
        (PROCESS_ZONE, PROCESSED_TRANSACTIONS, PROCESS_ZONE, TRANSACTION_PRODUCT_VIEW,
         "Joined transactions with products"),
        (PROCESS_ZONE, PROCESSED_PRODUCTS, PROCESS_ZONE, TRANSACTION_PRODUCT_VIEW,
         "Joined transactions with products"),
    ])
    return _written(lake.spark, records)


def access_zone_build(lake: Lake) -> DataFrame:
    """Process Parquet to the access zone: sales by category (Parquet and CSV), RFM summary
    and product performance.  Returns (zone, object_name, row_count) per written object."""
    tx = lake.read(PROCESS_ZONE, PROCESSED_TRANSACTIONS, "parquet")
    customers = lake.read(PROCESS_ZONE, PROCESSED_CUSTOMERS, "parquet")
    products = lake.read(PROCESS_ZONE, PROCESSED_PRODUCTS, "parquet")
    view = lake.read(PROCESS_ZONE, TRANSACTION_PRODUCT_VIEW, "parquet")
    def publish(df: DataFrame, name: str, kind: str = "parquet") -> dict:
        return lake.write(df, ACCESS_ZONE, name, kind, dataset_tags(name, df))

    records = [publish(access.sales_by_category(view), SALES_BY_CATEGORY)]
    stored_sales = lake.read(ACCESS_ZONE, SALES_BY_CATEGORY, "parquet")
    records += [publish(stored_sales.orderBy("month_year", "product_category"), SALES_BY_CATEGORY_CSV, "csv"),
                publish(access.customer_summary(tx, customers), CUSTOMER_SUMMARY),
                publish(access.product_performance(tx, products), PRODUCT_PERFORMANCE)]
    lake.log_lineage([
        (PROCESS_ZONE, TRANSACTION_PRODUCT_VIEW, ACCESS_ZONE, SALES_BY_CATEGORY,
         "Aggregated sales by category and month"),
        (ACCESS_ZONE, SALES_BY_CATEGORY, ACCESS_ZONE, SALES_BY_CATEGORY_CSV, "CSV copy of sales by category"),
        (PROCESS_ZONE, PROCESSED_TRANSACTIONS, ACCESS_ZONE, CUSTOMER_SUMMARY, "Customer summary with RFM scores"),
        (PROCESS_ZONE, PROCESSED_CUSTOMERS, ACCESS_ZONE, CUSTOMER_SUMMARY, "Customer summary with RFM scores"),
        (PROCESS_ZONE, PROCESSED_TRANSACTIONS, ACCESS_ZONE, PRODUCT_PERFORMANCE, "Product performance metrics"),
        (PROCESS_ZONE, PROCESSED_PRODUCTS, ACCESS_ZONE, PRODUCT_PERFORMANCE, "Product performance metrics"),
    ])
    return _written(lake.spark, records)


#: The stored dataset that each set of quality rules checks.
CHECKED = {"processed_transactions": PROCESSED_TRANSACTIONS, "processed_customers": PROCESSED_CUSTOMERS, "processed_products": PROCESSED_PRODUCTS}


def dataset_states(lake: Lake) -> DataFrame:
    """Each stored dataset with what the lake's own logs say of it.

    Returns (zone, object_name, row_count, metadata_records, raw_sources,
    checks_run, checks_failed); raw_sources counts the raw datasets that it
    derives from over any number of steps.
    """
    node = lambda side: F.struct(F.col(f"{side}_bucket").alias("bucket"), F.col(f"{side}_object").alias("object"))
    datasets = lake.metadata_records().groupBy(F.col("source_bucket").alias("zone"), "object_name").agg(
        F.max_by("rows", F.struct("uploaded_at", "record_id")).alias("row_count"), F.count("*").alias("metadata_records"))
    raw = datasets.where(F.col("zone") == RAW_ZONE).select(F.struct(F.col("zone").alias("bucket"), F.col("object_name").alias("object")).alias("node"),
                                                           F.col("object_name").alias("mark"))
    derived = lineage.reached(lake.lineage_records().select(node("source").alias("near"), node("target").alias("far")), raw)
    sources = derived.groupBy(F.col("node.bucket").alias("zone"), F.col("node.object").alias("object_name")).agg(F.count("*").alias("raw_sources"))
    results = quality.quality_report(lake.quality_records())
    checks = results.select(F.lit(PROCESS_ZONE).alias("zone"), lookup("dataset", CHECKED).alias("object_name"), "passed").groupBy("zone", "object_name").agg(
        F.count("*").alias("checks_run"), F.count_if(~F.col("passed")).alias("checks_failed"))
    return datasets.join(sources, ["zone", "object_name"], "left").join(checks, ["zone", "object_name"], "left").fillna(
        0, ["raw_sources", "checks_run", "checks_failed"])


def read_access_tables(lake: Lake) -> dict[str, DataFrame]:
    return {"sales_by_category": lake.read(ACCESS_ZONE, SALES_BY_CATEGORY, "parquet"),
            "customer_summary": lake.read(ACCESS_ZONE, CUSTOMER_SUMMARY, "parquet"),
            "product_performance": lake.read(ACCESS_ZONE, PRODUCT_PERFORMANCE, "parquet")}


def insights_outputs(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight analyses over the access tables, as DataFrames a caller can read or store."""
    summary = tables["customer_summary"]
    performance = tables["product_performance"]
    efficiency = insights.category_efficiency(performance)
    ltv = insights.segment_lifetime_value(summary)
    rfm = insights.rfm_segment_analysis(summary)
    return {
        "category_trends": insights.category_trends(tables["sales_by_category"]),
        "segment_analysis": insights.segment_analysis(summary),
        "top_products": insights.top_products(performance),
        "segment_lifetime_value": ltv,
        "category_efficiency": efficiency,
        "rfm_segment_analysis": rfm,
        "top_rfm_segments": insights.top_rfm_segments(rfm),
        "recommendations": insights.recommendations(efficiency, ltv),
    }


def insights_report(lake: Lake) -> DataFrame:
    """Row count of each analysis over the stored access tables, one row per output."""
    outputs = insights_outputs(read_access_tables(lake))
    rows = [(name, df.count()) for name, df in outputs.items()]
    return lake.spark.createDataFrame(rows, "output string, row_count bigint")


def governance_outputs(spark: SparkSession, metadata: DataFrame, edges: DataFrame,
                       runs: DataFrame, target_bucket: str = ACCESS_ZONE,
                       target_object: str = "analytics/customer_summary_000_00000.parquet"
                       ) -> dict[str, DataFrame]:
    """Catalog, lineage trace, quality reports and the policy tables."""
    report = quality.quality_report(runs)
    return {
        "metadata_catalog": catalog.metadata_catalog(metadata),
        "lineage_trace": lineage.lineage_trace(lineage.current_edges(edges), target_bucket, target_object),
        "quality_report": report,
        "quality_pass_rate": quality.quality_pass_rate(report),
        "failed_checks": quality.failed_checks(report),
        "policy_zones": policy.governed_zones(policy.policy_zones(spark), metadata),
        "policy_grants": policy.policy_grants(spark),
        "policy_classifications": policy.policy_classifications(spark),
        "policy_role_members": policy.policy_role_members(spark),
    }


POLICY_DOCUMENT = "policies/data_lake_security_policy.json"


def store_policy_document(lake: Lake) -> str:
    """Write the declared security policy, as one JSON document, to the security zone."""
    target = lake.path(SECURITY_ZONE, POLICY_DOCUMENT)
    doc = lake.spark.createDataFrame([(json.dumps(policy.SECURITY_POLICY, sort_keys=True),)], "value string")
    doc.coalesce(1).write.mode("overwrite").text(target)
    return target


def governance_report(lake: Lake, metadata: DataFrame, edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Store the nine governance tables and the policy document; one row per output table.

    Policy tables and the policy document go to the security zone, the rest
    to the metadata zone.
    """
    store_policy_document(lake)
    rows = []
    for name, df in governance_outputs(lake.spark, metadata, edges, runs).items():
        zone = SECURITY_ZONE if name.startswith("policy_") else METADATA_ZONE
        record = lake.write(df, zone, f"reports/{name}.parquet", "parquet", {"description": name})
        rows.append((name, record["rows"]))
    return lake.spark.createDataFrame(rows, "output string, row_count bigint")


CUSTOMER_SUMMARY_MASKED = "analytics/customer_summary_masked.parquet"


def publish_masked_customer_summary(lake: Lake) -> DataFrame:
    """Publish the customer summary with confidential fields masked; returns the stored rows."""
    tx = lake.read(PROCESS_ZONE, PROCESSED_TRANSACTIONS, "parquet")
    customers = lake.read(PROCESS_ZONE, PROCESSED_CUSTOMERS, "parquet")
    masked = policy.mask_columns(access.customer_summary(tx, customers), "confidential")
    lake.write(masked, ACCESS_ZONE, CUSTOMER_SUMMARY_MASKED, "parquet",
               dict(dataset_tags(CUSTOMER_SUMMARY, masked), data_classification="internal",
                    description="Customer summary with confidential fields masked"))
    lake.log_lineage([
        (PROCESS_ZONE, PROCESSED_TRANSACTIONS, ACCESS_ZONE, CUSTOMER_SUMMARY_MASKED,
         "Masked customer summary"),
        (PROCESS_ZONE, PROCESSED_CUSTOMERS, ACCESS_ZONE, CUSTOMER_SUMMARY_MASKED, "Masked customer summary"),
    ])
    return lake.read(ACCESS_ZONE, CUSTOMER_SUMMARY_MASKED, "parquet")


# Reference SQL (DuckDB dialect) over the source tables for the stage job summaries.
INGEST_RAW_ZONE_SQL = """
SELECT 'raw-ingestion-zone' AS zone, 'sales/transactions.csv' AS object_name, 'csv' AS format,
       count(*) AS row_count, true AS listed FROM pos_transactions
UNION ALL SELECT 'raw-ingestion-zone', 'crm/customers.csv', 'csv', count(*), true FROM crm_customers
UNION ALL SELECT 'raw-ingestion-zone', 'inventory/products.csv', 'csv', count(*), true FROM inventory_products
"""

PROCESS_ZONE_BUILD_SQL = f"""
SELECT 'process-zone' AS zone, 'sales/transactions.parquet' AS object_name, count(*) AS row_count
  FROM pos_transactions
UNION ALL SELECT 'process-zone', 'crm/customers.parquet', count(*) FROM crm_customers
UNION ALL SELECT 'process-zone', 'inventory/products.parquet', count(*) FROM inventory_products
UNION ALL SELECT 'process-zone', 'integrated/transaction_product_view.parquet', count(*)
  FROM ({process.TRANSACTION_PRODUCT_VIEW_SQL})
"""

ACCESS_ZONE_BUILD_SQL = f"""
SELECT 'access-zone' AS zone, 'analytics/sales_by_category.parquet' AS object_name, count(*) AS row_count
  FROM ({access.SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'access-zone', 'analytics/sales_by_category.csv', count(*) FROM ({access.SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'access-zone', 'analytics/customer_summary.parquet', count(*) FROM ({access.CUSTOMER_SUMMARY_SQL})
UNION ALL SELECT 'access-zone', 'analytics/product_performance.parquet', count(*)
  FROM ({access.PRODUCT_PERFORMANCE_SQL})
"""

INSIGHTS_REPORT_SQL = f"""
SELECT 'category_trends' AS output, count(DISTINCT month_year) AS row_count FROM ({access.SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'segment_analysis', count(*) FROM ({insights.SEGMENT_ANALYSIS_SQL})
UNION ALL SELECT 'top_products', count(*) FROM ({insights.TOP_PRODUCTS_SQL})
UNION ALL SELECT 'segment_lifetime_value', count(*) FROM ({insights.SEGMENT_LIFETIME_VALUE_SQL})
UNION ALL SELECT 'category_efficiency', count(*) FROM ({insights.CATEGORY_EFFICIENCY_SQL})
UNION ALL SELECT 'rfm_segment_analysis', count(*) FROM ({insights.RFM_SEGMENT_ANALYSIS_SQL})
UNION ALL SELECT 'top_rfm_segments', count(*) FROM ({insights.TOP_RFM_SEGMENTS_SQL})
UNION ALL SELECT 'recommendations', count(*) FROM ({insights.RECOMMENDATIONS_SQL})
"""

GOVERNANCE_REPORT_SQL = f"""
SELECT 'metadata_catalog' AS output, count(*) AS row_count FROM ({catalog.METADATA_CATALOG_SQL})
UNION ALL SELECT 'lineage_trace', count(*) FROM ({lineage.LINEAGE_TRACE_SQL})
UNION ALL SELECT 'quality_report', count(*) FROM ({quality.QUALITY_REPORT_SQL})
UNION ALL SELECT 'quality_pass_rate', count(*) FROM ({quality.QUALITY_PASS_RATE_SQL})
UNION ALL SELECT 'failed_checks', count(*) FROM ({quality.FAILED_CHECKS_SQL})
UNION ALL SELECT 'policy_zones', count(*) FROM ({policy.POLICY_ZONES_SQL})
UNION ALL SELECT 'policy_grants', count(*) FROM ({policy.POLICY_GRANTS_SQL})
UNION ALL SELECT 'policy_classifications', count(*) FROM ({policy.POLICY_CLASSIFICATIONS_SQL})
UNION ALL SELECT 'policy_role_members', count(*) FROM ({policy.POLICY_ROLE_MEMBERS_SQL})
"""
