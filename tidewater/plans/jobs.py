"""One job per report: each takes a session and the folder of source tables.

These are the entry points a scheduler calls.  Each reads the source
tables it needs (declared schemas, pruned columns), runs the operators and
returns a DataFrame; no data is collected to the driver.  Jobs whose work
includes storing a table (landing, manifests, quality runs, stages, SQL
tables) return what they stored.  They write into the lake at ``lake_root``,
which lasts from call to call, so its logs gain history and a stage or SQL
query works on what earlier calls stored there.  Without it they start a new
lake under the session's shared folder and first build what they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import ntz_literal
from tidewater.operators import access, catalog, customers, forecasts, insights, lineage, policy, process, profiles, quality
from tidewater.plans import refresh, role_views as views, sql, stages
from tidewater.schemas import CRM_CSV_COLUMNS, TRANSACTION_CSV_COLUMNS
from tidewater.session import new_work_dir
from tidewater.sources import blocks, discovery, landing, text_records, xml_feeds
from tidewater.sources.lake import ACCESS_ZONE, METADATA_ZONE, PROCESS_ZONE, RAW_ZONE, Lake
from tidewater.sources.tables import read_source


def _lake(spark: SparkSession, lake_root: str | None) -> Lake:
    return Lake(spark, lake_root or new_work_dir(spark, "lake"))


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return process.standardize_transactions(read_source(spark, tables_dir, "pos_transactions"))


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return process.enrich_customers(read_source(spark, tables_dir, "crm_customers"))


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return process.standardize_products(read_source(spark, tables_dir, "inventory_products"))


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return process.transaction_product_view(_tx(spark, tables_dir), _products(spark, tables_dir))


def standardize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned till transactions."""
    return _tx(spark, tables_dir)


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transactions with re-sends collapsed and corrections applied (latest delivery wins)."""
    return process.current_transactions(_tx(spark, tables_dir))


def enrich_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned CRM customers with tenure, segment and region."""
    return _customers(spark, tables_dir)


def standardize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalogue records with price tier and availability."""
    return _products(spark, tables_dir)


def transaction_product_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions joined to their product's attributes."""
    return _view(spark, tables_dir)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per product category."""
    return access.sales_by_category(_view(spark, tables_dir))


def approx_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per category with a sketch-based distinct transaction count."""
    return access.approx_sales_by_category(_view(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month, how many transactions landed late and how late."""
    return access.late_arrivals(_tx(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer RFM summary."""
    return access.customer_summary(_tx(spark, tables_dir), _customers(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product performance with rank and share in category."""
    return access.product_performance(_tx(spark, tables_dir), _products(spark, tables_dir))


# -- analyses over the access tables -------------------------------------------------

def _summary(spark, tables_dir):
    return access.customer_summary(_tx(spark, tables_dir), _customers(spark, tables_dir))


def _performance(spark, tables_dir):
    return access.product_performance(_tx(spark, tables_dir), _products(spark, tables_dir))


def category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month x category pivot of total sales."""
    return insights.category_trends(sales_by_category(spark, tables_dir))


def segment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure segment report over the customer summary."""
    return insights.segment_analysis(_summary(spark, tables_dir))


def segment_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lifetime value per tenure segment."""
    return insights.segment_lifetime_value(_summary(spark, tables_dir))


def category_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per product by category."""
    return insights.category_efficiency(_performance(spark, tables_dir))


def rfm_segment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, revenue and shares per RFM segment."""
    return insights.rfm_segment_analysis(_summary(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products with the most revenue."""
    return insights.top_products(_performance(spark, tables_dir))


def top_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five RFM segments with the most revenue."""
    return insights.top_rfm_segments(insights.rfm_segment_analysis(_summary(spark, tables_dir)))


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top category, most valuable segment and most efficient category."""
    efficiency = insights.category_efficiency(_performance(spark, tables_dir))
    ltv = insights.segment_lifetime_value(_summary(spark, tables_dir))
    return insights.recommendations(efficiency, ltv)


# -- data quality ----------------------------------------------------------------------

def _processed_tables(spark, tables_dir):
    return {"processed_transactions": _tx(spark, tables_dir),
            "processed_customers": _customers(spark, tables_dir),
            "processed_products": _products(spark, tables_dir)}


def check_no_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null checks of the processed tables."""
    return quality.check_no_nulls(_processed_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness checks of the processed tables."""
    return quality.check_unique(_processed_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose customer or product has no CRM or catalogue record."""
    return quality.check_foreign_keys(_processed_tables(spark, tables_dir))


def unmapped_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment spellings and countries that the cleaning rules cannot map, with row counts."""
    return quality.unmapped_values(read_source(spark, tables_dir, "pos_transactions"),
                                   read_source(spark, tables_dir, "crm_customers"))


def validate_quality(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Validate the processed tables and append one run record each to the lake's quality log."""
    lake = _lake(spark, lake_root)
    stored = lake.append_quality_runs(quality.validation_runs(_processed_tables(spark, tables_dir)))
    return stored.select("dataset", "run_at", "row_count", "checks")


# -- customers ---------------------------------------------------------------------------
def customer_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current CRM record per customer id."""
    return customers.current_customers(read_source(spark, tables_dir, "crm_exports"))


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped by shared e-mail addresses."""
    return customers.identity_groups(read_source(spark, tables_dir, "crm_customers"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return customers.retention(read_source(spark, tables_dir, "pos_transactions"))


def regional_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per region where the customer lived at the time."""
    return customers.regional_sales_history(_tx(spark, tables_dir), read_source(spark, tables_dir, "crm_exports"))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers buy on the same day, with the lift of each pair."""
    return forecasts.product_affinity(read_source(spark, tables_dir, "pos_transactions"))


def category_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of monthly sales per category, with a backtest."""
    return forecasts.category_sales_forecast(sales_by_category(spark, tables_dir))


def classification_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets labelled less strictly than data they derive from."""
    return catalog.classification_gaps(metadata_catalog(spark, tables_dir), lineage_current_edges(spark, tables_dir))


def _report(spark, tables_dir):
    return quality.quality_report(read_source(spark, tables_dir, "quality_runs"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened quality-run history."""
    return _report(spark, tables_dir)


def quality_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate per dataset and check type."""
    return quality.quality_pass_rate(_report(spark, tables_dir))


def failed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed checks of the run history."""
    return quality.failed_checks(_report(spark, tables_dir))


def check_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken stretches of failures of each quality check, and when it passed again."""
    return quality.check_outages(_report(spark, tables_dir))


def period_quality(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[date, date]] | None = None, lake_root: str | None = None) -> DataFrame:
    """Quality of the transactions delivered in periods, from daily summaries that are stored first."""
    lake = _lake(spark, lake_root)
    profiles.store_summaries(lake, _tx(spark, tables_dir), f"all-{uuid.uuid4().hex}")
    return profiles.period_quality(profiles.stored_summaries(lake), periods)


# -- catalog, lineage and policy ------------------------------------------------------------

def metadata_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current metadata record per dataset."""
    return catalog.metadata_catalog(read_source(spark, tables_dir, "metadata_records"))


def retention_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued datasets past their zone's retention."""
    return catalog.retention_expiry(metadata_catalog(spark, tables_dir), policy.policy_zones(spark))


def retention_delete_order(spark: SparkSession, tables_dir: str, as_of: datetime = catalog.RETENTION_AS_OF) -> DataFrame:
    """Expired datasets that no live dataset derives from, in an order that is safe to delete them in."""
    expiry = catalog.retention_expiry(metadata_catalog(spark, tables_dir), policy.policy_zones(spark), as_of)
    return catalog.retention_delete_order(expiry, lineage_current_edges(spark, tables_dir))


def lineage_current_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lineage edges."""
    return lineage.current_edges(read_source(spark, tables_dir, "lineage_edges"))


def lineage_trace(spark: SparkSession, tables_dir: str, target_bucket: str = "access-zone",
                  target_object: str = "analytics/customer_summary_000_00000.parquet") -> DataFrame:
    """Upstream edges of a dataset with their distance."""
    return lineage.lineage_trace(lineage_current_edges(spark, tables_dir), target_bucket, target_object)


def lineage_impact(spark: SparkSession, tables_dir: str, source_bucket: str = "raw-ingestion-zone",
                   source_object: str = "sales/transactions_000_00000.csv") -> DataFrame:
    """Downstream edges of a dataset with their distance."""
    return lineage.lineage_impact(lineage_current_edges(spark, tables_dir), source_bucket, source_object)


def _governed(spark, tables_dir, name, build):
    """A policy table; the governed source table is checked to be readable first."""
    read_source(spark, tables_dir, name).schema
    return build(spark)


def policy_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy per zone, with the number of catalogued datasets it governs."""
    return policy.governed_zones(policy.policy_zones(spark), read_source(spark, tables_dir, "metadata_records"))


def policy_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy grants."""
    return _governed(spark, tables_dir, "access_requests", policy.policy_grants)


def policy_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy classification levels."""
    return _governed(spark, tables_dir, "metadata_records", policy.policy_classifications)


def policy_role_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy role membership."""
    return _governed(spark, tables_dir, "access_requests", policy.policy_role_members)


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access requests labelled allowed or denied."""
    return policy.access_audit(read_source(spark, tables_dir, "access_requests"),
                               policy.policy_grants(spark), policy.policy_role_members(spark))


def mask_customer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched customers with confidential fields masked."""
    return policy.mask_columns(_customers(spark, tables_dir), "confidential")


# -- landed files ------------------------------------------------------------------------------

def _landed(spark, tables_dir):
    return read_source(spark, tables_dir, "landing_files")


def raw_file_landing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current landed files stored unchanged as a raw-zone Parquet table."""
    lake = _lake(spark, lake_root)
    target = lake.path(RAW_ZONE, "landing/files.parquet")
    landing.raw_file_landing(_landed(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes per zone and prefix, with empty expected prefixes."""
    return landing.zone_inventory(_landed(spark, tables_dir))


def file_fingerprint_manifest(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """SHA-256 manifest of current files, stored as a governance table."""
    lake = _lake(spark, lake_root)
    target = lake.path(METADATA_ZONE, "file_manifest")
    landing.file_fingerprint_manifest(_landed(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def file_block_hashes(spark: SparkSession, tables_dir: str, block_bytes: int = blocks.BLOCK_BYTES, lake_root: str | None = None) -> DataFrame:
    """Every version of every landed file with the blocks that changed; block hashes are stored as a governance table."""
    target = _lake(spark, lake_root).path(METADATA_ZONE, "file_blocks")
    blocks.file_versions(_landed(spark, tables_dir), block_bytes).write.mode("overwrite").parquet(target)
    return blocks.changed_blocks(spark.read.parquet(target))


def xml_feed_scan(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Typed rows of landed partner feeds; torn feeds and unreadable rows are stored as quarantine."""
    files = landing.files_under(landing.current_files(_landed(spark, tables_dir)), "/lake/raw-ingestion-zone/partner/", ".xml")
    target = _lake(spark, lake_root).path(RAW_ZONE, "parsed/partner")
    status = F.when(F.col("accepted"), "accepted").otherwise("quarantine")
    xml_feeds.checked_rows(files).withColumn("status", status).drop("accepted").write.mode("overwrite").partitionBy("status").parquet(target)
    return spark.read.parquet(target).where("status = 'accepted'").select("source_path", "position", "id", "amount")


def _checked_scan(spark, tables_dir, lake_root, prefix, checker, columns, label):
    """Parse landed CSV once, store accepted rows and quarantine together, return the rows."""
    lake = _lake(spark, lake_root)
    files = landing.files_under(landing.current_files(_landed(spark, tables_dir)), prefix, ".csv")
    target = lake.path(RAW_ZONE, f"parsed/{label}")
    status = F.when(F.col("accepted"), "accepted").otherwise("quarantine")
    checker(files).withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(target)
    stored = spark.read.parquet(target)
    return stored.where(F.col("status") == "accepted").select("source_path", *columns)


def transaction_csv_scan(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Typed rows of landed till CSV batches; malformed records are stored as quarantine."""
    return _checked_scan(spark, tables_dir, lake_root, "/lake/raw-ingestion-zone/sales/", text_records.checked_transaction_csv,
                         TRANSACTION_CSV_COLUMNS, "sales")


def crm_csv_scan(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Text rows of landed CRM CSV exports; malformed records are stored as quarantine."""
    return _checked_scan(spark, tables_dir, lake_root, "/lake/raw-ingestion-zone/crm/", text_records.checked_crm_csv,
                         CRM_CSV_COLUMNS, "crm")


def csv_dataset_discovery(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Datasets, columns and types of landed CSV files of any layout; each dataset is stored as a typed table."""
    files = landing.files_under(landing.current_files(_landed(spark, tables_dir)), "/lake/raw-ingestion-zone/", ".csv")
    return discovery.discover_csv(_lake(spark, lake_root), files).drop("dataset")


def governance_json_records(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Landed JSON-lines metadata records; skipped lines are counted per file and stored."""
    lake = _lake(spark, lake_root)
    files = landing.files_under(landing.current_files(_landed(spark, tables_dir)),
                                "/lake/govern-zone-metadata/", ".json")
    records, skipped = text_records.scan_metadata_json(files)
    skipped.write.mode("overwrite").parquet(lake.path(METADATA_ZONE, "reports/metadata_json_skipped_lines"))
    return records


# -- zone stages --------------------------------------------------------------------------------

def _sources(spark, tables_dir):
    return (read_source(spark, tables_dir, "pos_transactions"),
            read_source(spark, tables_dir, "crm_customers"),
            read_source(spark, tables_dir, "inventory_products"))


def _ingested_lake(spark, tables_dir, lake_root):
    lake = _lake(spark, lake_root)
    return lake, stages.ingest_raw_zone(lake, *_sources(spark, tables_dir))


def _processed_lake(spark, tables_dir):
    lake, _ = _ingested_lake(spark, tables_dir, None)
    return lake, stages.process_zone_build(lake)


def _published_lake(spark, tables_dir):
    lake, _ = _processed_lake(spark, tables_dir)
    return lake, stages.access_zone_build(lake)


def ingest_raw_zone(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the three source tables in the raw zone as tagged CSV datasets."""
    lake, ingest = _ingested_lake(spark, tables_dir, lake_root)
    stages.raw_prefix_report(lake).write.mode("overwrite").parquet(
        lake.path(METADATA_ZONE, "reports/raw_prefix_listing.parquet"))
    return ingest


def dataset_metadata_capture(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Metadata records captured while the raw datasets were written."""
    lake, _ = _ingested_lake(spark, tables_dir, lake_root)
    return lake.metadata_records().select(
        "source_bucket", "object_name", "uploaded_at", "format", "rows", "columns", "column_types", "tags")


def process_zone_build(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build the process zone from the raw zone; a new lake is ingested first."""
    return stages.process_zone_build(Lake(spark, lake_root)) if lake_root else _processed_lake(spark, tables_dir)[1]


def access_zone_build(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the access zone from the process zone; a new lake is ingested and processed first."""
    return stages.access_zone_build(Lake(spark, lake_root)) if lake_root else _published_lake(spark, tables_dir)[1]


def lake_rebuild_and_govern(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run all zones twice over one lake, then report each dataset's state from the lake's own logs."""
    lake = _lake(spark, lake_root)
    for _ in range(2):
        stages.ingest_raw_zone(lake, *_sources(spark, tables_dir))
        stages.process_zone_build(lake)
        stages.access_zone_build(lake)
    return stages.dataset_states(lake)


MONTHLY_CUTOFF = datetime(2026, 9, 1)


def monthly_lake_refresh(spark: SparkSession, tables_dir: str, cutoff: datetime = MONTHLY_CUTOFF, lake_root: str | None = None) -> DataFrame:
    """Load the transactions that landed before a time, then all later ones, which rewrite only the months they touch."""
    lake, products = _lake(spark, lake_root), read_source(spark, tables_dir, "inventory_products")
    landed = read_source(spark, tables_dir, "pos_transactions")
    refresh.refresh_months(lake, landed.where(F.col("loaded_at") < ntz_literal(cutoff)), products, f"before-{cutoff:%Y%m%dT%H%M%S}")
    touched = refresh.refresh_months(lake, landed.where(F.col("loaded_at") >= ntz_literal(cutoff)), products, f"from-{cutoff:%Y%m%dT%H%M%S}", since=cutoff)
    return refresh.month_states(lake, touched)


def insights_report(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Row counts of the eight analyses over the access zone; a new lake stores just its three tables."""
    return stages.insights_report(_stored_lake(spark, tables_dir, lake_root, ACCESS_OBJECTS))


def governance_report(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store the governance tables built from the metadata, lineage and quality logs."""
    lake = _lake(spark, lake_root)
    return stages.governance_report(lake, read_source(spark, tables_dir, "metadata_records"),
                                    read_source(spark, tables_dir, "lineage_edges"),
                                    read_source(spark, tables_dir, "quality_runs"))


def publish_masked_customer_summary(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the customer summary with confidential fields masked to the access zone."""
    objects = [TRANSACTIONS, CUSTOMERS]
    return stages.publish_masked_customer_summary(_stored_lake(spark, tables_dir, lake_root, objects))


# -- SQL over the zones -------------------------------------------------------------------------

TRANSACTIONS = (PROCESS_ZONE, stages.PROCESSED_TRANSACTIONS)
CUSTOMERS = (PROCESS_ZONE, stages.PROCESSED_CUSTOMERS)
PRODUCTS = (PROCESS_ZONE, stages.PROCESSED_PRODUCTS)
PRODUCT_VIEW = (PROCESS_ZONE, stages.TRANSACTION_PRODUCT_VIEW)
SALES = (ACCESS_ZONE, stages.SALES_BY_CATEGORY)
ACCESS_OBJECTS = [SALES, (ACCESS_ZONE, stages.CUSTOMER_SUMMARY), (ACCESS_ZONE, stages.PRODUCT_PERFORMANCE)]

RAW_OBJECTS = {(RAW_ZONE, stages.RAW_TRANSACTIONS): "pos_transactions", (RAW_ZONE, stages.RAW_CUSTOMERS): "crm_customers",
               (RAW_ZONE, stages.RAW_PRODUCTS): "inventory_products"}

_BUILDS = {**{key: partial(read_source, name=table) for key, table in RAW_OBJECTS.items()},
           TRANSACTIONS: _tx, CUSTOMERS: _customers, PRODUCTS: _products, PRODUCT_VIEW: _view,
           **dict(zip(ACCESS_OBJECTS, (sales_by_category, _summary, _performance)))}

SALES_QUERY = "SELECT * FROM access_zone.analytics_sales_by_category ORDER BY month_year, product_category"


def _stored_lake(spark, tables_dir, lake_root, objects):
    """The given lake, or a new one that holds just these datasets, made straight from the source tables."""
    lake = _lake(spark, lake_root)
    if not lake_root:
        for zone, name in objects:
            df = _BUILDS[zone, name](spark, tables_dir)
            lake.write(df, zone, name, "csv" if zone == RAW_ZONE else "parquet", stages.dataset_tags(name, df))
    return lake


def _registered(spark, tables_dir, lake_root, *objects):
    """Register the datasets a query reads as tables; a new lake stores no others and replaces all tables."""
    lake = _stored_lake(spark, tables_dir, lake_root, objects)
    sql.register_tables(lake, objects, reset=not lake_root)


def _whole_lake(spark, tables_dir, lake_root):
    """The given lake, or a new one with all ten datasets that SQL can query."""
    return _stored_lake(spark, tables_dir, lake_root, _BUILDS)


def register_zone_tables(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Register a lake's ten datasets as zone tables, with their row counts."""
    return sql.register_zone_tables(_whole_lake(spark, tables_dir, lake_root), reset=True)


def role_views(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Make each role's masked views of a lake's datasets, with what can be read through them."""
    return views.describe_views(spark, views.create_role_views(spark, sql.register_tables(_whole_lake(spark, tables_dir, lake_root), reset=True)))


def sql_over_zones(spark: SparkSession, tables_dir: str, query: str = SALES_QUERY, lake_root: str | None = None) -> DataFrame:
    """Run SQL text against the registered zone tables; a new lake is built whole unless only SALES_QUERY is asked."""
    if query == SALES_QUERY:
        _registered(spark, tables_dir, lake_root, SALES)
    else:
        sql.register_tables(_whole_lake(spark, tables_dir, lake_root), reset=True)
    return sql.sql_over_zones(spark, query)


def sql_sales_by_payment(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Sales per payment method, largest total first."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS)
    return spark.sql(sql.SALES_BY_PAYMENT_SQL)


def sql_payment_counts(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Transactions per payment method, most frequent first."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS)
    return spark.sql(sql.PAYMENT_COUNTS_SQL)


def sql_region_segment(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Customers, revenue and mean spend per region and tenure segment."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS, CUSTOMERS)
    return spark.sql(sql.REGION_SEGMENT_SQL)


def sql_preview(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Ten rows of the processed transactions table."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS)
    return spark.sql(sql.PREVIEW_SQL)


def sql_product_join(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Twenty transactions with their product's name and category."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS, PRODUCTS)
    return spark.sql(sql.PRODUCT_JOIN_SQL)


def sql_monthly_summary_table(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Create the stored monthly summary table and return its rows."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS)
    return sql.create_monthly_summary(spark)


def sql_drop_table(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Create, then drop the monthly summary table; returns the remaining process-zone tables."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS, CUSTOMERS, PRODUCTS, PRODUCT_VIEW)
    sql.create_monthly_summary(spark)
    return sql.drop_monthly_summary(spark)


def sql_catalog_listing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Tables registered in the three zone databases."""
    sql.register_tables(_whole_lake(spark, tables_dir, lake_root), reset=True)
    return sql.catalog_listing(spark)


def sql_describe_table(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Columns and types of the processed transactions table."""
    _registered(spark, tables_dir, lake_root, TRANSACTIONS)
    return sql.describe_processed_transactions(spark)
