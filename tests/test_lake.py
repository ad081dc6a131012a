import os

import duckdb
import pytest

from tidewater.plans import sql, stages
from tidewater.schemas import CRM_CUSTOMERS
from tidewater.session import new_work_dir
from tidewater.sources.lake import Lake
from tidewater.sources.tables import read_source


def test_csv_round_trip_keeps_text_and_nulls(spark):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    # Made-up customer rows with awkward text: commas, quotes, line breaks, accents, padding.
    rows = [("C1", 'Ann "Jo"', "Smith, Jr.", " a@x.org", "2023-01-01", "UK"),
            ("C2", "Bo", "Lee\nc/o Kim", "", None, " Germany "),
            ("C3", "Éva", "NA", "null", "", "\\N"), ("C3", "Éva", "NA", "null", "", "\\N")]
    df = spark.createDataFrame(rows, CRM_CUSTOMERS)
    record = lake.write(df, "raw-ingestion-zone", "crm/customers.csv", "CSV", {"owner": "crm", "rows": "0"})
    back = lake.read("raw-ingestion-zone", "crm/customers.csv", "csv", CRM_CUSTOMERS)
    assert sorted(back.collect()) == sorted(df.collect())
    assert record["rows"] == 4 and record["columns"] == CRM_CUSTOMERS.fieldNames()
    assert record["column_types"]["customer_id"] == "string"
    (meta,) = lake.metadata_records().collect()
    assert meta.rows == 4 and meta.tags["rows"] == "0" and meta.format == "csv"


def test_unknown_format_raises(spark):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    with pytest.raises(ValueError):
        lake.write(spark.range(1), "raw-ingestion-zone", "x.json", "json")


def test_stage_jobs_store_expected_rows_and_rerun_cleanly(spark, sf001):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    sources = [read_source(spark, sf001, n) for n in ("pos_transactions", "crm_customers", "inventory_products")]
    ingest = {r.object_name: r for r in stages.ingest_raw_zone(lake, *sources).collect()}
    assert all(r.listed for r in ingest.values())
    assert ingest["sales/transactions.csv"].row_count == sources[0].count()
    for _ in range(2):
        processed = {r.object_name: r.row_count for r in stages.process_zone_build(lake).collect()}
        published = {r.object_name: r.row_count for r in stages.access_zone_build(lake).collect()}
    assert processed["sales/transactions.parquet"] == sources[0].count()
    from tidewater.plans import jobs
    stored_view = lake.read("process-zone", stages.TRANSACTION_PRODUCT_VIEW, "parquet")
    assert stored_view.exceptAll(jobs.transaction_product_view(spark, sf001)).count() == 0
    assert stored_view.count() == processed["integrated/transaction_product_view.parquet"]
    stored_sales = lake.read("access-zone", stages.SALES_BY_CATEGORY, "parquet")
    csv_copy = lake.read("access-zone", stages.SALES_BY_CATEGORY_CSV, "csv", stored_sales.schema)
    assert sorted(csv_copy.collect()) == sorted(stored_sales.collect())
    assert published["analytics/customer_summary.parquet"] == jobs.customer_summary(spark, sf001).count()
    assert lake.quality_records().count() == 6
    edges = lake.lineage_records()
    assert edges.count() == 2 * (5 + 6)
    report = {r.output: r.row_count for r in stages.insights_report(lake).collect()}
    assert len(report) == 8 and report["recommendations"] == 3


def test_register_and_sql_reports(spark, sf001):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    sources = [read_source(spark, sf001, n) for n in ("pos_transactions", "crm_customers", "inventory_products")]
    stages.ingest_raw_zone(lake, *sources)
    stages.process_zone_build(lake)
    stages.access_zone_build(lake)
    registered = {(r.database, r.table_name): r.row_count for r in sql.register_zone_tables(lake, reset=True).collect()}
    assert len(registered) == 10
    assert registered[("raw_ingestion_zone", "sales_transactions")] == sources[0].count()
    listing = sql.catalog_listing(spark).collect()
    assert sorted((r.namespace, r.tableName) for r in listing) == sorted(registered)
    described = sql.describe_processed_transactions(spark).collect()
    assert [(r.col_name, r.data_type) for r in described][:3] == [
        ("transaction_id", "bigint"), ("customer_id", "string"), ("transaction_date", "timestamp_ntz")]
    assert len(described) == 13
    monthly = sql.create_monthly_summary(spark)
    assert monthly.count() > 0
    with pytest.raises(Exception):
        sql.create_monthly_summary(spark)
    remaining = sql.drop_monthly_summary(spark).collect()
    assert sorted(r.tableName for r in remaining) == sorted(
        t for d, t in registered if d == "process_zone")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pos_transactions AS SELECT * FROM '{os.path.join(sf001, 'pos_transactions.parquet')}'")
    exp = con.execute("""
        SELECT CASE payment_method WHEN 'cash' THEN 'Cash' WHEN 'credit_card' THEN 'Credit Card'
          WHEN 'credit card' THEN 'Credit Card' WHEN 'creditcard' THEN 'Credit Card' WHEN 'debit_card' THEN 'Debit Card'
          WHEN 'debit card' THEN 'Debit Card' WHEN 'debitcard' THEN 'Debit Card' WHEN 'digital_wallet' THEN 'Digital Wallet'
          WHEN 'digital wallet' THEN 'Digital Wallet' WHEN 'digitalwallet' THEN 'Digital Wallet' END AS pm,
          count(*) FROM pos_transactions GROUP BY pm""").fetchall()
    got = spark.sql(sql.PAYMENT_COUNTS_SQL).collect()
    assert sorted((r.payment_method or "", r.transaction_count) for r in got) == sorted(
        (pm or "", n) for pm, n in exp)
    assert spark.sql(sql.PREVIEW_SQL).count() == 10
    assert spark.sql(sql.PRODUCT_JOIN_SQL).where("product_name IS NULL").count() == 0
    assert sql.sql_over_zones(spark, "CREATE OR REPLACE TEMP VIEW v AS SELECT 1").count() == 0
    spark.catalog.dropTempView("v")


def test_governance_report_on_empty_logs(spark):
    from tidewater.schemas import LINEAGE_EDGES, METADATA_RECORDS, QUALITY_RUNS
    lake = Lake(spark, new_work_dir(spark, "lake"))
    empty = [spark.createDataFrame([], s) for s in (METADATA_RECORDS, LINEAGE_EDGES, QUALITY_RUNS)]
    out = {r.output: r.row_count for r in stages.governance_report(lake, *empty).collect()}
    assert out == {"metadata_catalog": 0, "lineage_trace": 0, "quality_report": 0, "quality_pass_rate": 0,
                   "failed_checks": 0, "policy_zones": 5, "policy_grants": 35, "policy_classifications": 4,
                   "policy_role_members": 15}
    stored = lake.read("govern-zone-metadata", "reports/metadata_catalog.parquet", "parquet")
    assert stored.count() == 0 and "data_classification" in stored.columns


def test_policy_document_is_stored(spark):
    import json as _json
    from tidewater.operators.policy import SECURITY_POLICY
    lake = Lake(spark, new_work_dir(spark, "lake"))
    target = stages.store_policy_document(lake)
    (line,) = [r.value for r in spark.read.text(target).collect()]
    assert _json.loads(line) == SECURITY_POLICY


def test_reset_keeps_tables_it_did_not_register(spark, sf001):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    sources = [read_source(spark, sf001, n) for n in ("pos_transactions", "crm_customers", "inventory_products")]
    stages.ingest_raw_zone(lake, *sources)
    stages.process_zone_build(lake)
    stages.access_zone_build(lake)
    sql.register_zone_tables(lake, reset=True)
    spark.sql("CREATE TABLE process_zone.someone_elses USING parquet AS SELECT 1 AS x")
    try:
        sql.register_zone_tables(lake, reset=True)
        assert spark.catalog.tableExists("process_zone.someone_elses")
        spark.sql("DROP TABLE process_zone.sales_transactions")
        spark.sql("CREATE TABLE process_zone.sales_transactions USING parquet AS SELECT 1 AS x")
        with pytest.raises(ValueError):
            sql.register_zone_tables(lake)
    finally:
        spark.sql("DROP TABLE IF EXISTS process_zone.someone_elses")
        spark.sql("DROP TABLE IF EXISTS process_zone.sales_transactions")
    sql.register_zone_tables(lake, reset=True)


def test_csv_datasets_are_stored_compressed(spark):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    rows = spark.range(5000).selectExpr("id", "'one of many equal words' AS words")
    lake.write(rows, "raw-ingestion-zone", "crm/words.csv", "csv")
    assert lake.list_objects("raw-ingestion-zone").agg({"length": "sum"}).first()[0] < 50_000
    assert sorted(lake.read("raw-ingestion-zone", "crm/words.csv", "csv", rows.schema).collect()) == sorted(rows.collect())
