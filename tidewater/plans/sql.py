"""SQL over the lake: zone databases, registered tables and the report queries.

Each zone is a database (``raw_ingestion_zone``, ``process_zone``,
``access_zone``) and each stored dataset a persistent table over its files,
so any Spark SQL client can query the lake by zone and name.  The report
queries are plain Spark SQL; money is summed as DECIMAL(28,10) so totals are
exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import access, process
from tidewater.plans import stages
from tidewater.schemas import CRM_CUSTOMERS, INVENTORY_PRODUCTS, POS_TRANSACTIONS
from tidewater.sources.lake import ACCESS_ZONE, CSV_READ_OPTIONS, PROCESS_ZONE, RAW_ZONE, Lake

ZONE_DATABASES = {"raw_ingestion_zone": RAW_ZONE, "process_zone": PROCESS_ZONE, "access_zone": ACCESS_ZONE}

# (database, table, zone, stored object, format, declared schema for CSV)
ZONE_TABLES = [
    ("raw_ingestion_zone", "sales_transactions", RAW_ZONE, stages.RAW_TRANSACTIONS, "csv", POS_TRANSACTIONS),
    ("raw_ingestion_zone", "crm_customers", RAW_ZONE, stages.RAW_CUSTOMERS, "csv", CRM_CUSTOMERS),
    ("raw_ingestion_zone", "inventory_products", RAW_ZONE, stages.RAW_PRODUCTS, "csv", INVENTORY_PRODUCTS),
    ("process_zone", "sales_transactions", PROCESS_ZONE, stages.PROCESSED_TRANSACTIONS, "parquet", None),
    ("process_zone", "crm_customers", PROCESS_ZONE, stages.PROCESSED_CUSTOMERS, "parquet", None),
    ("process_zone", "inventory_products", PROCESS_ZONE, stages.PROCESSED_PRODUCTS, "parquet", None),
    ("process_zone", "integrated_transaction_product_view", PROCESS_ZONE, stages.TRANSACTION_PRODUCT_VIEW,
     "parquet", None),
    ("access_zone", "analytics_sales_by_category", ACCESS_ZONE, stages.SALES_BY_CATEGORY, "parquet", None),
    ("access_zone", "analytics_customer_summary", ACCESS_ZONE, stages.CUSTOMER_SUMMARY, "parquet", None),
    ("access_zone", "analytics_product_performance", ACCESS_ZONE, stages.PRODUCT_PERFORMANCE, "parquet", None),
]


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


OWNER_PROPERTY = "tidewater.owner"
OWNER_VALUE = "tidewater"


def _owned(spark: SparkSession, name: str) -> bool:
    """Whether a catalog table was registered by this library (it carries the owner property)."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return props.get(OWNER_PROPERTY) == OWNER_VALUE


def _zone_table_names(spark: SparkSession, database: str) -> list[str]:
    listing = zone_tables(spark, database).collect()
    return [f"{database}.{r['tableName']}" for r in listing]


def register_tables(lake: Lake, objects: Collection[tuple[str, str]] | None = None, reset: bool = False) -> list[tuple[str, str]]:
    """Register stored datasets as persistent tables; returns (database, table) of each.

    Databases are created when missing and located inside this lake, so managed
    tables such as a CTAS result land there.  Every table this library
    registers carries an owner property; registering again replaces those
    entries, and a same-named table that someone else created makes the
    registration fail instead of being replaced.  With ``reset`` every table
    this library registered in the zone databases is dropped first, so the
    zones list exactly this lake's tables; other tables are left alone.
    ``objects`` limits the registration to some datasets, for a lake that
    doesn't hold them all.
    """
    spark = lake.spark
    for database, zone in ZONE_DATABASES.items():
        location = _quote(lake.path(zone, "_catalog"))
        if spark.catalog.databaseExists(database):
            spark.sql(f"ALTER DATABASE {database} SET LOCATION '{location}'")
        else:
            spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
        if reset:
            for name in _zone_table_names(spark, database):
                if _owned(spark, name):
                    spark.sql(f"DROP TABLE {name}")
    registered = []
    for database, table, zone, obj, fmt, schema in ZONE_TABLES:
        if objects is not None and (zone, obj) not in objects:
            continue
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            if not _owned(spark, name):
                raise ValueError(f"{name} exists and was not registered by this library")
            spark.sql(f"DROP TABLE {name}")
        if fmt == "csv":
            spark.catalog.createTable(name, path=lake.path(zone, obj), source="csv", schema=schema,
                                      **CSV_READ_OPTIONS)
        else:
            spark.catalog.createTable(name, path=lake.path(zone, obj), source="parquet")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{OWNER_PROPERTY}' = '{OWNER_VALUE}')")
        registered.append((database, table))
    return registered


def register_zone_tables(lake: Lake, reset: bool = False) -> DataFrame:
    """Register every stored zone dataset (see ``register_tables``) and count its rows.

    Returns (database, table_name, row_count).
    """
    rows = [(database, table, lake.spark.table(f"{database}.{table}").count()) for database, table in register_tables(lake, reset=reset)]
    return lake.spark.createDataFrame(rows, "database string, table_name string, row_count bigint")


def sql_over_zones(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL text against the registered zone tables; statements without rows give an empty result."""
    return spark.sql(query)


SALES_BY_PAYMENT_SQL = """
SELECT payment_method,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) AS total_sales,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS average_sale
FROM process_zone.sales_transactions
GROUP BY payment_method
ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST
"""

PAYMENT_COUNTS_SQL = """
SELECT payment_method,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS avg_amount
FROM process_zone.sales_transactions
GROUP BY payment_method
ORDER BY transaction_count DESC, payment_method ASC NULLS LAST
"""

# Transactions are totalled per customer before the join, so a customer holding a large share
# of all sales is combined map-side instead of fanning out through the join.
REGION_SEGMENT_SQL = """
WITH spend AS (
  SELECT customer_id, count(*) AS n, sum(CAST(amount AS DECIMAL(28, 10))) AS total
  FROM process_zone.sales_transactions
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
), customer_spend AS (
  SELECT c.customer_id, c.region, c.customer_segment,
         sum(s.n) AS transaction_count,
         CAST(sum(s.total) AS DOUBLE) AS total_spend
  FROM process_zone.crm_customers c
  JOIN spend s ON c.customer_id = s.customer_id
  GROUP BY c.customer_id, c.region, c.customer_segment
)
SELECT region, customer_segment,
       count(*) AS customer_count,
       CAST(sum(CAST(total_spend AS DECIMAL(28, 10))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(total_spend AS DECIMAL(28, 10))) AS DOUBLE) / count(total_spend) AS avg_customer_spend
FROM customer_spend
GROUP BY region, customer_segment
ORDER BY region ASC NULLS LAST, total_revenue DESC NULLS LAST, customer_segment ASC NULLS LAST
"""

PREVIEW_SQL = "SELECT * FROM process_zone.sales_transactions LIMIT 10"

PRODUCT_JOIN_SQL = """
SELECT t.transaction_id, t.customer_id, t.amount, p.product_name, p.category
FROM process_zone.sales_transactions t
JOIN process_zone.inventory_products p ON t.product_id = p.product_id
LIMIT 20
"""

MONTHLY_SUMMARY_CTAS = """
CREATE TABLE process_zone.monthly_summary USING parquet
TBLPROPERTIES ('tidewater.owner' = 'tidewater') AS
SELECT year, month,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) AS total_amount
FROM process_zone.sales_transactions
GROUP BY year, month
"""

DROP_MONTHLY_SUMMARY = "DROP TABLE process_zone.monthly_summary"


def create_monthly_summary(spark: SparkSession) -> DataFrame:
    """Create and fill ``process_zone.monthly_summary``; fails when it already exists."""
    spark.sql(MONTHLY_SUMMARY_CTAS)
    return spark.table("process_zone.monthly_summary")


def zone_tables(spark: SparkSession, database: str) -> DataFrame:
    """Persistent tables of one zone database (session temporary views are not part of a zone)."""
    listing = spark.sql(f"SHOW TABLES IN {database}")
    return listing.where((listing["namespace"] == database) & ~listing["isTemporary"])


def drop_monthly_summary(spark: SparkSession) -> DataFrame:
    """Drop ``process_zone.monthly_summary`` (fails when missing); returns the remaining tables."""
    spark.sql(DROP_MONTHLY_SUMMARY)
    return zone_tables(spark, "process_zone")


def catalog_listing(spark: SparkSession) -> DataFrame:
    """Tables of the three zone databases: namespace, tableName, isTemporary."""
    out = None
    for database in ZONE_DATABASES:
        part = zone_tables(spark, database)
        out = part if out is None else out.unionByName(part)
    return out


def describe_processed_transactions(spark: SparkSession) -> DataFrame:
    """Columns and types of ``process_zone.sales_transactions``, in order."""
    return spark.sql("DESCRIBE TABLE process_zone.sales_transactions")


# Reference SQL (DuckDB dialect) over the source tables for the SQL reports and listings.
_TX = process.STANDARDIZED_TRANSACTIONS_SQL
_CUSTOMERS = process.ENRICHED_CUSTOMERS_SQL

SALES_BY_PAYMENT_REFERENCE_SQL = f"""
SELECT payment_method, count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) AS total_sales,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS average_sale
FROM ({_TX}) GROUP BY payment_method
ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST
"""

PAYMENT_COUNTS_REFERENCE_SQL = f"""
SELECT payment_method, count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS avg_amount
FROM ({_TX}) GROUP BY payment_method
ORDER BY transaction_count DESC, payment_method ASC NULLS LAST
"""

REGION_SEGMENT_REFERENCE_SQL = f"""
WITH customer_spend AS (
  SELECT c.customer_id, c.region, c.customer_segment, count(*) AS transaction_count,
         sum(CAST(t.amount AS DECIMAL(28, 10))) AS total_spend
  FROM ({_CUSTOMERS}) c JOIN ({_TX}) t ON c.customer_id = t.customer_id
  GROUP BY c.customer_id, c.region, c.customer_segment
)
SELECT region, customer_segment, count(*) AS customer_count,
       CAST(sum(total_spend) AS DOUBLE) AS total_revenue,
       CAST(sum(total_spend) AS DOUBLE) / count(total_spend) AS avg_customer_spend
FROM customer_spend GROUP BY region, customer_segment
ORDER BY region ASC NULLS LAST, total_revenue DESC NULLS LAST, customer_segment ASC NULLS LAST
"""

MONTHLY_SUMMARY_REFERENCE_SQL = f"""
SELECT year, month, count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) AS total_amount
FROM ({_TX}) GROUP BY year, month
"""

CATALOG_LISTING_REFERENCE_SQL = """
SELECT * FROM (VALUES
  ('raw_ingestion_zone', 'sales_transactions', false), ('raw_ingestion_zone', 'crm_customers', false),
  ('raw_ingestion_zone', 'inventory_products', false), ('process_zone', 'sales_transactions', false),
  ('process_zone', 'crm_customers', false), ('process_zone', 'inventory_products', false),
  ('process_zone', 'integrated_transaction_product_view', false),
  ('access_zone', 'analytics_sales_by_category', false), ('access_zone', 'analytics_customer_summary', false),
  ('access_zone', 'analytics_product_performance', false)
) AS t(namespace, tableName, isTemporary)
"""

DROP_TABLE_REFERENCE_SQL = f"""
SELECT * FROM ({CATALOG_LISTING_REFERENCE_SQL}) WHERE namespace = 'process_zone'
"""

DESCRIBE_REFERENCE_SQL = """
SELECT col_name, data_type, CAST(NULL AS VARCHAR) AS comment FROM (VALUES
  ('transaction_id', 'bigint'), ('customer_id', 'string'), ('transaction_date', 'timestamp_ntz'),
  ('product_id', 'string'), ('amount', 'double'), ('payment_method', 'string'), ('source_file', 'string'),
  ('loaded_at', 'timestamp_ntz'), ('year', 'int'), ('month', 'int'), ('day', 'int'), ('day_of_week', 'int'),
  ('amount_category', 'string')
) AS t(col_name, data_type)
"""

REGISTER_ZONE_TABLES_REFERENCE_SQL = f"""
SELECT 'raw_ingestion_zone' AS database, 'sales_transactions' AS table_name, count(*) AS row_count
  FROM pos_transactions
UNION ALL SELECT 'raw_ingestion_zone', 'crm_customers', count(*) FROM crm_customers
UNION ALL SELECT 'raw_ingestion_zone', 'inventory_products', count(*) FROM inventory_products
UNION ALL SELECT 'process_zone', 'sales_transactions', count(*) FROM pos_transactions
UNION ALL SELECT 'process_zone', 'crm_customers', count(*) FROM crm_customers
UNION ALL SELECT 'process_zone', 'inventory_products', count(*) FROM inventory_products
UNION ALL SELECT 'process_zone', 'integrated_transaction_product_view', count(*)
  FROM ({process.TRANSACTION_PRODUCT_VIEW_SQL})
UNION ALL SELECT 'access_zone', 'analytics_sales_by_category', count(*) FROM ({access.SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'access_zone', 'analytics_customer_summary', count(*) FROM ({access.CUSTOMER_SUMMARY_SQL})
UNION ALL SELECT 'access_zone', 'analytics_product_performance', count(*)
  FROM ({access.PRODUCT_PERFORMANCE_SQL})
"""
