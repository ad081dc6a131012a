"""Declared schemas of the raw inputs and the governance records.

Raw data is never schema-inferred: every reader passes one of these.
"""

from pyspark.sql import types as T

POS_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CRM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("country", T.StringType()),
])

CRM_EXPORTS = T.StructType([
    T.StructField("export_record_id", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    *CRM_CUSTOMERS.fields,
])

INVENTORY_PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("in_stock", T.BooleanType()),
])

LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

CHECK_RESULT = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("details", T.StringType()),
])

QUALITY_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checks", T.ArrayType(CHECK_RESULT)),
])

METADATA_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("format", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("tags_json", T.StringType()),
])

LINEAGE_EDGES = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("source_bucket", T.StringType()),
    T.StructField("source_object", T.StringType()),
    T.StructField("target_bucket", T.StringType()),
    T.StructField("target_object", T.StringType()),
    T.StructField("transformation", T.StringType()),
])

ACCESS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("principal", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("action", T.StringType()),
])

# Raw CSV layouts as landed by the tills and the CRM export.
TRANSACTION_CSV_COLUMNS = ["transaction_id", "customer_id", "transaction_date",
                           "product_id", "amount", "payment_method"]
CRM_CSV_COLUMNS = ["customer_id", "first_name", "last_name", "email", "signup_date", "country"]

SOURCE_SCHEMAS = {
    "pos_transactions": POS_TRANSACTIONS,
    "crm_customers": CRM_CUSTOMERS,
    "crm_exports": CRM_EXPORTS,
    "inventory_products": INVENTORY_PRODUCTS,
    "landing_files": LANDING_FILES,
    "metadata_records": METADATA_RECORDS,
    "lineage_edges": LINEAGE_EDGES,
    "quality_runs": QUALITY_RUNS,
    "access_requests": ACCESS_REQUESTS,
}
