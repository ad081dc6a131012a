"""Datasets stored by sale month, and loads that rewrite only the months they touch.

Deliveries bring sales of the last days, some late ones and corrections.  A load
finds the months that its rows belong to, merges them with what is stored for
these months, and replaces just those partitions.  Category sales are derived
again for the same months.  All other files stay as they are, and a reader that
asks for one month opens only that month's files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from tidewater.functions import money_sum, ntz_literal, year_month
from tidewater.operators import access, process
from tidewater.schemas import POS_TRANSACTIONS
from tidewater.sources.lake import ACCESS_ZONE, PROCESS_ZONE, Lake, read_or_empty

TRANSACTIONS_BY_MONTH = "sales/transactions_by_month.parquet"
SALES_BY_MONTH = "analytics/sales_by_category_by_month.parquet"
MONTH = "month_year"


def _stored(lake: Lake, zone: str, name: str, columns: StructType) -> DataFrame:
    """A dataset stored by month; the month is declared as text, as Spark would take it for a date."""
    schema = StructType([*(field for field in columns if field.name != MONTH), StructField(MONTH, StringType())])
    return read_or_empty(lake.spark, lake.path(zone, name), schema)


def stored_transactions(lake: Lake) -> DataFrame:
    """Cleaned transactions with their month; rows without a date have a part of their own."""
    empty = lake.spark.createDataFrame([], POS_TRANSACTIONS)
    return _stored(lake, PROCESS_ZONE, TRANSACTIONS_BY_MONTH, process.standardize_transactions(empty).schema)


def stored_sales(lake: Lake) -> DataFrame:
    """Monthly sales per category."""
    return _stored(lake, ACCESS_ZONE, SALES_BY_MONTH, StructType.fromDDL(
        "product_category string, total_sales double, average_sale double, transaction_count bigint, unique_transaction_count bigint"))


def in_months(df: DataFrame, months: list[str | None]) -> DataFrame:
    """Rows of these months; the filter names partitions, so that the files of others stay unread."""
    named = F.col(MONTH).isin([month for month in months if month is not None])
    return df.where(named | F.col(MONTH).isNull() if None in months else named)


def refresh_months(lake: Lake, deliveries: DataFrame, products: DataFrame, run: str, since: datetime | None = None) -> list[str | None]:
    """Load till transactions that landed from ``since`` on; returns the months they touched.

    ``run`` names the load: called again, it finishes a load that stopped and
    never counts rows twice.  Rows stored earlier with a ``loaded_at`` in the
    range of this load give way to it.  Months are the only thing collected, a
    dozen for each year of sales.
    """
    arrived = process.standardize_transactions(deliveries).withColumn(MONTH, year_month("transaction_date"))
    months = sorted((row[MONTH] for row in arrived.select(MONTH).distinct().collect()), key=lambda month: month or "")
    if not months:
        return months
    held = in_months(stored_transactions(lake), months)
    held = held.where(F.col("loaded_at") < ntz_literal(since)) if since else held.limit(0)
    lake.replace_partitions(held.unionByName(arrived), PROCESS_ZONE, TRANSACTIONS_BY_MONTH, MONTH, run, {"description": "cleaned transactions by sale month"})
    view = process.transaction_product_view(in_months(stored_transactions(lake), months).drop(MONTH), process.standardize_products(products))
    sales = access.sales_by_category(view).select(*stored_sales(lake).columns)
    lake.replace_partitions(sales, ACCESS_ZONE, SALES_BY_MONTH, MONTH, run, {"description": "category sales by month"})
    lake.log_lineage([(PROCESS_ZONE, TRANSACTIONS_BY_MONTH, ACCESS_ZONE, SALES_BY_MONTH, f"Refreshed {len(months)} months")])
    return months


def month_states(lake: Lake, refreshed: list[str | None]) -> DataFrame:
    """Rows, sales and categories stored for each month, and whether the last load touched it."""
    categories = stored_sales(lake).groupBy(MONTH).agg(F.count("*").alias("category_count"))
    months = stored_transactions(lake).groupBy(MONTH).agg(F.count("*").alias("row_count"), F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_sales"))
    touched = F.coalesce(F.col(MONTH), F.lit("")).isin([month or "" for month in refreshed])
    return months.join(categories, MONTH, "left").select(
        MONTH, "row_count", "total_sales", F.coalesce("category_count", F.lit(0)).alias("category_count"), touched.alias("refreshed"))
