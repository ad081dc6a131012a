"""Analyses over the access zone: trends, segment reports, top-k lists and recommendations.

All inputs here are already aggregated (one row per customer, product or
category-month), so the grand totals behind shares are windows over a few
rows and top-k cuts are planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import money_sum
from tidewater.operators.access import CUSTOMER_SUMMARY_SQL, PRODUCT_PERFORMANCE_SQL
from tidewater.session import shared_dir

BLANK_CATEGORY_LABEL = "(blank)"


def _share(part: str, whole_window: Window) -> F.Column:
    return F.try_divide(F.col(part).cast("double"), F.sum(part).over(whole_window).cast("double")) * 100


def category_trends(sales: DataFrame) -> DataFrame:
    """One row per month, one column per product category with that month's total sales.

    Gaps are zero.  The empty category is labelled ``(blank)``, numbered if a
    category of that name exists, so that every column has a usable name.  The
    sales, one row per month and category, are checkpointed: the pivot reads
    them twice.
    """
    shared_dir(sales.sparkSession)
    base = sales.select("month_year", "product_category", "total_sales").checkpoint()
    taken = {row[0] for row in base.select(F.lower("product_category")).where(F.lower("product_category").startswith("(blank")).distinct().collect()}
    label = next(name for name in chain([BLANK_CATEGORY_LABEL], (f"(blank {i})" for i in count(2))) if name not in taken)
    base = base.replace("", label, "product_category")
    wide = base.groupBy("month_year").pivot("product_category").agg(F.sum("total_sales"))
    value_columns = [c for c in wide.columns if c != "month_year"]
    return wide.na.fill(0.0, subset=value_columns).orderBy("month_year")


def segment_analysis(summary: DataFrame) -> DataFrame:
    """Customer count, spend and shares per tenure segment (null segments left out)."""
    everything = Window.partitionBy()
    grouped = (summary.where(F.col("customer_segment").isNotNull())
               .groupBy("customer_segment")
               .agg(F.count(F.lit(1)).alias("customer_count"),
                    F.coalesce(money_sum("total_spend"), F.lit(0.0)).alias("total_spend"),
                    F.avg("average_spend").alias("average_spend"),
                    F.sum("transaction_count").cast("bigint").alias("transaction_count")))
    return grouped.select(
        "customer_segment", "customer_count", "total_spend", "average_spend", "transaction_count",
        _share("customer_count", everything).alias("percent_of_customers"),
        _share("total_spend", everything).alias("percent_of_revenue"))


def segment_lifetime_value(summary: DataFrame) -> DataFrame:
    """Customers, revenue, mean value, mean transactions and revenue per transaction by segment."""
    grouped = (summary.where(F.col("customer_segment").isNotNull())
               .groupBy("customer_segment")
               .agg(F.count(F.lit(1)).alias("customer_count"),
                    F.coalesce(money_sum("total_spend"), F.lit(0.0)).alias("total_revenue"),
                    F.avg("total_spend").alias("avg_customer_value"),
                    F.avg("transaction_count").alias("avg_transactions")))
    divisor = F.col("customer_count") * F.col("avg_transactions")
    return grouped.withColumn("avg_transaction_value", F.try_divide(F.col("total_revenue"), divisor))


def category_efficiency(performance: DataFrame) -> DataFrame:
    """Per-category sales count, revenue and per-product ratios, most revenue per product first."""
    grouped = (performance.where(F.col("category").isNotNull())
               .groupBy("category")
               .agg(F.sum("sales_count").cast("bigint").alias("total_sales"),
                    F.coalesce(money_sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
                    F.count(F.lit(1)).alias("product_count")))
    return (grouped.withColumns({
        "revenue_per_product": F.try_divide(F.col("total_revenue"), F.col("product_count").cast("double")),
        "sales_per_product": F.try_divide(F.col("total_sales").cast("double"),
                                          F.col("product_count").cast("double")),
    }).orderBy(F.desc_nulls_last("revenue_per_product"), F.asc_nulls_last("category")))


def rfm_segment_analysis(summary: DataFrame) -> DataFrame:
    """Customers, revenue, transactions and shares per RFM segment."""
    everything = Window.partitionBy()
    grouped = (summary.groupBy("rfm_segment")
               .agg(F.count(F.lit(1)).alias("customer_count"),
                    F.coalesce(money_sum("total_spend"), F.lit(0.0)).alias("total_revenue"),
                    F.sum("transaction_count").cast("bigint").alias("transaction_count")))
    return grouped.select(
        "rfm_segment", "customer_count", "total_revenue", "transaction_count",
        _share("customer_count", everything).alias("percent_customers"),
        _share("total_revenue", everything).alias("percent_revenue"))


def top_products(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue (a product with two records may fill two places)."""
    return (performance.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"),
                                F.asc_nulls_last("product_name"), F.asc_nulls_last("category"))
            .limit(k)
            .select("product_id", "product_name", "category", "sales_count", "total_revenue",
                    "average_price"))


def top_rfm_segments(rfm: DataFrame, k: int = 5) -> DataFrame:
    """The k RFM segments with the most revenue; shares were taken over all segments."""
    return (rfm.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("rfm_segment"))
            .limit(k)
            .select("rfm_segment", "customer_count", "percent_customers", "percent_revenue"))


def _arg_max(df: DataFrame, key: str, metric: str, label: str) -> DataFrame:
    order = F.struct((-F.col(metric)).alias("m"), F.col(key).alias("k"))
    return (df.where(F.col(metric).isNotNull())
            .agg(F.min_by(F.col(key), order).alias("value"))
            .select(F.lit(label).alias("recommendation"), "value"))


def recommendations(efficiency: DataFrame, lifetime_value: DataFrame) -> DataFrame:
    """Three arg-max picks; ties go to the smallest name, no candidate gives NULL."""
    return (_arg_max(efficiency, "category", "total_revenue", "top_category")
            .unionByName(_arg_max(lifetime_value, "customer_segment", "avg_customer_value",
                                  "valuable_segment"))
            .unionByName(_arg_max(efficiency, "category", "revenue_per_product", "efficient_category")))


# Reference SQL (DuckDB dialect) over the source tables for the analyses.
SEGMENT_ANALYSIS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
g AS (
  SELECT customer_segment, count(*) AS customer_count,
         coalesce(CAST(sum(CAST(total_spend AS DECIMAL(28, 10))) AS DOUBLE), 0.0) AS total_spend,
         avg(average_spend) AS average_spend, CAST(sum(transaction_count) AS BIGINT) AS transaction_count
  FROM s WHERE customer_segment IS NOT NULL GROUP BY customer_segment
)
SELECT *, customer_count * 100.0 / sum(customer_count) OVER () AS percent_of_customers,
       CASE WHEN sum(total_spend) OVER () <> 0 THEN total_spend * 100.0 / sum(total_spend) OVER () END
         AS percent_of_revenue
FROM g
"""

SEGMENT_LIFETIME_VALUE_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT customer_segment, count(*) AS customer_count,
       coalesce(CAST(sum(CAST(total_spend AS DECIMAL(28, 10))) AS DOUBLE), 0.0) AS total_revenue,
       avg(total_spend) AS avg_customer_value, avg(transaction_count) AS avg_transactions,
       CASE WHEN count(*) * avg(transaction_count) <> 0 THEN
         coalesce(CAST(sum(CAST(total_spend AS DECIMAL(28, 10))) AS DOUBLE), 0.0)
         / (count(*) * avg(transaction_count)) END AS avg_transaction_value
FROM s WHERE customer_segment IS NOT NULL GROUP BY customer_segment
"""

CATEGORY_EFFICIENCY_SQL = f"""
WITH p AS ({PRODUCT_PERFORMANCE_SQL}),
g AS (
  SELECT category, CAST(sum(sales_count) AS BIGINT) AS total_sales,
         coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(28, 10))) AS DOUBLE), 0.0) AS total_revenue,
         count(*) AS product_count
  FROM p WHERE category IS NOT NULL GROUP BY category
)
SELECT *, total_revenue / product_count AS revenue_per_product,
       total_sales * 1.0 / product_count AS sales_per_product
FROM g ORDER BY revenue_per_product DESC, category
"""

RFM_SEGMENT_ANALYSIS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
g AS (
  SELECT rfm_segment, count(*) AS customer_count,
         coalesce(CAST(sum(CAST(total_spend AS DECIMAL(28, 10))) AS DOUBLE), 0.0) AS total_revenue,
         CAST(sum(transaction_count) AS BIGINT) AS transaction_count
  FROM s GROUP BY rfm_segment
)
SELECT *, customer_count * 100.0 / sum(customer_count) OVER () AS percent_customers,
       CASE WHEN sum(total_revenue) OVER () <> 0 THEN total_revenue * 100.0 / sum(total_revenue) OVER () END
         AS percent_revenue
FROM g
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, sales_count, total_revenue, average_price
FROM ({PRODUCT_PERFORMANCE_SQL})
ORDER BY total_revenue DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
"""

TOP_RFM_SEGMENTS_SQL = f"""
SELECT rfm_segment, customer_count, percent_customers, percent_revenue
FROM ({RFM_SEGMENT_ANALYSIS_SQL})
ORDER BY total_revenue DESC, rfm_segment
LIMIT 5
"""

RECOMMENDATIONS_SQL = f"""
WITH e AS ({CATEGORY_EFFICIENCY_SQL}), l AS ({SEGMENT_LIFETIME_VALUE_SQL})
SELECT 'top_category' AS recommendation,
       (SELECT category FROM e WHERE total_revenue IS NOT NULL
        ORDER BY total_revenue DESC, category LIMIT 1) AS value
UNION ALL
SELECT 'valuable_segment',
       (SELECT customer_segment FROM l WHERE avg_customer_value IS NOT NULL
        ORDER BY avg_customer_value DESC, customer_segment LIMIT 1)
UNION ALL
SELECT 'efficient_category',
       (SELECT category FROM e WHERE revenue_per_product IS NOT NULL
        ORDER BY revenue_per_product DESC, category LIMIT 1)
"""
