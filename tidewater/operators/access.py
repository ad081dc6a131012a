"""Process zone to access zone: the three published summary tables.

Aggregation always happens before joining to a dimension, so each join
sees one row per key on its fact side and hot keys (such as a walk-in
account holding a large share of sales) are absorbed by partial,
map-side aggregation instead of one oversized join task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import band_above, band_at_most, exact_amount, floored_days, money_sum, year_month
from tidewater.operators.process import (ENRICHED_CUSTOMERS_SQL, STANDARDIZED_PRODUCTS_SQL,
                                         STANDARDIZED_TRANSACTIONS_SQL,
                                         TRANSACTION_PRODUCT_VIEW_SQL)
from tidewater.session import shared_dir

RECENCY_AS_OF = datetime(2024, 1, 31)
# Recency bands in days since the last purchase: up to 10 recent, up to 20 moderate.
RECENCY_BANDS = [(10, "3-Recent"), (20, "2-Moderate")]
RECENCY_OTHERWISE = "1-Inactive"
# Frequency bands on the transaction count: from 15 frequent, from 10 regular.
FREQUENCY_BANDS = [(15, "3-Frequent"), (10, "2-Regular")]
FREQUENCY_OTHERWISE = "1-Rare"
# Monetary bands on total spend: from 800 high, from 500 medium.
MONETARY_BANDS = [(800, "3-High"), (500, "2-Medium")]
MONETARY_OTHERWISE = "1-Low"

def in_category_month(view: DataFrame) -> DataFrame:
    """View rows with a category and a month (a month exists exactly when the sale has a date)."""
    return view.where(F.col("category").isNotNull() & F.col("transaction_date").isNotNull()
                      & F.col("month_year").isNotNull())


def category_month_totals(rows: DataFrame) -> DataFrame:
    """Totals, means, amount count and distinct transactions of rows that all have a category and a month."""
    total = money_sum("amount")
    return (rows.groupBy(F.col("category").alias("product_category"), "month_year")
            .agg(F.coalesce(total, F.lit(0.0)).alias("total_sales"),
                 F.try_divide(total, F.count("amount").cast("double")).alias("average_sale"),
                 F.count("amount").alias("transaction_count"),
                 F.count_distinct("transaction_id").alias("unique_transaction_count")))


def sales_by_category(view: DataFrame) -> DataFrame:
    """Monthly sales per category: totals, means, amount count and distinct transactions.

    Groups with a null category or month are left out; the empty category is
    a group.  Sorted by month, then category.
    """
    return category_month_totals(in_category_month(view)).orderBy(
        F.asc_nulls_last("month_year"), F.asc_nulls_last("product_category"))


def approx_sales_by_category(view: DataFrame, log_buckets: int = 12) -> DataFrame:
    """``sales_by_category`` with a HyperLogLog estimate of distinct transactions.

    The sketch keeps a small state per group, so the distinct count needs
    no shuffle of (group, id) pairs; with 4096 buckets the standard error is
    under 2%, so the estimate is within 5% for nearly every group.  It is clamped to the group's
    row count and to at least 1.
    """
    total = money_sum("amount")
    return (in_category_month(view)
            .groupBy(F.col("category").alias("product_category"), "month_year")
            .agg(F.coalesce(total, F.lit(0.0)).alias("total_sales"),
                 F.try_divide(total, F.count("amount").cast("double")).alias("average_sale"),
                 F.count("amount").alias("transaction_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", log_buckets)).alias("_approx"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("product_category", "month_year", "total_sales", "average_sale",
                    "transaction_count",
                    F.greatest(F.least("_approx", "_rows"), F.lit(1)).cast("bigint")
                    .alias("approx_unique_transaction_count"))
            .orderBy(F.asc_nulls_last("month_year"), F.asc_nulls_last("product_category")))


def customer_spend(transactions: DataFrame) -> DataFrame:
    """Per customer: transaction rows, spend totals and first and last purchase."""
    total = money_sum("amount")
    return (transactions.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.coalesce(total, F.lit(0.0)).alias("total_spend"),
                 F.try_divide(total, F.count("amount").cast("double")).alias("average_spend"),
                 F.min("amount").alias("min_spend"),
                 F.max("amount").alias("max_spend"),
                 F.min("transaction_date").alias("first_purchase_date"),
                 F.max("transaction_date").alias("last_purchase_date")))


def with_rfm_scores(spend: DataFrame, recency_bands=RECENCY_BANDS, frequency_bands=FREQUENCY_BANDS, monetary_bands=MONETARY_BANDS) -> DataFrame:
    """Add the three scores and the segment they form, from days since the last purchase, transactions and spend."""
    return spend.withColumns({
        "recency_score": band_at_most("days_since_last_purchase", recency_bands, RECENCY_OTHERWISE),
        "frequency_score": band_above("transaction_count", frequency_bands, FREQUENCY_OTHERWISE),
        "monetary_score": band_above("total_spend", monetary_bands, MONETARY_OTHERWISE),
    }).withColumn("rfm_segment", F.concat_ws("_", "recency_score", "frequency_score", "monetary_score"))


def customer_summary(transactions: DataFrame, customers: DataFrame,
                     as_of: datetime = RECENCY_AS_OF,
                     recency_bands=RECENCY_BANDS, frequency_bands=FREQUENCY_BANDS,
                     monetary_bands=MONETARY_BANDS) -> DataFrame:
    """The RFM customer table: lifetime spend, profile and recency/frequency/monetary scores.

    Customers without purchases are absent.  Every CRM record of a customer
    gives one output row; a customer without a record keeps one row with a
    null profile.
    """
    spend = customer_spend(transactions).withColumn(
        "days_since_last_purchase", floored_days("last_purchase_date", as_of))
    profile = customers.select("customer_id", "first_name", "last_name", "email", "country",
                               "region", "customer_segment")
    out = spend.join(profile, on="customer_id", how="left")
    return with_rfm_scores(out, recency_bands, frequency_bands, monetary_bands).select(
        "customer_id", "transaction_count", "total_spend", "average_spend", "min_spend",
        "max_spend", "first_purchase_date", "last_purchase_date", "days_since_last_purchase",
        "first_name", "last_name", "email", "country", "region", "customer_segment",
        "recency_score", "frequency_score", "monetary_score", "rfm_segment")


def product_performance(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product sales and revenue with catalogue attributes, rank and share in category.

    The figures equal an aggregation of the transaction-product view, where a
    product with k catalogue records appears k times per sale.  Instead of
    materialising that fan-out, sales are aggregated per product first and
    multiplied by k, which keeps the join input at one row per product.
    Ranks are descending on the sales count with ties sharing the mean of
    their positions; rank and share are null where the category is null.
    """
    sales = (transactions.where(F.col("product_id").isNotNull())
             .groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.sum(exact_amount("amount")).cast("decimal(28,10)").alias("_amount"),
                  F.count("amount").alias("_amounts")))
    records = products.select("product_id", "product_name", "category", "price_tier",
                              "availability").withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    joined = sales.join(records, on="product_id", how="left")
    copies = F.coalesce(F.col("_copies"), F.lit(1)).cast("decimal(9,0)")
    out = joined.select(
        "product_id",
        (F.col("_rows") * copies).cast("bigint").alias("sales_count"),
        F.coalesce((F.col("_amount") * copies).cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("_amount").cast("double"), F.col("_amounts").cast("double")).alias("average_price"),
        "product_name", "category", "price_tier", "availability",
        F.coalesce(F.col("_amount") * copies, F.lit(0)).alias("_revenue"))
    # The per-product table is read three times (rows, ranks, category totals); it is one row
    # per product, so it is checkpointed once to the shared folder instead of re-aggregating sales.
    shared_dir(out.sparkSession)
    return with_category_rank_and_share(out.checkpoint())


def with_category_rank_and_share(out: DataFrame) -> DataFrame:
    """Add the mean descending rank of ``sales_count`` and the revenue share within each category.

    A window over all products of a category would sort a whole category in
    one task.  Instead the products are counted per (category, sales_count):
    the rank of a count is one plus the products with a larger count, and
    ties share the mean of their positions.  That window runs over distinct
    counts only, and category totals come from a plain aggregation; both
    small tables are joined back by key.
    """
    ranked = out.where(F.col("category").isNotNull())
    counts = ranked.groupBy("category", "sales_count").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("category").orderBy(F.desc("sales_count")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(
        "category", "sales_count",
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + (F.col("_n") + 1) / 2.0)
        .cast("double").alias("sales_rank_in_category"))
    totals = ranked.groupBy("category").agg(F.sum("_revenue").alias("_category_revenue"))
    share = F.try_divide(F.col("_revenue").cast("double"), F.col("_category_revenue").cast("double")) * 100
    return (out.join(ranks, on=["category", "sales_count"], how="left")
            .join(totals, on="category", how="left")
            .select("product_id", "sales_count", "total_revenue", "average_price", "product_name",
                    "category", "price_tier", "availability", "sales_rank_in_category",
                    share.alias("percent_of_category_sales")))


def late_arrivals(transactions: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sale month: rows, rows that landed at least ``late_after_days`` whole days after the
    sale, their amount, the largest delay and the late share.

    Late rows change totals of months that were already published; this is
    how far back a refresh of the access zone has to reach.
    """
    delay = floored_days("transaction_date", "loaded_at")
    late = delay >= F.lit(late_after_days)
    grouped = (transactions.where(F.col("transaction_date").isNotNull())
               .withColumn("month_year", year_month("transaction_date"))
               .groupBy("month_year")
               .agg(F.count(F.lit(1)).alias("transaction_count"),
                    F.count_if(late).cast("bigint").alias("late_count"),
                    F.coalesce(money_sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_amount"),
                    F.max(delay).alias("max_days_late")))
    return grouped.withColumn(
        "percent_late", F.col("late_count") / F.col("transaction_count") * 100).orderBy("month_year")


_TX_SQL = STANDARDIZED_TRANSACTIONS_SQL
_CUST_SQL = ENRICHED_CUSTOMERS_SQL
_PROD_SQL = STANDARDIZED_PRODUCTS_SQL
_VIEW_SQL = TRANSACTION_PRODUCT_VIEW_SQL

# Reference SQL (DuckDB dialect) over the source tables for the three access tables.
SALES_BY_CATEGORY_SQL = f"""
WITH v AS ({_VIEW_SQL})
SELECT category AS product_category, month_year,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE), 0.0) AS total_sales,
       CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS average_sale,
       count(amount) AS transaction_count,
       count(DISTINCT transaction_id) AS unique_transaction_count
FROM v WHERE category IS NOT NULL AND month_year IS NOT NULL
GROUP BY 1, 2
ORDER BY month_year, product_category
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH t AS ({_TX_SQL}), c AS ({_CUST_SQL}),
spend AS (
  SELECT customer_id, count(*) AS transaction_count,
         coalesce(CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE), 0.0) AS total_spend,
         CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS average_spend,
         min(amount) AS min_spend, max(amount) AS max_spend,
         min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
), joined AS (
  SELECT s.*,
         CAST(floor((epoch_us(TIMESTAMP '2024-01-31 00:00:00') - epoch_us(s.last_purchase_date))
                    / 86400000000.0) AS BIGINT) AS days_since_last_purchase,
         c.first_name, c.last_name, c.email, c.country, c.region, c.customer_segment
  FROM spend s LEFT JOIN c ON s.customer_id = c.customer_id
), scored AS (
  SELECT *,
         CASE WHEN days_since_last_purchase <= 10 THEN '3-Recent'
              WHEN days_since_last_purchase <= 20 THEN '2-Moderate' ELSE '1-Inactive' END AS recency_score,
         CASE WHEN transaction_count >= 15 THEN '3-Frequent'
              WHEN transaction_count >= 10 THEN '2-Regular' ELSE '1-Rare' END AS frequency_score,
         CASE WHEN total_spend >= 800 THEN '3-High'
              WHEN total_spend >= 500 THEN '2-Medium' ELSE '1-Low' END AS monetary_score
  FROM joined
)
SELECT customer_id, transaction_count, total_spend, average_spend, min_spend, max_spend,
       first_purchase_date, last_purchase_date, days_since_last_purchase, first_name, last_name,
       email, country, region, customer_segment, recency_score, frequency_score, monetary_score,
       recency_score || '_' || frequency_score || '_' || monetary_score AS rfm_segment
FROM scored
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH v AS ({_VIEW_SQL}), p AS ({_PROD_SQL}),
sales AS (
  SELECT product_id, count(*) AS sales_count,
         coalesce(sum(CAST(amount AS DECIMAL(28, 10))), 0) AS revenue,
         CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE) / count(amount) AS average_price
  FROM v WHERE product_id IS NOT NULL GROUP BY product_id
), joined AS (
  SELECT s.product_id, s.sales_count, s.revenue, s.average_price,
         p.product_name, p.category, p.price_tier, p.availability
  FROM sales s LEFT JOIN p ON s.product_id = p.product_id
)
SELECT product_id, sales_count, CAST(revenue AS DOUBLE) AS total_revenue, average_price,
       product_name, category, price_tier, availability,
       CASE WHEN category IS NOT NULL THEN CAST(
         rank() OVER (PARTITION BY category ORDER BY sales_count DESC)
         + (count(*) OVER (PARTITION BY category, sales_count) - 1) / 2.0 AS DOUBLE) END
         AS sales_rank_in_category,
       CASE WHEN category IS NOT NULL AND sum(revenue) OVER (PARTITION BY category) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) * 100
            END AS percent_of_category_sales
FROM joined
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT *, strftime(transaction_date, '%Y-%m') AS month_year,
         CAST(floor((epoch_us(loaded_at) - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT) AS delay
  FROM ({_TX_SQL}) WHERE transaction_date IS NOT NULL
)
SELECT month_year, count(*) AS transaction_count, count(*) FILTER (WHERE delay >= 1) AS late_count,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28, 10))) FILTER (WHERE delay >= 1) AS DOUBLE), 0.0) AS late_amount,
       max(delay) AS max_days_late,
       count(*) FILTER (WHERE delay >= 1) * 100.0 / count(*) AS percent_late
FROM t GROUP BY month_year ORDER BY month_year
"""
